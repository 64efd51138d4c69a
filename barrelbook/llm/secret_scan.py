"""Detect credentials in text, including those inside arbitrarily nested encodings.

The scan is a breadth-first search starting from the raw text. Each *layer* in the queue is scanned,
and any URL-encoded, escaped, base64, hexadecimal or compressed content is decoded into further
layers until no new ones appear. Layers are deduplicated by content and source span, which prevents
cycles. Every finding is mapped back to its span in the original text. No shuffle is required.
"""

import re
from collections import deque
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from barrelbook.llm.batches import map_texts
from barrelbook.llm.layers import Layer, decode_layer

# Maps each kind of secret to (pattern, minimum secret length), in tie-break order. The pattern's
# first capture group is the secret.
DETECTORS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
UNDECODED = "undecoded"
MAX_DECODED_CHARS = 16 * 1024 * 1024

_FINDING_KINDS = [*DETECTORS, UNDECODED]
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)
_FREE_REWRITES = 16


def secret_findings(
    max_decoded_chars: int = MAX_DECODED_CHARS, with_names: bool = False
) -> Column:
    """Return the secrets in ``text``, ordered by ``start`` and then ``kind``; empty for null text.

    ``start`` and ``end`` are code point offsets, end exclusive. ``encodings`` lists the layers from
    outermost to innermost, and is empty for a plaintext secret. A secret in compressed data gets
    the span of the entire compressed payload. An assignment's span covers only its value, or runs
    from its name to the end of its value if ``with_names`` is set.

    The decoding budget is ``max_decoded_chars`` plus a multiple of the text's length. Content that
    exceeds it, such as a decompression bomb, is not treated as clean: its whole span is reported
    as a finding of kind ``undecoded``.
    """
    return map_texts(
        lambda texts: [
            scan_text(text, max_decoded_chars, with_names) for text in texts.to_pylist()
        ],
        _FINDINGS_SCHEMA,
    )


def find_secrets(
    docs: DataFrame,
    max_decoded_chars: int = MAX_DECODED_CHARS,
    with_names: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and each document's :func:`secret_findings` as ``findings``."""
    return docs.select(
        "doc_id", secret_findings(max_decoded_chars, with_names).alias("findings")
    )


def scan_text(
    text: str, max_decoded_chars: int = MAX_DECODED_CHARS, with_names: bool = False
) -> list[tuple]:
    """Scan a single text for secrets. See :func:`secret_findings` for the result format."""
    budget = max_decoded_chars + _FREE_REWRITES * len(text)
    findings: dict[tuple[str, int, int], tuple[str, ...]] = {}
    queue, seen = deque([Layer(text)]), set()
    while queue:
        layer = queue.popleft()
        for kind, start, end in _run_detectors(layer.text, with_names):
            findings.setdefault((kind, *layer.locate(start, end)), layer.encodings)
        for decoded in decode_layer(layer, lambda: budget):
            source_span = decoded.locate(0, len(decoded.text))
            if (decoded.text, source_span) in seen:
                continue
            # Depth also counts against the budget, as mapping a span traverses every parent layer.
            budget -= len(decoded.text) + len(decoded.encodings) ** 2
            if budget < 0:
                findings.setdefault((UNDECODED, *source_span), decoded.encodings)
            else:
                seen.add((decoded.text, source_span))
                queue.append(decoded)
    sorted_spans = sorted(
        findings, key=lambda span: (span[1], _FINDING_KINDS.index(span[0]), span[2])
    )
    return [(*span, findings[span]) for span in sorted_spans]


def _run_detectors(text: str, with_names: bool) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in DETECTORS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield kind, *match.span(0 if with_names else 1)
