"""Remove lines that a site repeats across its pages, such as menus and footers.

A line is boilerplate for a host if it appears on too large a share of that host's pages. The same
line is kept on hosts where it is rare. Only line hashes are counted, with partial aggregation
before the shuffle, so neither a huge host nor a very common line creates a hot key.
"""

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.llm.batches import map_texts, sanitize_text
from barrelbook.operators.joins import join_lookup
from barrelbook.storage.scratch import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)
# The HTML elements that start a new line.
_BLOCK_TAG_NAMES = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main nav ol p pre section table td th title tr ul"
).split()
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_BLOCK_TAG = re.compile(rf"</?(?:{'|'.join(_BLOCK_TAG_NAMES)})\b[^<>]*>", re.IGNORECASE)
_OTHER_TAG = re.compile(r"<[A-Za-z/!?][^<>]*>")
_CLEANED_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)


def extract_page_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``host`` and visible ``text`` for pages with ``url`` and ``html``.

    The host is lowercased and excludes the port; it is null if the URL has no host. The text has
    one line per block element, with scripts, styles and comments removed.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    text = map_texts(
        lambda htmls: list(map(_extract_visible_text, htmls.to_pylist())),
        "string",
        "html",
    )
    return pages.select("page_id", host.alias("host"), text.alias("text"))


def find_boilerplate_lines(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return one row per ``host``, with its boilerplate line hashes in ``boilerplate``.

    Regardless of a host's page count, the array length is bounded by its mean number of lines per
    page divided by ``max_share``.
    """
    line_hashes = map_texts(_distinct_line_hashes, "array<long>")
    # Append a null sentinel to each page so the same aggregation also counts pages per host.
    line_counts = materialize(
        pages.filter(F.col("host").isNotNull())
        .select(
            "host",
            F.explode(F.array_append(line_hashes, F.lit(None).cast("long"))).alias(
                "line"
            ),
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    host_totals = line_counts.filter(F.col("line").isNull()).select(
        "host", F.col("pages").alias("total")
    )
    return (
        join_lookup(
            line_counts.filter(F.col("line").isNotNull()),
            host_totals,
            ["host"],
            "inner",
        )
        .filter(F.col("pages") / F.col("total") > max_share)
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def strip_boilerplate(
    pages: DataFrame, max_share: float = 0.02, min_pages: int = 5
) -> DataFrame:
    """Remove boilerplate lines from every row of ``pages``, which must have ``host`` and ``text``.

    A line is dropped if it appears on more than ``max_share`` of its host's pages and on at least
    ``min_pages`` pages. The minimum protects small hosts and pages with only a few duplicates.
    Lines are compared after trimming whitespace and counted once per page; blank lines are kept.
    Duplicate rows count as separate pages. A page with a null host keeps all its lines, and null
    text becomes an empty string. Adds ``n_lines`` and ``n_dropped``, overwriting any existing
    columns with those names. The input is scanned twice.
    """

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def clean_text(texts: pa.Array, boilerplate: pa.Array) -> pa.Array:
        pairs = zip(texts, boilerplate)
        return pa.array(
            [
                _remove_boilerplate_lines(text.as_py(), hashes.as_py())
                for text, hashes in pairs
            ],
            _CLEANED_TEXT_TYPE,
        )

    keyed_pages = pages.select("host", F.struct("*").alias("row"))
    cleaned_pages = join_lookup(
        keyed_pages, find_boilerplate_lines(pages, max_share, min_pages), ["host"]
    ).select(
        "row", clean_text(sanitize_text("row.text"), "boilerplate").alias("cleaned")
    )
    columns = {name: F.col("row")[name] for name in pages.columns}
    columns |= {name: F.col("cleaned")[name] for name in _CLEANED_TEXT_TYPE.names}
    return cleaned_pages.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _extract_visible_text(markup: str) -> str:
    blocks = _BLOCK_TAG.split(_HIDDEN_CONTENT.sub("", markup))
    texts = (html.unescape(_OTHER_TAG.sub("", block)) for block in blocks if block)
    lines = (" ".join(text.split()) for text in texts)
    return "\n".join(filter(None, lines))


def _hash_line(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.strip().encode()) - 2**63


def _distinct_line_hashes(texts: pa.Array) -> list[list[int]]:
    return [
        list({_hash_line(line) for line in text.split("\n") if line.strip()})
        for text in texts.to_pylist()
    ]


def _remove_boilerplate_lines(
    text: str, boilerplate: list[int] | None
) -> tuple[str, int, int]:
    lines = text.split("\n") if text else []
    boilerplate_hashes = set(boilerplate or ())
    content_lines = [
        line for line in lines if _hash_line(line) not in boilerplate_hashes
    ]
    return "\n".join(content_lines), len(lines), len(lines) - len(content_lines)
