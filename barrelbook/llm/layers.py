"""Decode one layer of encoding from a text while tracking each character's source offsets.

Decoded bytes are stored as Latin-1 text, one character per byte, so every layer is a string.
"""

import base64
import bz2
import html
import io
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple, Self

import zstandard

Span = tuple[int, int]

_PERCENT_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
# Form encoding writes a space as "+", which matters only next to an escaped colon or equals sign.
_FORM_ENCODING_HINT = re.compile(r"%3[ADad](?:\+|(?<=\+...))")
_UNICODE_ESCAPE = re.compile(
    r"[\\%]u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}"
    r"|\\[0-3][0-7]{2}|\\[\"'/nrt]"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|quot|apos|amp|equals|colon);"
    # Full-width ASCII forms and invisible characters, both as code points and as UTF-8 bytes.
    r"|[\uff01-\uff5e\u200b-\u200d\u2060\ufeff]"
    r"|\xef[\xbb-\xbd][\x80-\xbf]|\xe2[\x80\x81][\x8b-\x8d\xa0]"
)
_UNICODE_HINT = re.compile(r"[\\&\uff01-\uff5e\u200b-\u200d\u2060\ufeff\xef\xe2]")
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
# ASCII encoded as UTF-16, in either byte order, has a null byte between adjacent characters.
_UTF16_HINT = re.compile(r"\x00(?:[ -~]\x00){8}")
_NULL_BYTE = re.compile(r"\x00")
_WRAPPED_BASE64 = re.compile(
    r"\n(?<=[\w+/]{60}\n)(?=[\w+/=])|\r\n(?<=[\w+/]{60}\r\n)", re.ASCII
)
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{15,}")
_HEXADECIMAL = re.compile(r"(?:[0-9A-Fa-f]{2}){12,}")
_READABLE_BYTES = re.compile(
    rb"[\t-\r -~]{10}|(?:\xef[\xbc\xbd].){3}|\x00(?:[ -~]\x00){8}"
)
_BYTE_CHUNK = re.compile(r"[\x00-\xff]{1,256}")

# Each compression format's magic bytes, and a factory for a decompressor with an output limit.
_DECOMPRESSORS = {
    "gzip": (r"\x1f\x8b\x08", lambda: zlib.decompressobj(zlib.MAX_WBITS | 16)),
    "zlib": (r"x[\x01\x5e\x9c\xda]", lambda: zlib.decompressobj()),
    "bzip2": (r"BZh[1-9]1AY&SY", lambda: bz2.BZ2Decompressor()),
    "xz": (r"\xfd7zXZ\x00", lambda: lzma.LZMADecompressor(memlimit=2**28)),
    "zstd": (r"\(\xb5/\xfd", lambda: _ZstdDecompressor()),
}
_COMPRESSION_MAGIC = re.compile("|".join(magic for magic, _ in _DECOMPRESSORS.values()))
_DECOMPRESSION_ERRORS = (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError)


class Layer(NamedTuple):
    """A decoded text and the ``encodings`` removed from the original text to produce it."""

    text: str
    encodings: tuple[str, ...] = ()
    span_maps: tuple[Callable[[int, int], Span], ...] = ()

    def locate(self, start: int, end: int) -> Span:
        """Map a span in this layer to the span that encodes it in the original text."""
        for to_outer in reversed(self.span_maps):
            start, end = to_outer(start, end)
        return start, end

    def inner(
        self, text: str, encoding: str, to_outer: Callable[[int, int], Span]
    ) -> Self:
        """Create a nested layer. ``to_outer`` maps its spans back to spans in this layer."""
        return Layer(text, (*self.encodings, encoding), (*self.span_maps, to_outer))


def decode_layer(layer: Layer, remaining_budget: Callable[[], int]) -> Iterator[Layer]:
    """Yield every layer produced by one decoding step. Decompression stops just past the budget."""
    yield from _unescape(
        layer, "url", _PERCENT_ESCAPE, lambda escape: chr(int(escape[1:], 16))
    )
    if _FORM_ENCODING_HINT.search(layer.text):
        yield layer.inner(layer.text.replace("+", " "), "form", lambda *span: span)
    if "%u" in layer.text or _UNICODE_HINT.search(layer.text):
        yield from _unescape(layer, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape)
    if _UTF16_HINT.search(layer.text):
        yield from _unescape(layer, "utf-16", _NULL_BYTE, lambda _: "")
    yield from _unescape(layer, "wrapped", _WRAPPED_BASE64, lambda _: "")
    for base64_match in _BASE64.finditer(layer.text):
        # The match may include unrelated leading characters, so try all four base64 alignments.
        for start in range(base64_match.start(), base64_match.start() + 4):
            digits = layer.text[start : base64_match.end()]
            data = base64.urlsafe_b64decode(
                digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
            )
            yield from _decoded_byte_layers(layer, "base64", start, 6, data)
        for digits in _HEXADECIMAL.finditer(layer.text, *base64_match.span()):
            yield from _decoded_byte_layers(
                layer, "hex", digits.start(), 4, bytes.fromhex(digits[0])
            )
    for magic_match in _COMPRESSION_MAGIC.finditer(layer.text):
        yield from _decompress(layer, magic_match, max(remaining_budget(), 0) + 1)


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] in "\\%":
        if escape[1] in "uUx":
            return chr(int(escape[2:].strip("{}"), 16))
        return (
            chr(int(escape[1:], 8))
            if len(escape) > 2
            else _CONTROL_ESCAPES.get(escape[1], escape[1])
        )
    if escape[0] == "&":
        return html.unescape(escape)[:1]
    character = escape.encode("latin-1").decode() if len(escape) > 1 else escape
    is_invisible = unicodedata.category(character) == "Cf"
    return "" if is_invisible else unicodedata.normalize("NFKC", character)[:1]


def _unescape(
    layer: Layer, encoding: str, pattern: re.Pattern, decode: Callable[[str], str]
) -> Iterator[Layer]:
    """Yield the whole layer with all escapes decoded, since a secret may be only partly escaped."""
    inner_ends, outer_starts, outer_ends, decoded_lengths = (
        array("q", [0]) for _ in range(4)
    )

    def replace_escape(escape: re.Match) -> str:
        character = decode(escape[0])
        inner_ends.append(
            inner_ends[-1] + escape.start() - outer_ends[-1] + len(character)
        )
        outer_starts.append(escape.start())
        outer_ends.append(escape.end())
        decoded_lengths.append(len(character))
        return character

    def get_source_span(position: int) -> Span:
        next_index = bisect_right(inner_ends, position)
        if (
            next_index < len(decoded_lengths)
            and position >= inner_ends[next_index] - decoded_lengths[next_index]
        ):
            return outer_starts[next_index], outer_ends[next_index]
        outer_position = (
            outer_ends[next_index - 1] + position - inner_ends[next_index - 1]
        )
        return outer_position, outer_position + 1

    text = pattern.sub(replace_escape, layer.text)
    if text and len(decoded_lengths) > 1:
        yield layer.inner(
            text,
            encoding,
            lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
        )


def _decoded_byte_layers(
    layer: Layer, encoding: str, offset: int, bits_per_char: int, data: bytes
) -> Iterator[Layer]:
    """Yield a layer for ``data``, decoded from ``offset``, if it looks readable or compressed."""
    text = data.decode("latin-1")
    if _READABLE_BYTES.search(data) or _COMPRESSION_MAGIC.search(text):
        yield layer.inner(
            text,
            encoding,
            lambda start, end: (
                offset + start * 8 // bits_per_char,
                offset - (-end * 8 // bits_per_char),
            ),
        )


def _decompress(layer: Layer, magic_match: re.Match, max_bytes: int) -> Iterator[Layer]:
    codec = next(
        name
        for name, (magic, _) in _DECOMPRESSORS.items()
        if re.match(magic, magic_match[0])
    )
    decompressor = _DECOMPRESSORS[codec][1]()
    parts = []
    size = 0
    end = magic_match.start()
    # Partial output from a truncated or corrupt stream is still worth scanning.
    with suppress(*_DECOMPRESSION_ERRORS):
        while (
            size < max_bytes
            and not decompressor.eof
            and (chunk := _BYTE_CHUNK.match(layer.text, end))
        ):
            end = chunk.end()
            parts.append(
                decompressor.decompress(chunk[0].encode("latin-1"), max_bytes - size)
            )
            size += len(parts[-1])
    if size:
        span = magic_match.start(), (
            end - len(decompressor.unused_data) if size < max_bytes else len(layer.text)
        )
        yield layer.inner(b"".join(parts).decode("latin-1"), codec, lambda *_: span)


class _ZstdDecompressor:
    """A Zstandard decompressor with an output limit, like the standard library's decompressors."""

    def __init__(self) -> None:
        self._frame = zstandard.ZstdDecompressor().decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, data: bytes, max_length: int) -> bytes:
        pending, output = io.BytesIO(data), bytearray()
        while (
            len(output) < max_length
            and not self._frame.eof
            and (chunk := pending.read(16))
        ):
            output += self._frame.decompress(chunk)
        self.eof, self.unused_data = (
            self._frame.eof,
            self._frame.unused_data + pending.read(),
        )
        return bytes(output)
