"""Decode nested encodings while tracking the source offset of each decoded character."""

import binascii
import hashlib
import html
import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

from foldwise.llm.compression import decompress_nested, format_of, is_deflate

Span = tuple[int, int]

_ESCAPE_PATTERN = re.compile(
    # One percent-encoded UTF-8 character. The leading byte determines the number of continuation bytes.
    r"(?P<url>%(?:[0-7]|(?:[cdCD]|(?:[eE]|[fF][0-7]%[89abAB])[0-9a-fA-F]%[89abAB])[0-9a-fA-F]%[89abAB])[0-9a-fA-F])"
    r"|(?P<unicode>[\\%]u[0-9a-fA-F]{4}|\\U00(?:0[0-9a-fA-F]|10)[0-9a-fA-F]{4}|\\x[0-9a-fA-F]{2})"
    r"|(?P<backslash>\\[\"'/\\nrt])"
    r"|(?P<entity>&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&(?:amp|quot|apos|equals|colon|percnt|plus|sol|lowbar);)"
    # Soft hyphen, zero-width characters and byte order mark.
    r"|(?P<invisible>[\u00ad\u200b-\u200d\u2060\ufeff])"
    # Full-width forms and mathematical letters, which NFKC normalisation maps to ASCII.
    r"|(?P<lookalike>[\u3000\uff01-\uff5e\U0001d400-\U0001d7ff])"
)
_ESCAPE_START_PATTERN = re.compile(
    r"[%\\&\u00ad\u200b-\u200d\u2060\u3000\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]"
)
_ESCAPE_DECODERS: dict[str, Callable[[str], str]] = {
    "url": lambda escape: _decode_bytes(bytes.fromhex(escape.replace("%", ""))),
    "unicode": lambda escape: chr(int(escape[2:], 16)),
    "backslash": lambda escape: {"n": "\n", "r": "\r", "t": "\t"}.get(
        escape[1], escape[1]
    ),
    "entity": html.unescape,
    "invisible": lambda escape: "",
    "lookalike": lambda escape: unicodedata.normalize("NFKC", escape),
}

# _ESCAPE_LENGTH is the maximum length of an escape sequence, in characters.
_LAST_ESCAPE, _ESCAPE_LENGTH = re.compile(rf"(?:{_ESCAPE_PATTERN.pattern})\Z"), 12
# Escapes are decoded one layer at a time up to this depth; any deeper nesting is resolved in a single pass.
# Nesting depth can reach half the line length, so decoding every layer separately would take quadratic time.
_MAX_SINGLE_UNESCAPE_LAYERS = 8

# Standard or URL-safe base64, long enough to hold a secret. It may be wrapped into lines of at least that length.
_BASE64_PATTERN = re.compile(
    r"[\w+/-]{16,}+(?:(?<=[\w+/-]{16})\r?\n[\w+/-]++)*+={0,2}", re.ASCII
)
_URL_SAFE_TRANSLATION = str.maketrans("-_", "+/", "\r\n=")
# A value in a URL, long enough to hold a compressed secret.
_URL_VALUE_PATTERN = re.compile(r"[\w%.~+/-]{16,}", re.ASCII)


class DecodingLimits(NamedTuple):
    """Limits that stop a decompression bomb from stalling a task. Either may be ``math.inf``.

    The total size of all layers decoded from a span is capped at ``expansion`` times the span's length. This is
    enough for any data gzipped once, and keeps the work linear in the input length. Decompressed data is scanned
    in overlapping windows of ``window_bytes``.
    """

    expansion: float = 4096
    window_bytes: float = 16 << 20


class OffsetMapping(NamedTuple):
    """Maps the segment of a layer starting at offset ``at`` to ``start:end`` in its parent.

    A ``literal`` segment maps character by character. Otherwise, every character maps to the whole span.
    """

    at: int
    start: int
    end: int
    literal: bool

    def source(self, position: int) -> Span:
        parent_offset = self.start + position - self.at
        return (
            (parent_offset, parent_offset + 1)
            if self.literal
            else (self.start, self.end)
        )


@dataclass(frozen=True)
class Layer:
    """The input text, or a decoded span of ``parent``. If ``opaque``, decoding was aborted and the text is empty."""

    text: str
    parent: "Layer | None" = None
    encodings: tuple[str, ...] = ()
    stretches: tuple[OffsetMapping, ...] = ()
    opaque: bool = False

    def origin(self, start: int, end: int) -> Span:
        """Map ``start:end`` in this layer to the span of the original text it was decoded from."""
        layer = self
        while layer.parent is not None:
            start, end, layer = (
                layer._source(start)[0],
                layer._source(max(start, end - 1))[1],
                layer.parent,
            )
        return start, end

    def path(self) -> list[str]:
        """Return the chain of encodings decoded to reach this layer, outermost first."""
        path, layer = [], self
        while layer is not None:
            path[:0], layer = layer.encodings, layer.parent
        return path

    def repeats(self, start: int, end: int) -> bool:
        """Return whether the base64 match at ``start:end`` duplicates one already decoded in the parent."""
        if (
            self.parent is None
            or not (mapping := self._stretch(start)).literal
            or mapping != self._stretch(end - 1)
        ):
            return False
        parent_start = mapping.source(start)[0]
        text = self.parent.text
        starts_earlier = parent_start and _BASE64_PATTERN.match(text, parent_start - 1)
        return (
            not starts_earlier
            and _BASE64_PATTERN.match(text, parent_start).end()
            == parent_start + end - start
        )

    def _stretch(self, position: int) -> OffsetMapping:
        return self.stretches[
            bisect_right(self.stretches, position, key=lambda mapping: mapping.at) - 1
        ]

    def _source(self, position: int) -> Span:
        return self._stretch(position).source(position)


def decode_layers(
    text: str, limits: DecodingLimits = DecodingLimits()
) -> Iterator[Layer]:
    """Yield the input text, then every distinct layer that can be recursively decoded from it.

    Layers are deduplicated by content and source span, which breaks cycles. Each span is decoded as far as
    ``limits`` allow. If a limit is exceeded, an opaque layer is yielded so that no content is silently
    skipped.

    Traversal is depth-first, so only the layers of one encoded span are held in memory at a time.
    """
    budget_used: Counter[Span] = Counter()

    def iter_children(layer: Layer) -> Iterator[tuple[Span, Layer]]:
        def get_budget(span: Span) -> float:
            start, end = layer.origin(*span)
            return limits.expansion * (end - start) - budget_used[start, end]

        return _decode_inner_layers(layer, get_budget, limits.window_bytes)

    yield (root := Layer(text))
    stack, seen = [iter_children(root)], set()
    while stack:
        for span, child in stack[-1]:
            digest = hashlib.sha256(child.text.encode(errors="surrogatepass")).digest()
            if (
                dedup_key := (digest, child.opaque, child.origin(0, len(child.text)))
            ) not in seen:
                seen.add(dedup_key)
                budget_used[child.parent.origin(*span)] += len(child.text)
                yield child
                stack.append(iter_children(child))
                break
        else:
            stack.pop()


def _decode_inner_layers(
    layer: Layer, get_budget: Callable[[Span], float], window: float
) -> Iterator[tuple[Span, Layer]]:
    """Yield each encoded span of a layer with its decoded child layer.

    Escaped lines are processed last, so that a base64 span is first reached through its direct decoding path.
    """

    def build_child(
        text: str | None, encodings: tuple[str, ...], span: Span
    ) -> tuple[Span, Layer]:
        fits = text is not None and len(text) <= get_budget(span)
        return span, Layer(
            text if fits else "",
            layer,
            encodings,
            (OffsetMapping(0, *span, literal=False),),
            opaque=not fits,
        )

    def decode_payload(
        content: bytes, encoding: str, span: Span, codec: str | None = None
    ) -> Iterator[tuple[Span, Layer]]:
        # Reserve half the budget for layers nested in this payload and for content next to a decompression bomb.
        limit = get_budget(span) / 2
        windows, formats = decompress_nested(
            content, limit if limit == math.inf else int(limit), window, codec
        )
        for chunk in windows:
            yield build_child(
                None if chunk is None else _decode_bytes(chunk),
                (encoding, *formats),
                span,
            )

    for match in _BASE64_PATTERN.finditer(layer.text):
        for content in (
            () if layer.repeats(*match.span()) else _base64_candidates(match[0])
        ):
            yield from decode_payload(content, "base64", match.span())
            if is_deflate(content):
                yield from decode_payload(content, "base64", match.span(), "deflate")
    for span in _find_escaped_lines(layer.text):
        for url_match in _URL_VALUE_PATTERN.finditer(layer.text, *span):
            for content in _compressed_candidates(url_match[0]):
                yield from decode_payload(content, "url", url_match.span())
        find_escapes = (
            _find_outer_escapes
            if len(layer.path()) < _MAX_SINGLE_UNESCAPE_LAYERS
            else _resolve_nested_escapes
        )
        child = _build_unescaped_layer(layer, *span, find_escapes(layer.text, *span))
        yield (
            (span, child)
            if len(child.text) <= get_budget(span)
            else build_child(None, child.encodings, span)
        )


def _find_escaped_lines(text: str) -> Iterator[Span]:
    """Yield the span of each line that contains an escape sequence."""
    end = 0
    while (prefix := _ESCAPE_START_PATTERN.search(text, end)) and (
        escape := _ESCAPE_PATTERN.search(text, prefix.start())
    ):
        end = (
            line_end if (line_end := text.find("\n", escape.end())) >= 0 else len(text)
        )
        yield text.rfind("\n", 0, escape.start()) + 1, end


class _Escape(NamedTuple):
    """An escape sequence at ``start:end`` that decodes to ``text``. ``kinds`` lists the escape types involved."""

    text: str
    start: int
    end: int
    kinds: tuple[str, ...]


def _find_outer_escapes(text: str, start: int, end: int) -> Iterator[_Escape]:
    for match in _ESCAPE_PATTERN.finditer(text, start, end):
        yield _Escape(
            _ESCAPE_DECODERS[match.lastgroup](match[0]),
            *match.span(),
            (match.lastgroup,),
        )


def _resolve_nested_escapes(text: str, start: int, end: int) -> Iterator[_Escape]:
    """Fully decode nested escapes in a single pass.

    Characters are pushed onto a stack. Whenever the top entries form an escape, its decoded value replaces them.
    """
    stack: list[_Escape] = []
    for position in range(start, end):
        stack.append(_Escape(text[position], position, position + 1, ()))
        while match := _LAST_ESCAPE.search(
            "".join([entry.text for entry in stack[-_ESCAPE_LENGTH:]])
        ):
            if (decoded := _ESCAPE_DECODERS[match.lastgroup](match[0])) == match[0]:
                break
            entries = stack[-len(match[0]) :]
            kinds = (
                *dict.fromkeys(
                    [
                        *(kind for entry in entries for kind in entry.kinds),
                        match.lastgroup,
                    ]
                ),
            )
            stack[-len(entries) :] = [
                _Escape(char, entries[0].start, position + 1, kinds)
                for char in decoded[:1]
            ]
    for entry in [*stack, _Escape("", end, end, ())]:
        if entry.start > start:
            yield _Escape("", start, entry.start, ("invisible",))
        if entry.kinds:
            yield entry
        start = entry.end


def _build_unescaped_layer(
    layer: Layer, start: int, end: int, escapes: Iterable[_Escape]
) -> Layer:
    segments, mappings, kinds, length = [], [], {}, 0

    def append_segment(segment: str, span: Span, literal: bool) -> None:
        nonlocal length
        segments.append(segment)
        mappings.append(OffsetMapping(length, *span, literal))
        length += len(segment)

    for escape in escapes:
        append_segment(
            layer.text[start : escape.start], (start, escape.start), literal=True
        )
        append_segment(escape.text, (escape.start, escape.end), literal=False)
        start, kinds = escape.end, kinds | dict.fromkeys(escape.kinds)
    append_segment(layer.text[start:end], (start, end), literal=True)
    return Layer("".join(segments), layer, ("+".join(kinds),), tuple(mappings))


def _base64_candidates(encoded: str) -> Iterator[bytes]:
    """Decode base64 at each of the four alignments, since the match may be prefixed with unrelated text."""
    if all(word.isalpha() and word[1:] == word[1:].lower() for word in encoded.split()):
        return
    normalized = encoded.translate(_URL_SAFE_TRANSLATION)
    for offset in range(4):
        aligned = normalized[
            offset : len(normalized) - ((len(normalized) - offset) % 4 == 1)
        ]
        yield binascii.a2b_base64(aligned + "==")


def _compressed_candidates(value: str) -> Iterator[bytes]:
    """Percent-decode a URL value, trying ``+`` as both a literal and a space, and keep the compressed results."""
    variants = dict.fromkeys([value, value.replace("+", " ")]) if "%" in value else ()
    return filter(format_of, map(unquote_to_bytes, variants))


def _decode_bytes(content: bytes) -> str:
    """Decode as UTF-16 if every second byte is zero, otherwise as UTF-8. Invalid sequences become U+FFFD."""
    if len(content) > 3 and not content[3::2].strip(b"\0"):
        return content.decode("utf-16-le", "replace")
    return content.decode("utf-8", "replace")
