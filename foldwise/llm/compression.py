"""Best-effort decompression of untrusted data, in windows of bounded size."""

import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Generator, Iterable, Iterator
from contextlib import suppress
from itertools import chain

import zstandard

# Input is fed in chunks of _STEP bytes, so that data before a corrupt chunk can still be recovered.
# Each decompression call produces at most 2 MiB.
_STEP, _MOST_PER_STEP = 64, 2 << 20
_DECOMPRESSION_ERRORS = (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError)
# Consecutive windows overlap by the window size divided by this value.
_OVERLAP_DIVISOR = 16
_ENCODED_RUN_PATTERN = re.compile(rb"[\w+/%\r\n-]*")

# Magic bytes and decompressor factory for each format. Raw deflate has no header.
_FORMATS = {
    "gzip": ((b"\x1f\x8b",), lambda: zlib.decompressobj(zlib.MAX_WBITS | 16)),
    "zlib": ((b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), zlib.decompressobj),
    "bzip2": ((b"BZh",), bz2.BZ2Decompressor),
    "xz": ((b"\xfd7zXZ\x00",), lzma.LZMADecompressor),
    "zstd": (
        (b"\x28\xb5\x2f\xfd",),
        lambda: zstandard.ZstdDecompressor().decompressobj(),
    ),
    "deflate": ((), lambda: zlib.decompressobj(-zlib.MAX_WBITS)),
}


def format_of(content: bytes, start: int = 0) -> str | None:
    return next(
        (
            name
            for name, (magic, _) in _FORMATS.items()
            if content.startswith(magic, start)
        ),
        None,
    )


def is_deflate(content: bytes) -> bool:
    """Return whether ``content`` is exactly one raw deflate stream, a format with no magic bytes to check."""
    decompressor = _FORMATS["deflate"][1]()
    remaining = content
    with suppress(zlib.error):
        while (
            decompressor.decompress(remaining, _MOST_PER_STEP) and not decompressor.eof
        ):
            remaining = decompressor.unconsumed_tail
    return decompressor.eof and not decompressor.unused_data


def decompress_nested(
    content: bytes, max_bytes: float, window_size: float, codec: str | None = None
) -> tuple[Iterable[bytes | None], list[str]]:
    """Decompress directly nested layers, returning overlapping output windows and the formats, outermost first.

    Consecutive members are concatenated. Unreadable bytes, whether corrupt or trailing data, are appended
    unchanged. A ``None`` among the windows marks content that they do not cover: bytes beyond ``max_bytes``,
    or nested compressed data that does not fit in a single window.
    """
    formats = []
    seen_digests = set()
    truncation_marker = []
    while codec := codec or format_of(content):
        seen_digests.add(hashlib.sha256(content).digest())
        windows = _overlapping_windows(
            _decompress_members(content, codec), max_bytes, window_size
        )
        if hashlib.sha256(first_window := next(windows)).digest() in seen_digests:
            break
        content = first_window
        formats = [*formats, codec]
        max_bytes = max_bytes - len(first_window)
        codec = None
        if not format_of(content):
            return chain([content], windows, truncation_marker), formats
        if next(windows, b"") != b"":
            truncation_marker = [None]
    return [content, *truncation_marker], formats


def _overlapping_windows(
    chunks: Iterator[bytes], max_bytes: float, window_size: float
) -> Iterator[bytes | None]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk[: min(max_bytes, len(chunk))]
        max_bytes -= len(chunk)
        while len(buffer) > window_size:
            yield bytes(buffer[:window_size])
            del buffer[: window_size - window_size // _OVERLAP_DIVISOR]
            if _ENCODED_RUN_PATTERN.fullmatch(
                buffer, 0, window_size // _OVERLAP_DIVISOR
            ):
                yield None
        if max_bytes < 0:
            break
    yield bytes(buffer)
    if max_bytes < 0:
        yield None


def _decompress_members(content: bytes, codec: str | None) -> Iterator[bytes]:
    start = total_size = 0
    while codec:
        size, end, is_complete = yield from _decompress_member(
            content, codec, start, len(content), 0
        )
        if not is_complete:
            # A failing decompressor discards the output of its last chunk, so retry that chunk byte by byte.
            total_size += (
                yield from _decompress_member(content, codec, start, end, size)
            )[0]
            break
        start = end
        total_size = total_size + size
        codec = format_of(content, end)
    if start < len(content):
        yield (b"\n" if total_size else b"") + content[start:]


def _decompress_member(
    content: bytes, codec: str, offset: int, bytewise_from: int, skip_bytes: int
) -> Generator[bytes, None, tuple[int, int, bool]]:
    """Decompress the member at ``offset``, skipping the first ``skip_bytes`` bytes of output.

    Input is fed one byte at a time from ``bytewise_from`` onwards. Returns the decompressed size, the input
    offset reached, and whether the member was complete.
    """
    decompressor, size = _FORMATS[codec][1](), 0
    with suppress(*_DECOMPRESSION_ERRORS):
        while offset < len(content) and not decompressor.eof:
            chunk = content[offset : offset + (_STEP if offset < bytewise_from else 1)]
            for output in _decompress_chunk(decompressor, chunk):
                yield output[max(skip_bytes - size, 0) :]
                size += len(output)
            offset += len(chunk) - len(decompressor.unused_data)
    return size, offset, decompressor.eof


def _decompress_chunk(decompressor, chunk: bytes) -> Iterator[bytes]:
    """Decompress one chunk, limiting the output per call for bzip2 and xz, whose expansion can be extreme."""
    if not hasattr(decompressor, "needs_input"):
        yield decompressor.decompress(chunk)
        return
    while chunk or not (decompressor.needs_input or decompressor.eof):
        yield decompressor.decompress(chunk, _MOST_PER_STEP)
        chunk = b""
