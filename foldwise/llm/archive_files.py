"""Read and write web archive files, either uncompressed or with one gzip member per record.

Files are opened and committed through Spark's built-in data sources, so any file system is supported and a
retried task leaves no partially written archive behind.
"""

import base64
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import PurePosixPath
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from foldwise.concurrency import map_concurrently
from foldwise.llm.batches import SLICE_BYTES, map_batches, text_slices
from foldwise.operators.reshape import union_all
from foldwise.sources.filesystem import list_directory, rename

Parser = Callable[[BinaryIO], Iterator[tuple]]

STREAMED_SUFFIXES = (".arc", ".gz", ".warc")
# The file size recommended by the WARC standard.
TARGET_FILE_BYTES = 10**9

# This codec stops Spark's text source from decompressing a file or splitting it across tasks.
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
_GZIP_WBITS = zlib.MAX_WBITS | 16
# Compressed input is processed in chunks of this size, each of which decompresses to at most 16 MiB.
_CHUNK_BYTES = 1 << 14
_GZIP_MAGIC = b"\x1f\x8b\x08"


def read_records(
    spark: SparkSession, path: str, parse: Parser, schema: str, salvage: bool = False
) -> DataFrame:
    """Parse each file at ``path`` with ``parse``, returning a ``file`` name column followed by those of ``schema``.

    Files with one of the ``STREAMED_SUFFIXES`` may be of any size: a task buffers only a few megabytes at a time,
    or one record if that is larger. Other files are loaded whole and are subject to Spark's 2 GiB limit.

    Corrupt compressed data fails the job unless ``salvage`` is set. In that case each gzip member is validated
    before use, which decompresses it twice. Bytes between valid members are passed to ``parse`` as base64 lines,
    so no data is lost.
    """
    names = ["file", *StructType.fromDDL(schema).names]
    parse_files = partial(_parse_files, parse=parse, names=names, salvage=salvage)
    return map_batches(
        _read_raw_chunks(spark, path), parse_files, f"file string, {schema}"
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes. Reads are chunked so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, SLICE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def write_records(
    df: DataFrame,
    record: Column,
    path: str,
    suffix: str,
    level: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write each row's ``record`` as a gzip member to the new directory ``path``.

    Each task rolls over to a new file after about ``file_bytes`` of uncompressed records. Records larger than
    1 MiB count as 1 MiB.
    """
    members = map_batches(
        df.select(record.alias("record")),
        partial(_compress_members, level=level),
        "data binary",
    )
    writer = members.select(col("data").cast("string")).write
    writer.option("maxRecordsPerFile", max(file_bytes // SLICE_BYTES, 1)).text(
        path, compression="none", lineSep="\0"
    )

    spark = df.sparkSession
    stems = [
        f"{path}/{name.removesuffix('.txt')}"
        for name in list_directory(spark, path)
        if name.endswith(".txt")
    ]
    map_concurrently(
        spark, lambda stem: rename(spark, f"{stem}.txt", stem + suffix), stems
    )


def _compress_members(batches: Iterator[pa.RecordBatch], level: int) -> Iterator[dict]:
    """Yield concatenated gzip members without the final zero byte, which the writer's line separator restores."""
    for batch in batches:
        for rows in text_slices(batch["record"]):
            data = b"".join(
                zlib.compress(record, level, _GZIP_WBITS)
                for record in batch["record"][rows].to_pylist()
            )
            # A member ends with the most significant byte of its uncompressed size. That byte is nonzero for
            # records of 16 MiB or more, so append an empty member to end on a zero.
            yield {
                "data": [
                    (
                        data + zlib.compress(b"", level, _GZIP_WBITS)
                        if data[-1]
                        else data
                    )[:-1]
                ]
            }


def _read_raw_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bytes of each file as consecutive rows. A file's last row may have an extra trailing newline."""
    binary_df = spark.read.load(path, "binaryFile")
    file_name = col("_metadata.file_name")
    suffixes = {PurePosixPath(file).suffix for file in binary_df.inputFiles()}
    metadata_cols = [
        xxhash64("_metadata.file_path").alias("file"),
        file_name,
        "_metadata.file_size",
    ]
    # This config key differs between Hadoop builds.
    suffix_config_key = getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION

    def read_streamed(suffix: str) -> DataFrame:
        codec_options = {
            "io.compression.codecs": _PASSTHROUGH_CODEC,
            suffix_config_key: suffix,
        }
        lines = spark.read.options(**codec_options).text(
            path, lineSep="\n", pathGlobFilter=f"*{suffix}"
        )
        return lines.select(
            *metadata_cols,
            concat(col("value").cast("binary"), lit(b"\n")).alias("piece"),
        )

    scans = [
        read_streamed(suffix) for suffix in STREAMED_SUFFIXES if suffix in suffixes
    ]
    if not scans or len(scans) < len(suffixes):
        is_streamed = regexp_extract(file_name, r"\.[^.]*$", 0).isin(*STREAMED_SUFFIXES)
        scans.append(
            binary_df.filter(~is_streamed).select(
                *metadata_cols, col("content").alias("piece")
            )
        )
    return union_all(scans)


def _group_chunks_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Group the rows of :func:`_read_raw_chunks` by file, yielding each name with a lazy iterator of its chunks."""

    def merge_chunks() -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            ends, chunks = (
                pc.run_end_encode(batch["file"]).run_ends.to_pylist(),
                batch["piece"],
            )
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, *ends], chunks),
                pa.scalar(b"", chunks.type),
            )
            yield from zip(
                batch.drop_columns("piece").take([end - 1 for end in ends]).to_pylist(),
                joined.to_pylist(),
            )

    def truncate(chunks: Iterator[bytes], size: int) -> Iterator[bytes]:
        for chunk in chunks:
            yield chunk[:size]
            size -= len(chunk)

    for metadata, group in groupby(merge_chunks(), itemgetter(0)):
        yield unquote(metadata["file_name"]), truncate(
            map(itemgetter(1), group), metadata["file_size"]
        )


def _parse_files(
    batches: Iterator[pa.RecordBatch], parse: Parser, names: list[str], salvage: bool
) -> Iterator[dict]:
    rows, buffered_bytes = [], 0
    for name, chunks in _group_chunks_by_file(batches):
        stream = io.BufferedReader(
            _ChunkStream(_decompress_if_gzipped(name, chunks, salvage)), 1 << 16
        )
        position = 0
        try:
            for row in parse(stream):
                rows.append((name, *row))
                buffered_bytes, position = (
                    buffered_bytes + stream.tell() - position,
                    stream.tell(),
                )
                if buffered_bytes >= 4 * SLICE_BYTES:
                    yield dict(zip(names, zip(*rows)))
                    rows, buffered_bytes = [], 0
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"{name} is damaged after {position} bytes of records: {error}"
            ) from error
    if rows:
        yield dict(zip(names, zip(*rows)))


def _decompress_if_gzipped(
    file_name: str, chunks: Iterator[bytes], salvage: bool
) -> Iterator[bytes]:
    """Return a file's chunks, decompressing them lazily if the file is gzipped."""
    first_chunk = next(chunks)
    is_gzipped = first_chunk.startswith(_GZIP_MAGIC[:2])
    chunks = chain([first_chunk], chunks)
    if salvage and (is_gzipped or file_name.endswith(".gz")):
        return _salvage_members(_iter_chunks(chunks))
    return _inflate_members(chunks) if is_gzipped else chunks


class _ChunkStream(io.RawIOBase):
    """A readable stream backed by an iterator of byte chunks."""

    def __init__(self, parts: Iterator[bytes]):
        self.parts = parts
        self.part = memoryview(b"")
        self.position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.position

    def readinto(self, buffer: memoryview) -> int:
        self.part = self.part or memoryview(next(filter(len, self.parts), b""))
        size = min(len(buffer), len(self.part))
        buffer[:size], self.part = self.part[:size], self.part[size:]
        self.position += size
        return size


def _iter_chunks(buffers: Iterable[bytes], size: int = _CHUNK_BYTES) -> Iterator[bytes]:
    return (
        buffer[start : start + size]
        for buffer in buffers
        for start in range(0, len(buffer), size)
    )


def _inflate_members(compressed: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in _iter_chunks(compressed):
        decompressed = []
        while chunk:
            decompressed.append(decompressor.decompress(chunk))
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
        yield b"".join(decompressed)


def _salvage_members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Decompress valid gzip members and base64-encode the bytes between them. Only pending bytes are buffered."""
    buffer, position = bytearray(), 0
    while True:
        if position >= SLICE_BYTES:
            yield from _to_base64_lines(buffer[:position])
            del buffer[:position]
            position = 0
        start = buffer.find(_GZIP_MAGIC, position)
        if start < 0:
            if not (chunk := next(chunks, b"")):
                break
            position = max(len(buffer) - len(_GZIP_MAGIC) + 1, 0)
            buffer += chunk
        elif end := _find_valid_member_end(buffer, start, chunks):
            yield from _to_base64_lines(buffer[:start])
            yield from _inflate_members([buffer[start:end]])
            del buffer[:end]
            position = 0
        else:
            position = start + 1
    yield from _to_base64_lines(buffer)


def _find_valid_member_end(
    buffer: bytearray, position: int, chunks: Iterator[bytes]
) -> int:
    """Return the end offset of the gzip member at ``position``, or 0 if it is truncated or fails validation.

    Extends ``buffer`` in place with as many ``chunks`` as are needed to validate the member and its checksum.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if position == len(buffer):
            buffer += next(chunks, b"")
        if not (chunk := buffer[position : position + _CHUNK_BYTES]):
            return 0
        try:
            decompressor.decompress(chunk)
        except zlib.error:
            return 0
        position += len(chunk)
    return position - len(decompressor.unused_data)


def _to_base64_lines(data: bytes) -> Iterator[bytes]:
    return (
        base64.b64encode(line) + b"\n"
        for line in _iter_chunks([data], 3 * _CHUNK_BYTES)
    )
