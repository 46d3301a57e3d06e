"""Convert legacy ARC crawl files (Burner and Kahle, 1996) to WARC.

An ARC record is a header line followed by content whose length is given by the last header field. The version
block at the start of the file determines the header fields. WARC also requires a record id, an ISO date, a
record type and digests. These are all derived from the record itself, so the conversion is deterministic.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    rpad,
    sha1,
    when,
)

from foldwise.llm.archive_files import read_records, read_up_to
from foldwise.llm.batches import SLICE_BYTES
from foldwise.llm.warc import mark_revisits, record_id, split_http_response, write_warc

# Version 1 has five fields; version 2 adds five more before the length. Old crawlers left spaces in URLs and
# content types, so the patterns anchor on the date field instead of splitting on spaces.
_COMMON_FIELDS = rb"(?P<url>[A-Za-z][\w+.-]*+:.*?) (?P<ip>\S++) (?P<date>\d{12}(?:\d\d)?) (?P<mime>.*?)"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _COMMON_FIELDS
        + rb" (?P<status>\d{1,3}|-) (?P<checksum>\S++) (?P<location>\S++) (?:\d++|-) \S++ (?P<length>\d{1,18})\r?\n"
    ),
}
_FIELDS = ("url", "ip", "date", "mime", "status", "checksum", "location")
_RECORD_SCHEMA = (
    f"offset long, version int, {', '.join(f'{name} string' for name in _FIELDS)},"
    " declared_length long, http_head binary, payload binary"
)
_VERSION_BLOCK_PREFIX = "filedesc:"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def read_arc(spark: SparkSession, path: str, salvage: bool = False) -> DataFrame:
    """Read the plain or gzipped ARC files at ``path``, which may be a directory or a glob, as one row per record.

    Each row has the source ``file``, the ``offset`` in the decompressed data, the ARC ``version``, the header
    fields as strings (null if missing or ``-``), and the content as ``http_head`` and ``payload``. A file may
    contain concatenated archives of different versions. No data is dropped: truncated records keep their partial
    content, and bytes outside any record are returned as rows with a null ``url``.

    Corrupt compressed data fails the job unless ``salvage`` is set. In that case each corrupt gzip member
    (one record in typical crawler output) is returned base64-encoded with a null ``url``, and reading continues.
    """
    return read_records(spark, path, _parse_arc_records, _RECORD_SCHEMA, salvage)


def to_warc_records(arc_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`read_arc` to the schema that ``warc.write_warc`` expects.

    Version blocks become ``warcinfo`` records, HTTP and DNS responses ``response``, other content ``resource``
    and unparsed bytes ``metadata``. Invalid dates default to the Unix epoch. ARC header fields with no WARC
    equivalent are preserved in ``fields``.
    """
    url = col("url")
    is_http = octet_length("http_head") > 0
    record_type = (
        when(url.isNull(), "metadata")
        .when(url.startswith(_VERSION_BLOCK_PREFIX), "warcinfo")
        .when(is_http | url.startswith("dns:"), "response")
        .otherwise("resource")
    )
    iso_ts = regexp_replace(
        rpad("date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    date = when(
        iso_ts.try_cast("timestamp_ntz").isNotNull(), concat(iso_ts, lit("Z"))
    ).otherwise(_UNKNOWN_DATE)
    media_type = when(col("mime").contains("/"), col("mime")).otherwise(
        "application/octet-stream"
    )
    is_truncated = octet_length("http_head") + octet_length("payload") < col(
        "declared_length"
    )
    fields = {
        "WARC-IP-Address": nullif("ip", lit("0.0.0.0")),
        "WARC-Truncated": when(is_truncated, "unspecified"),
        "ARC-Source": concat_ws(" ", "file", "offset"),
        "ARC-Version": col("version").cast("string"),
        "ARC-Result-Code": col("status"),
        "ARC-Checksum": col("checksum"),
        "ARC-Location": col("location"),
    }
    fields_map = map_from_arrays(lit(list(fields)), array(*fields.values()))
    return arc_df.withColumn("payload_digest", sha1("payload")).select(
        record_id(
            concat_ws(" ", "file", "offset", "url", "date", "payload_digest")
        ).alias("record_id"),
        record_type.alias("record_type"),
        date.alias("date"),
        when(
            ~url.startswith(_VERSION_BLOCK_PREFIX), replace(url, lit(" "), lit("%20"))
        ).alias("url"),
        when(is_http, "application/http; msgtype=response")
        .otherwise(media_type)
        .alias("content_type"),
        map_filter(fields_map, lambda _, value: value.isNotNull()).alias("fields"),
        "http_head",
        "payload",
        "payload_digest",
    )


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int | None = None,
    precedence: Column | None = None,
    salvage: bool = False,
) -> None:
    """Convert the ARC files at ``source`` to WARC files in the new directory ``target``.

    If ``min_revisit_bytes`` is set, ``warc.mark_revisits`` deduplicates payloads of at least that size, using
    ``precedence`` to choose the copy to keep. This reads the source twice. If the source has no records, any
    output files are empty. With ``salvage``, corrupt gzip members become ``metadata`` records instead of
    failing the job.
    """
    records = to_warc_records(read_arc(spark, source, salvage))
    write_warc(
        (
            records
            if min_revisit_bytes is None
            else mark_revisits(records, min_revisit_bytes, precedence)
        ),
        target,
    )


def _parse_arc_records(stream: BinaryIO) -> Iterator[tuple]:
    version, offset, unparsed = 1, 0, bytearray()
    while True:
        line = stream.readline(SLICE_BYTES)
        if line.startswith(_VERSION_BLOCK_PREFIX.encode()):
            version = 2 if _HEADER_PATTERNS[2].fullmatch(line) else 1
        header = _HEADER_PATTERNS[version].fullmatch(line)
        if unparsed and (header or not line or len(unparsed) >= SLICE_BYTES):
            yield offset - len(unparsed), version, *[None] * len(_FIELDS), len(
                unparsed
            ), b"", bytes(unparsed)
            unparsed.clear()
        if not line:
            return
        if header:
            groups, length = header.groupdict(), int(header["length"])
            fields = [
                groups.get(name, b"-").decode(errors="replace") for name in _FIELDS
            ]
            content = read_up_to(stream, length)
            parts = (
                split_http_response(content)
                if line[:4].lower() == b"http"
                else (b"", content)
            )
            yield offset, version, *[
                None if field == "-" else field for field in fields
            ], length, *parts
            offset += len(content)
        elif unparsed or not line.isspace():
            unparsed += line
        offset += len(line)
