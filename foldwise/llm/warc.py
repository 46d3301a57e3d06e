"""Read and write WARC 1.1 files (ISO 28500), with payload deduplication.

A records table has the columns ``record_id, record_type, date, url, content_type``, a map of additional header
``fields``, and the record block split into ``http_head`` and ``payload``. ``payload_digest`` is the hex SHA-1 of
the payload. A revisit record has no payload of its own; ``refers_to`` identifies the record that holds it.
"""

import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    map_concat,
    map_entries,
    map_from_arrays,
    max_by,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zeroifnull,
)

from foldwise.functions.columns import evaluate_once
from foldwise.llm.archive_files import (
    TARGET_FILE_BYTES,
    read_records,
    read_up_to,
    write_records,
)
from foldwise.operators.joins import join_lookup
from foldwise.storage import store

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
# Header fields that are parsed into dedicated columns.
_FIELD_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-date": "date",
    "warc-target-uri": "url",
    "content-type": "content_type",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "stated_payload_digest",
    "warc-block-digest": "stated_block_digest",
}
_RECORD_SCHEMA = (
    f"{', '.join(f'{name} string' for name in _FIELD_TO_COLUMN.values())},"
    " fields map<string, string>, complete boolean, http_head binary, payload binary"
)


def record_id(name: Column) -> Column:
    """Return a name-based UUID (version 5, URL namespace) formatted as a WARC record id."""
    digest = sha1(
        concat(unhex(lit("6ba7b8119dad11d180b400c04fd430c8")), name.cast("binary"))
    )

    def format_urn(digits: Column) -> Column:
        variant = translate(substring(digits, 17, 1), "0123456789abcdef", "89ab" * 4)
        parts = [
            substring(digits, start, length)
            for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    return evaluate_once(digest, format_urn)


def http_header(name: str) -> Column:
    """Extract the first value of a header from ``http_head``, or null if there is none."""
    pattern = rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(col("http_head").cast("string"), pattern, 1), lit(""))


def split_http_response(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head (status line and headers) and body. Without a status line, it is all body."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    end = (
        match.end() if (match := _HEADER_END_PATTERN.search(content)) else len(content)
    )
    return content[:end], content[end:]


def mark_revisits(
    records: DataFrame, min_bytes: int = 0, precedence: Column | None = None
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes``, converting duplicates into revisit records.

    The response with the highest ``precedence`` (nulls lowest) is kept as the original; by default, the earliest.
    Ties are broken by ``record_id``. Only digests are aggregated, so payloads are shuffled only if the lookup
    table of duplicates is too large to broadcast. Even a heavily skewed payload is a single row in that table.
    """
    is_eligible = (col("record_type") == "response") & (
        zeroifnull(octet_length("payload")) >= min_bytes
    )
    reference = struct("date", "record_id", "url")
    original = (
        F.min(reference)
        if precedence is None
        else max_by(reference, struct(precedence, "record_id"))
    )
    groups = (
        records.filter(is_eligible)
        .groupBy("payload_digest")
        .agg(original.alias("__original"), count("*").alias("n"))
    )
    joined = join_lookup(
        records.drop("__original"),
        store(groups.filter("n > 1").drop("n")),
        "payload_digest",
    )
    is_revisit = is_eligible & (col("__original.record_id") != col("record_id"))
    revisit_fields = map_from_arrays(
        lit(["WARC-Profile", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"]),
        array(lit(_REVISIT_PROFILE), "__original.url", "__original.date"),
    )
    overrides = {
        "record_type": lit("revisit"),
        "fields": coalesce(map_concat("fields", revisit_fields), revisit_fields),
        "payload": lit(b""),
    }
    columns = {
        name: when(is_revisit, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    columns["refers_to"] = when(is_revisit, col("__original.record_id")).otherwise(
        _refers_to(records)
    )
    return joined.withColumns(columns).drop("__original")


def write_warc(
    records: DataFrame, path: str, level: int = 3, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write the records to the new directory ``path``, one gzip member per record at compression ``level``.

    A null ``http_head`` or ``payload`` is written as empty, and null fields are omitted. Line breaks in a field
    would terminate it, so they are percent-encoded. There is no shuffle: each task writes files holding about
    ``file_bytes`` of records.
    """
    block_parts = [coalesce(name, lit(b"")) for name in ("http_head", "payload")]
    fields = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Refers-To": _refers_to(records),
        "WARC-Payload-Digest": when(
            ~col("record_type").isin("warcinfo", "metadata"),
            _labelled(col("payload_digest")),
        ),
        "WARC-Block-Digest": _labelled(sha1("__block")),
        "Content-Type": col("content_type"),
        "Content-Length": octet_length("__block").cast("string"),
    }

    def format_field(name: Column, value: Column) -> Column:
        escaped = replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
        return concat(name, lit(": "), escaped)

    extra_lines = transform(
        map_entries("fields"), lambda field: format_field(field.key, field.value)
    )
    lines = [
        lit("WARC/1.1"),
        *[format_field(lit(name), value) for name, value in fields.items()],
        extra_lines,
    ]
    record = concat(
        concat_ws("\r\n", *lines).cast("binary"),
        lit(b"\r\n\r\n"),
        "__block",
        lit(b"\r\n\r\n"),
    )
    write_records(
        records.withColumn("__block", concat(*block_parts)),
        record,
        path,
        ".warc.gz",
        level,
        file_bytes,
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files at ``path``, which may be a directory or a glob pattern.

    ``payload_digest`` is computed from the bytes read, except for revisits, which use the declared digest. A
    record is ``intact`` if it matches its declared length and SHA-1 digests. Data that cannot be parsed as a
    record fails the job.
    """
    is_revisit = col("record_type") == "revisit"
    declared = {
        part: _sha1_to_hex(col(f"stated_{part}_digest"))
        for part in ("payload", "block")
    }
    actual = {
        "payload": col("payload_digest"),
        "block": sha1(concat("http_head", "payload")),
    }
    payload_matches, block_matches = (
        coalesce(declared[part] == actual[part], lit(True)) for part in declared
    )
    return (
        read_records(spark, path, _parse_records, _RECORD_SCHEMA)
        .withColumn(
            "payload_digest",
            when(is_revisit, declared["payload"]).otherwise(sha1("payload")),
        )
        .withColumn("intact", col("complete") & payload_matches & block_matches)
        .drop("stated_payload_digest", "stated_block_digest", "complete")
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record a revisit refers to; null for other records."""
    originals = records.filter(isnull("refers_to")).select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    unresolved = records.drop("original")
    revisits = join_lookup(
        unresolved.filter(isnotnull("refers_to")), originals, "refers_to"
    )
    return revisits.unionByName(
        unresolved.filter(isnull("refers_to")), allowMissingColumns=True
    )


def _refers_to(records: DataFrame) -> Column:
    return (
        col("refers_to") if "refers_to" in records.columns else lit(None).cast("string")
    )


def _labelled(digest: Column) -> Column:
    """Convert a hex SHA-1 to a WARC labelled digest, ``sha1:<base32>``. Ten hex digits map to eight base32 digits."""

    def to_labelled_base32(digits: Column) -> Column:
        groups = [
            lpad(conv(substring(digits, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return concat(
            lit("sha1:"), translate(concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)
        )

    return evaluate_once(digest, to_labelled_base32)


def _sha1_to_hex(digest: Column) -> Column:
    """Convert a labelled SHA-1 digest in base32 or base16 to hex. Return null for any other digest."""

    def base32_to_hex(digits: Column) -> Column:
        return concat(
            *[
                lpad(conv(substring(digits, start, 8), 32, 16), 10, "0")
                for start in range(1, 32, 8)
            ]
        )

    value = upper(substring(digest, 6, 40))
    from_base32 = evaluate_once(
        translate(value, _BASE32_DIGITS, _SPARK_DIGITS), base32_to_hex
    )
    return lower(
        when(digest.rlike("(?i)^sha1:[a-z2-7]{32}$"), from_base32).when(
            digest.rlike("(?i)^sha1:.{40}$"), value
        )
    )


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{line[:40]!r} does not begin a record.")
        lines = []
        while (line := stream.readline()).strip():
            # Unfold headers: a line that starts with whitespace continues the previous field.
            lines.append(
                lines.pop() + b" " + line.strip()
                if lines and line[0] in b" \t"
                else line.strip()
            )
        known_fields = dict.fromkeys([*_FIELD_TO_COLUMN, "content-length"])
        extra_fields = {}
        for name, _, value in (
            line.decode(errors="replace").partition(":") for line in lines
        ):
            if name.lower() in known_fields:
                known_fields[name.lower()] = value.lstrip()
            else:
                extra_fields[name] = (
                    f"{extra_fields[name]},{value}"
                    if name in extra_fields
                    else value.lstrip()
                )
        if not (length := known_fields.pop("content-length") or "").isdecimal():
            raise ValueError("A record does not declare its length.")
        block = read_up_to(stream, int(length))
        is_http = (known_fields["content-type"] or "").startswith("application/http")
        yield *known_fields.values(), list(extra_fields.items()), len(block) == int(
            length
        ), *(split_http_response(block) if is_http else (b"", block))
