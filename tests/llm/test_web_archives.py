"""All archives in this file, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import uuid
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import coalesce

from foldwise.llm import archive_files
from foldwise.llm.arc import convert_arc, read_arc, to_warc_records
from foldwise.llm.jobs import convert_crawl
from foldwise.llm.warc import mark_revisits, read_warc, resolve_revisits, write_warc
from tests.llm.corpus import with_conflicting_columns
from tests.support import plans_that_scale, settings, values, write_file

HTTP_RESPONSE_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def record(
    version: int,
    url: str,
    content: bytes,
    date: str = "19961104142103",
    mime: str = "text/html",
) -> bytes:
    v2_fields = " 200 fac069 - 209 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {mime}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_header_record(version: int) -> bytes:
    return record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Tests\nURL IP-address\n".encode(),
        mime="text/plain",
    )


def members(directory) -> list[tuple[dict, bytes]]:
    """Parse the header fields and block of each gzip member in a directory's WARC files, independently of foldwise."""
    records = []
    for path in directory.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            decompressed = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert decompressor.eof
            if decompressed:
                header, block = decompressed.split(b"\r\n\r\n", 1)
                version_line, *field_lines = header.decode().split("\r\n")
                assert version_line == "WARC/1.1" and block.endswith(b"\r\n\r\n")
                records.append(
                    (dict(line.split(": ", 1) for line in field_lines), block[:-4])
                )
    return records


def format_sha1_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


@pytest.mark.parametrize(
    "pack", [b"".join, lambda parts: b"".join(map(gzip.compress, parts))]
)
def test_record_boundaries_follow_declared_length_and_version(spark, tmp_path, pack):
    arc_like_payload = (
        record(1, "http://inner.example/", b"not a record")
        + make_arc_header_record(2)
        + bytes(range(256))
    )
    parts = [
        make_arc_header_record(1),
        record(
            1,
            "http://a.example/with space",
            HTTP_RESPONSE_HEADER + arc_like_payload,
            mime="text/html; charset=x",
        ),
        make_arc_header_record(2),
        record(2, "http://b.example/", b"", date="199611041421"),
    ]
    records_df = read_arc(spark, write_file(tmp_path / "old.arc", pack(parts))).filter(
        "url LIKE 'http%'"
    )
    assert values(
        records_df,
        "offset",
        "version",
        "url",
        "mime",
        "checksum",
        "http_head",
        "payload",
        order="offset",
    ) == [
        (
            len(parts[0]),
            1,
            "http://a.example/with space",
            "text/html; charset=x",
            None,
            HTTP_RESPONSE_HEADER,
            arc_like_payload,
        ),
        (
            len(b"".join(parts[:3])),
            2,
            "http://b.example/",
            "text/html",
            "fac069",
            b"",
            b"",
        ),
    ]


def test_converted_files_are_valid_warc(spark, tmp_path):
    random_bytes = random.Random(0).randbytes(3000)
    contents = {
        "http://a.example/ x": (HTTP_RESPONSE_HEADER + random_bytes, "response"),
        "http://a.example/long": (HTTP_RESPONSE_HEADER + b"ha" * 9_000_000, "response"),
        "http://a.example/headless": (b"<html>\n\nold", "resource"),
        "dns:a.example": (b"a.example. 60 IN A 192.0.2.7", "response"),
        "ftp://a.example/log": (HTTP_RESPONSE_HEADER, "resource"),
    }
    parts = [
        make_arc_header_record(2),
        *[record(2, url, content) for url, (content, _) in contents.items()],
    ]
    convert_arc(
        spark,
        write_file(tmp_path / "old.arc.gz", gzip.compress(b"".join(parts))),
        str(tmp_path / "new"),
    )
    (warcinfo, _), *written = members(tmp_path / "new")
    assert warcinfo["WARC-Type"] == "warcinfo" and "WARC-Target-URI" not in warcinfo
    for (fields, block), (url, (content, record_type)) in zip(
        written, contents.items(), strict=True
    ):
        payload = (
            content.removeprefix(HTTP_RESPONSE_HEADER)
            if url.startswith("http")
            else content
        )
        uuid_name = f"{fields['ARC-Source']} {url} 19961104142103 {hashlib.sha1(payload).hexdigest()}"
        assert block == content and fields["Content-Length"] == str(len(content))
        assert (fields["WARC-Type"], fields["WARC-Date"]) == (
            record_type,
            "1996-11-04T14:21:03Z",
        )
        assert (fields["WARC-Target-URI"], fields["WARC-IP-Address"]) == (
            url.replace(" ", "%20"),
            "192.0.2.7",
        )
        assert (fields["WARC-Block-Digest"], fields["WARC-Payload-Digest"]) == (
            format_sha1_digest(content),
            format_sha1_digest(payload),
        )
        assert (
            fields["WARC-Record-ID"]
            == f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
        )
    assert values(read_warc(spark, str(tmp_path / "new")), "intact") == [True] * 6


def test_malformed_records_are_preserved_and_corrupt_gzip_raises(spark, tmp_path):
    parts = [
        make_arc_header_record(1),
        b"stray line\n\nand more\n",
        record(1, "http://a.example/", HTTP_RESPONSE_HEADER, date="19961399000000"),
        record(1, "http://b.example/", HTTP_RESPONSE_HEADER + b"cut short here")[:-6],
    ]
    records = to_warc_records(
        read_arc(spark, write_file(tmp_path / "old.arc", b"".join(parts)))
    ).collect()[1:]
    assert [
        (row.record_type, row.date[:4], row.payload, row.fields.get("WARC-Truncated"))
        for row in records
    ] == [
        ("metadata", "1970", parts[1], None),
        ("response", "1970", b"", None),
        ("response", "1996", b"cut short", "unspecified"),
    ]
    with pytest.raises(PythonException, match="bad.arc.gz is damaged"):
        read_arc(
            spark,
            write_file(
                tmp_path / "bad.arc.gz", gzip.compress(parts[0])[:-8] + b"no check"
            ),
        ).collect()


def test_detects_digest_mismatch_and_parses_folded_headers(spark, tmp_path):
    def make_external_warc_record(block: bytes, digest: str) -> bytes:
        header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n\ttwo\r\nWARC-Block-Digest: {digest}\r\n"
        return f"{header}content-length: 4\r\n\r\n".encode() + block + b"\r\n\r\n"

    digests = [format_sha1_digest(b"text"), f"SHA1:{hashlib.sha1(b'text').hexdigest()}"]
    content = b"".join(
        make_external_warc_record(block, digest)
        for block in (b"text", b"test")
        for digest in digests
    )
    rows = read_warc(spark, write_file(tmp_path / "a.warc", content)).collect()
    assert [row.intact for row in rows] == [True, True, False, False] and rows[
        0
    ].fields == {"Note": "one two"}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_revisits_match_reference_deduplication(spark, tmp_path, broadcast_limit):
    rng = random.Random(1)
    payloads = [
        rng.choice([b"hot" * 400] * 3 + [b"a" * 999, b"b" * 1000, b"", b"%d" % n * 600])
        for n in range(300)
    ]
    for file_index in range(4):
        version = 1 + file_index % 2
        parts = [
            record(
                version,
                "http://a.example/",
                b"HTTP/1.1 200 OK\r\nx-page-id: %d\r\n\r\n" % page_id
                + payloads[page_id],
            )
            for page_id in range(file_index, 300, 4)
        ]
        write_file(
            tmp_path / "old" / f"{file_index}.arc",
            make_arc_header_record(version) + b"".join(parts),
        )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ), plans_that_scale(spark):
        rows = values(
            convert_crawl(spark, str(tmp_path / "old"), str(tmp_path / "new"))
        )
    last_page_ids = {
        payload: page_id
        for page_id, payload in enumerate(payloads)
        if len(payload) >= 1000
    }
    for row, (page_id, payload) in zip(rows, enumerate(payloads), strict=True):
        type_and_ref = (
            ("response", None)
            if last_page_ids.get(payload, page_id) == page_id
            else ("revisit", last_page_ids[payload])
        )
        assert row == (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
            True,
        )
    assert sum(b"hothot" in block for _, block in members(tmp_path / "new")) == 1


def test_edge_case_records_round_trip(spark, table, tmp_path):
    records_df = table(
        "record_id string, date string, url string, payload binary",
        (
            "<urn:x:1>",
            "2001-01-01T00:00:00Z",
            "http://a.example/\r\nInjected: 1",
            b"same",
        ),
        ("<urn:x:2>", "2000-01-01T00:00:00Z", None, b"same"),
        ("<urn:x:3>", None, None, None),
        (None, None, None, b"WARC/1.1\r\n\r\n"),
    ).selectExpr(
        "*",
        "'response' record_type",
        "sha1(payload) payload_digest",
        "string(NULL) content_type",
        "binary(NULL) http_head",
        "CAST(NULL AS map<string, string>) fields",
    )
    write_warc(
        mark_revisits(with_conflicting_columns(records_df)), str(tmp_path / "new")
    )
    resolved_df = resolve_revisits(read_warc(spark, str(tmp_path / "new")), ["payload"])
    resolved_payload = coalesce("original.payload", "payload").alias("whole")
    assert values(
        resolved_df.select("record_id", "url", "refers_to", resolved_payload)
    ) == [
        (None, None, None, b"WARC/1.1\r\n\r\n"),
        ("<urn:x:1>", "http://a.example/%0D%0AInjected: 1", "<urn:x:2>", b"same"),
        ("<urn:x:2>", None, None, b"same"),
        ("<urn:x:3>", None, None, b""),
    ]


def test_empty_crawl(spark, tmp_path):
    write_file(tmp_path / "old" / "empty.arc", b"")
    assert convert_crawl(spark, str(tmp_path / "old")).isEmpty()


def test_salvage_recovers_valid_records_and_preserves_corrupt_bytes(spark, tmp_path):
    pages = {f"http://a.example/{i}": b"page %d " % i * 40 for i in range(6)}
    gzip_members = [
        gzip.compress(make_arc_header_record(2)),
        *(
            gzip.compress(record(2, url, HTTP_RESPONSE_HEADER + page))
            for url, page in pages.items()
        ),
    ]
    gzip_members[2] = gzip_members[2][:20] + b"\x1f\x8b\x08" + gzip_members[2][30:]
    gzip_members[4] = gzip_members[4][:-8] + bytes(4) + gzip_members[4][-4:]
    gzip_members[6] = gzip_members[6][:-12]
    write_file(tmp_path / "old" / "crawl.arc.gz", b"".join(gzip_members))
    convert_arc(spark, str(tmp_path / "old"), str(tmp_path / "new"), salvage=True)
    rows = read_warc(spark, str(tmp_path / "new")).collect()
    assert {
        row.url: row.payload for row in rows if row.record_type == "response"
    } == dict(list(pages.items())[::2])
    assert [
        base64.b64decode(row.payload) for row in rows if row.record_type == "metadata"
    ] == gzip_members[2::2]
    assert all(row.intact for row in rows)


@pytest.mark.parametrize("split_bytes", ["500", "128m"])
def test_oversized_files_are_streamed_losslessly(spark, tmp_path, split_bytes):
    rng, expected = random.Random(2), []
    for name, count in {
        "a.arc": 40,
        "b [1].arc.gz": 40,
        "c.arc.gz": 40,
        "d.arc": 40,
        "unnamed": 1,
    }.items():
        payloads = [
            bytes(rng.choices(b"\r\n\0\xff\x1f\x8b\x08", k=rng.randrange(300))) + b"."
            for _ in range(count)
        ]
        parts = [
            make_arc_header_record(2),
            *(record(2, "ftp://a.example/", payload) for payload in payloads),
        ]
        if name in ("c.arc.gz", "d.arc"):
            # The reader must not append a newline to a file that is truncated mid-line.
            parts[-1] = record(2, "ftp://a.example/", payloads[-1] + b"lost")[:-5]
        write_file(
            tmp_path / name,
            b"".join(map(gzip.compress, parts) if name.endswith(".gz") else parts),
        )
        expected += [(name, payload) for payload in payloads]
    low_limits_conf = {
        "spark.sql.sources.binaryFile.maxLength": "1000",
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, low_limits_conf):
        rows = (
            read_arc(spark, str(tmp_path))
            .filter("url LIKE 'ftp%'")
            .select("file", "offset", "payload")
            .collect()
        )
    assert [(name, payload) for name, _, payload in sorted(rows)] == expected


@pytest.mark.parametrize("step", [1, 2, 3, 50, 10_000])
def test_salvage_is_independent_of_chunk_size(step):
    valid_contents = [b"first\n", b"second\n" * 30, b"third\n"]
    corrupt_segments = [
        b"\x1f\x1f\x8b",
        gzip.compress(b"cut short" * 9)[:-9],
        b"\x1f\x8b\x08",
    ]
    archive_bytes = b"".join(
        gzip.compress(content) + segment
        for content, segment in zip(valid_contents, corrupt_segments)
    )
    salvaged = b"".join(
        archive_files._salvage_members(
            archive_files._iter_chunks([archive_bytes], step)
        )
    )
    assert salvaged == b"".join(
        content + base64.b64encode(segment) + b"\n"
        for content, segment in zip(valid_contents, corrupt_segments)
    )


def test_salvage_memory_is_bounded_for_long_corrupt_segment():
    tracemalloc.start()
    try:
        lines = archive_files._salvage_members(bytes(1 << 14) for _ in range(2048))
        assert sum(len(base64.b64decode(line)) for line in lines) == 32 << 20
        assert tracemalloc.get_traced_memory()[1] < 4 << 20
    finally:
        tracemalloc.stop()


def test_writer_rolls_over_at_file_size_limit(spark, tmp_path):
    parts = [record(1, f"ftp://a.example/{i}", bytes(400_000)) for i in range(7)]
    records_df = to_warc_records(
        read_arc(spark, write_file(tmp_path / "old.arc", b"".join(parts)))
    )
    write_warc(records_df, str(tmp_path / "new"), file_bytes=1 << 20)
    assert values(
        read_warc(spark, str(tmp_path / "new")).groupBy("file").count(), "count"
    ) == [2, 2, 2, 1]
    assert len(members(tmp_path / "new")) == 7
