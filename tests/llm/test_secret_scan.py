"""All credentials in this file are fake test data."""

import base64
import bz2
import gzip
import hashlib
import lzma
import math
import re
import zlib
from functools import partial
from itertools import product
from urllib.parse import quote, quote_plus

import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import decoding, jobs
from foldwise.llm.secret_scan import (
    DEFAULT_RULES,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    generate_text,
    read_sql_statement,
)
from tests.support import assert_same_rows, connect_duckdb, values

FAKE_AWS_KEY = "AKIA" + "MADEUP00" * 2
COMPRESSORS = [
    partial(gzip.compress, mtime=0),
    zlib.compress,
    bz2.compress,
    lzma.compress,
    zstandard.compress,
]


def make_compressed_base64_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entity": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "lookalike": lambda text: "".join(
        chr(ord(c) + 0xFEE0) if "!" <= c <= "~" else c for c in text
    ),
    "base64": make_compressed_base64_encoder(bytes),
    "base64 gzip": make_compressed_base64_encoder(gzip.compress),
}
EXTRA_ENCODERS = {
    "invisible": "\N{ZERO WIDTH SPACE}".join,
    "base64 zlib": make_compressed_base64_encoder(zlib.compress),
    "base64 deflate": make_compressed_base64_encoder(
        lambda content: zlib.compress(content, wbits=-zlib.MAX_WBITS)
    ),
    "base64 bzip2": make_compressed_base64_encoder(bz2.compress),
    "base64 xz": make_compressed_base64_encoder(lzma.compress),
    "base64 zstd gzip": make_compressed_base64_encoder(
        lambda content: zstandard.compress(gzip.compress(content))
    ),
    "base64": lambda text: base64.urlsafe_b64encode(
        f"{text} ???>>>".encode("utf-16-le")
    )
    .decode()
    .rstrip("="),
}


def spans(text: str) -> list[tuple]:
    return [finding[:3] for finding in find_secrets(text)]


def test_plaintext_matches_respect_minimum_lengths():
    assert spans('😀 PassWord\' : "abc.12" token=short') == [("assign", 2, 21)]
    assert spans(f"{FAKE_AWS_KEY[:-1]} {FAKE_AWS_KEY} {'a1' * 11}f {'a1' * 12}") == [
        ("access", 20, 40),
        ("hex", 65, 89),
    ]
    assert spans(f"apikey={'0f' * 12}") == [("assign", 0, 31), ("hex", 7, 31)]
    # A match below the minimum length still consumes its input, and case-insensitive matching is ASCII-only.
    assert (
        spans("secret:token: abcdefgh") == spans("to\N{KELVIN SIGN}en=abcdefgh") == []
    )


@pytest.mark.parametrize("outer", ENCODERS)
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(outer):
    for middle, inner in product(ENCODERS, repeat=2):
        # Applying the full-width encoding twice in a row has no further effect.
        if middle == "lookalike" and middle in (outer, inner):
            continue
        encoded = ENCODERS[outer](ENCODERS[middle](ENCODERS[inner](FAKE_AWS_KEY)))
        (finding,) = (
            match
            for match in find_secrets(f"first\né {encoded} last")
            if match.kind == "access"
        )
        assert finding == (
            "access",
            8,
            8 + len(encoded),
            f"{outer} {middle} {inner}".split(),
        )


@pytest.mark.parametrize("name", EXTRA_ENCODERS)
def test_detects_secrets_in_extra_encodings(name):
    encoded = EXTRA_ENCODERS[name](FAKE_AWS_KEY)
    assert find_secrets(f"({encoded})") == [
        ("access", 1, 1 + len(encoded), name.split())
    ]


def test_handles_partial_escapes_wrapped_lines_and_prefixes():
    assert spans("see ?a=1%26password%253Dhunter22&b=2") == [("assign", 11, 32)]
    assert spans(r"{\"token\": \"abcdef\"}") == [("assign", 3, 20)]
    mime_body = (
        base64.encodebytes(f"{'filler ' * 7}{FAKE_AWS_KEY} and more".encode())
        .decode()
        .strip()
    )
    assert spans(mime_body) == [("access", 0, len(mime_body))]
    assert [
        kind for kind, *_ in spans(f"example.org/go/{ENCODERS['base64'](FAKE_AWS_KEY)}")
    ] == ["access"]
    assert spans("%" + "25" * 300 + "41" + FAKE_AWS_KEY[1:]) == [
        ("access", 0, 622),
        ("hex", 1, 603),
    ]


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_scans_all_members_of_compressed_stream(compress):
    members = [
        compress(part.encode())
        for part in ("harmless ", FAKE_AWS_KEY[:9], FAKE_AWS_KEY[9:])
    ]
    for content in (b"".join(members), members[0] + FAKE_AWS_KEY.encode()):
        encoded = base64.b64encode(content).decode()
        assert spans(encoded) == [("access", 0, len(encoded))]


@pytest.mark.parametrize("compress", [gzip.compress, zlib.compress])
def test_detects_secrets_despite_corrupt_checksum(compress):
    # Deliberately corrupt the trailing bytes.
    encoded = base64.b64encode(
        compress(f"{FAKE_AWS_KEY} {FAKE_AWS_KEY}".encode())[:-4] + b"oops"
    ).decode()
    assert spans(encoded) == [("access", 0, len(encoded))]


@pytest.mark.parametrize(
    "escape",
    [quote, quote_plus, lambda content: "".join(f"%{byte:02x}" for byte in content)],
)
@pytest.mark.parametrize("compress", COMPRESSORS)
def test_detects_secrets_in_url_encoded_compressed_bytes(compress, escape):
    for seed in range(10):
        encoded = escape(
            compress(
                f"{generate_text(seed, 40)} {FAKE_AWS_KEY} {FAKE_AWS_KEY}".encode()
            )
        )
        assert spans(f"see a.example/?q=a%20b&state={encoded}&page=2") == [
            ("access", 29, 29 + len(encoded))
        ]


def test_decompression_bomb_is_reported_as_opaque():
    bomb = make_compressed_base64_encoder(
        lambda content: gzip.compress(gzip.compress(content))
    )(" " * 40_000_000)
    assert spans(f"{FAKE_AWS_KEY} {bomb}") == [
        ("access", 0, 20),
        ("opaque", 21, 21 + len(bomb)),
    ]


def test_decompression_bomb_does_not_block_other_payloads():
    # A synthetic decompression bomb, followed by a fake key and benign text.
    bomb = make_compressed_base64_encoder(
        lambda content: gzip.compress(gzip.compress(content))
    )(" " * 40_000_000)
    encoded_key = make_compressed_base64_encoder(bytes)(FAKE_AWS_KEY)
    benign = make_compressed_base64_encoder(bytes)("Nothing to see in here")
    text = f"{bomb} {encoded_key} {benign}"
    start = len(bomb) + 1
    assert (
        spans(text)
        == spans(f"{text} %21")
        == [("opaque", 0, len(bomb)), ("access", start, start + len(encoded_key))]
    )
    assert [
        kind for kind, _, _ in spans(make_compressed_base64_encoder(bytes)(text))
    ] == ["access", "opaque"]


@pytest.mark.parametrize(
    "nested",
    [
        lambda depth: "%" + "25" * depth + "41",
        lambda depth: "&" + "amp;" * depth + "#65;",
        lambda depth: "%4" + "%3" * depth + "1",
        lambda depth: "%" + "26#92;u0025" * depth + "41",
    ],
)
def test_decoding_deeply_nested_escapes_scales_linearly(nested):
    text = nested(5000) + FAKE_AWS_KEY[1:]
    assert ("access", 0, len(text)) in spans(text)
    assert sum(len(layer.text) for layer in decoding.decode_layers(text)) < 50 * len(
        text
    )


@pytest.mark.parametrize("width", [16, 40, 64, 76])
def test_detects_key_in_line_wrapped_base64(width):
    for offset in range(20, 60):
        wrapped = "\n".join(
            re.findall(
                f".{{1,{width}}}",
                ENCODERS["base64"](f"{'.' * offset}{FAKE_AWS_KEY} and more"),
            )
        )
        assert spans(f"({wrapped})") == [("access", 1, 1 + len(wrapped))]


def test_large_payload_is_fully_scanned():
    encoded = ENCODERS["base64 gzip"](f"{FAKE_AWS_KEY}{' ' * 20_000_000}token=abcdefgh")
    assert spans(encoded) == [("assign", 0, len(encoded)), ("access", 0, len(encoded))]


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_scan_windows_overlap_and_oversized_payload_is_reported_as_opaque(compress):
    def find_kinds(text: str, window_bytes: float = 1024) -> list[str]:
        findings = find_secrets(
            make_compressed_base64_encoder(compress)(text),
            limits=decoding.DecodingLimits(window_bytes=window_bytes),
        )
        return [finding.kind for finding in findings]

    assert all(
        find_kinds(f"{' ' * offset}{FAKE_AWS_KEY}{' ' * 999}") == ["access"]
        for offset in range(930, 1030, 7)
    )
    nested = ENCODERS["base64 gzip"](f"{generate_text(0, 2000)} {FAKE_AWS_KEY}")
    assert (find_kinds(nested), find_kinds(nested, math.inf)) == (
        ["opaque"],
        ["access"],
    )


def test_decompression_bomb_is_scanned_up_to_configured_limit():
    bomb = make_compressed_base64_encoder(bz2.compress)(
        f"{FAKE_AWS_KEY}{' ' * 2_000_000}token=abcdefgh"
    )
    assert [kind for kind, _, _ in spans(bomb)] == ["access", "opaque"]
    assert [
        finding.kind
        for finding in find_secrets(bomb, limits=decoding.DecodingLimits(math.inf))
    ] == ["assign", "access"]


def reference_findings(chars: list[tuple[str, int, int]]) -> set[tuple]:
    """Find secrets by recursively decoding percent escapes, base64 and gzip, tracking each character's source span."""

    def get_source_span(start: int, end: int) -> tuple[int, int]:
        return chars[start][1], chars[end - 1][2]

    text = "".join(char for char, _, _ in chars)
    findings = {
        (rule.kind, *get_source_span(*span))
        for rule in DEFAULT_RULES
        for span in rule.spans(text)
    }
    for match in re.finditer(
        r"(?<![\w+/])(?:[A-Za-z0-9+/]{4}){4,}(?:[A-Za-z0-9+/]{2,3}={1,2})?(?![\w+/])",
        text,
    ):
        content = base64.b64decode(match[0])
        decoded = (
            gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content
        )
        findings |= reference_findings(
            [
                (char, *get_source_span(*match.span()))
                for char in decoded.decode(errors="replace")
            ]
        )
    if re.search("%[0-7][0-9A-F]", text):
        matches = re.finditer("(?s)%([0-7][0-9A-F])|.", text)
        findings |= reference_findings(
            [
                (chr(int(m[1], 16)) if m[1] else m[0], *get_source_span(*m.span()))
                for m in matches
            ]
        )
    return findings


NESTED_TEXTS = st.recursive(
    st.sampled_from(
        [FAKE_AWS_KEY, "password = madeup123", "0f" * 12, "nothing to see in here"]
    ),
    lambda inner: st.lists(inner, min_size=2, max_size=3).map(", ".join)
    | st.builds(
        lambda name, text: ENCODERS[name](text),
        st.sampled_from(["url", "base64", "base64 gzip"]),
        inner,
    )
    | inner.map(
        lambda text: (
            ENCODERS["url"](text).replace("%", "%" + "25" * 9)
            if len(text) < 40
            else text
        )
    ),
    max_leaves=5,
)


@settings(deadline=None, database=None, derandomize=True, max_examples=100)
@given(NESTED_TEXTS)
def test_spans_match_reference_decoder(text):
    expected = reference_findings([(char, i, i + 1) for i, char in enumerate(text)])
    contained = {
        a
        for a in expected
        for b in expected - {a}
        if a[0] == b[0] and b[1] <= a[1] and a[2] <= b[2]
    }
    assert set(spans(text)) == expected - contained


def test_expansion_limit_applies_per_payload():
    texts = [f"{n} " * 300 for n in range(10)]
    layers = list(
        decoding.decode_layers(
            " ".join(map(make_compressed_base64_encoder(zlib.compress), texts)),
            decoding.DecodingLimits(expansion=60),
        )
    )
    assert set(texts) <= {layer.text for layer in layers} and not any(
        layer.opaque for layer in layers
    )


def test_decoding_stops_at_fixed_point(monkeypatch):
    monkeypatch.setitem(decoding._ESCAPE_DECODERS, "url", lambda escape: escape)
    assert [layer.text for layer in decoding.decode_layers("a\n%41")] == [
        "a\n%41",
        "%41",
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"%\\u&#;=\n",
                "25",
                "d800",
                "H4sIAAAAAAAA",
                "KLUv/Q",
                FAKE_AWS_KEY,
                "token",
            ]
        )
        | st.text()
    )
)
def test_spans_are_within_text_bounds(parts):
    assert all(
        0 <= start < end <= len("".join(parts))
        for _, start, end in spans("".join(parts))
    )


def test_redaction_removes_all_secrets(spark):
    texts = [
        f"a token={'0f' * 12} b {ENCODERS['base64 gzip'](FAKE_AWS_KEY)} c",
        "clean",
        "",
        None,
    ]
    redacted = redact_secrets(documents(spark, make_document_rows(texts)))
    assert values(redacted, "text") == [
        "a [REDACTED] b [REDACTED] c",
        "clean",
        "",
        None,
    ]
    assert values(scan_secrets(redacted), "secrets") == [[]] * 4


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert values(scan_secrets(odd_docs), "secrets") == [[]] * len(EDGE_CASE_ROWS)
    assert (
        redact_secrets(odd_docs)
        .select("doc_id", "text")
        .exceptAll(odd_docs.select("doc_id", "text"))
        .isEmpty()
    )
    assert scan_secrets(no_docs).isEmpty() and redact_secrets(no_docs).isEmpty()


def test_report_distinguishes_plaintext_from_encoded_secrets(spark, tmp_path):
    docs = documents(
        spark,
        make_document_rows(
            [f"{ENCODERS['base64'](FAKE_AWS_KEY)} secret={FAKE_AWS_KEY} 100%25", None]
        ),
    )
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    plaintext_spans = "assign:29:56,access:36:56"
    assert values(jobs.secret_report(spark, str(tmp_path))) == [
        (
            0,
            1,
            1,
            0,
            hashlib.sha256(plaintext_spans.encode()).hexdigest(),
            f"access:0:28,{plaintext_spans}",
        ),
        (1, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_job_matches_sql(spark, medium_data):
    expected = (
        connect_duckdb(medium_data)
        .sql(read_sql_statement("plain_secret_counts"))
        .to_arrow_table()
    )
    assert_same_rows(
        jobs.secret_report(spark, medium_data).select(*expected.column_names).toArrow(),
        expected,
    )
