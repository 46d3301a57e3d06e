import json
import struct

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from foldwise.learning.pretrained import score_images
from foldwise.operators.checks import DataCheckError
from foldwise.sources.binary_files import scan_images, scan_labelled_files
from foldwise.sources.delimited import (
    read_csv,
    read_matching_files,
    read_predictions,
    read_word_vectors,
    write_csv,
)
from foldwise.sources.filesystem import read_bytes
from foldwise.sources.json_tables import read_json_columns, read_json_lines
from tests.odd_tables import SPECIAL_CHARS_TEXT
from tests.support import get_physical_plan, values, write_file


def test_csv_round_trip_preserves_special_characters(spark, table, tmp_path):
    df = table(
        "id int, text string",
        *enumerate(
            [SPECIAL_CHARS_TEXT, "", None, " padded ", '"', "\\", "#", "a\n\nb", "\r"]
        ),
    )
    write_csv(df, str(tmp_path / "out"))
    assert values(
        read_csv(spark, str(tmp_path / "out"), df.schema, multiline=True)
    ) == values(df)


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a,b\n1,two\n"], ids=["swapped header", "malformed line"]
)
def test_csv_schema_mismatch_raises(spark, tmp_path, content):
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="does not conform|malformed"
    ):
        read_csv(
            spark, write_file(tmp_path / "bad.csv", content), "a int, b int"
        ).collect()


def test_csv_schema_inference(spark, tmp_path):
    assert read_csv(
        spark, write_file(tmp_path / "a.csv", "n,day\n1,2020-01-02\n")
    ).dtypes == [
        ("n", "int"),
        ("day", "date"),
    ]


def test_prediction_columns_are_resolved_by_header(spark, tmp_path):
    for name, content in {
        "a.csv": "id,p\n1,0.5\n",
        "b.csv": "p,id\n,2\n",
        "c.csv": "id,p\n3,1\n",
    }.items():
        write_file(tmp_path / name, content)
    assert values(
        read_predictions(spark, str(tmp_path), "id int, p double", ["a.csv", "b.csv"])
    ) == [
        ("a.csv", 1, 0.5),
        ("b.csv", 2, None),
    ]
    with pytest.raises(FileNotFoundError, match="z.csv"):
        read_predictions(spark, str(tmp_path), "id int", ["z.csv"])


def test_read_matching_files_uses_one_scan_per_distinct_header(spark, tmp_path):
    for i in range(1000):
        content = f"id,p\n{i},0.5\n" if i % 3 else f"p,id\n0.5,{i}\n"
        write_file(tmp_path / str(i % 10) / f"run_{i}.csv", content)
    write_file(tmp_path / "0" / "other.csv", "not a prediction file")
    matched = read_matching_files(
        spark, str(tmp_path), ["*/run_*.csv"], "id int, p double"
    )
    assert (
        get_physical_plan(matched.lines).count("FileScan csv") == matched.n_headers == 2
        and len(matched.paths) == 1000
    )
    assert sorted(matched.lines.collect()) == sorted(
        (f"{n % 10}/run_{n}.csv", n, 0.5) for n in range(1000)
    )


def test_read_matching_files_handles_path_header_and_part_file_edge_cases(
    spark, tmp_path
):
    root = tmp_path / "runs [old] é"
    write_file(
        root / "k=1" / "a+b 100% [x].csv",
        '\N{BYTE ORDER MARK}\n"P",note,ID\r\n,"an id, p",1\r\n',
    )
    write_file(root / "k=2" / "parts.csv" / "part-0.csv", "id,p\n2,1\n")
    write_file(root / "k=2" / "parts.csv" / "part-1.csv", "p,id\n")
    write_file(root / "k=2" / "empty.csv", "")
    matched = read_matching_files(spark, str(root), ["*/*.csv"], "id int, p double")
    assert values(matched.lines) == [
        ("k=1/a+b 100% [x].csv", 1, None),
        ("k=2/parts.csv", 2, 1),
    ]
    assert matched.paths == values(matched.lines, "path")
    assert read_matching_files(
        spark, str(root), ["*/none_*.csv"], "id int"
    ).lines.isEmpty()
    write_file(root / "k=3" / "headless.csv", "1,2\nid,p\n")
    with pytest.raises(DataCheckError, match="headless.csv does not name id"):
        read_matching_files(spark, str(root), ["*/*.csv"], "id int, p double")


def test_column_oriented_json_aligns_values_by_row_key(spark, tmp_path):
    write_file(
        tmp_path / "a.json",
        json.dumps(
            {"id": {"0": 1, "1": 2}, "tags": {"1": [None, ""], "0": []}}, indent=1
        ),
    )
    write_file(
        tmp_path / "b.json",
        json.dumps({"id": {"0": 3, "7": 4}, "text": {"7": SPECIAL_CHARS_TEXT}}),
    )
    df = read_json_columns(
        spark,
        str(tmp_path),
        StructType.fromDDL("id int, text string, tags array<string>"),
    )
    assert values(df) == [
        (1, None, []),
        (2, None, [None, ""]),
        (3, None, None),
        (4, SPECIAL_CHARS_TEXT, None),
    ]


def test_json_lines(spark, tmp_path):
    path = write_file(tmp_path / "a.json", '{"id": 1, "tags": ["a"]}\n{"id": 2}\n')
    assert values(read_json_lines(spark, path, "id int, tags array<string>")) == [
        (1, ["a"]),
        (2, None),
    ]


def test_word_vectors_allow_header_and_spaces_in_tokens(spark, tmp_path):
    path = write_file(tmp_path / "vectors.txt", "2 2\nthe 0.5 -1e-1 \n. . . 1 2\n")
    assert values(read_word_vectors(spark, path, 2)) == [
        (". . .", [1, 2]),
        ("the", [0.5, pytest.approx(-0.1)]),
    ]


@pytest.mark.parametrize("line", ["b 1 2", "c 1 2 3 4"])
def test_malformed_word_vector_line_raises(spark, tmp_path, line):
    with pytest.raises(PySparkException, match=f"Not a token and 3 values: {line}"):
        read_word_vectors(
            spark, write_file(tmp_path / "vectors.txt", f"a 1 2 3\n\n{line}\n"), 3
        ).collect()


def test_labels_and_ids_are_parsed_from_paths(spark, tmp_path):
    write_file(tmp_path / "train" / "big cats+100%" / "cat.7.jpg", b"\0\xff")
    assert values(scan_labelled_files(spark, str(tmp_path))) == [
        ("train", "big cats+100%", "cat.7.jpg", "cat.7", 2, b"\0\xff")
    ]


def test_read_bytes_rejects_file_over_size_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="at most 2"):
        read_bytes(spark, write_file(tmp_path / "large", "abc"), max_bytes=2)


def test_images_are_decoded_resized_and_scored_in_batches(spark, tmp_path):
    def encode_bmp(*pixels: tuple[int, int, int]) -> bytes:
        """Encode four RGB pixels as a 4x1 BMP image."""
        header = struct.pack(
            "<2sIIIIiiHHIIiiII", b"BM", 66, 0, 54, 40, 4, 1, 1, 24, 0, 12, 0, 0, 0, 0
        )
        return header + bytes(
            channel for pixel in pixels for channel in reversed(pixel)
        )

    for i in range(3):
        write_file(
            tmp_path / "test" / "all" / f"{i}.bmp",
            encode_bmp((9, 9, 9), (255, 0, 0), (9, 9, 9), (0, 51 * i, 0)),
        )
    write_file(tmp_path / "test" / "all" / "3.bmp", "no picture")

    def load_network():
        return lambda batch: (
            batch.reshape(len(batch), -1),
            batch[:, 1].max(axis=(1, 2)),
        )

    scored = score_images(
        scan_images(spark, str(tmp_path)).coalesce(1),
        load_network,
        height=1,
        width=2,
        batch_size=2,
    )
    assert values(scored, "features", "probability", order="file_id") == [
        *[
            (pytest.approx([1, 0, 0, green, 0, 0]), pytest.approx(green))
            for green in (0, 0.2, 0.4)
        ],
        (None, None),
    ]
