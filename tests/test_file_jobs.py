"""Tests for the outputs of jobs that ingest raw files or write their own tables, including on reruns."""

import datetime as dt
import hashlib
import json
from pathlib import Path

import pandas as pd
import pytest

from foldwise.operators.checks import DataCheckError
from foldwise.plans.flats.changes import merge_deal_patches
from foldwise.plans.images.folders import index_labelled_folders
from foldwise.plans.listings.ingest import load_listing_files
from foldwise.plans.outlets.preparation import outlet_sales_preparation
from foldwise.plans.questions.texts import build_embedding_table, clean_question_files
from foldwise.plans.submissions.blends import (
    average_probability_files,
    recommendation_rank_fusion,
)
from foldwise.plans.tickets.child_features import child_pivot_feature_table
from foldwise.sources.tables import read_table, get_table_schema
from tests.support import (
    read_csv_export,
    read_json_report,
    settings,
    values,
    write_file,
    write_rows,
)


def write_csv_input(
    folder: Path, table_name: str, rows: list[dict], excluded_columns=()
) -> str:
    write_file(
        folder / "rows.csv",
        pd.DataFrame(
            rows,
            columns=get_table_schema(table_name, excluded_columns).names,
            dtype=object,
        ).to_csv(index=False),
    )
    return str(folder)


def test_load_with_duplicate_ids_fails_and_preserves_existing_table(spark, tmp_path):
    def write_listing_json(name: str, **fields) -> str:
        return write_file(
            tmp_path / name,
            json.dumps({column: {"0": value} for column, value in fields.items()}),
        )

    train_path = write_listing_json(
        "train.json", listing_id=1, price=20_000, interest_level="high"
    )
    output_dir = tmp_path / "out"
    loaded_df = load_listing_files(
        spark,
        train_path,
        write_listing_json("test.json", listing_id=2, price=20_000),
        str(output_dir),
    )
    assert values(loaded_df, "split", "label", "price") == [
        ("train", 2, 13_000),
        ("test", None, 20_000),
    ]
    with pytest.raises(DataCheckError):
        load_listing_files(
            spark,
            train_path,
            write_listing_json("clash.json", listing_id=1),
            str(output_dir),
        )
    assert sorted(pd.read_parquet(output_dir / "listings").listing_id) == [1, 2]


def test_merging_patches_is_idempotent(spark, table, tmp_path):
    write_rows(
        tmp_path,
        "flat_deals",
        [{"deal_id": 1, "kitch_sq": 1970.0}, {"deal_id": 2, "kitch_sq": 9.0}],
    )
    schema = "deal_id bigint, column_name string, constant double, source_column string"
    patches = table(
        schema, (1, "build_year", None, "kitch_sq"), (1, "kitch_sq", None, None)
    )
    for _ in range(2):
        merged_df = merge_deal_patches(
            spark, str(tmp_path / "flat_deals.parquet"), patches
        )
        assert values(merged_df, "kitch_sq", "build_year", "n_patched") == [
            (None, 1970, 2),
            (9, None, 0),
        ]

    write_file(
        tmp_path / "flat_deals.parquet.versions" / "data" / "x" / "part-0.parquet",
        "left by a stopped run",
    )
    merge_deal_patches(
        spark,
        str(tmp_path / "flat_deals.parquet"),
        table(schema, (2, "kitch_sq", 8.0, None)),
    )
    assert values(
        read_table(spark, str(tmp_path), "flat_deals"), "kitch_sq", "build_year"
    ) == [(None, 1970), (8, None)]


def test_averages_only_selected_files(spark, tmp_path):
    write_file(
        tmp_path / "in" / "a.csv",
        "listing_id,low,medium,high\n1,1,0,0\n1,1,0,0\n2,1,0,0\n,1,0,0\n",
    )
    write_file(tmp_path / "in" / "b.csv", "high,medium,low,listing_id\n,0.5,0.5,1\n")
    write_file(tmp_path / "in" / "c.csv", "listing_id,low,medium,high\n3,0,0,1\n")
    output_dir = tmp_path / "out"
    average_df = average_probability_files(
        spark, str(tmp_path / "in"), str(output_dir), ["a.csv", "b.csv"]
    )
    assert values(average_df) == [(1, 2, 0.75, 0.25, None), (2, 1, None, None, None)]
    assert read_json_report(output_dir, "files")[0]["n_averaged"] == 2
    assert list(read_csv_export(output_dir / "average").columns) == [
        "listing_id",
        "low",
        "medium",
        "high",
    ]


def test_customers_in_only_one_submission_are_quarantined(spark, tmp_path):
    rows = [
        ("products_a.csv", 1, "x y"),
        ("products_b.csv", 1, None),
        ("products_b.csv", 2, "x"),
    ]
    data_dir = write_rows(
        tmp_path,
        "submissions",
        [dict(zip(["file_name", "ncodpers", "added_products"], row)) for row in rows],
    )
    assert values(
        recommendation_rank_fusion(spark, data_dir, str(tmp_path / "out"))
    ) == [(1, "x y")]
    assert read_csv_export(tmp_path / "out" / "set_aside").values.tolist() == [
        [2, "products_b.csv"]
    ]


def test_multiline_and_long_questions_are_cleaned_without_truncation(spark, tmp_path):
    # Synthetic questions.
    multiline_question = "What's 5k+1, \"really\"?\nI can't e-mail the U.S.A!"
    long_question = "The word " * 5_000 + "END"
    input_dir = write_csv_input(
        tmp_path,
        "question_pairs",
        [
            {"pair_id": 1, "question1": multiline_question, "question2": long_question},
            {"pair_id": 2},
        ],
    )
    assert values(clean_question_files(spark, input_dir, stop_words=["the"])) == [
        (
            1,
            "what is 5000 + 1 really i cannot email american a !",
            "word " * 5_000 + "end",
        ),
        (2, "", ""),
    ]


def test_out_of_vocabulary_tokens_get_zero_vectors(spark, tmp_path):
    data_dir = write_rows(
        tmp_path, "question_pairs", [{"pair_id": 1, "question1": "b a b"}]
    )
    vectors_path = write_file(tmp_path / "vectors.txt", "a 1 2\na 3 4\nunused 5 6\n")
    assert values(
        build_embedding_table(spark, data_dir, vectors_path, 2, str(tmp_path / "out"))
    ) == [
        (1, "b", 2, [0, 0], False),
        (2, "a", 1, [1, 2], True),
    ]
    assert read_json_report(tmp_path / "out", "coverage") == [
        {"n_tokens": 2, "n_without_vector": 1}
    ]


def test_file_index_includes_checksum_and_manifest_label(spark, tmp_path):
    for file_id in (1, 2):
        write_file(tmp_path / "tree" / "train" / "cats" / f"{file_id}.bin", b"ab")
    manifest_path = write_file(
        tmp_path / "manifest.csv", "file_name,label\n1.bin,4\n9.bin,0\n"
    )
    expected_metadata = ("train", "cats", 2, hashlib.sha256(b"ab").hexdigest())
    assert values(
        index_labelled_folders(spark, str(tmp_path / "tree"), manifest_path)
    ) == [
        ("1", *expected_metadata, 4),
        ("2", *expected_metadata, None),
    ]


def test_outlet_train_and_test_tables_have_same_one_hot_columns(
    spark, small_data, tmp_path
):
    n_rows = outlet_sales_preparation(spark, small_data, str(tmp_path)).count()
    train = read_csv_export(tmp_path / "train")
    test = read_csv_export(tmp_path / "test")
    assert len(train) + len(test) == n_rows
    assert list(train.columns.drop("item_outlet_sales")) == list(test.columns)
    assert (train.filter(like="outlet_identifier=").sum(axis=1) == 1).all()
    nulls_before, nulls_after = (
        {row["column_name"]: row["n_null"] for row in read_json_report(tmp_path, name)}
        for name in ("missing_before", "missing_after")
    )
    assert nulls_after["item_weight"] < nulls_before["item_weight"]


def test_wide_parent_tables_match_pivoted_long_result(spark, small_data, tmp_path):
    long_pdf = child_pivot_feature_table(spark, small_data, str(tmp_path)).toPandas()
    expected = long_pdf.assign(name=long_pdf.family + "_" + long_pdf.level_name).pivot(
        index="o_orderkey", columns="name", values="feature_value"
    )
    train, test = (
        pd.read_parquet(tmp_path / name).set_index("o_orderkey")
        for name in ("train", "test")
    )
    assert train.o_orderstatus.notna().all() and "o_orderstatus" not in test
    wide_pdf = pd.concat([train.drop(columns="o_orderstatus"), test])
    pd.testing.assert_frame_equal(
        wide_pdf, expected.fillna(0), check_like=True, check_names=False
    )
