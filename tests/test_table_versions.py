"""Tests for ordered, atomic commits to a versioned table."""

import random
from pathlib import Path

import pytest

from foldwise.operators.checks import DataCheckError
from foldwise.plans.flats.changes import (
    deal_history,
    load_deal_changes,
    merge_deal_patches,
)
from foldwise.sources import versions
from foldwise.sources.tables import read_table, fingerprint_table
from foldwise.sources.versions import VersionedTable
from tests.support import get_physical_plan, recorded, values, write_rows

ROW_SCHEMA = "id int, x double, y double"
PATCH_SCHEMA = "id int, column_name string, constant double, source_column string"
DEAL_PATCH_SCHEMA = (
    "deal_id bigint, column_name string, constant double, source_column string"
)


@pytest.fixture
def stored(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "a table [1]"))


@pytest.fixture
def deals(tmp_path) -> Path:
    """Write two Parquet files with one deal each and return their directory."""
    for deal_id in (1, 2):
        write_rows(
            tmp_path / "flat_deals.parquet",
            "flat_deals",
            [{"deal_id": deal_id, "num_room": 9.0}],
            f"part_{deal_id}",
        )
    return tmp_path / "flat_deals.parquet"


def test_repeated_patch_is_reapplied_after_intervening_patch(spark, table, deals):
    for num_rooms in (1.0, 2.0, 1.0):
        merged_df = merge_deal_patches(
            spark,
            str(deals),
            table(DEAL_PATCH_SCHEMA, (1, "num_room", num_rooms, None)),
        )
        assert values(merged_df, "num_room") == [num_rooms, 9]


def test_files_added_after_patch_are_read(spark, table, deals):
    data_dir = str(deals.parent)
    fingerprints = {fingerprint_table(spark, str(deals.parent), "flat_deals")}
    merge_deal_patches(
        spark,
        str(deals),
        table(
            DEAL_PATCH_SCHEMA, (1, "num_room", 1.0, None), (3, "num_room", 1.0, None)
        ),
    )
    fingerprints.add(fingerprint_table(spark, data_dir, "flat_deals"))
    write_rows(deals, "flat_deals", [{"deal_id": 3, "num_room": 3.0}], "part_3")
    assert values(read_table(spark, data_dir, "flat_deals"), "num_room") == [1, 9, 3]
    assert len(fingerprints | {fingerprint_table(spark, data_dir, "flat_deals")}) == 3


def test_only_affected_files_are_rewritten_and_modified_base_file_is_rejected(
    spark, table, deals
):
    merge_deal_patches(
        spark, str(deals), table(DEAL_PATCH_SCHEMA, (1, "num_room", None, None))
    )
    file_names = {
        Path(path).name
        for path in read_table(spark, str(deals.parent), "flat_deals").inputFiles()
    }
    assert (
        "part_2.parquet" in file_names
        and "part_1.parquet" not in file_names
        and (deals / "part_1.parquet").exists()
    )
    write_rows(deals, "flat_deals", [{"deal_id": 7}, {"deal_id": 8}], "part_1")
    with pytest.raises(DataCheckError, match="part_1.parquet was altered"):
        read_table(spark, str(deals.parent), "flat_deals")


def test_change_sequence_matches_in_memory_replay(table, stored):
    rng, rows, snapshots = random.Random(3), {}, {}
    for change_id in [0, 1, 2, 1, 3, 4, 2, 5]:
        if change_id % 2:
            new_rows = {
                key: {"x": rng.random(), "y": None}
                for key in range(2 * change_id, 2 * change_id + 4)
            }
            is_new = stored.append(
                change_id,
                table(
                    ROW_SCHEMA, *[(key, *row.values()) for key, row in new_rows.items()]
                ),
            )
            updated_rows = rows | new_rows
        else:
            cells = [
                (key, column)
                for key in range(12)
                for column in "xy"
                if rng.random() < 0.5
            ]
            patches = [
                (*cell, rng.choice([None, 1.5]), rng.choice([None, "x", "y"]))
                for cell in cells
            ]
            is_new = stored.patch(change_id, "id", table(PATCH_SCHEMA, *patches))
            updated_rows = {k: {**rows[k]} for k in rows}
            for key, column, constant, source_column in patches:
                if key in rows:
                    updated_rows[key][column] = (
                        rows[key][source_column] if source_column else constant
                    )
        assert is_new == (change_id not in snapshots)
        if is_new:
            rows = snapshots[change_id] = updated_rows
    assert stored.changes() == list("012345")
    for change_id, expected in [*list(snapshots.items())[1:], (None, rows)]:
        assert values(stored.read(after=change_id)) == [
            (key, *row.values()) for key, row in sorted(expected.items())
        ]


def test_failed_commit_leaves_table_unchanged_and_can_be_retried(
    table, stored, monkeypatch
):
    stored.append("first", table(ROW_SCHEMA, (1, 1.0, 2.0)))
    swap_patch_df = table(PATCH_SCHEMA, (1, "x", None, "y"), (1, "y", None, "x"))
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(versions, "rename", lambda *paths: 1 / 0)
        stored.patch("swap", "id", swap_patch_df)
    assert (stored.changes(), values(stored.read())) == (["first"], [(1, 1, 2)])
    assert [stored.patch("swap", "id", swap_patch_df) for _ in range(2)] == [
        True,
        False,
    ]
    assert values(stored.read()) == [(1, 2, 1)]


def test_commit_conflict_retries_change_on_latest_version(table, stored, monkeypatch):
    stored.append("first", table(ROW_SCHEMA, (1, 1.0, 2.0)))

    def rename_after_concurrent_commit(*args) -> None:
        monkeypatch.undo()
        stored.patch("rival", "id", table(PATCH_SCHEMA, (1, "x", 7.0, None)))
        versions.rename(*args)

    monkeypatch.setattr(versions, "rename", rename_after_concurrent_commit)
    stored.patch("slow", "id", table(PATCH_SCHEMA, (1, "y", None, "x")))
    assert (stored.changes(), values(stored.read())) == (
        ["first", "rival", "slow"],
        [(1, 7, 7)],
    )


def test_changes_with_schema_mismatch_are_rejected(table, stored):
    stored.append(1, table(ROW_SCHEMA, (1, 1.0, 2.0)))
    with pytest.raises(DataCheckError, match=r"differ in \['y'\]"):
        stored.append(2, table("id int, x double", (2, 1.0)))
    with pytest.raises(DataCheckError, match="cannot be patched"):
        stored.patch(2, "id", table(PATCH_SCHEMA, (1, "z", 1.0, None)))
    with pytest.raises(KeyError, match="no change 2"):
        stored.read(after=2)


def test_change_batch_is_applied_in_change_id_order(spark, table, deals, tmp_path):
    appends_df = spark.read.parquet(str(deals)).selectExpr(
        "*", "INT(9 * deal_id - 8) AS change_id"
    )
    patches_df = table(
        f"change_id int, {DEAL_PATCH_SCHEMA}",
        (2, 1, "num_room", 1.0, None),
        (2, 2, "num_room", 1.0, None),
    )
    path = str(tmp_path / "loaded")
    assert deal_history(spark, path).isEmpty()
    load_deal_changes(
        spark, path, appends_df.filter("change_id = 1"), patches_df.limit(0)
    )
    change_log_df = load_deal_changes(spark, path, appends_df, patches_df)
    assert values(change_log_df) == [(1, "1", False), (2, "2", True), (3, "10", True)]
    history = values(
        deal_history(spark, path),
        "change_id",
        "num_room",
        order=["deal_id", "change_id"],
    )
    assert history == [("1", 9), ("10", 1), ("2", 1), ("10", 9)]
    with pytest.raises(DataCheckError, match="either appends or patches"):
        load_deal_changes(
            spark,
            path,
            appends_df,
            patches_df.selectExpr("1 AS change_id", "* EXCEPT (change_id)"),
        )


def test_patch_handles_special_characters_in_file_name(spark, table, deals):
    write_rows(
        deals, "flat_deals", [{"deal_id": 3, "num_room": 9.0}], "late [50%20] a+b"
    )
    merged_df = merge_deal_patches(
        spark, str(deals), table(DEAL_PATCH_SCHEMA, (3, "num_room", 1.0, None))
    )
    assert values(merged_df, "num_room") == [9, 9, 1]


def count_records_read(tasks: list[dict]) -> int:
    return sum(task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks)


def test_patch_skips_files_outside_key_range(spark, table, stored):
    stored.append(
        "old", spark.range(50_000).selectExpr("INT(id) AS id", "0D AS x", "0D AS y")
    )
    stored.append("recent", table(ROW_SCHEMA, (60_000, 1.0, 2.0)))
    with recorded(spark, "SparkListenerTaskEnd") as tasks:
        stored.patch("fix", "id", table(PATCH_SCHEMA, (60_000, "x", 5.0, None)))
    assert 0 < count_records_read(tasks) < 100 and values(
        stored.read().filter("x > 0")
    ) == [(60_000, 5, 2)]


def test_partitioning_is_preserved_across_changes(spark, table, stored):
    schema = "id int, x double, year int, area string"
    base_rows = [
        (1, 1.0, 2014, "007"),
        (2, 2.0, 2014, "a/b c=%"),
        (3, 3.0, 2015, None),
        (4, 4.0, 2013, "old"),
    ]
    table(schema, *base_rows).coalesce(1).write.parquet(
        stored.path, partitionBy=["year", "area"]
    )
    stored.patch("alone", "id", table(PATCH_SCHEMA, (1, "x", 9.0, None)))
    stored.append(
        "more", table(schema, (5, 5.0, 2016, "a/b c=%"), (6, 6.0, 2014, "old"))
    )
    stored.patch(
        "moved",
        "id",
        table(PATCH_SCHEMA, *[(key, "year", 2017.0, None) for key in (2, 3, 5)]),
    )

    assert values(stored.read(after="alone")) == [(1, 9.0, 2014, "007"), *base_rows[1:]]
    latest_df = stored.read()
    assert values(latest_df, "year") == [2014, 2017, 2017, 2013, 2017, 2014]
    assert values(latest_df, "area") == [
        "007",
        "a/b c=%",
        None,
        "old",
        "a/b c=%",
        "old",
    ]
    assert [".versions" in file for file in latest_df.inputFiles()].count(False) == 1
    assert get_physical_plan(latest_df).count("ReadSchema") == 2
    with recorded(spark, "SparkListenerTaskEnd") as tasks:
        assert len(latest_df.filter("year % 2 = 0").collect()) == 2
    assert count_records_read(tasks) == 2


def test_new_table_uses_requested_partitioning_and_rejects_mismatched_files(
    spark, table, tmp_path
):
    versioned_table = VersionedTable(spark, str(tmp_path / "new"), partition_by=["x"])
    df = table(ROW_SCHEMA, (1, 1.5, 2.0))
    versioned_table.append("nothing", df.limit(0))
    assert (
        versioned_table.read().columns == df.columns
        and versioned_table.read().isEmpty()
    )
    versioned_table.append("first", df)
    assert (
        values(versioned_table.read()) == [(1, 1.5, 2)]
        and "/x=1.5/" in versioned_table.read().inputFiles()[0]
    )
    df.write.parquet(versioned_table.path)
    with pytest.raises(DataCheckError, match="partitioned in different ways"):
        versioned_table.read()
