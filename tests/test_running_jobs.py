"""Tests for the checkpoint directory, output directories, concurrent actions and the CLI."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from foldwise import cli, storage
from foldwise.concurrency import map_concurrently
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import fingerprint_table
from tests.support import values, write_file, write_rows


def _mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(_mock_session_without_checkpoint_dir(master))


def test_cleanup_removes_only_scratch_tables_created_in_context(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    existing_dir = get_table_dir(storage.store(spark.range(3)))
    with storage.removing_scratch_tables(spark):
        (scratch_dir,) = map_concurrently(
            spark, lambda df: get_table_dir(storage.store(df)), [spark.range(3)]
        )
        with ThreadPoolExecutor() as executor:
            other_job_dir = get_table_dir(
                executor.submit(storage.store, spark.range(3)).result()
            )
        output_dir = get_table_dir(
            OutputWriter(spark, "job").table("kept", spark.range(3))
        )
    assert scratch_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (
        existing_dir.exists(),
        output_dir.exists(),
        other_job_dir.exists(),
        scratch_dir.exists(),
    ) == (True, True, True, False)


def test_overlapping_contexts_restore_shuffle_cleanup_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ExitStack() as stack:
        with storage.releasing_shuffles(spark):
            stack.enter_context(storage.releasing_shuffles(spark))
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"


def test_stage_is_rebuilt_when_incomplete_or_arguments_change(spark, tmp_path):
    writer = OutputWriter(spark, "job", str(tmp_path))
    write_file(tmp_path / "stage" / "part-0.parquet", "left behind by a stopped run")
    write_file(tmp_path / "notes.txt", "not the job's")
    assert values(writer.stage("stage", lambda: spark.range(2), "input")) == [0, 1]
    assert values(writer.stage("stage", lambda: spark.range(9), "input")) == [0, 1]
    assert values(writer.stage("stage", lambda: spark.range(1), "other input")) == [0]
    assert (tmp_path / "notes.txt").exists()


def test_table_fingerprint_changes_when_files_change(spark, tmp_path):
    fingerprints = []
    for name, ids in [("first", [1]), ("second", [2]), ("second", [2, 3])]:
        write_rows(
            tmp_path / "devices.parquet",
            "devices",
            [{"line_no": line_no} for line_no in ids],
            name,
        )
        fingerprints.append(fingerprint_table(spark, str(tmp_path), "devices"))
    assert len(set(fingerprints)) == 3 and fingerprints[-1] == fingerprint_table(
        spark, str(tmp_path), "devices"
    )


def test_map_concurrently_preserves_order_and_propagates_properties_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    try:
        assert map_concurrently(
            spark, lambda x: (x, sc.getLocalProperty("owner")), [1, 2]
        ) == [
            (1, "test"),
            (2, "test"),
        ]
    finally:
        sc.setLocalProperty("owner", None)
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 1 / x, [1, 0])


def test_cli_runs_job(spark, small_data, tmp_path):
    cli.main(
        [
            "listing_price_histogram",
            "--data-dir",
            small_data,
            "--bins",
            "4",
            "--result",
            str(tmp_path / "bins"),
        ],
        spark,
    )
    assert sorted(pd.read_parquet(tmp_path / "bins").bin_no) == [0, 1, 2, 3]


def test_cli_reads_auxiliary_tables_from_parquet(spark, small_data, tmp_path):
    patch = {
        "deal_id": [1],
        "column_name": ["full_sq"],
        "constant": [np.nan],
        "source_column": ["life_sq"],
    }
    pd.DataFrame(patch).to_parquet(tmp_path / "patches")
    deals_path = shutil.copy(f"{small_data}/flat_deals.parquet", tmp_path)
    input_args = ["--deals-path", deals_path, "--patches", str(tmp_path / "patches")]
    cli.main(
        ["merge_deal_patches", *input_args, "--result", str(tmp_path / "out")], spark
    )
    assert pd.read_parquet(tmp_path / "out").n_patched.sum() == 1
