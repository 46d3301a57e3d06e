"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from foldwise.plans import get_result_sql
from foldwise.sources.tables import get_table_schema


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query(data_dir: str | Path, sql: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(sql).df()


def write_rows(
    data_dir: Path, table: str, rows: Iterable[dict], name: str | None = None
) -> str:
    """Write an input table as Parquet, filling columns missing from a row with null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(get_table_schema(table))),
        data_dir / f"{name or table}.parquet",
    )
    return str(data_dir)


def write_file(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def values(
    df: DataFrame, *columns: str, order: str | Sequence[str] | None = None
) -> list:
    """Collect columns as tuples, or scalars for a single column, sorted by `order` (default: `df`'s first column)."""
    rows = df.orderBy(order or df.columns[0]).select(*(columns or df.columns)).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def read_csv_export(export_dir: Path) -> pd.DataFrame:
    """Read the part files of a CSV export into a pandas DataFrame without using Spark."""
    parts = [pd.read_csv(path) for path in sorted(export_dir.glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def read_json_report(output_dir: Path, name: str) -> list[dict]:
    paths = sorted((output_dir / "reports" / name).glob("*.json"))
    return [
        json.loads(line)
        for path in paths
        for line in path.read_text("utf-8").splitlines()
    ]


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows in any order, with a 1e-9 tolerance for floats."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    # Sort by non-float columns first so that rounding differences cannot change the row order.
    columns = sorted(
        actual.column_names,
        key=lambda name: any(
            kind in str(actual[name].type) for kind in ("double", "float")
        ),
    )

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        return sorted(zip(*[table[name].to_pylist() for name in columns]), key=repr)

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _close(*pair)
        }
        assert (
            not mismatches
        ), f"In the row that starts {actual_row[:3]}, (actual, expected) differ: {mismatches}"


def assert_matches_sql(
    spark: SparkSession, job: Callable, data_dir: str | Path
) -> None:
    with plans_that_scale(spark):
        actual = job(spark, str(data_dir)).toArrow()
    assert actual.num_rows
    assert_same_rows(
        actual, connect_duckdb(data_dir).sql(get_result_sql(job)).to_arrow_table()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _iter_plan_nodes(node: dict) -> Iterable[dict]:
    yield node
    for child in node["children"]:
        yield from _iter_plan_nodes(child)


def _is_single_partition_window(node: dict) -> bool:
    if node["nodeName"] != "Window":
        return False
    exchange = next(
        (
            descendant
            for descendant in _iter_plan_nodes(node)
            if descendant["nodeName"] == "Exchange"
        ),
        None,
    )
    return exchange is not None and "SinglePartition" in exchange["simpleString"]


@contextmanager
def recorded(spark: SparkSession, kind: str):
    """Yield a list that is populated on exit with the Spark listener events of type `kind` logged in the block."""
    (event_log,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "[!.]*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    events = []
    listener_bus.waitUntilEmpty()
    start_offset = event_log.stat().st_size
    yield events
    listener_bus.waitUntilEmpty()
    with event_log.open("rb") as log_file:
        log_file.seek(start_offset)
        events += [json.loads(line) for line in log_file if kind.encode() in line[:100]]


@contextmanager
def plans_that_scale(spark: SparkSession):
    """Fail on any Cartesian or nested loop join, row-at-a-time Python UDF or single-partition window in the block."""
    with recorded(spark, "SparkListenerSQLExecutionStart") as events:
        yield
    plans = [event["sparkPlanInfo"] for event in events]
    assert plans
    for node in (node for plan in plans for node in _iter_plan_nodes(plan)):
        assert node["nodeName"] not in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
        assert not _is_single_partition_window(node), node["simpleString"]


def reference_roc_auc(labels, scores) -> float:
    """Compute ROC AUC with the rank-sum formula, independently of the implementation under test."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def reference_f_and_chi2(feature: pd.Series, labels: pd.Series) -> tuple[float, float]:
    """Compute the ANOVA F and chi-squared statistics from their textbook formulas, returning NaN where undefined."""
    feature = feature[labels.notna()].dropna().astype(float)
    groups = feature.groupby(labels)
    means = groups.transform("mean")
    f_value = np.nan
    chi2 = np.nan
    if groups.ngroups > 1 and (groups.nunique() > 1).any():
        ss_between = np.square(means - feature.mean()).sum()
        ss_within = np.square(feature - means).sum()
        f_value = (
            ss_between
            / (groups.ngroups - 1)
            / (ss_within / (len(feature) - groups.ngroups))
        )
    if feature.nunique() > 1 and feature.min() >= 0:
        expected = feature.sum() * groups.size() / len(feature)
        chi2 = (np.square(groups.sum() - expected) / expected).sum()
    return f_value, chi2
