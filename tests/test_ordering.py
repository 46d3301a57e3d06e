"""Compare ranks, running totals and quantiles with pandas, using a skewed key that spans several partitions."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from foldwise.operators.ordering import (
    top_k_levels,
    top_k_rows,
    with_row_number,
    with_running_total,
)
from foldwise.operators.quantiles import column_quantiles, exact_summary, group_mode
from tests.support import settings, values


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    keys = rng.choice(
        np.array(["hot", None, *"abcdefgh"], dtype=object), 600, p=[0.55, *[0.05] * 9]
    )
    return pd.DataFrame(
        {"id": range(600), "key": keys, "value": rng.integers(-40, 40, 600)}
    )


@pytest.fixture(params=["many ranges", "one range"])
def df(request, spark, rows):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": (
                "7" if request.param == "many ranges" else "1"
            )
        },
    ):
        yield spark.createDataFrame(rows)


def test_row_numbers(df, rows):
    numbered = with_row_number(
        with_row_number(df, [desc("value"), "id"], "overall"),
        ["value", "id"],
        "within",
        by="key",
    )
    overall = (
        rows.sort_values(["value", "id"], ascending=[False, True])
        .assign(number=range(len(rows)))
        .number
    )
    per_key = rows.sort_values(["value", "id"]).groupby("key", dropna=False).cumcount()
    assert values(numbered, "overall", "within", order="id") == list(
        zip(overall.sort_index(), per_key.sort_index())
    )


def test_running_totals(df, rows):
    groups = rows.groupby("key", dropna=False).value
    expected = list(zip(groups.cumsum() - rows.value, groups.transform("sum")))
    assert (
        values(
            with_running_total(df, "key", ["id"], "value"),
            "before",
            "total",
            order="id",
        )
        == expected
    )


def test_quantile_interpolation_matches_numpy(df, rows):
    quantiles = {
        "lowest": 0,
        "third": 1 / 3,
        "median": 0.5,
        "high": 0.995,
        "highest": 1,
    }
    summary_rows = exact_summary(df, "key", "value", quantiles).collect()
    assert len(summary_rows) == 10
    for row in summary_rows:
        group = rows.value[rows.key.isna() if row.key is None else rows.key == row.key]
        assert (row.n, row.n_distinct, row["sum"]) == (
            len(group),
            group.nunique(),
            group.sum(),
        )
        assert [row[name] for name in quantiles] == pytest.approx(
            np.quantile(group, list(quantiles.values()))
        )


def test_column_quantiles_are_exact_and_skip_all_null_columns(table):
    df = table("a bigint, b bigint", (2**60, None), (2**60 + 1, None))
    assert column_quantiles(df, ["a", "b"], [0.99]) == {
        "a": [2**60 + Fraction(99, 100)]
    }


def test_empty_tables(table):
    empty_df = table("key int, value int")
    assert with_row_number(empty_df, ["value"], "number", by="key").count() == 0
    assert exact_summary(empty_df, "key", "value", {"median": 0.5}).count() == 0


def test_top_k_rows_applies_partial_limit_before_shuffle(spark, rows):
    df = spark.createDataFrame(rows)
    order_by = [desc("value"), "id"]
    expected = sorted(
        rows.sort_values(["value", "id"], ascending=[False, True])
        .groupby("key", dropna=False)
        .head(2)
        .id
    )
    top_df = top_k_rows(df, order_by, 2, by="key")
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()
    assert values(top_df, "id") == expected
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}):
        assert values(top_k_rows(df, order_by, 2, by="key"), "id") == expected


def test_frequency_ties_are_broken_by_smallest_value(table):
    df = table("value string", "b", "a", "c", "c", "a", None, None, None)
    assert values(top_k_levels(df, "value", 1)) == [("a", 2)]
    assert values(group_mode(df, [], "value")) == ["a"]
