"""Tests that the data held by a single task or the driver stays bounded as the table grows."""

from pyspark.sql.functions import col

from foldwise.operators import reshape
from foldwise.plans.tickets import child_features


def max_partition_rows(df) -> int:
    return df.rdd.glom().map(len).max()


def test_pivot_partition_count_scales_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(reshape, "_CELLS_PER_TASK", 300, raising=False)
    long_df = spark.range(2_000).selectExpr("id", "INT(id % 3) at", "1D n")
    wide_df = reshape.to_wide(long_df, ["id"], "at", "n", ["a", "b", "c"])
    assert (
        max_partition_rows(wide_df) < 200
        and wide_df.filter("a + b + c = 1").count() == 2_000
    )


def test_child_aggregation_has_bounded_partition_size(spark, table, monkeypatch):
    monkeypatch.setattr(child_features, "CHILDREN_PER_TASK", 100, raising=False)
    columns = dict.fromkeys(
        ["l_quantity", *child_features.FAMILY_CATEGORY_COLUMNS.values()],
        col("id") % 1.0,
    )
    children_df = (
        spark.range(0, 2_000, 1, 1)
        .withColumns(columns)
        .withColumnRenamed("id", child_features.PARENT_KEY)
    )
    cells_df = child_features._cells(
        children_df,
        table("family string, level string, position int", ("event", "0", 0)),
    )
    assert max_partition_rows(cells_df) < 200 and cells_df.count() == 2_000
