"""Row numbers, running totals and top-k lists for groups too large for one task.

A window function processes each group in a single task. These operators range-partition on the group
*and* the sort key instead, so a large group is spread across multiple tasks. The partitioned data is
materialized, which keeps the sampled range boundaries stable even if executors are lost later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from foldwise.functions.columns import ColumnLike, Names, as_names, sql_array
from foldwise.operators.joins import join_lookup
from foldwise.storage import store

_RANGE_COLUMN = "__range"
# Number of low bits in which monotonically_increasing_id() stores a row's index within its partition.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame, order: Sequence[ColumnLike], name: str, by: Names = ()
) -> DataFrame:
    """Add a zero-based row number within each ``by`` group, sorted by ``order``. The ordering should have no ties."""
    by = as_names(by)
    sort_keys = [*by, *order]
    local_index = monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    partitioned_df = store(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns({_RANGE_COLUMN: spark_partition_id(), name: local_index})
    )
    numbered_df = partitioned_df.withColumn(
        name, col(name) + _range_offset(partitioned_df)
    ).drop(_RANGE_COLUMN)
    if not by:
        return numbered_df
    group_offsets_df = store(numbered_df.groupBy(*by).agg(F.min(name).alias("__start")))
    return (
        join_lookup(numbered_df, group_offsets_df, by, nulls_match=True)
        .withColumn(name, col(name) - col("__start"))
        .drop("__start")
    )


def _range_offset(partitioned_df: DataFrame) -> Column:
    if len(partitioned_df.inputFiles()) <= 1:
        return lit(0)
    partition_sizes = dict(partitioned_df.groupBy(_RANGE_COLUMN).count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    return get(expr(sql_array(f"{offset}L" for offset in offsets)), _RANGE_COLUMN)


def with_running_total(
    df: DataFrame, by: Names, order: Sequence[ColumnLike], weight: str
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows as ``before``, and over the whole group as ``total``."""
    by = as_names(by)
    if not by:
        return with_running_total(
            df.withColumn("__all", lit(0)), "__all", order, weight
        ).drop("__all")
    partitioned_df = store(
        df.repartitionByRange(*by, *order).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )
    local_totals_df = partitioned_df.withColumns(
        _running_total_columns(weight, [*by, _RANGE_COLUMN], order)
    )
    if len(partitioned_df.inputFiles()) <= 1:
        return local_totals_df.drop(_RANGE_COLUMN)

    subtotals_df = partitioned_df.groupBy(*by, _RANGE_COLUMN).agg(
        F.sum(weight).alias("__slice")
    )
    running_totals = _running_total_columns("__slice", by, [_RANGE_COLUMN])
    # Only groups that span a partition boundary need correcting, so this averages under two rows per partition.
    corrections_df = (
        subtotals_df.withColumns(
            {"__before": running_totals["before"], "__total": running_totals["total"]}
        )
        .withColumn("__slices", count("*").over(Window.partitionBy(*by)))
        .filter(col("__slices") > 1)
        .select(*by, _RANGE_COLUMN, "__before", "__total")
    )
    corrected_columns = {
        "before": col("before") + zeroifnull("__before"),
        "total": coalesce("__total", "total"),
    }
    joined_df = join_lookup(
        local_totals_df,
        broadcast(corrections_df),
        [*by, _RANGE_COLUMN],
        nulls_match=True,
    )
    return joined_df.withColumns(corrected_columns).drop(
        _RANGE_COLUMN, "__before", "__total"
    )


def _running_total_columns(
    weight: str, by: Sequence[str], order: Sequence[ColumnLike]
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(*order)
    return {
        "before": F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - col(weight),
        "total": F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }


def top_k_rows(
    df: DataFrame, order: Sequence[ColumnLike], k: int, by: Names
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order``, with their one-based rank in ``place``."""
    by = as_names(by)
    if by and k < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Below this threshold, Spark limits each group to k rows per task before the shuffle.
        ranked_df = df.withColumn(
            "place", row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = with_row_number(df, order, "place", by).withColumn(
            "place", col("place") + 1
        )
    return ranked_df.filter(col("place") <= k).withColumn(
        "place", col("place").cast("int")
    )


def top_k_levels(df: DataFrame, column: str, k: int, by: Names = ()) -> DataFrame:
    """Return the ``k`` most frequent non-null values with their count ``n``, breaking ties by ascending value.

    With ``by``, return the top ``k`` per group, with their rank in ``place``.
    """
    counts_df = (
        df.filter(isnotnull(column))
        .groupBy(*as_names(by), column)
        .agg(count("*").alias("n"))
    )
    order = [desc("n"), column]
    return (
        top_k_rows(counts_df, order, k, by)
        if by
        else counts_df.orderBy(*order).limit(k)
    )
