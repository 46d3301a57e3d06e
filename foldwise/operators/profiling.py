"""Data profiling reports: missing values, cardinality, distributions and train/test split balance."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    col,
    count_if,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    log10,
    map_from_arrays,
    row_number,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from foldwise.functions.columns import ColumnLike, Names, as_column, as_names, quoted
from foldwise.functions.numbers import integer_divide
from foldwise.operators.joins import join_tables, join_lookup, join_with_defaults
from foldwise.operators.metrics import correlation
from foldwise.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    column_quantiles,
    exact_summary,
    group_mode,
)
from foldwise.operators.reshape import to_long
from foldwise.sources.tables import create_small_table
from foldwise.storage import store


def _cells(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    """Unpivot to ``(column_name, cell)`` rows so that a single aggregation covers any number of columns."""
    return to_long(
        df,
        [],
        {name: expr(f"CAST({quoted(name)} AS {dtype})") for name in columns},
        "column_name",
        "cell",
    )


def _fill_missing_column_rows(
    report_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Ensure the report has a row for each of ``columns``, filling missing ``count_columns`` with zero."""
    names_df = create_small_table(
        report_df.sparkSession, [[name] for name in columns], "column_name string"
    )
    return join_with_defaults(
        names_df, report_df, "column_name", defaults=dict.fromkeys(count_columns, 0)
    )


def _cell_counts() -> list[Column]:
    return [F.count("cell").alias("n_values"), count_if(isnull("cell")).alias("n_null")]


def missing_report(df: DataFrame) -> DataFrame:
    """Compute the null count and null fraction of every column in a single pass."""
    non_null_counts = expr(
        "array(" + ", ".join(f"count({quoted(name)})" for name in df.columns) + ")"
    )
    totals_df = df.agg(
        F.count("*").alias("n_rows"),
        map_from_arrays(lit(df.columns), non_null_counts).alias("filled"),
    )
    n_null = col("n_rows") - col("n_values")
    return totals_df.select(
        "n_rows", explode("filled").alias("column_name", "n_values")
    ).select(
        "column_name",
        n_null.alias("n_null"),
        try_divide(n_null, "n_rows").alias("null_share"),
    )


def cardinality_report(df: DataFrame) -> DataFrame:
    """Report the data type, exact count of distinct non-null values and null count of every column."""
    counts_df = _cells(df, df.columns, "string").groupBy("column_name", "cell").count()
    report_df = counts_df.groupBy("column_name").agg(
        F.count("cell").alias("n_distinct"),
        F.sum(when(isnull("cell"), col("count"))).alias("n_null"),
    )
    dtypes_df = create_small_table(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    return join_with_defaults(
        dtypes_df, report_df, "column_name", defaults={"n_distinct": 0, "n_null": 0}
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, moments and exact quartiles, returning one row per numeric column."""
    long_df = _cells(df, columns, "double")
    moments_df = long_df.groupBy("column_name").agg(
        *_cell_counts(),
        avg(isnull("cell").cast("double")).alias("null_share"),
        avg("cell").alias("mean_value"),
        stddev_samp("cell").alias("std_value"),
    )
    quartiles_df = exact_summary(long_df, "column_name", "cell", QUARTILES)
    report_df = join_tables(
        [
            moments_df,
            quartiles_df.withColumnsRenamed({"min": "min_value", "max": "max_value"}),
        ],
        "column_name",
        "left",
    )
    return _fill_missing_column_rows(
        report_df, columns, ["n_values", "n_null", "n_distinct"]
    ).select(
        "column_name",
        "n_values",
        "n_null",
        "null_share",
        "n_distinct",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_approximately(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
    hll_precision: int = 14,
) -> DataFrame:
    """Compute exact counts plus approximate distinct counts and quantiles in one pass, shuffling only sketches.

    The relative standard error of the HyperLogLog distinct count is about ``2 ** (-hll_precision / 2)``.
    """
    value_hash = when(isnotnull("cell"), xxhash64("cell"))
    report_df = (
        _cells(df, columns, "double")
        .groupBy("column_name")
        .agg(
            *_cell_counts(),
            hll_sketch_estimate(hll_sketch_agg(value_hash, hll_precision)).alias(
                "n_distinct"
            ),
            *approximate_quantiles("cell", quantiles, rank_error),
        )
    )
    return _fill_missing_column_rows(
        report_df, columns, ["n_values", "n_null", "n_distinct"]
    )


def describe_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, earliest and latest dates and the span in days, returning one row per date column."""
    first_date = F.min("cell")
    last_date = F.max("cell")
    report_df = (
        _cells(df, columns, "date")
        .groupBy("column_name")
        .agg(
            *_cell_counts(),
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            datediff(last_date, first_date).alias("span_days"),
        )
    )
    return _fill_missing_column_rows(report_df, columns, ["n_values", "n_null"])


def group_summary(df: DataFrame, by: Names, value: str, category: str) -> DataFrame:
    """Compute per group: ``n_rows``; the count, sum, mean and exact median of ``value``; and the mode of ``category``."""
    by = as_names(by)
    counts_df = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.count(value).alias("n_values")
    )
    stats_df = exact_summary(df, by, value, {"median": 0.5}).select(
        *by, "sum", "mean", "median"
    )
    return join_lookup(
        join_lookup(counts_df, stats_df, by, nulls_match=True),
        group_mode(df, by, category),
        by,
        nulls_match=True,
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and ``share`` of each ``level`` per column, including null, and the column's ``n_levels``."""
    counts_df = store(
        _cells(df, columns, "string")
        .groupBy("column_name", col("cell").alias("level"))
        .agg(F.count("*").alias("n"))
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_levels")
    )
    # Safe to broadcast: the totals have one row per column.
    return counts_df.join(broadcast(totals_df), "column_name").select(
        "column_name",
        "level",
        "n",
        (col("n") / col("n_rows")).alias("share"),
        "n_levels",
    )


def class_shares(df: DataFrame, by: Names, label: str) -> DataFrame:
    """Compute the class distribution per group: each class's count ``n`` and its ``share`` of the ``group_total``."""
    by = as_names(by)
    counts_df = df.groupBy(*by, label).agg(F.count("*").alias("n"))
    group_total = F.sum("n").over(Window.partitionBy(*by))
    return counts_df.withColumn("group_total", group_total).withColumn(
        "share", col("n") / col("group_total")
    )


def group_sizes(df: DataFrame, key: Names, by: Names = ()) -> DataFrame:
    """Compute the group size distribution: the number of keys (``n_keys``) with exactly ``size`` rows."""
    by = as_names(by)
    sizes_df = df.groupBy(*by, *as_names(key)).agg(F.count("*").alias("size"))
    return sizes_df.groupBy(*by, "size").agg(F.count("*").alias("n_keys"))


def tail_profile(
    df: DataFrame, columns: Sequence[str], thresholds: Sequence[int]
) -> DataFrame:
    """Count, per column and threshold, the distinct non-null values whose frequency is below the threshold."""
    sizes_df = group_sizes(
        _cells(df, columns, "string").filter(isnotnull("cell")),
        "cell",
        by="column_name",
    )
    rare_counts = {
        f"below_{threshold}": F.sum(when(col("size") < threshold, col("n_keys")))
        for threshold in thresholds
    }
    report_df = sizes_df.groupBy("column_name").agg(
        F.sum("n_keys").alias("n_values"),
        *[count.alias(name) for name, count in rare_counts.items()],
    )
    counts_by_threshold = map_from_arrays(lit(list(thresholds)), array(*rare_counts))
    return (
        _fill_missing_column_rows(report_df, columns, ["n_values", *rare_counts])
        .select(
            "column_name",
            explode(counts_by_threshold).alias("threshold", "n_below"),
            "n_values",
        )
        .select(
            "column_name",
            "threshold",
            "n_values",
            "n_below",
            try_divide("n_below", "n_values").alias("share_below"),
        )
    )


def count_key_overlap(df: DataFrame, key: Names, is_test: Column) -> DataFrame:
    """Count the distinct keys in ``train``, ``test``, ``both``, ``train_only`` and ``test_only`` as ``(item, n)``."""
    membership_df = df.groupBy(*as_names(key)).agg(
        bool_or(~is_test).alias("train"), bool_or(is_test).alias("test")
    )
    in_train, in_test = col("train"), col("test")
    conditions = {
        "train": in_train,
        "test": in_test,
        "both": in_train & in_test,
        "train_only": in_train & ~in_test,
        "test_only": in_test & ~in_train,
    }
    counts_df = membership_df.agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return counts_df.unpivot([], list(conditions), "item", "n")


def histogram(
    df: DataFrame, column: str, n_bins: int, upper_quantile: float = 1
) -> DataFrame:
    """Count values in equal-width bins from the minimum to ``upper_quantile``; larger values go in the last bin.

    Empty bins are included, and values are compared with the bin edges using exact arithmetic.
    """
    bounds = column_quantiles(df, column, [0, upper_quantile]).get(column)
    edges = (
        [
            bounds[0] + (bounds[1] - bounds[0]) * step / n_bins
            for step in range(n_bins + 1)
        ]
        if bounds
        else []
    )
    bins_df = create_small_table(
        df.sparkSession,
        [
            (index, float(start), float(end))
            for index, (start, end) in enumerate(zip(edges, edges[1:]))
        ],
        "bin_no int, bin_start double, bin_end double",
    )
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    edge_indicators = [
        f"INT({quoted(column)} >= {_ceiling_literal(edge, is_integral)})"
        for edge in edges[1:-1]
    ]
    bin_no = expr(" + ".join(edge_indicators) or "0").alias("bin_no")
    counts_df = (
        df.filter(isnotnull(column)).groupBy(bin_no).agg(F.count("*").alias("n"))
    )
    return join_with_defaults(bins_df, counts_df, "bin_no", defaults={"n": 0})


def _ceiling_literal(edge: Fraction, is_integral: bool) -> str:
    """Return a SQL literal for the smallest integer or double greater than or equal to ``edge``."""
    if is_integral:
        return f"{math.ceil(edge)}L"
    nearest = float(edge)
    return f"{nearest if nearest >= edge else math.nextafter(nearest, math.inf)!r}D"


@dataclass(frozen=True)
class GridAxis:
    """A grid axis of ``cells`` equal-width cells spanning ``[low, high]``, over a column rounded to ``decimals``."""

    column: str
    low: float
    high: float
    cells: int
    decimals: int = 6

    def cell(self) -> Column:
        """Return the zero-based cell index, or null if out of range. Fixed-point arithmetic keeps the edges exact."""
        scale = 10**self.decimals
        low = round(self.low * scale)
        high = round(self.high * scale)
        scaled_value = F.round(col(self.column) * scale)
        cell_index = integer_divide(
            (scaled_value.cast("bigint") - low) * self.cells, high - low
        )
        return when(
            scaled_value.between(low, high), least(cell_index, lit(self.cells - 1))
        ).cast("int")

    def nearby(self) -> Column:
        """Return a range predicate, slightly wider than the axis, that can be pushed down to the scan."""
        margin = 10.0**-self.decimals
        return col(self.column).between(self.low - margin, self.high + margin)


def grid_density(df: DataFrame, x: GridAxis, y: GridAxis) -> DataFrame:
    """Compute the point count ``n`` and its base-10 logarithm for each non-empty cell of a spatial grid."""
    cells_df = df.filter(x.nearby() & y.nearby()).select(
        x.cell().alias("cell_x"), y.cell().alias("cell_y")
    )
    counts_df = cells_df.groupBy("cell_x", "cell_y").agg(F.count("*").alias("n"))
    return counts_df.dropna().withColumn("log_n", log10("n"))


def split_drift(
    df: DataFrame, by: Names, date: ColumnLike, is_train: Column
) -> DataFrame:
    """Correlate daily train and test row counts over ``all`` training dates and over each chronological third."""
    by = as_names(by)
    daily_counts_df = (
        df.filter(isnotnull(date))
        .groupBy(*by, as_column(date).alias("date"))
        .agg(count_if(is_train).alias("train"), count_if(~is_train).alias("test"))
        .filter(col("train") > 0)
    )
    # Window partitions stay small because they hold one row per calendar day.
    window = Window.partitionBy(*by)
    segment_size = integer_divide(F.count("*").over(window), 3)
    date_rank = row_number().over(window.orderBy("date"))
    segment = (
        when(date_rank <= segment_size, "first")
        .when(date_rank <= 2 * segment_size, "second")
        .otherwise("third")
    )
    return (
        daily_counts_df.withColumn("segment", segment)
        .withColumn("segment", explode(array("segment", lit("all"))))
        .groupBy(*by, "segment")
        .agg(
            F.count("*").alias("n_dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("train").alias("n_train"),
            F.sum("test").alias("n_test"),
            correlation("train", "test").alias("correlation"),
        )
    )
