"""Exact and approximate distribution statistics per group.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This module first
aggregates rows to a count per value, then locates the requested ranks with a distributed running total.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    percentile_approx,
    struct,
)

from foldwise.functions.columns import ColumnLike, Names, as_column, as_names
from foldwise.operators.ordering import with_running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _cumulative_distribution(
    df: DataFrame, by: Sequence[str], value: ColumnLike, weight: str | None = None
) -> DataFrame:
    """Count rows per group and non-null ``value`` as ``n``, with the preceding count ``before`` and group ``total``."""
    counts_df = (
        df.filter(isnotnull(value))
        .groupBy(*by, as_column(value).alias("value"))
        .agg((F.sum(weight) if weight else count("*")).alias("n"))
    )
    return with_running_total(counts_df, by, ["value"], "n")


def _quantile_bounds_sql(fraction: float) -> list[str]:
    """Build the SQL aggregates ``lower, upper, offset, scale`` used to interpolate a quantile.

    The quantile lies ``offset / scale`` of the way from ``lower`` to ``upper``. Ranks use integer
    arithmetic, so a quantile that falls on an observed value equals that value exactly.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"A quantile's fraction lies between 0 and 1, unlike {fraction}."
        )
    numerator, scale = Fraction(fraction).limit_denominator(100_000).as_integer_ratio()
    scaled_rank = f"(total - 1) * {numerator}"
    return [
        f"max(IF(before * {scale} <= {scaled_rank}, value, NULL))",
        f"max(IF((before - 1) * {scale} < {scaled_rank}, value, NULL))",
        f"(max(total) - 1) * {numerator} % {scale}",
        str(scale),
    ]


def _interpolated_quantile(fraction: float) -> Column:
    lower, upper, offset, scale = _quantile_bounds_sql(fraction)
    return expr(f"{lower} + (DOUBLE({upper}) - {lower}) * ({offset} / {scale})")


def exact_summary(
    df: DataFrame,
    by: Names,
    value: ColumnLike,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n, n_distinct, sum, mean, min, max`` and linearly interpolated ``quantiles`` per group.

    Groups with only null values are omitted. ``weight`` names a column of integer frequency weights:
    the number of rows each input row represents.
    """
    by = as_names(by)
    weighted_sum = F.sum(col("value").cast("double") * col("n"))
    return (
        _cumulative_distribution(df, by, value, weight)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_distinct"),
            weighted_sum.alias("sum"),
            (weighted_sum / F.sum("n")).alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            *[
                _interpolated_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            ],
        )
    )


def column_quantiles(
    df: DataFrame, columns: Names, fractions: Sequence[float]
) -> dict[str, list[Fraction]]:
    """Return each column's quantiles as exact rationals. Values must be finite; all-null columns are omitted."""
    long_df = df.unpivot([], as_names(columns), "column_name", "cell")
    bound_exprs = [
        expr(f"struct({', '.join(_quantile_bounds_sql(fraction))})")
        for fraction in fractions
    ]
    bounds_df = (
        _cumulative_distribution(long_df, ["column_name"], "cell")
        .groupBy("column_name")
        .agg(array(*bound_exprs))
    )
    return {
        name: [
            Fraction(lower)
            + (Fraction(upper) - Fraction(lower)) * Fraction(offset, scale)
            for lower, upper, offset, scale in bounds
        ]
        for name, bounds in bounds_df.collect()
    }


def approximate_quantiles(
    value: ColumnLike, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build one aggregate per quantile, each returning an observed value with relative rank error at most ``rank_error``.

    All quantiles share one mergeable sketch, configured with half the allowed error to leave headroom for merges.
    """
    percentiles = percentile_approx(
        value, list(quantiles.values()), round(2 / rank_error)
    )
    return [percentiles[index].alias(name) for index, name in enumerate(quantiles)]


def group_mode(
    df: DataFrame, by: Names, value: str, weight: str | None = None
) -> DataFrame:
    """Return each group's most frequent non-null value as ``mode``, choosing the smallest value on ties."""
    by = as_names(by)
    frequency = F.sum(weight) if weight else count("*")
    counts_df = (
        df.filter(isnotnull(value))
        .groupBy(*by, value)
        .agg((-frequency).alias("__rarity"))
    )
    return counts_df.groupBy(*by).agg(
        F.min(struct("__rarity", value))[value].alias("mode")
    )
