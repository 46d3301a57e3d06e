"""Activity counts over calendar windows, price indices and linear trends."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    datediff,
    get,
    isnotnull,
    lit,
    quarter,
    row_number,
    try_divide,
    unix_date,
    var_pop,
    when,
    year,
    zeroifnull,
)

from foldwise.functions.columns import ColumnLike, Names, as_names
from foldwise.operators.joins import join_with_defaults, drop_null_rows


def count_in_day_windows(
    df: DataFrame,
    date_col: str,
    by: Names = (),
    ahead: Mapping[str, int] | None = None,
    behind: Mapping[str, int] | None = None,
    fill_tail: bool = True,
) -> DataFrame:
    """Count each group's rows in rolling calendar-day windows around every date ``d`` present in the group.

    ``ahead`` maps output columns to ``n`` and counts ``d`` to ``d + n - 1``; ``behind`` counts ``d - n``
    to ``d``. A window that extends past the group's last date would undercount, so ``fill_tail``
    replaces its count with the mean count over the group's rows.
    """
    by, ahead, behind = as_names(by), ahead or {}, behind or {}
    daily_counts = (
        drop_null_rows(df, date_col)
        .groupBy(*by, date_col)
        .agg(F.count("*").alias("__n"))
    )
    # The windows run on daily aggregates, so a partition has at most one row per day regardless of group size.
    group_window = Window.partitionBy(*by)
    date_window = group_window.orderBy(unix_date(date_col))
    counts = daily_counts.withColumns(
        {
            **{
                name: F.sum("__n")
                .over(date_window.rangeBetween(0, n - 1))
                .cast("double")
                for name, n in ahead.items()
            },
            **{
                name: F.sum("__n").over(date_window.rangeBetween(-n, 0))
                for name, n in behind.items()
            },
        }
    )
    days_left = datediff(F.max(date_col).over(group_window), date_col) + 1
    n_rows = F.sum("__n").over(group_window)

    def fill_tail_with_mean(count: Column, n: int) -> Column:
        return when(
            days_left < n, F.sum(count * col("__n")).over(group_window) / n_rows
        ).otherwise(count)

    if fill_tail:
        counts = counts.withColumns(
            {name: fill_tail_with_mean(col(name), n) for name, n in ahead.items()}
        )
    return counts.drop("__n")


def with_group_counts(df: DataFrame, groups: Mapping[str, Names]) -> DataFrame:
    """Add a row count column for each set of grouping keys in ``groups``. Rows with a null key get 0."""
    result = df
    for name, columns in groups.items():
        counts = df.groupBy(*as_names(columns)).agg(F.count("*").alias(name))
        result = join_with_defaults(result, counts, columns, defaults={name: 0})
    return result


def rates_from_growth(growth_factors: Sequence[float]) -> list[float]:
    """Convert period-over-period growth factors to one index value per period, with the last period set to 1."""
    rates = [1.0]
    for factor in reversed(growth_factors):
        rates.append(rates[-1] / factor)
    return rates[::-1]


def quarterly_rate(
    date: ColumnLike, base_date: dt.date, growth_factors: Sequence[float]
) -> Column:
    """Return the index value for the date's quarter, or 1 if out of range. ``growth_factors`` ends at the base quarter."""
    rates = rates_from_growth(growth_factors)
    quarters_after_base = (
        (year(date) - base_date.year) * 4 + quarter(date) - (base_date.month + 2) // 3
    )
    return coalesce(
        get(lit(rates), quarters_after_base + len(growth_factors)), lit(1.0)
    )


def with_time_steps(df: DataFrame, series_keys: Names, period_col: str) -> DataFrame:
    """Add the zero-based period index ``step`` and the series length ``n_steps``. Expects one row per series and period."""
    window = Window.partitionBy(*as_names(series_keys))
    return df.withColumns(
        {
            "step": row_number().over(window.orderBy(period_col)) - 1,
            "n_steps": F.count("*").over(window),
        }
    )


def linear_trend(
    series_keys: Names, value: Column, fit_on: Column | None = None
) -> Column:
    """Return the fitted value from a per-series least-squares regression of ``value`` on ``step``.

    The slope is 0 for a single point. With ``fit_on``, the line is fitted on matching rows and evaluated on all rows.
    """
    window = Window.partitionBy(*as_names(series_keys))
    y = value if fit_on is None else when(fit_on, value)
    x = when(isnotnull(y), col("step"))
    slope = zeroifnull(
        try_divide(covar_pop(y, x).over(window), var_pop(x).over(window))
    )
    return avg(y).over(window) + slope * (col("step") - avg(x).over(window))
