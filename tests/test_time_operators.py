import datetime as dt

import numpy as np
import pytest
from pyspark.sql.functions import col
from foldwise.operators import timeseries
from tests.support import values


def test_day_window_counts_fill_tail_with_row_weighted_mean(table):
    days_df = table("day date", *[dt.date(2020, 1, day) for day in (1, 1, 2, 4)])
    assert values(
        timeseries.count_in_day_windows(
            days_df, "day", ahead={"n": 2}, fill_tail=False
        ),
        "n",
    ) == [3, 1, 1]
    counts_df = timeseries.count_in_day_windows(
        days_df, "day", ahead={"coming": 2}, behind={"past": 1}
    )
    assert values(counts_df, "coming", "past") == [(3, 2), (1, 3), (2, 1)]


def test_quarterly_rate_compounds_backward_from_base_quarter(table):
    days_df = table(
        "day date",
        dt.date(2019, 9, 30),
        dt.date(2019, 12, 31),
        dt.date(2020, 1, 1),
        dt.date(2020, 4, 1),
        dt.date(2020, 7, 1),
    )
    rates_df = days_df.withColumn(
        "rate", timeseries.quarterly_rate("day", dt.date(2020, 6, 30), [2.0, 0.8])
    )
    assert values(rates_df, "rate") == [1, 0.625, 1.25, 1, 1]


def test_linear_trend_extrapolates_beyond_fitted_steps(table):
    series_df = table(
        "period int, store int, n double",
        (1, 1, 1.0),
        (5, 1, 4.0),
        (6, 1, 4.0),
        (7, 1, 900.0),
        (8, 2, 3.0),
    )
    trend = timeseries.linear_trend("store", col("n"), fit_on=col("step") < 3)
    expected = [*np.polyval(np.polyfit([0, 1, 2], [1, 4, 4], 1), range(4)), 3]
    assert values(
        timeseries.with_time_steps(series_df, "store", "period").withColumn(
            "trend", trend
        ),
        "trend",
    ) == pytest.approx(expected)
