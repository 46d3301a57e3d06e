"""Trend and seasonality of monthly transaction counts per store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, ln, trunc, when

from foldwise.functions.columns import alias_columns
from foldwise.functions.dates import calendar_parts
from foldwise.functions.numbers import integer_divide
from foldwise.learning.learners import RandomForest
from foldwise.learning.matrices import TreeFeatures, with_regression_label
from foldwise.learning.models import predict
from foldwise.learning.training import prepare_training_data
from foldwise.operators.metrics import r_squared
from foldwise.operators.timeseries import linear_trend, with_time_steps
from foldwise.plans import job
from foldwise.plans.shop.transactions import DATE, dated_transactions
from foldwise.storage import store

KEYS = ["store_id", "month_start"]
# Chronological split: the first 110/144 of each series is used for training.
TRAINING_MONTHS, OUT_OF_MONTHS = 110, 144

SEASONAL_MODEL = RandomForest(trees=100, depth=6, min_leaf=2, column_share=1.0)


def _monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    grouped = dated_transactions(spark, data_dir).groupBy(
        "store_id", trunc(DATE, "month").alias("month_start")
    )
    return with_time_steps(
        grouped.agg(count("*").alias("n")), "store_id", "month_start"
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) <= 1e-9, 0.0).otherwise(value)


@job
def monthly_series_detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the linear trend from each store's monthly series, on both the raw and log scales."""
    trends = {
        "trend": linear_trend("store_id", col("n")),
        "log_trend": linear_trend("store_id", ln("n")),
    }
    components = {
        "trend": col("trend"),
        "residual": col("n") - col("trend"),
        "log_trend": col("log_trend"),
        "log_residual": ln("n") - col("log_trend"),
    }
    output_cols = {
        name: _zero_if_negligible(value) for name, value in components.items()
    }
    return (
        _monthly_counts(spark, data_dir)
        .withColumns(trends)
        .select(*KEYS, "step", "n", *alias_columns(output_cols))
    )


@job
def monthly_series_forecast(
    spark: SparkSession, data_dir: str, forest: RandomForest = SEASONAL_MODEL
) -> DataFrame:
    """Forecast the final months of each store's series from a per-store log trend and a global seasonal model.

    Forecast months are held out when fitting both the trend and the forest. ``r2`` is computed per store.
    """
    n_training = integer_divide(col("n_steps") * TRAINING_MONTHS, OUT_OF_MONTHS)
    series = store(
        _monthly_counts(spark, data_dir)
        .filter(n_training >= 2)
        .withColumn("is_training", col("step") < n_training)
        .withColumn(
            "log_trend", linear_trend("store_id", ln("n"), fit_on=col("is_training"))
        )
        .withColumns(calendar_parts("month_start", ["month", "year"]))
    )
    model_input = TreeFeatures(["month", "year"]).fit(series).transform(series)
    model_input = with_regression_label(
        model_input, when(col("is_training"), ln("n") - col("log_trend"))
    )
    scored = predict(
        forest.fit(prepare_training_data(model_input, KEYS)),
        model_input.filter(~col("is_training")),
    )
    forecasts = store(
        scored.select(
            *KEYS, "n", exp(col("log_trend") + col("prediction")).alias("forecast")
        )
    )
    return forecasts.join(
        forecasts.groupBy("store_id").agg(r_squared("n", "forecast").alias("r2")),
        "store_id",
    )
