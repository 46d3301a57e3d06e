"""Jobs that predict whether an installed app is active during an event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, lit, xxhash64

from foldwise.concurrency import run_concurrently
from foldwise.functions.columns import alias_columns
from foldwise.functions.dates import calendar_part, calendar_parts
from foldwise.functions.numbers import is_divisible
from foldwise.functions.text import cross_key, extract_trailing_code
from foldwise.learning.learners import Logistic
from foldwise.learning.matrices import (
    WEIGHT_COL,
    store_with_sparse_features,
    with_class_label,
)
from foldwise.learning.training import (
    SPLIT_COL,
    TEST,
    PhaseModels,
    prepare_training_data,
    with_split,
)
from foldwise.operators.encoders.base import fit_encoders
from foldwise.operators.encoders.categories import LevelIndexer
from foldwise.operators.joins import join_lookup, derive_per_key
from foldwise.plans import job
from foldwise.plans.devices.bags import DEVICE_ID, read_phones
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import read_table
from foldwise.storage import store

KEYS = ["event_id", "app_id"]
NUMERIC_COLUMNS = ("event_year", "event_month", "event_day", "is_weekend", "model_code")
CODES = ("brand_index", "phone_index", "app_code")
SINGLETON_LEVEL = "9999999"

OUTCOME_MODEL = Logistic(c=0.1)


def _build_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    def build_phone_features(devices: DataFrame) -> DataFrame:
        phones = store(
            join_lookup(devices, read_phones(spark, data_dir), DEVICE_ID).select(
                DEVICE_ID,
                "weight",
                extract_trailing_code("device_model").alias("model_code"),
                cross_key(["phone_brand"], null_marker="NA").alias("brand"),
                cross_key(["phone_brand", "device_model"], null_marker="NA").alias(
                    "phone"
                ),
            )
        )
        indexers = [
            LevelIndexer(
                name, name, pool_below=2, pooled=SINGLETON_LEVEL, weight="weight"
            )
            for name in ("brand", "phone")
        ]
        fitted_indexers = fit_encoders(indexers, phones)
        n_brands = fitted_indexers.states[0].select(F.max("brand_code") + 1).scalar()
        return fitted_indexers.transform(phones).select(
            DEVICE_ID,
            "model_code",
            col("brand_level").alias("brand"),
            col("phone_level").alias("phone"),
            col("brand_code").cast("int").alias("brand_index"),
            (col("phone_code") + n_brands).cast("int").alias("phone_index"),
        )

    calendar_features = {
        **calendar_parts("event_time", ["year", "month", "day"], "event_"),
        "is_weekend": calendar_part("event_time", "weekend"),
    }
    events = read_table(spark, data_dir, "device_events").select(
        "event_id", DEVICE_ID, *alias_columns(calendar_features)
    )
    return derive_per_key(events, DEVICE_ID, build_phone_features)


@job
def activity_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to phones, parse the model number, pool singleton categories and assign one-hot indices."""
    return _build_event_features(spark, data_dir).drop(DEVICE_ID)


@job
def activity_outcome_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    logistic: Logistic = OUTCOME_MODEL,
) -> DataFrame:
    """Predict whether an app is active using logistic regression on one-hot app, brand and phone features.

    The holdout is split by device (ids divisible by 5), because rows from the same device are too correlated
    to validate independently. Rows with identical features and label are aggregated into one weighted row,
    which leaves the objective unchanged. The cost of a training iteration then scales with the number of
    distinct day, phone and app combinations rather than with the size of the log.
    """
    writer = OutputWriter(spark, "activity_outcome_model", output_dir)
    app_events = read_table(spark, data_dir, "app_events")
    events, app_indexer = run_concurrently(
        spark,
        lambda: store(_build_event_features(spark, data_dir)),
        lambda: LevelIndexer("app_id", "app").fit(app_events),
    )
    app_offset = (
        len(NUMERIC_COLUMNS)
        + events.agg(coalesce(F.max("phone_index") + 1, lit(0))).first()[0]
    )
    n_features = app_offset + app_indexer.states[0].count()
    one_hot_indices = [
        col("brand_index") + len(NUMERIC_COLUMNS),
        col("phone_index") + len(NUMERIC_COLUMNS),
        col("app_code") + app_offset,
    ]
    indices = array(*map(lit, range(len(NUMERIC_COLUMNS))), *one_hot_indices)
    values = array(*NUMERIC_COLUMNS, *[lit(1)] * len(one_hot_indices))

    activities = app_events.groupBy(*KEYS).agg(bool_or("is_active").alias("active"))
    activities = with_split(
        app_indexer.transform(join_lookup(activities, events, "event_id", "inner")),
        "active",
        is_divisible(DEVICE_ID, 5),
    )
    activities = store(
        activities.select(*KEYS, SPLIT_COL, "active", *NUMERIC_COLUMNS, *CODES)
    )

    def build_model_input(df: DataFrame, *keep_cols: str) -> DataFrame:
        return with_class_label(
            store_with_sparse_features(
                df, [*keep_cols, SPLIT_COL, "active"], n_features, indices, values
            ),
            "active",
            2,
        )

    group_cols = [SPLIT_COL, "active", *NUMERIC_COLUMNS, *CODES]
    weighted_df = (
        TEST.training(activities)
        .groupBy(*group_cols)
        .agg(count("*").cast("double").alias(WEIGHT_COL))
    )
    weighted_df = build_model_input(
        weighted_df.withColumn("kind", xxhash64(*group_cols)), "kind", WEIGHT_COL
    )
    train_df = prepare_training_data(
        weighted_df, "kind", cells_per_row=len(NUMERIC_COLUMNS) + len(one_hot_indices)
    )
    scoring_df = build_model_input(activities.filter(col(SPLIT_COL) != "train"), *KEYS)
    scored = PhaseModels.fit({"odds": logistic}, train_df).score(scoring_df)
    scored = writer.table(
        "predictions", scored.select(*KEYS, SPLIT_COL, col("odds")[1].alias("outcome"))
    )
    writer.csv("submission", TEST.scored(scored).drop(SPLIT_COL))
    return scored
