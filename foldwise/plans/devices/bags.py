"""Per-device feature extraction from phone and app logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, count, lit

from foldwise.concurrency import run_concurrently
from foldwise.functions.columns import ColumnLike
from foldwise.functions.text import cross_key
from foldwise.operators.bags import build_feature_bags, to_feature_rows
from foldwise.operators.cleaning import deduplicate
from foldwise.operators.joins import (
    join_lookup,
    count_entity_items,
    semi_join,
    roll_up_items,
    drop_null_rows,
)
from foldwise.operators.sampling import sample_rows
from foldwise.operators.selection import score_features, select_k_best
from foldwise.plans import job
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import read_table
from foldwise.storage import store

DEVICE_ID = "device_id"
DEMO_GROUP = "demo_group"


def read_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first record for each device. Gender and age are excluded because they would leak the target."""
    devices = read_table(spark, data_dir, "devices").select(
        DEVICE_ID, "line_no", "phone_brand", "device_model", DEMO_GROUP
    )
    return deduplicate(devices, DEVICE_ID, "line_no").drop("line_no")


def _read_device_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    app_events, events = (
        read_table(spark, data_dir, name) for name in ("app_events", "device_events")
    )
    return count_entity_items(app_events, events, "event_id", DEVICE_ID, "app_id")


def read_phones_and_attributes(
    spark: SparkSession,
    data_dir: str,
    model: ColumnLike | None = None,
    label: str = "label_id",
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the phones and a ``device_id, value`` table for each attribute: brand, model, app and app ``label``.

    Model names are not unique across brands, so by default a model is qualified by its brand.
    """
    phones, apps = run_concurrently(
        spark,
        lambda: store(read_phones(spark, data_dir)),
        lambda: store(_read_device_apps(spark, data_dir)),
    )
    apps = semi_join(apps, phones, DEVICE_ID)
    labels = roll_up_items(
        apps, read_table(spark, data_dir, "app_labels"), DEVICE_ID, "app_id", label
    )
    model = cross_key(["phone_brand", "device_model"]) if model is None else model
    attributes = {
        "brand": phones.select(DEVICE_ID, "phone_brand"),
        "model": phones.select(DEVICE_ID, model),
        "app": apps.select(DEVICE_ID, "app_id"),
        "label": labels.select(DEVICE_ID, label),
    }
    return phones, {
        name: df.toDF(DEVICE_ID, "value") for name, df in attributes.items()
    }


@job
def device_feature_bags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join phones, events, apps and labels into one sparse feature bag per device, and save the bags and feature index."""
    writer = OutputWriter(spark, "device_feature_bags", output_dir)
    phones, attributes = read_phones_and_attributes(spark, data_dir)
    bags = build_feature_bags(
        phones.select(DEVICE_ID), attributes, keep_in=writer.path("numbering")
    )
    named_bags = bags.with_names().toDF(DEVICE_ID, "features", "feature_indices")
    return writer.table("bags", named_bags.withColumn("n_columns", lit(bags.width)))


@job
def device_feature_selection(
    spark: SparkSession, data_dir: str, k: int = 11_155
) -> DataFrame:
    """Score device features against the demographic group by chi-squared and ANOVA F, and select the ``k`` best."""
    phones, attributes = read_phones_and_attributes(spark, data_dir)
    scores = score_features(
        to_feature_rows(attributes, DEVICE_ID),
        drop_null_rows(phones, DEMO_GROUP),
        DEVICE_ID,
        DEMO_GROUP,
    )
    return select_k_best(scores, "chi2", k)


@job
def device_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join device events to apps and their labels, and count the apps and app event records per device and label."""
    counts = roll_up_items(
        _read_device_apps(spark, data_dir),
        read_table(spark, data_dir, "app_labels"),
        DEVICE_ID,
        "app_id",
        "label_id",
    )
    return counts.withColumnRenamed("n_items", "n_apps")


@job
def approximate_app_reach(
    spark: SparkSession, data_dir: str, relative_error: float = 0.02
) -> DataFrame:
    """Estimate the number of distinct devices per app, to size and prune the sparse feature space.

    Each task shuffles one fixed-size HyperLogLog sketch per app regardless of the number of devices.
    Duplicate rows and row order do not affect the sketch.
    """
    events = read_table(spark, data_dir, "device_events").select("event_id", DEVICE_ID)
    app_events = join_lookup(
        read_table(spark, data_dir, "app_events"), events, "event_id", "inner"
    )
    return app_events.groupBy("app_id").agg(
        count("*").alias("n_records"),
        approx_count_distinct(DEVICE_ID, relative_error).alias("n_devices"),
    )


@job
def event_location_sample(
    spark: SparkSession, data_dir: str, size: int = 100_000, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, randomly ordered sample of event locations for plotting on a map."""
    locations = read_table(spark, data_dir, "device_events").select(
        "event_id", DEVICE_ID, "longitude", "latitude"
    )
    sampled = sample_rows(locations, "event_id", size, seed)
    return sampled.select(
        "event_id", col("draw_no").cast("int"), DEVICE_ID, "longitude", "latitude"
    )
