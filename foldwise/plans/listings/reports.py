"""Exploratory data analysis reports for listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    when,
)

from foldwise.functions import text
from foldwise.functions.dates import calendar_part
from foldwise.operators.joins import join_with_defaults, semi_join, drop_null_rows
from foldwise.operators.metrics import feature_auc
from foldwise.operators.ordering import top_k_levels, top_k_rows
from foldwise.operators.profiling import (
    GridAxis,
    class_shares,
    grid_density,
    histogram,
    split_drift,
    tail_profile,
)
from foldwise.operators.reshape import to_long, union_all
from foldwise.plans import job
from foldwise.plans.listings.columns import (
    ID,
    INTEREST,
    KEYS,
    created_at,
    is_above_low_interest,
    photo_timestamp,
    read_listings,
)
from foldwise.plans.listings.context import build_location_quantile_box
from foldwise.sources.tables import create_small_table

# Grid axes covering the city centre.
MAP_X = GridAxis("longitude", -74.02, -73.85, cells=200)
MAP_Y = GridAxis("latitude", 40.64, 40.86, cells=200)

DATE_KINDS = ("created", "image")


def _unpivot_dates(listings: DataFrame) -> DataFrame:
    """Unpivot each listing's creation date and photo date into separate rows, dropping null dates."""
    date_cols = dict(
        zip(DATE_KINDS, [created_at().cast("date"), photo_timestamp().cast("date")])
    )
    return drop_null_rows(
        to_long(listings, [INTEREST], date_cols, "date_kind", "date"), "date"
    )


@job
def listing_interest_report(
    spark: SparkSession, data_dir: str, n_managers: int = 10
) -> DataFrame:
    """Report the count and share of each interest level by date, month, weekday, hour, bedrooms and top manager."""
    labelled = drop_null_rows(read_listings(spark, data_dir), INTEREST)
    date_parts = {
        "date": "date",
        "month": "month",
        "weekday": "weekday_name",
        "hour": "hour",
    }
    buckets = {
        name: calendar_part(created_at(), part).cast("string")
        for name, part in date_parts.items()
    }
    buckets["bedrooms"] = coalesce(col("bedrooms").cast("string"), lit("NA"))
    top_manager_listings = semi_join(
        labelled, top_k_levels(labelled, "manager_id", n_managers), "manager_id"
    )
    unpivoted = union_all(
        to_long(df, [INTEREST], dimensions, "dimension", "bucket")
        for df, dimensions in [
            (labelled, buckets),
            (top_manager_listings, {"manager": "manager_id"}),
        ]
    )
    return class_shares(unpivoted, ["dimension", "bucket"], INTEREST).withColumnRenamed(
        "group_total", "bucket_total"
    )


@job
def listing_key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the long tail of each high-cardinality key: the share of rare values at several frequency thresholds."""
    profile = tail_profile(
        read_listings(spark, data_dir), list(KEYS.values()), [2, 10, 50, 100, 500]
    )
    return profile.withColumnRenamed("column_name", "key_name")


@job
def listing_top_phrases(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Return the ``k`` most frequent amenity tags and display addresses."""
    unpivoted = to_long(
        read_listings(spark, data_dir),
        [],
        {"tag": "features", "address": array("display_address")},
        "kind",
        "texts",
    )
    exploded = unpivoted.select("kind", explode("texts").alias("raw"))
    phrases = exploded.withColumn(
        "phrase", text.to_underscore_token(text.strip("raw"))
    ).filter(col("phrase") != "")
    return top_k_levels(phrases, "phrase", k, by="kind").select(
        "kind", "place", "phrase", "n"
    )


@job
def listing_extreme_points(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Return the ``k`` outermost listings in each compass direction, to help detect invalid coordinates."""
    axes = {
        "north": "latitude",
        "south": "latitude",
        "east": "longitude",
        "west": "longitude",
    }
    points = drop_null_rows(
        to_long(read_listings(spark, data_dir), [ID], axes, "direction", "coordinate"),
        "coordinate",
    )
    sort_key = when(
        col("direction").isin("north", "east"), -col("coordinate")
    ).otherwise(col("coordinate"))
    return top_k_rows(points, [sort_key, ID], k, by="direction").select(
        "direction", "place", ID, "coordinate"
    )


@job
def listing_price_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute an equal-width price histogram, with outliers capped at the 99th percentile."""
    return histogram(read_listings(spark, data_dir), "price", bins, upper_quantile=0.99)


@job
def listing_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per cell of a grid covering the city centre."""
    return grid_density(read_listings(spark, data_dir), MAP_X, MAP_Y)


@job
def listing_top_manager_map(
    spark: SparkSession, data_dir: str, n_managers: int = 10
) -> DataFrame:
    """Remove coordinate outliers from all listings, then return the listing locations of the top managers by count."""
    listings = read_listings(spark, data_dir).select(
        ID, "manager_id", "latitude", "longitude"
    )
    inliers = (
        build_location_quantile_box()
        .fit(listings)
        .transform(listings)
        .filter("in_core")
        .drop("in_core")
    )
    return semi_join(
        inliers, top_k_levels(inliers, "manager_id", n_managers), "manager_id"
    )


@job
def split_drift_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the date distributions of labelled and unlabelled listings, overall and by thirds."""
    return split_drift(
        _unpivot_dates(read_listings(spark, data_dir)),
        "date_kind",
        "date",
        isnotnull(INTEREST),
    )


@job
def date_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the daily listing count and positive rate to screen for predictive power or leakage."""
    labelled = _unpivot_dates(drop_null_rows(read_listings(spark, data_dir), INTEREST))
    outcomes = class_shares(
        labelled.withColumn("outcome", is_above_low_interest()),
        ["date_kind", "date"],
        "outcome",
    )
    n_positive = when(col("outcome"), col("n")).otherwise(col("group_total") - col("n"))
    feature_exprs = {
        "count": col("group_total"),
        "rate": n_positive / col("group_total"),
    }
    auc_df = feature_auc(
        outcomes, col("outcome"), feature_exprs, by="date_kind", weight="n"
    )
    auc_df = auc_df.withColumn("feature", concat_ws("_", "date_kind", "feature")).drop(
        "date_kind"
    )
    feature_names = create_small_table(
        spark,
        [[f"{kind}_{name}"] for kind in DATE_KINDS for name in feature_exprs],
        "feature string",
    )
    return join_with_defaults(
        feature_names, auc_df, "feature", defaults={"n_positive": 0, "n_negative": 0}
    )
