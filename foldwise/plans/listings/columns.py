"""Shared definitions for listing jobs: source table, class labels, key columns and cross-validation folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, pmod, when

from foldwise.functions.dates import from_epoch_seconds, parse_timestamp
from foldwise.functions.text import normalize_text
from foldwise.sources.tables import read_table

ID = "listing_id"
INTEREST = "interest_level"
CLASSES = ("low", "medium", "high")
NUM_FOLDS = 5

# High-cardinality columns, keyed by feature name prefix.
KEYS = {
    "manager": "manager_id",
    "building": "building_id",
    "display": "display_address",
    "street": "street_address",
}
OWNER_KEYS = {prefix: KEYS[prefix] for prefix in ("manager", "building")}


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def created_at() -> Column:
    return parse_timestamp("created")


def photo_timestamp() -> Column:
    return from_epoch_seconds("time_stamp")


def is_above_low_interest() -> Column:
    """Return whether the interest level is above low, or null for unlabelled listings."""
    return col(INTEREST) != CLASSES[0]


def with_normalized_addresses(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {name: normalize_text(name) for name in ("display_address", "street_address")}
    )


def with_fold(listings: DataFrame) -> DataFrame:
    """Assign each labelled listing to a fold by its id modulo ``NUM_FOLDS``."""
    return listings.withColumn(
        "fold", when(isnotnull(INTEREST), pmod(ID, lit(NUM_FOLDS))).cast("int")
    )
