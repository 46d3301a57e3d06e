"""Aggregate features computed across listings: by manager, by building and over competing listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from foldwise.operators.encoders.base import fit_encoders
from foldwise.operators.encoders.categories import FrequencyTiers, LevelIndexer
from foldwise.operators.encoders.groups import GroupRatio, GroupStats
from foldwise.operators.encoders.numeric import (
    BoxCox,
    QuantileBinner,
    QuantileRangeFlagger,
    Winsorizer,
)
from foldwise.operators.joins import join_lookup
from foldwise.operators.reshape import to_long
from foldwise.operators.timeseries import count_in_day_windows
from foldwise.plans import job
from foldwise.plans.listings.columns import (
    ID,
    KEYS,
    OWNER_KEYS,
    created_at,
    read_listings,
    with_normalized_addresses,
)
from foldwise.plans.listings.features import rooms
from foldwise.sources.outputs import OutputWriter
from foldwise.storage import store

# Maps each grouping column (None for all listings) to its output columns and their day windows.
COMPETITION_WINDOWS = {
    None: {
        "future_1": "next_1",
        "future_4": "next_4",
        "future_8": "next_8",
        "past_3": "last_3",
    },
    "bedrooms": {"future_bedrooms_1": "next_1", "future_bedrooms_3": "next_3"},
    "price_bin": {"future_price_1": "next_1", "future_price_3": "next_3"},
}
FORWARD_WINDOW_DAYS = {"next_1": 1, "next_3": 3, "next_4": 4, "next_8": 8}
BACKWARD_WINDOW_DAYS = {"last_3": 3}
COMPETITION_COUNT_COLUMNS = sorted(
    name for windows in COMPETITION_WINDOWS.values() for name in windows
)


def build_frequency_tiers(salt: str | None = None) -> list[FrequencyTiers]:
    return [
        FrequencyTiers(key, prefix, salt=salt) for prefix, key in OWNER_KEYS.items()
    ]


def with_price_per_room(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {"rooms": rooms(), "price_per_room": try_divide("price", rooms())}
    )


def build_manager_stats() -> GroupStats:
    """Build the per-manager statistics encoder, to be fitted on the output of :func:`with_price_per_room`."""
    aggregations = dict.fromkeys(
        ["price", "bedrooms", "bathrooms", "rooms", "price_per_room"],
        ("sum", "mean", "median"),
    )
    return GroupStats("manager_id", {**aggregations, ID: ("mean", "median")}, "man")


def build_level_indexers(seen_by: str | None = None) -> list[LevelIndexer]:
    """Build an indexer per key column. Values that occur only once are pooled, except for street addresses."""
    return [
        LevelIndexer(
            key, prefix, pool_below=1 if prefix == "street" else 2, seen_by=seen_by
        )
        for prefix, key in KEYS.items()
    ]


def build_location_quantile_box() -> QuantileRangeFlagger:
    return QuantileRangeFlagger(
        {"latitude": (0.005, 0.995), "longitude": (0.005, 0.995)}, "in_core"
    )


def with_competition_features(listings: DataFrame) -> DataFrame:
    """Add ``price_bin`` (the price quintile) and the ``COMPETITION_COUNT_COLUMNS``."""
    binned = QuantileBinner("price", "price_bin").fit(listings).transform(listings)
    enriched = binned.withColumn("date", created_at().cast("date"))
    # Unpivot so that all groupings are counted in a single pass over the listings.
    group_exprs = {
        str(group_col): (col(group_col) if group_col else lit(0)).cast("bigint")
        for group_col in COMPETITION_WINDOWS
    }
    unpivoted = to_long(enriched, ["date"], group_exprs, "shared", "level")
    counts = store(
        count_in_day_windows(
            unpivoted,
            "date",
            ["shared", "level"],
            FORWARD_WINDOW_DAYS,
            BACKWARD_WINDOW_DAYS,
        )
    )
    for group_col, windows in COMPETITION_WINDOWS.items():
        count_cols = [col(window).alias(name) for name, window in windows.items()]
        lookup = counts.filter(col("shared") == str(group_col)).select(
            "level", "date", *count_cols
        )
        enriched = join_lookup(
            enriched.withColumn("level", group_exprs[str(group_col)]),
            lookup,
            ["level", "date"],
        )
    return enriched.drop("level", "date")


@job
def listing_forward_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competing listings in forward and backward day windows: overall, by bedrooms and by price quintile."""
    return with_competition_features(read_listings(spark, data_dir)).select(
        ID, "price_bin", *COMPETITION_COUNT_COLUMNS
    )


@job
def listing_frequency_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listings whose manager or building is in the top 1 to 50 percent by listing count."""
    listings = read_listings(spark, data_dir).select(ID, *OWNER_KEYS.values())
    return (
        fit_encoders(build_frequency_tiers(salt=ID), listings)
        .transform(listings)
        .drop(*OWNER_KEYS.values())
    )


@job
def listing_manager_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join per-manager sums, means and exact medians to each listing."""
    listings = read_listings(spark, data_dir)
    return (
        build_manager_stats()
        .fit(with_price_per_room(listings))
        .transform(listings.select(ID, "manager_id"))
        .drop("manager_id")
    )


@job
def listing_category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode high-cardinality columns as dense indices, in sorted and first-seen order, and save the mappings."""
    writer = OutputWriter(spark, "listing_category_codes", output_dir)
    listings = with_normalized_addresses(read_listings(spark, data_dir))
    indexers = build_level_indexers(seen_by=ID)
    encoded = fit_encoders(
        indexers, listings, keep_in=writer.path("encoders")
    ).transform(listings)
    return encoded.select(
        ID, *[f"{prefix}_{suffix}" for suffix in ("code", "seen") for prefix in KEYS]
    )


@job
def listing_relative_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each listing's price to the mean price for its manager, building and bedroom count."""
    listings = read_listings(spark, data_dir)
    encoders = [
        GroupRatio("price", key, f"price_to_{name}")
        for name, key in {**OWNER_KEYS, "bedrooms": "bedrooms"}.items()
    ]
    return (
        fit_encoders(encoders, listings)
        .transform(listings)
        .select(ID, *[encoder.output for encoder in encoders])
    )


@job
def listing_outlier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize prices and coordinates, and flag the listings inside the quantile bounding box."""
    listings = read_listings(spark, data_dir).select(
        ID, "price", "latitude", "longitude"
    )
    winsorizer = Winsorizer(
        {"price": (None, 0.99), "latitude": (0.01, 0.99), "longitude": (0.01, 0.99)}
    )
    return fit_encoders(
        [build_location_quantile_box(), winsorizer], listings
    ).transform(listings)


@job
def listing_price_box_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make prices approximately normal with a Box-Cox transform fitted by maximum likelihood."""
    prices = read_listings(spark, data_dir).select(ID, "price")
    return BoxCox("price", "bc_price").fit(prices).transform(prices)
