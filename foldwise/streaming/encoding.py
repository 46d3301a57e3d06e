"""Apply saved encoders to a stream of listings."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.encoders.base import FittedEncoders, fit_encoders
from foldwise.operators.encoders.categories import CountEncoder
from foldwise.operators.encoders.targets import SmoothedTargetEncoder
from foldwise.operators.joins import drop_null_rows
from foldwise.plans import job
from foldwise.plans.listings.columns import ID, INTEREST, OWNER_KEYS, read_listings
from foldwise.sources.outputs import OutputWriter
from foldwise.streaming.sinks import (
    DEFAULT_BATCH_CONFIG,
    BatchConfig,
    append_stream,
    read_input_stream,
)


def _encode_listings(encoders: FittedEncoders, listings: DataFrame) -> DataFrame:
    return encoders.transform(listings).drop(*set(listings.columns) - {ID})


@job
def fit_listing_encoders(
    spark: SparkSession, data_dir: str, encoders_dir: str
) -> DataFrame:
    """Fit and save count and target encoders for managers and buildings. Return the labelled listings, encoded."""
    labelled = drop_null_rows(read_listings(spark, data_dir), INTEREST)
    encoders = [
        encoder
        for name, key in OWNER_KEYS.items()
        for encoder in (
            CountEncoder(key, f"{name}_count", salt=ID),
            SmoothedTargetEncoder(key, INTEREST, ["high"], f"{name}_mean", salt=ID),
        )
    ]
    return _encode_listings(
        fit_encoders(encoders, labelled, keep_in=encoders_dir), labelled
    )


@job
def encode_arriving_listings(
    spark: SparkSession,
    input_dir: str,
    encoders_dir: str,
    output_dir: str,
    batching: BatchConfig = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Encode new listings and append them to a table exactly once. The saved encoders are not modified."""
    writer = OutputWriter(spark, "encode_arriving_listings", output_dir)
    listings = read_input_stream(spark, input_dir, "listings", batching)
    return append_stream(
        _encode_listings(FittedEncoders.load_from(spark, encoders_dir), listings),
        writer,
        "encodings",
    )
