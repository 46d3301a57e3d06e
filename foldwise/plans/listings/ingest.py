"""Ingestion of raw listing files into a single typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from foldwise.functions.columns import UnmappedPolicy, recode
from foldwise.functions.numbers import clip
from foldwise.operators.checks import require_unique
from foldwise.operators.reshape import union_splits
from foldwise.plans import job
from foldwise.plans.listings.columns import CLASSES, ID, INTEREST, created_at
from foldwise.sources.json_tables import read_json_columns
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import get_table_schema
from foldwise.storage import store

# Without this cap, a few extreme price outliers would dominate training.
TRAINING_PRICE_CAP = 13_000


@job
def load_listing_files(
    spark: SparkSession, train_dir: str, test_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load column-oriented JSON files of labelled and unlabelled listings into the ``listings`` table.

    Ids are checked for uniqueness before the table is overwritten, so a bad batch leaves the existing table intact.
    """
    writer = OutputWriter(spark, "load_listing_files", output_dir)
    raw_listings = union_splits(
        read_json_columns(spark, train_dir, get_table_schema("listings")),
        read_json_columns(
            spark, test_dir, get_table_schema("listings", without=[INTEREST])
        ),
    )
    derived_cols = {
        "label": recode(
            INTEREST,
            {name: index for index, name in enumerate(CLASSES)},
            UnmappedPolicy.FAIL,
        ),
        "created_at": created_at(),
        "price": clip("price", high=when(col("split") == "train", TRAINING_PRICE_CAP)),
    }
    staged = store(raw_listings.withColumns(derived_cols))
    require_unique(staged, ID)
    return writer.table("listings", staged).select(
        ID,
        "split",
        "label",
        "created_at",
        "price",
        "manager_id",
        "bathrooms",
        "description",
        "features",
        "photos",
    )
