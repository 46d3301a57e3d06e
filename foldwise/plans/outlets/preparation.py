"""Feature preparation and profiling for raw product-by-outlet data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, try_divide, when

from foldwise.concurrency import run_concurrently
from foldwise.functions.columns import UnmappedPolicy, recode
from foldwise.functions.text import prefix_category
from foldwise.operators.encoders.base import fit_encoders
from foldwise.operators.encoders.categories import LevelIndexer, OneHot
from foldwise.operators.encoders.groups import GroupImputer
from foldwise.operators.profiling import (
    cardinality_report,
    group_summary,
    missing_report,
)
from foldwise.plans import job
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import read_table
from foldwise.storage import store

TABLE = "outlet_products"
KEYS = ["item_identifier", "outlet_identifier"]
SALES_COLUMN = "item_outlet_sales"
SALES_YEAR = 2013

# Product family by identifier prefix, and canonical values for alternative fat content spellings.
ITEM_FAMILY_BY_PREFIX = {"FD": "Food", "DR": "Drinks", "NC": "Non-Consumable"}
FAT_CONTENT_ALIASES = {"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular"}

NUMERIC_FEATURES = [
    "item_mrp",
    "item_weight",
    "item_visibility",
    "visibility_ratio",
    "outlet_years",
]
CATEGORICAL_FEATURES = [
    "fat_content",
    "item_family",
    "outlet_identifier",
    "outlet_size",
    "outlet_type",
    "outlet_location_type",
]


def prepare_features(products: DataFrame) -> DataFrame:
    """Impute missing values by group and derive the ``NUMERIC_FEATURES`` and ``CATEGORICAL_FEATURES``."""
    imputers = [
        GroupImputer("item_weight", "item_identifier"),
        # A product on sale always occupies some shelf space, so treat 0 as missing.
        GroupImputer(
            "item_visibility",
            "item_identifier",
            sentinel=0.0,
            statistic="usual_visibility",
        ),
        GroupImputer("outlet_size", "outlet_type", "mode"),
    ]
    item_family = prefix_category("item_identifier", ITEM_FAMILY_BY_PREFIX)
    normalized_fat_content = recode(
        "item_fat_content", FAT_CONTENT_ALIASES, UnmappedPolicy.KEEP
    )
    fat_content = when(
        item_family == ITEM_FAMILY_BY_PREFIX["NC"], "Non-Edible"
    ).otherwise(normalized_fat_content)
    derived_cols = {
        "visibility_ratio": try_divide("item_visibility", "usual_visibility"),
        "outlet_years": SALES_YEAR - col("outlet_establishment_year"),
        "item_family": item_family,
        "fat_content": fat_content,
    }
    imputed = (
        fit_encoders(imputers, products).transform(products).withColumns(derived_cols)
    )
    return store(
        imputed.select(
            *dict.fromkeys(
                [*KEYS, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, SALES_COLUMN]
            )
        )
    )


@job
def outlet_sales_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, recode and encode product-by-outlet rows.

    Reports missing values before and after imputation, and exports one-hot encoded ``train`` and ``test`` sets.
    """
    writer = OutputWriter(spark, "outlet_sales_preparation", output_dir)
    products = read_table(spark, data_dir, TABLE)
    prepared, outlet_indexer = run_concurrently(
        spark,
        lambda: prepare_features(products),
        lambda: LevelIndexer("outlet_identifier", "outlet").fit(products),
    )
    indexed = outlet_indexer.transform(prepared).drop("outlet_level")
    run_concurrently(
        spark,
        lambda: writer.report("missing_before", missing_report(products)),
        lambda: writer.report("missing_after", missing_report(prepared)),
        lambda: writer.train_and_test_csv(
            OneHot(CATEGORICAL_FEATURES).fit(prepared).transform(indexed), SALES_COLUMN
        ),
    )
    return indexed.select(
        *KEYS,
        when(isnull(SALES_COLUMN), "test").otherwise("train").alias("split"),
        "item_weight",
        "item_visibility",
        "visibility_ratio",
        "outlet_size",
        "item_family",
        "fat_content",
        "outlet_years",
        col("outlet_code").cast("int"),
    )


@job
def outlet_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type, cardinality and missing values, to distinguish categories, ids and measures."""
    return cardinality_report(read_table(spark, data_dir, TABLE))


@job
def outlet_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales and the most common size per outlet type, to see whether any types could be merged."""
    summary = group_summary(
        read_table(spark, data_dir, TABLE), "outlet_type", SALES_COLUMN, "outlet_size"
    )
    return summary.toDF(
        "outlet_type",
        "n_rows",
        "n_labelled",
        "total_sales",
        "mean_sales",
        "median_sales",
        "usual_size",
    )
