"""Profiling and gap-filling jobs for the customer panel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, lpad, month
from pyspark.sql.types import StringType

from foldwise.functions.dates import calendar_part, date_from_month_index
from foldwise.functions.itemsets import basket_size
from foldwise.operators.cleaning import deduplicate, fill_random
from foldwise.operators.joins import anti_join
from foldwise.operators.panel import HELD, MONTH, fill_gaps
from foldwise.operators.profiling import group_sizes, count_key_overlap, value_counts
from foldwise.operators.reshape import column_names, to_long, union_all
from foldwise.plans import job
from foldwise.plans.bank.snapshots import (
    ALL_PRODUCTS,
    CUSTOMER,
    DATE,
    KEYS,
    NUMBERS,
    SNAPSHOT_DAY,
    TEST_MONTH,
    before,
    holdings_panel,
    in_month,
    read_snapshots,
)
from foldwise.storage import store


@job
def bank_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values of all categorical columns to expose inconsistent spellings and missing-value markers."""
    snapshots = read_snapshots(spark, data_dir)
    return value_counts(
        snapshots, column_names(snapshots, StringType, exclude=NUMBERS)
    ).select(
        "column_name",
        coalesce("level", lit("")).alias("level_text"),
        isnull("level").alias("is_null"),
        "n",
        "share",
        "n_levels",
    )


@job
def bank_panel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the train/test customer overlap and the training row counts per customer, month and product."""
    panel = store(
        holdings_panel(read_snapshots(spark, data_dir), ALL_PRODUCTS, "fecha_alta")
    )
    train = panel.filter(~in_month(TEST_MONTH))
    month_keys = {
        section: coalesce(
            lpad(calendar_part(date_col, "month_key").cast("string"), 6, "0"), lit("NA")
        )
        for section, date_col in {"month": DATE, "join_month": "fecha_alta"}.items()
    }
    product_counts = (
        train.agg(*map(F.sum, ALL_PRODUCTS.flags(HELD).values()))
        .toDF(*ALL_PRODUCTS.items)
        .fillna(0)
    )
    sections = {
        "customers": count_key_overlap(panel, CUSTOMER, in_month(TEST_MONTH)),
        "snapshots": group_sizes(train, CUSTOMER)
        .select(col("size").cast("string"), "n_keys")
        .toDF("item", "n"),
        "product": product_counts.unpivot([], product_counts.columns, "item", "n"),
    }
    monthly_counts = (
        to_long(train, [], month_keys, "section", "item")
        .groupBy("section", "item")
        .agg(count("*").alias("n"))
    )
    return union_all(
        [
            monthly_counts,
            *[df.withColumn("section", lit(name)) for name, df in sections.items()],
        ]
    )


@job
def bank_panel_gap_fill(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Fill gaps in each customer's monthly history, carrying holdings over the missing months.

    Customers without a join date get a random join month that is reproducible for a given ``seed``.
    """
    history = read_snapshots(spark, data_dir).filter(before(TEST_MONTH))
    join_month = month(F.min("fecha_alta").over(Window.partitionBy(CUSTOMER)))
    panel = holdings_panel(history, ALL_PRODUCTS, "fecha_alta").withColumn(
        "join_month", join_month
    )
    filled_panel = fill_gaps(
        fill_random(panel, "join_month", range(1, 13), CUSTOMER, seed),
        CUSTOMER,
        carry=["join_month"],
    )
    return filled_panel.select(
        CUSTOMER,
        date_from_month_index(MONTH, SNAPSHOT_DAY).alias(DATE),
        "observed",
        basket_size(HELD).alias("n_own"),
        ALL_PRODUCTS.names("filled").alias("products"),
        basket_size("filled").alias("n_products"),
        (col("filled") != col(HELD)).alias("carried"),
        "join_month",
    )


@job
def bank_departed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no snapshot in the test month, with the date and holdings of their latest snapshot."""
    snapshots = read_snapshots(spark, data_dir)
    history = snapshots.filter(before(TEST_MONTH)).select(
        *KEYS, ALL_PRODUCTS.pack().alias(HELD)
    )
    departed = anti_join(
        deduplicate(history, CUSTOMER, DATE, keep="last"),
        snapshots.filter(in_month(TEST_MONTH)),
        CUSTOMER,
    )
    return departed.select(
        CUSTOMER,
        col(DATE).alias("last_seen"),
        ALL_PRODUCTS.names(HELD).alias("products"),
    )
