"""Streaming aggregates per customer, client, device and day, independent of arrival order and batch boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    struct,
    zeroifnull,
)

from foldwise.concurrency import run_concurrently
from foldwise.operators.reshape import sorted_set, union_all
from foldwise.plans import job
from foldwise.plans.bank import snapshots as bank
from foldwise.plans.listings.columns import INTEREST, created_at, is_above_low_interest
from foldwise.plans.shop import transactions as shop
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import read_table
from foldwise.storage import bucketed
from foldwise.streaming.sinks import (
    DEFAULT_BATCH_CONFIG,
    BatchConfig,
    append_stream,
    read_input_stream,
    upsert_stream,
)


@job
def track_latest_holdings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    batching: BatchConfig = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Upsert each bank customer's latest known products. An older snapshot never overwrites a newer one."""
    writer = OutputWriter(spark, "track_latest_holdings", output_dir)
    snapshots = read_input_stream(spark, input_dir, bank.TABLE, batching)
    latest = (
        snapshots.filter(coalesce(*bank.ALL_PRODUCTS.items).isNotNull())
        .groupBy(bank.CUSTOMER)
        .agg(
            F.max(bank.DATE).alias(bank.DATE),
            max_by(bank.ALL_PRODUCTS.pack(), bank.DATE).alias("held"),
        )
    )
    holdings = latest.select(
        *bank.KEYS, bank.ALL_PRODUCTS.names("held").alias("products")
    )
    return upsert_stream(holdings, [bank.CUSTOMER], writer, "holdings", batching)


@job
def track_client_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    batching: BatchConfig = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Maintain each shop client's recency, frequency and spend. Rows with unparseable dates go to ``quarantine``."""
    writer = OutputWriter(spark, "track_client_profiles", output_dir)
    transactions = shop.with_date(
        read_input_stream(spark, input_dir, shop.TABLE, batching)
    )
    valid_df = transactions.filter(isnotnull(shop.DATE))
    # Count distinct stores by deduplicating (client, store) pairs. This keeps one small state entry per pair,
    # whereas a set per client would grow without bound for the walk-in account.
    first_visits = valid_df.select(
        "client_id", col("store_id").alias("new_store")
    ).dropDuplicates()
    profiles = (
        union_all([valid_df, first_visits])
        .groupBy("client_id")
        .agg(
            count("transaction_id").alias("n_transactions"),
            F.min(shop.DATE).alias("first_date"),
            F.max(shop.DATE).alias("last_date"),
            zeroifnull(F.sum("transaction_amount")).alias("total_amount"),
            avg("transaction_amount").alias("mean_amount"),
            count("new_store").alias("n_stores"),
            F.max(struct(shop.DATE, "transaction_id", "store_id"))["store_id"].alias(
                "last_store_id"
            ),
        )
    )
    profiles_table, _ = run_concurrently(
        spark,
        lambda: upsert_stream(profiles, ["client_id"], writer, "profiles", batching),
        lambda: append_stream(
            transactions.filter(isnull(shop.DATE)).drop(shop.DATE), writer, "quarantine"
        ),
    )
    return profiles_table


@job
def track_device_apps(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    output_dir: str,
    batching: BatchConfig = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Maintain each device's set of apps by joining incoming app records to the device events in ``data_dir``.

    The events are bucketed once per run, so each micro-batch shuffles only its own records.
    """
    writer = OutputWriter(spark, "track_device_apps", output_dir)
    events = read_table(spark, data_dir, "device_events").select(
        "event_id", "device_id", "event_time"
    )
    with bucketed(events, "event_id", batching.partitions(spark)) as bucketed_events:
        device_apps = (
            read_input_stream(spark, input_dir, "app_events", batching)
            .join(bucketed_events, "event_id")
            .groupBy("device_id")
            .agg(
                sorted_set("app_id").alias("app_ids"),
                F.max("event_time").alias("last_seen"),
            )
            .select(
                "device_id",
                "app_ids",
                array_size("app_ids").alias("n_apps"),
                "last_seen",
            )
        )
        return upsert_stream(device_apps, ["device_id"], writer, "bags", batching)


@job
def track_daily_interest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    batching: BatchConfig = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Monitor daily listing volume and outcome rate. A late-arriving listing updates the row for its creation date."""
    writer = OutputWriter(spark, "track_daily_interest", output_dir)
    daily_stats = (
        read_input_stream(spark, input_dir, "listings", batching)
        .groupBy(created_at().cast("date").alias("created_date"))
        .agg(
            count(INTEREST).alias("n_train"),
            count_if(isnull(INTEREST)).alias("n_test"),
            avg(is_above_low_interest().cast("double")).alias("outcome_rate"),
        )
    )
    return upsert_stream(daily_stats, ["created_date"], writer, "days", batching)
