"""Equi-joins that handle data skew from hot keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from foldwise.functions.columns import ColumnLike, Names, as_column, as_names
from foldwise.storage import store


def drop_null_rows(df: DataFrame, columns: Names) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return reduce(DataFrame.where, map(isnotnull, as_names(columns)), df)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Names,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on the given join keys.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle, which is not
    the case for a lookup table just aggregated on the join key. Null-safe equality gives the join its
    own partitioning, so skew handling applies regardless of upstream or downstream operations.

    With no join keys, ``lookup_df`` must be a single row of global values, which is added to every row.
    """
    keys = as_names(on)
    if not keys:
        return (
            df.withColumn("__lookup", lookup_df.select(struct("*")).scalar())
            .select("*", "__lookup.*")
            .drop("__lookup")
        )
    key_aliases = {key: f"__lookup_{key}" for key in keys}
    if not nulls_match:
        lookup_df = drop_null_rows(lookup_df, keys)
    join_conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def join_lookup_salted(
    df: DataFrame, lookup_df: DataFrame, on: Names, rows: str, salt: str | None
) -> DataFrame:
    """Join a lookup table, salting hot keys. Falls back to :func:`join_lookup` if ``salt`` is None.

    ``rows`` names the lookup column holding each key's row count. A key with more than one partition's share of
    the rows is split into as many buckets as needed by hashing the ``salt`` column. This also works for streaming
    DataFrames, and for rows so narrow that size-based skew detection misses the skew.
    """
    if salt is None:
        return join_lookup(df, lookup_df, on)
    keys = as_names(on)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = lookup_df.agg(F.sum(rows)).first()[0] or 1
    n_buckets = ceil(col(rows) * n_partitions / total_rows)
    # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
    hot_keys_df = broadcast(
        lookup_df.filter(n_buckets > 1).select(*keys, n_buckets.alias("__parts"))
    )
    salted_df = join_lookup(df, hot_keys_df, keys).withColumn(
        "__part", zeroifnull(pmod(xxhash64(salt), "__parts"))
    )
    replicated_df = lookup_df.withColumn(
        "__part", explode(sequence(lit(0), n_buckets - 1))
    )
    return join_lookup(salted_df, replicated_df, [*keys, "__part"]).drop(
        "__parts", "__part"
    )


def join_with_defaults(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    how: str = "left",
    defaults: Mapping[str, Any] | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Run :func:`join_lookup`, adding ``suffixes`` to shared non-key columns and filling nulls from ``defaults``."""
    overlapping_columns = (set(left.columns) & set(right.columns)) - set(as_names(on))
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in overlapping_columns})
        for side, suffix in zip((left, right), suffixes)
    )
    joined_df = join_lookup(left, right, on, how)
    return joined_df.fillna(dict(defaults)) if defaults else joined_df


def join_daily_indicators(
    df: DataFrame, timestamp: ColumnLike, indicators_df: DataFrame, date_column: str
) -> DataFrame:
    """Left join daily indicators on each row's exact date. Missing dates yield null and are not forward-filled."""
    dated_df = df.withColumn("__day", as_column(timestamp).cast("date"))
    return join_lookup(
        dated_df, indicators_df.withColumnRenamed(date_column, "__day"), "__day"
    ).drop("__day")


def semi_join(df: DataFrame, other: DataFrame, on: Names) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return join_lookup(df, other.select(*as_names(on)).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: Names) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``."""
    return join_lookup(df, other.select(*as_names(on)).distinct(), on, "left_anti")


def flag_matching(df: DataFrame, other: DataFrame, on: Names, name: str) -> DataFrame:
    """Add a flag column ``name`` that is 1 if the row's join key exists in ``other`` and 0 otherwise."""
    return join_with_defaults(
        df,
        other.select(*as_names(on)).distinct().withColumn(name, lit(1)),
        on,
        defaults={name: 0},
    )


def derive_per_key(
    df: DataFrame, keys: Names, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute columns once per distinct key instead of once per row, then add them to ``df`` in a single join.

    ``transform`` receives one row per key, with the key's row count in ``weight``. No matter how many
    joins it performs, ``df`` is shuffled at most once, and the input to ``transform`` has no hot keys.
    """
    key_counts_df = store(df.groupBy(*as_names(keys)).agg(count("*").alias("weight")))
    return join_lookup(
        df, store(transform(key_counts_df).drop("weight")), keys, nulls_match=True
    )


def join_tables(tables: Sequence[DataFrame], on: Names, how: str = "full") -> DataFrame:
    """Join tables that each have one row per key. The default full outer join yields nulls for missing keys."""
    return reduce(lambda left, right: left.join(right, as_names(on), how), tables)


def count_entity_items(
    records_df: DataFrame, entity_map_df: DataFrame, on: str, entity: str, item: str
) -> DataFrame:
    """Count records per entity and item as ``n_records``. ``entity_map_df`` maps the join key ``on`` to the entity."""
    joined_df = join_lookup(
        records_df.select(on, item), entity_map_df.select(on, entity), on, "inner"
    )
    return joined_df.groupBy(entity, item).agg(count("*").alias("n_records"))


def roll_up_items(
    item_counts_df: DataFrame,
    parent_map_df: DataFrame,
    entity: str,
    item: str,
    parent: str,
) -> DataFrame:
    """Roll up :func:`count_entity_items` output through a many-to-many mapping, such as from apps to labels.

    ``n_items`` counts an entity's distinct items under each parent, and ``n_records`` counts their records.
    The join fans out only the aggregated entity-item pairs, never the raw records.
    """
    item_parents_df = parent_map_df.select(item, parent).distinct()
    return (
        join_lookup(item_counts_df, item_parents_df, item, "inner")
        .groupBy(entity, parent)
        .agg(count("*").alias("n_items"), F.sum("n_records").alias("n_records"))
    )
