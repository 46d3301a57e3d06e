"""Parent-level features aggregated from child records, with orders as parents and line items as children."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
    year,
    zeroifnull,
)

from foldwise.concurrency import run_concurrently
from foldwise.functions.columns import index_to_level, level_to_index
from foldwise.functions.numbers import finite_or_null
from foldwise.operators.checks import collect_distinct_values
from foldwise.operators.children import bucket_rare_levels, level_report
from foldwise.operators.joins import join_lookup, drop_null_rows
from foldwise.operators.reshape import to_wide
from foldwise.operators.timeseries import with_group_counts
from foldwise.plans import job
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import read_table
from foldwise.storage import store

PARENT_KEY = "o_orderkey"
LABEL = "o_orderstatus"
LOCATION_KEY = "o_custkey"
FIRST_TEST_YEAR = 2000

# The categorical child column for each feature family, and the number of levels kept for long-tailed families.
FAMILY_CATEGORY_COLUMNS = {
    "event": "l_suppkey",
    "log": "l_partkey",
    "resource": "l_returnflag",
    "severity": "l_linestatus",
}
TOP_K_BY_FAMILY = {"event": 33, "log": 128}
MAX_COLUMNS = 2_000
# Approximate cap on child rows per task, since each task holds the aggregation state for all of its rows.
CHILDREN_PER_TASK = 400_000


def _cells(children: DataFrame, positions: DataFrame) -> DataFrame:
    """Unpivot to one row per child and family, with the feature's column index in ``position``.

    ``volume`` is the quantity for the ``log`` family and 1 for the others, so summing it counts their rows.
    Repartitions by parent key before unpivoting, so the aggregation and the parent join don't reshuffle these rows.
    """
    parallelism = children.sparkSession.sparkContext.defaultParallelism
    stack_args = []
    n_partitions = max(math.ceil(children.count() / CHILDREN_PER_TASK), parallelism)
    for family, column in FAMILY_CATEGORY_COLUMNS.items():
        level = col("level").try_cast(children.schema[column].dataType)
        lookup = positions.filter(col("family") == family).select(
            level.alias(column), col("position").alias(family)
        )
        children = join_lookup(children, lookup, column)
        stack_args += [
            family,
            zeroifnull(finite_or_null("l_quantity")) if family == "log" else lit(1.0),
        ]
    stacked = stack(lit(len(FAMILY_CATEGORY_COLUMNS)), *stack_args).alias(
        "position", "volume"
    )
    return drop_null_rows(
        children.repartition(n_partitions, PARENT_KEY).select(PARENT_KEY, stacked),
        "position",
    )


@job
def child_pivot_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate child records into parent features, bucketing rare levels by their most frequent training label.

    Returns the features in sparse long format, one per row. Writes the ``level_report`` and the zero-filled
    wide tables ``train`` and ``test``, the latter without the label.
    """
    out = OutputWriter(spark, "child_pivot_feature_table", output_dir)
    train_label = when(year("o_orderdate") < FIRST_TEST_YEAR, col(LABEL))
    parents = read_table(spark, data_dir, "orders").select(
        PARENT_KEY, LOCATION_KEY, train_label.alias(LABEL)
    )
    children = read_table(spark, data_dir, "lineitem").withColumnRenamed(
        "l_orderkey", PARENT_KEY
    )

    report = out.table(
        "level_report",
        level_report(
            join_lookup(children, parents, PARENT_KEY, "inner"),
            FAMILY_CATEGORY_COLUMNS,
            LABEL,
        ),
    )
    buckets = store(
        bucket_rare_levels(
            report,
            TOP_K_BY_FAMILY,
            drop_train_only=["log"],
            tie_order=col("level").try_cast("bigint"),
        )
    )
    features = buckets.select(struct("family", "level_name").alias("feature"))
    features = [
        *collect_distinct_values(features, "feature", MAX_COLUMNS),
        ("location", "count"),
    ]
    feature_names = ["_".join(feature) for feature in features]
    positions = buckets.withColumn(
        "position",
        level_to_index(concat_ws("_", "family", "level_name"), feature_names),
    )

    unpivoted = _cells(
        children.select(PARENT_KEY, "l_quantity", *FAMILY_CATEGORY_COLUMNS.values()),
        positions,
    )
    totals = (
        unpivoted.groupBy(PARENT_KEY, "position")
        .agg(F.sum("volume").alias("feature_value"))
        .join(parents, PARENT_KEY)
    )
    location_counts = with_group_counts(
        parents, {"feature_value": LOCATION_KEY}
    ).withColumn("position", lit(len(feature_names) - 1))
    long_df = store(totals.unionByName(location_counts).drop(LOCATION_KEY))

    def write_wide(name: str, df: DataFrame, keys: list[str]) -> None:
        out.table(name, to_wide(df, keys, "position", "feature_value", feature_names))

    run_concurrently(
        spark,
        lambda: write_wide(
            "train", long_df.filter(isnotnull(LABEL)), [PARENT_KEY, LABEL]
        ),
        lambda: write_wide("test", long_df.filter(isnull(LABEL)), [PARENT_KEY]),
    )
    family, level_name = (
        index_to_level("position", values) for values in zip(*features)
    )
    return long_df.select(
        PARENT_KEY,
        family.alias("family"),
        level_name.alias("level_name"),
        "feature_value",
    )
