"""Frequency reports and rare-level bucketing for the categorical columns of child records."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)

from foldwise.functions.columns import ColumnLike, recode
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import top_k_rows


def level_report(df: DataFrame, families: Mapping[str, str], label: str) -> DataFrame:
    """Compute the row count ``n``, ``train_share`` and ``commonest_label`` per ``family`` and non-null ``level``.

    ``families`` maps each family name to its column. Training rows are those with a non-null label. Ties for the
    most common label go to the smallest.
    """
    columns = list(families.values())
    counts = df.groupingSets(
        [[column, label] for column in columns], *columns, label
    ).agg(count("*").alias("rows"))
    family = coalesce(
        *[when(isnotnull(column), name) for name, column in families.items()]
    )
    level = coalesce(*[col(column).cast("string") for column in columns])
    is_labelled = isnotnull(label)
    return (
        counts.filter(level.isNotNull())
        .groupBy(family.alias("family"), level.alias("level"))
        .agg(
            F.sum("rows").alias("n"),
            (F.sum(when(is_labelled, col("rows")).otherwise(0)) / F.sum("rows")).alias(
                "train_share"
            ),
            F.min(when(is_labelled, struct(-col("rows"), label)))[label].alias(
                "commonest_label"
            ),
        )
    )


def bucket_rare_levels(
    report: DataFrame,
    keep_top: Mapping[str, int],
    drop_train_only: Collection[str] = (),
    tie_order: ColumnLike = "level",
) -> DataFrame:
    """Map each ``(family, level)`` in a :func:`level_report` to its bucket, ``level_name``.

    A family in ``keep_top`` keeps that many of its most frequent levels. Its remaining levels are bucketed as
    ``others_<commonest_label>``, or dropped if they have no labelled rows. Other families keep all levels.
    For families in ``drop_train_only``, kept levels that occur only in training rows are also dropped.
    """
    limit = recode("family", keep_top)
    top_levels = top_k_rows(
        report.filter(limit.isNotNull()),
        [desc("n"), tie_order, "level"],
        max(keep_top.values()),
        "family",
    )
    # Safe to broadcast: at most max(keep_top.values()) rows per family.
    ranked = join_lookup(
        report,
        broadcast(top_levels.select("family", "level", "place")),
        ["family", "level"],
    )
    is_kept = limit.isNull() | (col("place") <= limit)
    is_train_only = col("family").isin(*drop_train_only) & (col("train_share") == 1)
    bucket = when(is_kept, when(~is_train_only, col("level"))).otherwise(
        concat(lit("others_"), "commonest_label")
    )
    return ranked.select("family", "level", bucket.alias("level_name")).filter(
        isnotnull("level_name")
    )
