"""Univariate feature selection: ANOVA F and chi-squared scores against a class label.

Both are computed from a few statistics per feature and class. Sparse binary features need only their counts
(:func:`score_features`). Other numeric features, in columns or vectors, are first aggregated into a moments table
with, per ``feature`` and class, the count ``n``, ``mean``, sum of squared deviations ``squares``, minimum ``lowest``
and maximum ``highest``. Each task pre-aggregates its own rows, so no feature or class becomes a hot key.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    format_string,
    get,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from foldwise.functions.columns import index_to_level, level_to_index, quoted, sql_array
from foldwise.operators.checks import DataCheckError
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import with_row_number

MAX_CLASSES = 1_000


def score_features(
    feature_rows: DataFrame, labels: DataFrame, entity_col: str, label_col: str
) -> DataFrame:
    """Compute each feature's ``support``, chi-squared statistic ``chi2`` and one-way ANOVA ``f_value``.

    ``feature_rows`` has one row per entity and nonzero ``feature``, and ``labels`` has one row per labelled
    entity. Both statistics are derived from the counts per feature and class, so zeros are never materialized.
    """
    class_sizes = dict(labels.groupBy(label_col).count().take(MAX_CLASSES + 1))
    if len(class_sizes) > MAX_CLASSES:
        raise DataCheckError(f"{label_col} has more than {MAX_CLASSES} classes.")
    n_entities = sum(class_sizes.values())
    n_classes = len(class_sizes)

    counts = (
        join_lookup(
            feature_rows, labels.select(entity_col, label_col), entity_col, "inner"
        )
        .groupBy("feature", label_col)
        .count()
    )
    class_size = get(
        lit(list(class_sizes.values())).cast("array<double>"),
        level_to_index(label_col, list(class_sizes)),
    )
    cell = struct(
        col("count").cast("double").alias("observed"), class_size.alias("size")
    )
    # Sort so that features with equal counts get identical scores. Each list has at most one entry per class.
    features = counts.groupBy("feature").agg(
        F.sum("count").alias("support"), sort_array(collect_list(cell)).alias("cells")
    )

    def sum_over_classes(term: Callable[[Column, Column], Column]) -> Column:
        return aggregate(
            "cells", lit(0.0), lambda acc, x: acc + term(x["observed"], x["size"])
        )

    rate = col("support") / max(n_entities, 1)
    # A class without the feature has no cell; its deviation equals the overall rate.
    ss_between = (
        sum_over_classes(lambda observed, size: size * (observed / size - rate) ** 2)
        + (n_entities - sum_over_classes(lambda _, size: size)) * rate**2
    )
    ss_within = sum_over_classes(
        lambda observed, size: observed * (size - observed) / size
    )
    f_value = try_divide(
        try_divide(ss_between, lit(n_classes - 1)),
        try_divide(ss_within, lit(n_entities - n_classes)),
    )
    return features.select(
        "feature",
        "support",
        (ss_between / rate).alias("chi2"),
        f_value.alias("f_value"),
    )


def column_moments(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute the per-class moments of numeric ``columns``, ignoring null values and unlabelled rows."""
    values = expr(f"CAST({sql_array(map(quoted, columns))} AS ARRAY<DOUBLE>)")
    exploded = df.select(
        col(label_col).alias("class"), posexplode(values).alias("slot", "x")
    ).dropna()
    moments = exploded.groupBy("slot", "class").agg(
        count("*").alias("n"),
        avg("x").alias("mean"),
        (var_pop("x") * count("*")).alias("squares"),
        F.min("x").alias("lowest"),
        F.max("x").alias("highest"),
    )
    return moments.withColumn("feature", index_to_level("slot", columns)).drop("slot")


def vector_moments(
    df: DataFrame, vector_col: str, label_col: str, slot_names: DataFrame
) -> DataFrame:
    """Compute the per-class moments of each slot of a dense or sparse vector column, ignoring unlabelled rows.

    ``slot_names`` has columns ``slot, name``. The zeros of a sparse vector are counted without being materialized.
    """
    metric_aliases = {
        "mean": "mean",
        "variance": "variance",
        "min": "lowest",
        "max": "highest",
    }
    summary = (
        Summarizer.metrics("count", *metric_aliases)
        .summary(col(vector_col))
        .alias("summary")
    )
    class_summaries = (
        df.dropna(subset=[label_col, vector_col])
        .groupBy(col(label_col).alias("class"))
        .agg(summary)
    )
    arrays = [
        vector_to_array(col("summary")[metric]).alias(name)
        for metric, name in metric_aliases.items()
    ]
    exploded = class_summaries.select(
        "class", col("summary.count").alias("n"), posexplode(arrays_zip(*arrays))
    )
    feature_stats = join_lookup(
        exploded,
        slot_names.select(col("slot").alias("pos"), col("name").alias("feature")),
        "pos",
        "inner",
    )
    sum_of_squares = (col("col.variance") * (col("n") - 1)).alias("squares")
    return feature_stats.select(
        "class", "n", "col.mean", sum_of_squares, "col.lowest", "col.highest", "feature"
    )


def score_moments(moments: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Compute each feature's value count ``n_values``, one-way ANOVA ``f_value`` and ``chi2`` from its moments.

    F is null with fewer than two classes or no within-class variance. Chi-squared compares each class's sum
    of values with its expected share of the total, and is null if the feature is constant or has a negative value.
    If ``features``, a table of feature names, is given, features with no values also get a row.
    """
    n = col("n")
    feature_window = Window.partitionBy("feature")
    with_overall_mean = moments.withColumn(
        "overall",
        F.sum(n * col("mean")).over(feature_window) / F.sum(n).over(feature_window),
    )
    ss_between = F.sum(n * (col("mean") - col("overall")) ** 2)
    n_classes = count("*")
    f_value = try_divide(
        try_divide(ss_between, n_classes - 1),
        try_divide(F.sum("squares"), F.sum(n) - n_classes),
    )
    is_chi2_defined = (F.min("lowest") >= 0) & (F.min("lowest") < F.max("highest"))
    scores = with_overall_mean.groupBy("feature").agg(
        F.sum(n).alias("n_values"),
        # Merging partial aggregates can give a constant feature a tiny variance, so compare min and max instead.
        when(bool_or(col("lowest") < col("highest")), f_value).alias("f_value"),
        when(is_chi2_defined, try_divide(ss_between, F.max("overall"))).alias("chi2"),
    )
    return (
        scores
        if features is None
        else join_lookup(features, scores, "feature").fillna({"n_values": 0})
    )


def select_percentile(
    scores: DataFrame, score_col: str, percent: int, digits: int = 6
) -> DataFrame:
    """Mark the top ``percent`` of features by ``score_col`` as ``selected``, rounding their count down.

    Scores are compared to ``digits`` significant digits. Ties are broken by name, and null scores are never selected.
    """
    rounded = format_string(f"%.{digits - 1}e", score_col).try_cast("double")
    ranked = with_row_number(scores, [rounded.desc_nulls_last(), "feature"], "selected")
    return ranked.withColumn(
        "selected",
        (col("selected") < percent * ranked.count() // 100) & isnotnull(score_col),
    )


def select_k_best(
    scores: DataFrame, score_col: str, k: int, decimals: int = 6
) -> DataFrame:
    """Mark the top ``k`` features by rounded ``score_col`` as ``selected``, breaking ties by name."""
    ranked = with_row_number(
        scores, [F.round(score_col, decimals).desc_nulls_last(), "feature"], "selected"
    )
    return ranked.withColumn("selected", col("selected") < k)
