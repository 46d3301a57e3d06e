"""Model metrics. Most are aggregate expressions, so one ``groupBy`` scores many models, folds or years."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    get,
    isnotnull,
    lit,
    ln,
    log1p,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from foldwise.functions.columns import ColumnLike, Names, as_column, as_names
from foldwise.functions.numbers import clip
from foldwise.operators.ordering import with_running_total
from foldwise.operators.reshape import to_long

MIN_PROBABILITY = 1e-15


def rmse(actual: ColumnLike, predicted: ColumnLike) -> Column:
    return sqrt(avg((as_column(predicted) - as_column(actual)) ** 2))


def rmsle(actual: ColumnLike, predicted: ColumnLike) -> Column:
    return rmse(log1p(actual), log1p(predicted))


def _has_variance(value: ColumnLike) -> Column:
    # Merging partial moments can give a constant column a tiny nonzero variance, so compare min and max instead.
    return F.min(value) < F.max(value)


def r_squared(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Compute R-squared: negative if worse than predicting the mean, and null if ``actual`` is constant."""
    return when(
        _has_variance(actual),
        1 - try_divide(rmse(actual, predicted) ** 2, var_pop(actual)),
    )


def correlation(x: ColumnLike, y: ColumnLike) -> Column:
    """Compute Pearson correlation over rows where both values are non-null; null if either is constant there."""
    both_not_null = isnotnull(x) & isnotnull(y)
    x = when(both_not_null, as_column(x))
    y = when(both_not_null, as_column(y))
    return when(
        _has_variance(x) & _has_variance(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def accuracy(actual: ColumnLike, predicted: ColumnLike) -> Column:
    return avg((as_column(actual) == as_column(predicted)).cast("double"))


def row_log_loss(label: ColumnLike, probabilities: ColumnLike) -> Column:
    """Compute the per-row log loss ``-ln p``, where ``p`` is the clipped probability at index ``label``."""
    return -ln(
        clip(get(probabilities, as_column(label).cast("int")), MIN_PROBABILITY, 1.0)
    )


def log_loss(
    label: ColumnLike, probabilities: ColumnLike, weight: ColumnLike | None = None
) -> Column:
    if weight is None:
        return avg(row_log_loss(label, probabilities))
    return try_divide(
        F.sum(row_log_loss(label, probabilities) * as_column(weight)), F.sum(weight)
    )


def balanced_log_loss(
    label: ColumnLike, probabilities: ColumnLike, n_classes: int
) -> Column:
    """Compute the macro-averaged log loss, giving equal weight to each class present in the data."""
    row_loss = row_log_loss(label, probabilities)
    class_losses = [
        avg(when(as_column(label) == class_index, row_loss))
        for class_index in range(n_classes)
    ]
    return try_divide(
        sum(map(zeroifnull, class_losses)),
        sum(isnotnull(loss).cast("int") for loss in class_losses),
    )


def roc_auc(
    df: DataFrame,
    is_positive: Column,
    score: ColumnLike,
    by: Names = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ROC ``auc`` per group, counting ties as one half.

    Rows are aggregated to class counts per distinct score, which avoids pairwise comparisons.
    ``weight`` names a column of frequency weights: the number of rows each input row represents.
    """
    by = as_names(by)
    row_weight = col(weight) if weight else lit(1)
    score_counts_df = (
        df.filter(isnotnull(score) & isnotnull(is_positive))
        .groupBy(*by, as_column(score).alias("score"))
        .agg(
            F.sum(when(is_positive, row_weight).otherwise(0)).alias("positives"),
            F.sum(when(~is_positive, row_weight).otherwise(0)).alias("negatives"),
        )
    )
    u_statistic = F.sum(col("positives") * (col("before") + col("negatives") / 2))
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    return (
        with_running_total(score_counts_df, by, ["score"], "negatives")
        .groupBy(*by)
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            try_divide(u_statistic, n_positive.cast("double") * n_negative).alias(
                "auc"
            ),
        )
    )


def feature_auc(
    df: DataFrame,
    is_positive: Column,
    features: Mapping[str, ColumnLike],
    by: Names = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute :func:`roc_auc` with each raw feature as the score, to screen for predictive power or leakage."""
    id_columns = [
        *as_names(by),
        is_positive.alias("__positive"),
        *([weight] if weight else []),
    ]
    values = {name: as_column(value).cast("double") for name, value in features.items()}
    return roc_auc(
        to_long(df, id_columns, values, "feature", "value"),
        col("__positive"),
        "value",
        [*as_names(by), "feature"],
        weight,
    )
