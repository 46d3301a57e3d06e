"""Deterministic, exact-size splits, folds and samples that depend only on row IDs and a seed."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, struct, when

from foldwise.functions.columns import ColumnLike, Names, as_column, as_names, recode
from foldwise.functions.numbers import is_divisible, integer_divide
from foldwise.functions.randomness import Seed, shuffle_key, uniform
from foldwise.operators.ordering import with_row_number
from foldwise.storage import store


def _random_order(id_columns: Names, seed: Seed) -> list[ColumnLike]:
    return [shuffle_key(id_columns, seed), *as_names(id_columns)]


def fraction_to_count(n_rows: int, fraction: float) -> int:
    """Return ``floor(n_rows * fraction)`` without floating-point rounding error."""
    return math.floor(n_rows * Fraction(str(fraction)))


def is_in_first_n(df: DataFrame, order: Sequence[ColumnLike], n: int) -> Column:
    """Return a predicate matching exactly the first ``n`` rows in ``order``, which must be ascending with no ties.

    Only the sort keys are ranked. Full rows are compared with the cutoff key and are never shuffled.
    """
    sort_key = struct(
        *[as_column(column).alias(f"key_{index}") for index, column in enumerate(order)]
    )
    ranked_df = with_row_number(df.select(sort_key.alias("__cut")), ["__cut"], "__rank")
    cutoff_df = store(ranked_df.filter(col("__rank") == n).select("__cut"))
    return coalesce(sort_key < cutoff_df.scalar(), lit(True))


def ordered_split(
    df: DataFrame, order: Sequence[ColumnLike], n_train: int, holdout_label: str = "val"
) -> DataFrame:
    """Set ``split`` to ``train`` for the first ``n_train`` rows in ``order`` and to ``holdout_label`` for the rest."""
    return df.withColumn(
        "split",
        when(is_in_first_n(df, order, n_train), "train").otherwise(holdout_label),
    )


def random_split(
    df: DataFrame, id_columns: Names, train_fraction: float, seed: Seed = 0
) -> DataFrame:
    """Set ``split`` to ``train`` for exactly ``floor(N * train_fraction)`` random rows and to ``val`` for the rest."""
    return ordered_split(
        df,
        _random_order(id_columns, seed),
        fraction_to_count(df.count(), train_fraction),
    )


def period_split(date: ColumnLike, start: str, end: str) -> Column:
    """Label dates in ``[start, end)`` as ``val``, other dates as ``dev`` and nulls as ``rejected``."""
    date = as_column(date)
    in_period = (date >= lit(start).cast("date")) & (date < lit(end).cast("date"))
    return when(in_period, "val").when(~in_period, "dev").otherwise("rejected")


def hashed_fold(id_columns: Names, n_folds: int, seed: Seed = 0) -> Column:
    """Assign a fold by hashing the row ID, without a shuffle. Fold sizes are equal only in expectation."""
    return pmod(shuffle_key(id_columns, seed), lit(n_folds)).cast("int")


def round_robin_folds(
    df: DataFrame,
    order: Sequence[ColumnLike],
    n_folds: int,
    stratify: Names = (),
    name: str = "fold",
) -> DataFrame:
    """Assign rows to folds round-robin so that fold sizes differ by at most one, per stratum if stratified."""
    return with_row_number(df, order, name, by=stratify).withColumn(
        name, (col(name) % n_folds).cast("int")
    )


def random_folds(
    df: DataFrame,
    id_columns: Names,
    n_folds: int,
    seed: Seed = 0,
    stratify: Names = (),
    name: str = "fold",
) -> DataFrame:
    """Apply :func:`round_robin_folds` to the rows in a seeded random order."""
    return round_robin_folds(
        df, _random_order(id_columns, f"{name}:{seed}"), n_folds, stratify, name
    )


def block_folds(
    df: DataFrame, order: Sequence[ColumnLike], n_folds: int, name: str = "fold"
) -> DataFrame:
    """Split the ordered rows into contiguous folds of nearly equal size."""
    numbered_df = with_row_number(df, order, name)
    return numbered_df.withColumn(
        name,
        integer_divide(col(name) * n_folds, max(numbered_df.count(), 1)).cast("int"),
    )


def sample_rows(
    df: DataFrame, id_columns: Names, n: int, seed: Seed = 0, name: str = "draw_no"
) -> DataFrame:
    """Uniformly sample exactly ``n`` rows, or all if there are fewer, numbered from 1 in random order.

    The sample is the ``n`` rows with the smallest random values. A pre-filter keeps slightly more than
    ``n`` candidates to sort, and its threshold is doubled in the rare case that too few rows pass.
    """
    random_value = uniform(id_columns, seed)
    threshold = (n + 6 * math.sqrt(n) + 20) / max(df.count(), 1)
    while True:
        candidates_df = store(df.filter(random_value < threshold))
        if threshold >= 1 or candidates_df.count() >= n:
            break
        threshold *= 2
    numbered_df = with_row_number(
        candidates_df, [random_value, *as_names(id_columns)], name
    )
    return numbered_df.filter(col(name) < n).withColumn(name, col(name) + 1)


def downsample_strata(
    df: DataFrame, stratum: str, strides: Mapping[str, int], order: Sequence[ColumnLike]
) -> DataFrame:
    """Keep every n-th row of each stratum in ``strides``, starting with the first. Other rows pass through unshuffled."""
    stride = recode(stratum, strides)
    numbered_df = with_row_number(
        df.filter(stride.isNotNull()), order, "__number", by=stratum
    )
    return df.filter(stride.isNull()).unionByName(
        numbered_df.filter(is_divisible("__number", stride)).drop("__number")
    )


def class_weights(
    df: DataFrame, label: str, target_shares: Mapping[Any, float]
) -> dict[Any, float]:
    """Compute class weights that rebalance the labeled rows to ``target_shares``. Classes with no rows are omitted."""
    counts = df.agg(
        F.count(label), *[count_if(col(label) == value) for value in target_shares]
    ).first()
    return {
        value: share * counts[0] / count
        for (value, share), count in zip(target_shares.items(), counts[1:])
        if count
    }
