"""Row-wise operations on model scores: class prediction, blending, voting and ranking."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_size,
    concat,
    exp,
    get,
    lit,
    ln,
    sort_array,
    struct,
    transform,
    when,
)

from foldwise.functions.columns import (
    ColumnLike,
    as_column,
    flag,
    index_to_level,
    evaluate_once,
)
from foldwise.functions.numbers import clip


def argmax(scores: ColumnLike) -> Column:
    """Return the zero-based index of the first maximum in an array, or null if any score is null."""
    # Nulls sort first.
    has_no_nulls = get(sort_array(scores), 0).isNotNull()
    return when(has_no_nulls, array_position(scores, array_max(scores)) - 1).cast("int")


def predict_class(probabilities: ColumnLike, classes: Sequence[str]) -> Column:
    return index_to_level(argmax(probabilities), classes)


def is_confident(probabilities: ColumnLike, threshold: float) -> Column:
    """Check that no probability is null and the largest is strictly greater than ``threshold``."""
    return argmax(probabilities).isNotNull() & (array_max(probabilities) > threshold)


def harden_confident_probabilities(
    probabilities: ColumnLike, threshold: float
) -> Column:
    """Convert confident predictions to one-hot arrays. Use with care: log loss heavily penalizes any that are wrong."""
    best_index = argmax(probabilities)
    one_hot = transform(
        probabilities, lambda _, index: (index == best_index).cast("double")
    )
    return when(is_confident(probabilities, threshold), one_hot).otherwise(
        as_column(probabilities)
    )


def weighted_sum(
    values: Sequence[ColumnLike], weights: Sequence[Column | float]
) -> Column:
    terms = [
        as_column(value) * weight for value, weight in zip(values, weights, strict=True)
    ]
    return sum(terms[1:], terms[0])


def weighted_mean(
    values: Sequence[ColumnLike], weights: Sequence[float] | None = None
) -> Column:
    """Return the weighted mean of several columns, or null if any of them is null."""
    weights = weights or [1] * len(values)
    return _clip_to_value_range(weighted_sum(values, weights) / sum(weights), values)


def geometric_mean(
    values: Sequence[ColumnLike], weights: Sequence[float] | None = None
) -> Column:
    """Return the weighted geometric mean of several columns, or null unless all values are positive."""
    weights = weights or [1] * len(values)
    return _clip_to_value_range(
        exp(weighted_sum([ln(value) for value in values], weights) / sum(weights)),
        values,
    )


def _clip_to_value_range(mean: Column, values: Sequence[ColumnLike]) -> Column:
    # Floating-point error can make the mean of identical values differ slightly from that value.
    return clip(mean, array_min(array(*values)), array_max(array(*values)))


def majority_vote(labels: Sequence[ColumnLike], n_classes: int) -> Column:
    """Return the class index predicted by the most ensemble members, breaking ties by lowest index."""
    predictions = array(*labels)
    vote_counts = [
        len(labels) - array_size(array_remove(predictions, index))
        for index in range(n_classes)
    ]
    return argmax(array(*vote_counts))


def top_k_items(
    scores: ColumnLike,
    items: Sequence[str],
    k: int,
    skip: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the top ``k`` items as an array of ``(item, score)`` structs, breaking ties by order in ``items``.

    ``scores`` has one entry per item. ``skip`` is a predicate on an item's index; matching items are excluded.
    """
    entries = transform(
        scores, lambda score, index: struct((-score).alias("cost"), index.alias("at"))
    )
    if skip is not None:
        entries = F.filter(entries, lambda entry: ~skip(entry["at"]))
    return transform(
        F.slice(sort_array(entries), 1, k),
        lambda entry: struct(
            index_to_level(entry["at"], items).alias("item"),
            (-entry["cost"]).alias("score"),
        ),
    )


def fuse_rankings(
    rankings: Sequence[ColumnLike], weights: Sequence[float], k: int
) -> Column:
    """Merge ranked arrays of names into a single top-``k`` list using a weighted Borda count.

    The name at zero-based position ``p`` scores ``weight * (k - p)``. Ties are broken by first appearance.
    """
    exact_weights = [Fraction(str(weight)) for weight in weights]
    # Scale the weights to integers so that floating-point error cannot affect ties.
    scale = math.lcm(*[weight.denominator for weight in exact_weights])

    def assign_borda_points(ranking: ColumnLike, weight: int) -> Column:
        return transform(
            F.slice(ranking, 1, k),
            lambda name, position: struct(
                name.alias("name"), (weight * (k - position)).alias("points")
            ),
        )

    def select_top_names(scored: Column) -> Column:
        def build_sort_key(name: Column, first_seen: Column) -> Column:
            zero = lit(0).cast("bigint")
            cost = aggregate(
                scored,
                zero,
                lambda acc, entry: acc - flag(entry["name"] == name) * entry["points"],
            )
            return struct(
                cost.alias("cost"), first_seen.alias("seen"), name.alias("name")
            )

        return F.slice(
            sort_array(transform(array_distinct(scored["name"]), build_sort_key)), 1, k
        )["name"]

    entries = [
        assign_borda_points(ranking, int(w * scale))
        for ranking, w in zip(rankings, exact_weights, strict=True)
    ]
    return evaluate_once(concat(*entries), select_top_names)
