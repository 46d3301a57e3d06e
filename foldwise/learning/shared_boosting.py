"""Joint training of multiple gradient-boosted classifiers using shared passes over one dataset.

MLlib runs one Spark job per level of every tree of every fit, so job scheduling dominates a grid search. Here a
single job builds the residual histograms (by node, feature and bin) for the next level of all fits, and only the
histograms leave the executors. The algorithm matches :class:`Boosting` but uses its own random sampling: when
no sampling is involved, both produce the same trees.

Sums are exact and sampling depends only on the seed, so results do not depend on the cluster or on the other fits.
A tree is a tuple of its per-level splits and its leaf values. Node ``n`` has children ``2n`` and ``2n + 1``, and
an unsplit node routes all its rows to the left child.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    rand,
    xxhash64,
)

from foldwise.functions.vectors import FEATURES_COL, feature_count, feature_levels
from foldwise.learning.learners import NUMERIC_BINS, Boosting
from foldwise.learning.matrices import LABEL_COL, WEIGHT_COL, class_count
from foldwise.learning.training import FOLD_COL
from foldwise.operators.joins import drop_null_rows
from foldwise.sources.filesystem import resolve_hadoop_path
from foldwise.storage import get_checkpoint_dir

# This module runs in Python workers. Pickle it by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every row stores one margin per fit, so limit the number of fits trained jointly.
MAX_JOINT_FITS = 32
# Fall back to MLlib for fewer rows, more features, or more histogram cells per level than these limits.
_MANY_ROWS = 10_000
_MOST_FEATURES = 256
_MOST_SUMS = 1 << 16
# As in MLlib, bin edges are the quantiles of a sample of about this many rows. All rows are then binned.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_ROWS_FOR_ONE_TASK = 15_000
_MOST_TASK_ROWS = 1_000_000
# Above this many partitions, histograms are first merged on the executors with treeReduce.
_MERGED_AT_ONCE = 32
_CHECKPOINT_INTERVAL = 10
# Residuals are summed in fixed point, as multiples of this unit, so summation order cannot affect tie-breaking.
_FIXED_POINT_UNIT = 2.0**-20

Splits = Sequence[tuple[np.ndarray, np.ndarray]]
Tree = tuple[Splits, np.ndarray]
# The held-out fold, then the training rows' binned features, labels (-1 or +1), sampling keys and margins per fit.
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray, dict[int, np.ndarray]]


def can_boost_jointly(learner: object, rows: DataFrame, n_rows: int) -> bool:
    """Check whether :func:`boost_together` supports this learner and dataset.

    The dataset must be large and unweighted, with binary labels and only numeric features.
    """
    if (
        type(learner) is not Boosting
        or n_rows < _MANY_ROWS
        or class_count(rows) != 2
        or WEIGHT_COL in rows.columns
    ):
        return False
    if (
        "ml_attr" not in rows.schema[FEATURES_COL].metadata
        or feature_levels(rows)
        or feature_count(rows) > _MOST_FEATURES
    ):
        return False
    fractions = [learner.rate, learner.row_share, *{learner.column_share} - {"sqrt"}]
    if any(
        isinstance(fraction, str) or not 0 < fraction <= 1 for fraction in fractions
    ):
        return False
    histogram_size = (
        2 ** (learner.depth - 1)
        * _feature_subset_size(learner, feature_count(rows))
        * NUMERIC_BINS
    )
    return (
        min(learner.depth, learner.rounds, learner.min_leaf) >= 1
        and histogram_size <= _MOST_SUMS
    )


class SharedBoostingModel(Model):
    """A boosted ensemble that adds a ``probability`` column. Split thresholds are raw feature values, not bins."""

    def __init__(self, trees: Sequence[Tree]):
        super().__init__()
        self.trees = list(trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.trees

        @arrow_udf("array<double>")
        def predict_proba(features: pa.Array) -> pa.Array:
            matrix = features.flatten().to_numpy().reshape(len(features), -1)
            row_indices = np.arange(len(matrix))
            margins = sum(
                leaf_values.take(_route_to_nodes(matrix, row_indices, splits))
                for splits, leaf_values in trees
            )
            probabilities = (1 + np.outer(np.tanh(margins), [-1, 1])) / 2
            return pa.ListArray.from_arrays(
                2 * np.arange(len(matrix) + 1, dtype=np.int32), probabilities.ravel()
            )

        return dataset.withColumn(
            "probability",
            array_to_vector(predict_proba(vector_to_array(col(FEATURES_COL)))),
        )


def boost_together(
    fits: Sequence[tuple[Boosting, int]], rows: DataFrame
) -> Iterator[list[SharedBoostingModel]]:
    """Fit each learner on the rows outside its held-out fold, yielding all models so far after every round."""
    rows, width = drop_null_rows(rows, FOLD_COL), feature_count(rows)
    n_rows = rows.count()
    ensembles = [[] for _ in fits]
    bin_edges = _compute_bin_edges(rows, n_rows, {fold for _, fold in fits})
    blocks = _build_binned_blocks(
        rows, n_rows, bin_edges, [fold for _, fold in fits]
    ).persist(StorageLevel.MEMORY_AND_DISK)
    new_trees = {}
    persisted_rdds = [blocks]
    last_checkpoint = None
    try:
        for round_index in range(max(learner.rounds for learner, _ in fits)):
            if new_trees:
                blocks = blocks.map(partial(_update_margins, new_trees)).persist(
                    StorageLevel.MEMORY_AND_DISK
                )
                persisted_rdds.append(blocks)
            if (round_index + 1) % _CHECKPOINT_INTERVAL == 0:
                get_checkpoint_dir(rows.sparkSession)
                blocks.checkpoint()
            active_learners = {
                fit_id: learner
                for fit_id, (learner, _) in enumerate(fits)
                if round_index < learner.rounds
            }
            new_trees = _grow_next_trees(blocks, active_learners, width, round_index)
            while len(persisted_rdds) > 1:
                persisted_rdds.pop(0).unpersist()
            if blocks.isCheckpointed():
                _remove_checkpoint(rows, last_checkpoint)
                last_checkpoint = blocks
            for fit_id, (splits, leaf_values) in new_trees.items():
                fold_edges = bin_edges[fits[fit_id][1]]
                ensembles[fit_id].append(
                    (
                        [
                            (features, fold_edges[features, split_bins])
                            for features, split_bins in splits
                        ],
                        leaf_values,
                    )
                )
            yield list(map(SharedBoostingModel, ensembles))
    finally:
        for rdd in persisted_rdds:
            rdd.unpersist()
        _remove_checkpoint(rows, last_checkpoint)


def _remove_checkpoint(rows: DataFrame, blocks: RDD | None) -> None:
    if blocks is not None:
        fs, path = resolve_hadoop_path(rows.sparkSession, blocks.getCheckpointFile())
        fs.delete(path, True)


def _feature_subset_size(learner: Boosting, width: int) -> int:
    return math.ceil(
        math.sqrt(width)
        if learner.column_share == "sqrt"
        else learner.column_share * width
    )


def _compute_bin_edges(
    rows: DataFrame, n_rows: int, folds: Iterable[int]
) -> dict[int, np.ndarray]:
    """Compute each feature's upper bin edges per fold, using only the other folds. Trailing edges are infinite."""
    sample = (
        rows.filter(rand(0) * n_rows < _BIN_EDGE_SAMPLE_ROWS)
        .select(vector_to_array(col(FEATURES_COL)), FOLD_COL)
        .toArrow()
    )
    matrix = sample[0].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    bin_edges = {
        fold: np.full((matrix.shape[1], NUMERIC_BINS), np.inf) for fold in folds
    }
    for fold, fold_edges in bin_edges.items():
        for feature_edges, column in zip(
            fold_edges, matrix[sample[FOLD_COL].to_numpy() != fold].T
        ):
            values, counts = np.unique(column, return_counts=True)
            midpoints = (values[:-1] + values[1:]) / 2
            if len(values) > NUMERIC_BINS:
                ranks = np.arange(1, NUMERIC_BINS) * len(column) / NUMERIC_BINS
                midpoints = np.unique(
                    midpoints.take(np.searchsorted(counts.cumsum(), ranks), mode="clip")
                )
            feature_edges[: len(midpoints)] = midpoints
    return bin_edges


def _build_binned_blocks(
    rows: DataFrame,
    n_rows: int,
    bin_edges: Mapping[int, np.ndarray],
    folds: Sequence[int],
) -> RDD:
    """Bin the rows into one block per Arrow batch and held-out fold. ``folds`` lists each fit's held-out fold."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch[0].flatten().to_numpy().reshape(len(batch), -1)
            if not np.isfinite(matrix).all():
                raise ValueError("Features must be finite.")
            labels, row_folds, keys = (
                column.to_numpy() for column in batch.columns[1:]
            )
            for fold, fold_edges in bin_edges.items():
                train_indices = np.flatnonzero(row_folds != fold)
                bins = np.column_stack(
                    [*map(np.searchsorted, fold_edges, matrix[train_indices].T)]
                ).astype(np.uint8)
                margins = {
                    fit_id: np.zeros(len(train_indices), np.float32)
                    for fit_id, fit_fold in enumerate(folds)
                    if fit_fold == fold
                }
                block = (
                    fold,
                    bins,
                    (2 * labels[train_indices] - 1).astype(np.int8),
                    keys[train_indices].view(np.uint64),
                    margins,
                )
                yield pa.record_batch({"block": [cloudpickle.dumps(block)]})

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(parallelism, math.ceil(n_rows / _ROWS_FOR_ONE_TASK)),
        math.ceil(n_rows / _MOST_TASK_ROWS),
    )
    key = xxhash64(monotonically_increasing_id()).alias("key")
    partitioned_df = rows.select(
        vector_to_array(col(FEATURES_COL)), LABEL_COL, FOLD_COL, key
    ).repartition(n_partitions, "key")
    return partitioned_df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: cloudpickle.loads(row[0])
    )


def _grow_next_trees(
    blocks: RDD, learners: Mapping[int, Boosting], width: int, round_index: int
) -> dict[int, Tree]:
    """Grow each learner's tree for the 0-based ``round_index``, using one pass over the data per level."""
    rngs = {
        fit_id: np.random.default_rng([learner.seed % 2**64, round_index])
        for fit_id, learner in learners.items()
    }
    hash_multipliers = {
        fit_id: rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
        for fit_id, rng in rngs.items()
    }
    splits = {fit_id: [] for fit_id in learners}
    leaf_values = dict.fromkeys(learners, np.zeros(1))
    open_nodes = dict.fromkeys(learners, np.ones(1, bool))
    while open_nodes:
        requests = {}
        for fit_id, is_open in open_nodes.items():
            learner = learners[fit_id]
            feature_subsets = (
                rngs[fit_id]
                .random((len(is_open), width))
                .argsort()[:, : _feature_subset_size(learner, width)]
            )
            requests[fit_id] = (
                hash_multipliers[fit_id],
                learner.row_share,
                splits[fit_id],
                np.sort(feature_subsets),
            )
        histogram_rdd = blocks.mapPartitions(
            partial(_compute_level_histograms, requests, round_index == 0)
        )
        histograms = (
            histogram_rdd.reduce(_merge_histograms)
            if blocks.getNumPartitions() <= _MERGED_AT_ONCE
            else histogram_rdd.treeReduce(_merge_histograms)
        )
        for fit_id, (*_, feature_subsets) in requests.items():
            learner, is_open = learners[fit_id], open_nodes.pop(fit_id)
            features, split_bins, means = _best_splits(
                *histograms[fit_id], feature_subsets, is_open, learner.min_leaf
            )
            splits[fit_id].append((features, split_bins))
            leaf_values[fit_id], is_split = means, split_bins < NUMERIC_BINS - 1
            if is_split.any() and len(splits[fit_id]) < learner.depth:
                open_nodes[fit_id] = is_split.repeat(2)
    return {
        fit_id: (
            splits[fit_id],
            leaf_values[fit_id] * (learner.rate if round_index else 1),
        )
        for fit_id, learner in learners.items()
    }


def _best_splits(
    counts: np.ndarray,
    sums: np.ndarray,
    tried: np.ndarray,
    is_open: np.ndarray,
    min_leaf: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the split that most reduces the squared error at each node, among the candidate features in ``tried``.

    Returns each node's split feature, the last bin routed to its left child, and its children's mean residuals.
    """
    counts, sums = (
        np.stack([left := histogram.cumsum(2), left[..., -1:] - left])
        for histogram in (counts, sums)
    )
    means = sums / np.maximum(counts, 1)
    split_scores = (sums * means).sum(0)
    gains = (
        (split_scores - split_scores[..., -1:])
        * (counts >= min_leaf).all(0)
        * is_open[:, None, None]
    )
    nodes, (subset_indices, split_bins) = np.arange(len(tried)), np.divmod(
        gains.reshape(len(tried), -1).argmax(1), NUMERIC_BINS
    )
    split_bins[gains[nodes, subset_indices, split_bins] <= 0] = NUMERIC_BINS - 1
    return (
        tried[nodes, subset_indices],
        split_bins.astype(np.uint8),
        means[:, nodes, subset_indices, split_bins].T.ravel() * _FIXED_POINT_UNIT,
    )


def _route_to_nodes(matrix: np.ndarray, rows: np.ndarray, splits: Splits) -> np.ndarray:
    """Return the node reached after applying ``splits``, for each matrix row indexed by ``rows``."""
    flat_matrix = matrix.ravel()
    row_offsets = rows * matrix.shape[1]
    nodes = np.zeros(len(rows), np.intp)
    for features, thresholds in splits:
        nodes += nodes + (
            flat_matrix.take(row_offsets + features.take(nodes))
            > thresholds.take(nodes)
        )
    return nodes


def _compute_level_histograms(
    requests: Mapping[int, tuple], is_first: bool, blocks: Iterator[Block]
) -> Iterator[dict]:
    """Aggregate the count and residual sum of each fit's sampled rows by node, candidate feature and bin."""
    histograms = {
        fit_id: np.zeros((2, *feature_subsets.shape, NUMERIC_BINS))
        for fit_id, (*_, feature_subsets) in requests.items()
    }
    for _, bins, signed_labels, keys, margins in blocks:
        for fit_id in margins.keys() & requests.keys():
            hash_multiplier, subsample_rate, splits, feature_subsets = requests[fit_id]
            sampled_rows = np.flatnonzero(
                keys * hash_multiplier
                <= np.uint64(math.ceil(subsample_rate * 2**64) - 1)
            )
            residuals = signed_labels.take(sampled_rows).astype(float)
            if not is_first:
                residuals = 2 * (
                    residuals - np.tanh(margins[fit_id].take(sampled_rows))
                )
            residuals = np.rint(residuals / _FIXED_POINT_UNIT)
            nodes = _route_to_nodes(bins, sampled_rows, splits)
            row_offsets = sampled_rows * bins.shape[1]
            node_offsets = nodes * NUMERIC_BINS
            n_cells = len(feature_subsets) * NUMERIC_BINS
            for subset_index, features in enumerate(feature_subsets.T):
                cell_indices = node_offsets + bins.take(
                    row_offsets + features.take(nodes)
                )
                for histogram, weights in zip(histograms[fit_id], (None, residuals)):
                    histogram[:, subset_index] += np.bincount(
                        cell_indices, weights, n_cells
                    ).reshape(-1, NUMERIC_BINS)
    yield histograms


def _merge_histograms(totals: dict, others: dict) -> dict:
    return {fit_id: histogram + others[fit_id] for fit_id, histogram in totals.items()}


def _update_margins(trees: Mapping[int, Tree], block: Block) -> Block:
    """Return the block with each new tree's output added to its fit's margins. Fits with no new tree are dropped."""
    fold, bins, signed_labels, keys, margins = block
    row_indices = np.arange(len(bins))
    updated_margins = {}
    for fit_id in margins.keys() & trees.keys():
        splits, leaf_values = trees[fit_id]
        updated_margins[fit_id] = margins[fit_id] + leaf_values.astype(np.float32).take(
            _route_to_nodes(bins, row_indices, splits)
        )
    return fold, bins, signed_labels, keys, updated_margins
