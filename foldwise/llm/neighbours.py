"""Approximate nearest neighbour search by Euclidean distance, with recall calibrated against brute force.

Each row is assigned to a leaf of a k-means tree whose depth grows with the table. Queries visit leaves in
best-bin-first order, and the number of visits is increased until a sample of queries reaches the target recall.
Rows and queries are then joined in blocks of bounded size: a hot leaf is split into many blocks across many
tasks, while small adjacent leaves are grouped into one cell, so a query is shuffled to them only once.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    desc,
    exists,
    floor,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    struct,
)

from foldwise.functions.randomness import shuffle_key
from foldwise.llm.batches import map_batches, lengths_to_offsets, offsets_to_segment_ids
from foldwise.llm.kmeans_tree import squared_distances
from foldwise.llm.tree_index import TreeIndex, TreeShape, Vectors, sample_vectors
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import top_k_rows
from foldwise.storage import store

log = logging.getLogger(__name__)

_BLOCK_ROWS = 1024
# Initial calibration search width in leaves, and the factor it grows by whenever the target recall is missed.
_FIRST_WIDTH, _WIDENING = 128, 8
# Above this many buffered candidates, a task reduces them to the top k, and flushes if over half the limit remain.
_MAX_PENDING_CANDIDATES = 1 << 19
_MATCH_SCHEMA = "query_id long, vec_id long, score double, leaf string"


class Calibration(NamedTuple):
    visits: int
    recall: float


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    branching: int = 16,
    leaf_size: int = 64,
    max_sample: int = 32_768,
    max_calibration_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id, embedding``. The score is the exact distance in double precision, and ties go to the
    smaller id. The top of the tree and each subtree are fitted on at most ``max_sample`` rows, but all rows are
    indexed. ``leaf_visits`` is the search width at which a sample of at most ``max_calibration_queries`` queries
    reached ``calibrated_recall`` against a brute-force scan.

    A row is ignored if its id is null, or if its vector is null, all zeros, has a null or non-finite component, or
    differs from the most common dimension. A query never matches its own id. Duplicate rows are separate
    candidates, while queries are deduplicated by id, keeping the smallest vector. The result is empty if there are
    no queries or no candidates.
    """
    if k < 1 or branching < 2 or not 0 < recall <= 1:
        raise ValueError(
            "Search needs k of at least 1, a branching of at least 2 and a recall in (0, 1]."
        )
    spark = embeddings.sparkSession
    rows = _filter_valid_embeddings(embeddings)
    dimension_counts = (
        rows.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
    )
    dimensions, n_rows = dimension_counts.first() or (0, 0)
    has_expected_dim = size("vector") == dimensions
    queries = (
        _filter_valid_embeddings(queries)
        .filter(has_expected_dim)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    # Queries are small but compute-heavy, so set the partition count explicitly instead of relying on data size.
    queries = store(
        queries.repartition(spark.sparkContext.defaultParallelism, "vec_id")
    )
    if queries.isEmpty():
        calibration = Calibration(0, 1.0)
        neighbours = _rank_top_k(spark.createDataFrame([], _MATCH_SCHEMA), k)
    else:
        index = TreeIndex.build(
            rows.filter(has_expected_dim),
            n_rows,
            TreeShape(branching, leaf_size, max_sample, seed),
        )
        calibration = calibrate_leaf_visits(
            index, queries, k, recall, max_calibration_queries, seed
        )
        log.info("Visiting %d leaves gives a recall of %.3f", *calibration)
        neighbours = search(index, queries, k, calibration.visits)
    return neighbours.select("query_id", "rank", "vec_id", "score").withColumns(
        {
            "leaf_visits": lit(calibration.visits),
            "calibrated_recall": lit(calibration.recall),
        }
    )


def calibrate_leaf_visits(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    max_queries: int,
    seed: int,
) -> Calibration:
    """Find the minimum number of leaf visits at which a sample of ``queries`` reaches the target ``recall`` at ``k``."""
    probes = sample_vectors(queries, max_queries, f"{seed}/calibration")
    exact_matches = map_batches(
        index.rows, partial(_scan_brute_force, probes=probes, k=k), _MATCH_SCHEMA
    )
    ground_truth = store(
        _rank_top_k(exact_matches, k).select(col("query_id").alias("vec_id"), "leaf")
    )
    probe_queries = queries.filter(col("vec_id").isin(probes.ids.tolist()))
    width = _FIRST_WIDTH
    while True:
        # One row per true neighbour of a probe query; ``turn`` is the rank of its leaf in the visit order.
        rank_rows = (
            ground_truth.join(
                index.best_leaves(probe_queries, width), ["vec_id", "leaf"], "left"
            )
            .select("turn")
            .collect()
        )
        leaf_ranks = np.sort(
            [leaf_rank or math.inf for (leaf_rank,) in rank_rows] or [1]
        )
        visits = leaf_ranks[
            np.argmax(np.arange(1, len(leaf_ranks) + 1) / len(leaf_ranks) >= recall)
        ]
        if visits <= width:
            return Calibration(int(visits), float((leaf_ranks <= visits).mean()))
        width *= _WIDENING


def search(index: TreeIndex, queries: DataFrame, k: int, visits: int) -> DataFrame:
    """Return the ``k`` nearest rows in each query's first ``visits`` leaves, visiting more if they hold too few rows."""
    parent = regexp_replace("leaf", r"\d+$", "")
    row_offset = F.sum("size").over(
        Window.partitionBy(parent).orderBy(length("leaf"), "leaf")
    ) - col("size")
    cells = store(
        index.leaves.withColumn(
            "cell", concat(parent, floor(row_offset / _BLOCK_ROWS).cast("string"))
        )
    )

    routes = join_lookup(
        index.best_leaves(queries, max(visits, k + 1)), cells, "leaf", "inner"
    )
    rows_seen = F.sum("size").over(Window.partitionBy("vec_id").orderBy("turn")) - col(
        "size"
    )
    routes = routes.withColumn("seen", rows_seen).filter(
        (col("turn") <= visits) | (col("seen") <= k)
    )
    routes = store(
        routes.groupBy("vec_id", "cell").agg(collect_list("leaf").alias("leaves"))
    )
    routed_queries = routes.join(queries, "vec_id").select(
        "vec_id", "vector", "leaves", "cell"
    )

    rows = _prune_duplicate_vectors(
        join_lookup(index.rows, cells, "leaf", "inner"), k
    ).select("vec_id", "vector", "leaf", "cell")
    block_pairs = join_lookup(
        _group_into_blocks(rows, "rows"),
        _group_into_blocks(routed_queries, "queries"),
        "cell",
        "inner",
    )
    return _rank_top_k(
        map_batches(block_pairs, partial(_scan_blocks, k=k), _MATCH_SCHEMA), k
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    # NaN sorts above infinity in Spark, so these bounds exclude it too.
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists("embedding", isnull)
    )
    valid_rows = embeddings.filter(
        isnotnull("vec_id") & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return valid_rows.select(
        col("vec_id").cast("long").alias("vec_id"), col("embedding").alias("vector")
    )


def _prune_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors in oversized leaves that can never reach the top ``k``, leaving results unchanged.

    Duplicates are equidistant from any query, and a query excludes only its own id, so only the ``k + 1`` smallest
    ids can be returned.
    """
    is_oversized = col("size") > _BLOCK_ROWS
    duplicate_window = Window.partitionBy("vector").orderBy("vec_id")
    ranked = rows.filter(is_oversized).withColumn(
        "tie", dense_rank().over(duplicate_window)
    )
    return rows.filter(~is_oversized).unionByName(
        store(ranked.filter(col("tie") <= k + 1).drop("tie"))
    )


def _group_into_blocks(rows: DataFrame, output_col: str) -> DataFrame:
    """Collect each cell's rows into arrays of about ``_BLOCK_ROWS`` elements."""
    block_counts = rows.groupBy("cell").agg(
        greatest(F.round(count("*") / _BLOCK_ROWS), lit(1)).cast("long").alias("n")
    )
    block_id = pmod(shuffle_key(["vec_id", "vector"], "block"), "n")
    grouped = join_lookup(rows, store(block_counts), "cell", "inner").groupBy(
        "cell", block_id.alias("part")
    )
    return grouped.agg(
        collect_list(struct(*rows.drop("cell").columns)).alias(output_col)
    ).drop("part")


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    return top_k_rows(matches, ["score", "vec_id"], k, "query_id").withColumnRenamed(
        "place", "rank"
    )


def _scan_brute_force(
    batches: Iterator[pa.RecordBatch], probes: Vectors, k: int
) -> Iterator[dict]:
    def scan_block(block: pa.RecordBatch) -> dict:
        leaves = block["leaf"].to_numpy(zero_copy_only=False)
        return _compute_candidate_distances(
            probes, Vectors.of(block["vec_id"], block["vector"]), leaves, k
        )

    return _merge_top_k(
        (
            scan_block(batch[start : start + 4096])
            for batch in batches
            for start in range(0, len(batch), 4096)
        ),
        k,
    )


def _scan_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[dict]:
    block_pairs = (
        pair for batch in batches for pair in zip(batch["rows"], batch["queries"])
    )
    return _merge_top_k(
        (
            matches
            for rows, queries in block_pairs
            for matches in _search_block(rows.values, queries.values, k)
        ),
        k,
    )


def _search_block(
    row_block: pa.StructArray, query_block: pa.StructArray, k: int
) -> Iterator[dict]:
    """Compare the rows of each leaf in a block with the queries routed to that leaf."""
    (*row_fields, row_leaves), (*query_fields, routes) = (
        row_block.flatten(),
        query_block.flatten(),
    )
    rows = Vectors.of(*row_fields)
    queries = Vectors.of(*query_fields)
    leaves = row_leaves.unique()
    row_leaf_idx, route_leaf_idx = (
        pc.index_in(names, leaves).fill_null(-1).to_numpy()
        for names in (row_leaves, routes.flatten())
    )
    query_idx = offsets_to_segment_ids(
        lengths_to_offsets(routes.value_lengths().to_numpy())
    )
    leaf_names = leaves.to_numpy(zero_copy_only=False)
    for leaf in np.intersect1d(row_leaf_idx, route_leaf_idx):
        yield _compute_candidate_distances(
            queries.take(query_idx[route_leaf_idx == leaf]),
            rows.take(row_leaf_idx == leaf),
            leaf_names[[leaf]],
            k,
        )


def _compute_candidate_distances(
    queries: Vectors, rows: Vectors, leaves: np.ndarray, k: int
) -> dict:
    """Compute exact distances to each query's top-``k`` candidates, allowing for rounding error in the matrix product."""
    approx_sq_dists = squared_distances(queries.matrix, rows.matrix)
    is_self = queries.ids[:, None] == rows.ids
    approx_sq_dists[is_self] = np.inf
    kth = min(k, len(rows.ids)) - 1
    tolerance = 1e-12 * (
        np.square(queries.matrix).sum(axis=1) + np.square(rows.matrix).sum(axis=1).max()
    )
    query_idx, row_idx = np.nonzero(
        (
            approx_sq_dists
            <= (np.partition(approx_sq_dists, kth, axis=1)[:, kth] + tolerance)[:, None]
        )
        & ~is_self
    )
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), 4096):
        chunk = slice(start, start + 4096)
        scores[chunk] = np.sqrt(
            np.square(
                queries.matrix[query_idx[chunk]] - rows.matrix[row_idx[chunk]]
            ).sum(axis=1)
        )
    leaves = np.broadcast_to(leaves, rows.ids.shape)
    return {
        "query_id": queries.ids[query_idx],
        "vec_id": rows.ids[row_idx],
        "score": scores,
        "leaf": leaves[row_idx],
    }


def _merge_top_k(match_batches: Iterable[dict], k: int) -> Iterator[dict]:
    """Reduce a task's candidates to the top ``k`` per query before the shuffle, using bounded memory."""
    pending, n_pending = [], 0
    for matches in match_batches:
        pending = [*pending, matches]
        n_pending = n_pending + len(matches["score"])
        if n_pending > _MAX_PENDING_CANDIDATES:
            pending = [_select_top_k(pending, k)]
            if (n_pending := len(pending[0]["score"])) > _MAX_PENDING_CANDIDATES // 2:
                yield pending.pop()
                n_pending = 0
    if pending:
        yield _select_top_k(pending, k)


def _select_top_k(match_batches: list[dict], k: int) -> dict:
    matches = {
        name: np.concatenate([batch[name] for batch in match_batches])
        for name in match_batches[0]
    }
    order = np.lexsort((matches["vec_id"], matches["score"], matches["query_id"]))
    query_ids = matches["query_id"][order]
    top_k_idx = order[np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k]
    return {name: values[top_k_idx] for name, values in matches.items()}
