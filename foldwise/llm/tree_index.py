"""A distributed k-means tree index whose depth grows with the table, keeping leaves small at any row count.

The top-level tree is fitted on a bounded sample and shipped to every task. Each oversized leaf gets a subtree,
fitted on an executor from a bounded sample of that leaf's rows, and this repeats tier by tier. Subtrees are rows
of materialised tables, so no process holds the whole tree. A leaf is identified by its path, such as ``/17/4``.

Search is best-bin-first, and each query's priority queue is also a table, holding its best bins so far. Expanding
a bin replaces it with the best leaves of its subtree. Because a leaf is never closer than its parent bin, the
result matches that of a single priority queue over the whole tree.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.randomness import shuffle_key, uniform
from foldwise.llm.batches import map_batches
from foldwise.llm.kmeans_tree import KMeansTree
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import top_k_rows
from foldwise.operators.reshape import union_all
from foldwise.storage import store

# A leaf is oversized above this multiple of the target size. Smaller deviations are treated as sampling noise.
OVERSIZED_LEAF_FACTOR = 4
# Lower bound on the target leaf size when fitting a tree to a sample.
_MIN_SAMPLE_LEAF_SIZE = 8.0
# Number of vectors processed per subtree replica, and the number of bins they may produce in one call.
_PART_ROWS, _PART_BINS = 1 << 14, 1 << 19
_ROW_KEY = ["vec_id", "vector"]
_BIN_SCHEMA = "vec_id long, leaf string, detour double, turn int"


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(
        cls, ids: pa.Array | pa.ChunkedArray, vectors: pa.Array | pa.ChunkedArray
    ) -> "Vectors":
        return cls(ids.to_numpy(), _to_matrix(vectors))

    def take(self, rows: np.ndarray) -> "Vectors":
        return Vectors(self.ids[rows], self.matrix[rows])


@dataclass(frozen=True)
class TreeShape:
    """Tree parameters: at most ``branching`` children per node and ``max_sample`` training rows per (sub)tree."""

    branching: int
    leaf_size: int
    max_sample: int
    seed: int = 0

    def fit(self, sample: np.ndarray, n_rows: int) -> KMeansTree:
        """Fit a tree to a ``sample`` drawn from ``n_rows`` rows, scaling the leaf size by the sampling fraction."""
        leaf_size = max(_MIN_SAMPLE_LEAF_SIZE, self.leaf_size * len(sample) / n_rows)
        return KMeansTree.fit(sample, self.branching, leaf_size, self.seed)


@dataclass(frozen=True)
class TreeIndex:
    """The indexed ``rows`` (``vec_id, vector, leaf``), the ``leaves`` (``leaf, size``) and the tree above them."""

    rows: DataFrame
    leaves: DataFrame
    top: KMeansTree
    tiers: list[DataFrame]

    @classmethod
    def build(cls, rows: DataFrame, n_rows: int, shape: TreeShape) -> "TreeIndex":
        """Index ``n_rows`` rows of ``vec_id, vector``. Requires at least one row, and finite vectors of equal length.

        A leaf stays oversized only if its sample cannot be split because it consists of duplicates of one vector.
        """
        top = shape.fit(
            sample_vectors(rows, shape.max_sample, f"{shape.seed}/tree", n_rows).matrix,
            n_rows,
        )
        leaf_udf = arrow_udf(
            lambda vectors: _child_paths("", top.leaves_of(_to_matrix(vectors))),
            "string",
        )
        assigned = store(
            rows.select(
                *_ROW_KEY,
                leaf_udf("vector").alias("leaf"),
                lit(n_rows).cast("long").alias("out_of"),
            )
        )
        should_split = (col("size") > OVERSIZED_LEAF_FACTOR * shape.leaf_size) & (
            col("size") < col("out_of")
        )
        final_rows, leaves, tiers = [], [], []
        while True:
            sizes = store(
                assigned.groupBy("leaf", "out_of").agg(count("*").alias("size"))
            )
            oversized, final_leaves = (
                sizes.where(cond).select("leaf", "size")
                for cond in (should_split, ~should_split)
            )
            leaves.append(final_leaves)
            if oversized.isEmpty():
                return cls(
                    union_all([*final_rows, assigned]).drop("out_of"),
                    union_all(leaves),
                    top,
                    tiers,
                )
            final_rows.append(store(assigned.join(oversized, "leaf", "left_anti")))
            tiers.append(
                store(
                    _fit_subtrees(
                        assigned, oversized, shape, f"{shape.seed}/tier/{len(tiers)}"
                    )
                )
            )
            assigned = store(
                _apply_per_subtree(
                    assigned,
                    oversized,
                    tiers[-1],
                    _PART_ROWS,
                    _reassign_leaves,
                    assigned.schema,
                )
            )

    def best_leaves(self, queries: DataFrame, width: int) -> DataFrame:
        """Return the top ``width`` leaves per query as ``vec_id, leaf``, the cost ``detour`` and 1-based rank ``turn``.

        ``queries`` must have the columns ``vec_id, vector``, with unique ids.
        """
        top = self.top
        part_rows = min(_PART_ROWS, math.ceil(_PART_BINS / width))

        def traverse_top_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                for start in range(0, len(batch), part_rows):
                    yield _traverse_subtree(
                        _Subtree("", 0, top), batch[start : start + part_rows], width
                    )

        root_queries = queries.withColumns(
            {"detour": lit(0.0), "turn": lit(1), "horizon": lit(math.inf)}
        )
        bins = store(map_batches(root_queries, traverse_top_tree, _BIN_SCHEMA))
        for subtrees in self.tiers:
            # Expand each query's best bin first: its leaves evict most other bins before they need to be expanded.
            for should_expand in (col("turn") == 1, col("turn") > 1):
                bins = store(
                    _expand_bins(
                        bins, should_expand, queries, subtrees, width, part_rows
                    )
                )
        return bins


def sample_vectors(rows: DataFrame, limit: int, seed: str, n_rows: int = 0) -> Vectors:
    """Sample up to ``limit`` rows in seeded order. If ``n_rows`` is given, most are filtered out before the sort."""
    for candidates in (rows.where(_sample_prefilter(limit, seed, lit(n_rows))), rows):
        table = (
            candidates.orderBy(uniform(_ROW_KEY, seed), "vec_id").limit(limit).toArrow()
        )
        if table.num_rows:
            break
    return Vectors.of(table["vec_id"], table["vector"])


class _Subtree(NamedTuple):
    path: str
    size: int
    tree: KMeansTree


def _sample_prefilter(limit: int, seed: str, n_rows: Column) -> Column:
    return uniform(_ROW_KEY, seed) * n_rows < 2 * limit + 100


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _child_paths(parent: str, nodes: np.ndarray) -> pa.Array:
    return pc.binary_join_element_wise(
        parent, pa.array(nodes, pa.int32()).cast(pa.string()), "/"
    )


def _fit_subtrees(
    assigned: DataFrame, oversized: DataFrame, shape: TreeShape, seed: str
) -> DataFrame:
    """Return one row per ``oversized`` leaf, holding a subtree fitted to a sample of that leaf's rows."""

    def fit_subtree(sample: pa.Table) -> pa.Table:
        tree = shape.fit(
            _to_matrix(sample.sort_by("place")["vector"]), sample["size"][0].as_py()
        )
        nodes = {
            "centres": [tree.centres.ravel()],
            "branches": [list(map(len, tree.children))],
        }
        return pa.table({"leaf": sample["leaf"][:1], **nodes})

    candidates = join_lookup(assigned, oversized, "leaf", "inner").where(
        _sample_prefilter(shape.max_sample, seed, col("size"))
    )
    sampled = top_k_rows(
        candidates.withColumn("draw", uniform(_ROW_KEY, seed)),
        ["draw", "vec_id"],
        shape.max_sample,
        "leaf",
    )
    fitted = sampled.groupBy("leaf").applyInArrow(
        fit_subtree, "leaf string, centres array<double>, branches array<long>"
    )
    # Duplicate rows share one random value, so the prefilter may drop them all. Their leaf then gets a single-node tree.
    defaults = {
        "centres": coalesce("centres", array(lit(0.0))),
        "branches": coalesce("branches", lit([0])),
    }
    return oversized.join(fitted, "leaf", "left").withColumns(defaults)


def _apply_per_subtree(
    rows: DataFrame,
    sizes: DataFrame,
    subtrees: DataFrame,
    part_rows: int,
    func: Callable[[_Subtree, pa.Table], dict],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each subtree and the ``size`` rows in its ``leaf``, salted to about ``part_rows`` per call."""
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(group: pa.Table, replica: pa.Table) -> pa.Table:
        if not group.num_rows:
            return arrow_schema.empty_table()
        tree = KMeansTree.of(
            _to_matrix(replica["centres"]), replica["branches"][0].as_py()
        )
        return pa.table(
            func(
                _Subtree(replica["leaf"][0].as_py(), replica["size"][0].as_py(), tree),
                group,
            ),
            schema=arrow_schema,
        )

    part_counts = sizes.select("leaf", ceil(col("size") / part_rows).alias("parts"))
    salted = join_lookup(rows, part_counts, "leaf", "inner").withColumn(
        "part", pmod(shuffle_key(_ROW_KEY, "part"), "parts")
    )
    replicas = subtrees.join(part_counts, "leaf").withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    salted, replicas = (
        df.drop("parts").groupBy("leaf", "part") for df in (salted, replicas)
    )
    return salted.cogroup(replicas).applyInArrow(apply_to_group, schema)


def _reassign_leaves(subtree: _Subtree, rows: pa.Table) -> dict:
    leaves = _child_paths(
        subtree.path, subtree.tree.leaves_of(_to_matrix(rows["vector"]))
    )
    return {
        **{name: rows[name] for name in _ROW_KEY},
        "leaf": leaves,
        "out_of": np.full(len(rows), subtree.size),
    }


def _expand_bins(
    bins: DataFrame,
    should_expand: Column,
    queries: DataFrame,
    subtrees: DataFrame,
    width: int,
    part_rows: int,
) -> DataFrame:
    """Replace each bin that matches ``should_expand`` and has a subtree with its best leaves, then re-rank the queues."""
    to_expand = bins.where(should_expand).join(subtrees, "leaf", "left_semi")
    unchanged = union_all(
        [
            bins.where(~should_expand),
            bins.where(should_expand).join(subtrees, "leaf", "left_anti"),
        ]
    )
    cutoffs = bins.where(col("turn") == width).select(
        "vec_id", col("detour").alias("horizon")
    )
    bin_queries = to_expand.join(
        queries.join(cutoffs, "vec_id", "left").fillna({"horizon": math.inf}), "vec_id"
    )
    sizes = to_expand.groupBy("leaf").agg(count("*").alias("size"))
    expanded = _apply_per_subtree(
        bin_queries,
        sizes,
        subtrees,
        part_rows,
        partial(_traverse_subtree, width=width),
        bins.schema,
    )
    candidates = union_all([unchanged, expanded]).drop("turn")
    return top_k_rows(
        candidates, ["detour", "leaf"], width, "vec_id"
    ).withColumnRenamed("place", "turn")


def _traverse_subtree(
    subtree: _Subtree, visitors: pa.Table | pa.RecordBatch, width: int
) -> dict:
    """Return the subtree's leaves that could rank in the top ``width`` for each query in ``visitors``.

    The search stops early because each bin ranked before ``turn`` occupies at least one queue slot, and no leaf
    with a cost above ``horizon`` can enter a full queue.
    """
    results = []
    columns = (
        visitors[name].to_pylist() for name in ("vec_id", "detour", "turn", "horizon")
    )
    for query, vec_id, bin_cost, bin_rank, cutoff in zip(
        _to_matrix(visitors["vector"]), *columns
    ):
        for rank, (cost, node) in enumerate(
            islice(subtree.tree.best_bins(query, bin_cost), width - bin_rank + 1),
            bin_rank,
        ):
            if cost > cutoff:
                break
            results.append((vec_id, node, cost, rank))
    ids, nodes, costs, ranks = map(np.array, zip(*results))
    return {
        "vec_id": ids,
        "leaf": _child_paths(subtree.path, nodes),
        "detour": costs,
        "turn": ranks.astype(np.int32),
    }
