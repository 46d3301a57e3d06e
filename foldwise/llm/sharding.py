"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has virtual nodes on a ring of 64-bit hashes, and a key maps to the next node clockwise.
If that shard is full, the key overflows to the next node whose shard has capacity. All keys on the arc
between two nodes probe the same nodes, so overflow is resolved from one count per arc, and a row's shard
is derived from its rank on the ring. Rows are processed with DataFrame operations only.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    element_at,
    from_json,
    lit,
    shiftright,
    size,
)

from foldwise.functions.columns import Names, as_names
from foldwise.functions.randomness import Seed, shuffle_key
from foldwise.operators.ordering import with_row_number

# Bounds the size of everything this module collects or broadcasts.
MAX_NODES = 1 << 18


class VirtualNode(NamedTuple):
    point: int
    shard: int
    replica: int


def assign_shards(
    df: DataFrame,
    shards: int,
    key: Names = "doc_id",
    tie_break: Names = (),
    slack: float = 0.0,
    virtual_nodes: int = 256,
    seed: Seed = 0,
) -> DataFrame:
    """Add ``shard``, ``slot`` (contiguous zero-based position in the shard) and ``home_shard`` (shard before overflow).

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. Without slack, shard sizes
    differ by at most one. More slack means fewer rows are reassigned when the data or the shard count changes.

    Null keys are hashed like any other. Rows with equal keys get separate slots, ordered by ``tie_break``,
    and overflow like any other rows, so the bound holds even under extreme key skew.
    All columns go through the sort, so select only those needed. Empty input gives empty output.
    """
    if (
        min(shards, virtual_nodes) < 1
        or shards * virtual_nodes > MAX_NODES
        or slack < 0
    ):
        raise ValueError(
            f"A ring has 1 to {MAX_NODES} virtual nodes in all, and slack cannot be negative."
        )
    spark = df.sparkSession
    ring = _build_hash_ring(spark, shards, virtual_nodes, seed)
    temp_columns = (
        "__point",
        "__rank",
        "__cell",
        "__first",
        "__points",
        "__arc",
        "__runs",
    )
    hashed = df.withColumn("__point", shuffle_key(key, seed))
    ranked = with_row_number(hashed, ["__point", *as_names(tie_break)], "__rank")
    with_arc = _with_arc_index(
        ranked.drop("shard", "slot", "home_shard", *temp_columns[2:]), ring
    )

    counts_by_arc = dict(with_arc.groupBy("__arc").count().collect())
    counts = [counts_by_arc.get(arc, 0) for arc in range(len(ring) + 1)]
    routes = [
        {"__arc": arc, "home_shard": ring[arc % len(ring)].shard, "__runs": runs}
        for arc, runs in enumerate(
            route_arcs(
                ring, counts, compute_shard_capacities(sum(counts), shards, slack)
            )
        )
        if runs
    ]
    schema = "__arc int, home_shard int, __runs array<struct<rank long, shard int, slot long>>"
    matching_run = element_at(
        F.filter("__runs", lambda run: run["rank"] <= col("__rank")), -1
    )
    return (
        with_arc.join(_broadcast_table(spark, routes, schema), "__arc")
        .withColumns(
            {
                "shard": matching_run["shard"],
                "slot": matching_run["slot"] + col("__rank") - matching_run["rank"],
            }
        )
        .drop(*temp_columns)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_capacities(n_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / shards)] * shards
    return [n_rows // shards + (shard < n_rows % shards) for shard in range(shards)]


def route_arcs(
    ring: Sequence[VirtualNode], counts: Sequence[int], limits: Sequence[int]
) -> list[list[dict]]:
    """Split each arc's keys into contiguous runs, each with a start ``rank``, target ``shard`` and start ``slot``.

    Arc ``i`` ends at node ``i``; one extra arc wraps around from the last node to the first. Keys are assigned
    to their home shards first, in replica order, so overflow never displaces a key from its home shard.
    """
    end_ranks = list(accumulate(counts))
    unassigned = list(counts)
    loads = [0] * len(limits)
    runs: list[list[dict]] = [[] for _ in counts]

    def assign_to_node(arc: int, node: int) -> None:
        shard = ring[node % len(ring)].shard
        if n_assigned := min(unassigned[arc], limits[shard] - loads[shard]):
            runs[arc].append(
                {
                    "rank": end_ranks[arc] - unassigned[arc],
                    "shard": shard,
                    "slot": loads[shard],
                }
            )
            unassigned[arc] -= n_assigned
            loads[shard] += n_assigned

    arcs = sorted(range(len(counts)), key=lambda arc: ring[arc % len(ring)].replica)
    for arc in arcs:
        assign_to_node(arc, arc)
    for arc in arcs:
        node = arc
        while unassigned[arc]:
            node += 1
            assign_to_node(arc, node)
    return runs


def _build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int, seed: Seed
) -> list[VirtualNode]:
    nodes = spark.range(0, shards * virtual_nodes, numPartitions=1).selectExpr(
        f"id div {virtual_nodes} shard", f"id % {virtual_nodes} replica"
    )
    points = nodes.select(
        shuffle_key(["shard", "replica"], f"{seed}/node"), "shard", "replica"
    )
    return sorted(VirtualNode(*row) for row in points.collect())


def _with_arc_index(df: DataFrame, ring: Sequence[VirtualNode]) -> DataFrame:
    """Add ``__arc``, the number of nodes before the row's hash. The lookup uses buckets of a few nodes each."""
    points = [node.point for node in ring]
    bucket_bits = max(1, len(points).bit_length() - 2)
    shift, buckets = 64 - bucket_bits, []
    for bucket in range(-(1 << bucket_bits - 1), 1 << bucket_bits - 1):
        start = bisect_left(points, bucket << shift)
        end = bisect_left(points, (bucket + 1) << shift)
        buckets.append(
            {"__cell": bucket, "__first": start, "__points": points[start:end]}
        )
    lookup = _broadcast_table(
        df.sparkSession, buckets, "__cell long, __first int, __points array<long>"
    )
    return (
        df.withColumn("__cell", shiftright("__point", shift))
        .join(lookup, "__cell")
        .withColumn(
            "__arc",
            col("__first")
            + size(F.filter("__points", lambda point: point < col("__point"))),
        )
    )


def _broadcast_table(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    records_array = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return broadcast(spark.tvf.inline(records_array))
