"""Find 64-bit fingerprints within a small Hamming distance, using an inverted index of their bytes.

Fingerprints that differ in at most ``d`` bits match in at least ``8 - d`` byte positions. The index has one
posting list per (position, byte). Pairs that share at least ``8 - d`` posting lists are candidates, and are
verified by their exact Hamming distance.

A single global index would have only 2,048 posting lists and take quadratic time, so the index is sharded.
A near-duplicate pair matches in at least ``4 - d`` of the four 16-bit blocks. There is one shard for each such
combination of blocks and their values. Those bytes count as matches for all members of the shard, and only the
remaining bytes are indexed. An oversized shard is split by fixing ``8 - d`` bytes in total, which leaves at
most ``256 ** d`` members. Neither step introduces false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from foldwise.llm.batches import (
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slices_by_size,
)
from foldwise.operators.joins import join_lookup
from foldwise.storage import store

MAX_DISTANCE = 3
_FINGERPRINT_BYTES = 8
# Batch sizes for indexing shard members and for counting posting list entries.
_MEMBERS_PER_BATCH = 1 << 16
_ENTRIES_PER_BATCH = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, split_threshold: int = 2048
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct longs in ``bits``. Each shard emits a spanning forest of its matching
    pairs instead of every pair, so the output size is linear in the input. Shards larger than ``split_threshold``
    are split, which affects the execution plan but not the components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be 0 to {MAX_DISTANCE} bits.")
    block_combinations = combinations(
        [(0, 1), (2, 3), (4, 5), (6, 7)], 4 - max_distance
    )
    layouts = array(
        *[_shard_masks(sum(blocks, ()), max_distance) for blocks in block_combinations]
    )
    layout = layouts[col("layout")]
    entries = fingerprints.select(
        "bits", explode(sequence(lit(0), size(layouts) - 1)).alias("layout")
    )
    entries = entries.withColumn("value", col("bits").bitwiseAND(layout["coarse"]))
    shard_sizes = store(entries.groupBy("layout", "value").count().filter("count > 1"))

    masks = when(col("count") > split_threshold, layout["fine"]).otherwise(
        array(layout["coarse"])
    )
    shards = (
        join_lookup(entries, shard_sizes, ["layout", "value"], "inner")
        .select(
            "bits", layout["coarse"].alias("credited"), explode(masks).alias("mask")
        )
        .groupBy("credited", "mask", col("bits").bitwiseAND(col("mask")))
        .agg(sort_array(collect_list("bits")).alias("members"))
        .filter(size("members") > 1)
    )
    search = partial(_search_shards, max_distance=max_distance)
    return map_batches(shards.select("credited", "members"), search, "a long, b long")


def _shard_masks(fixed_positions: tuple[int, ...], max_distance: int) -> Column:
    """Return a struct with the mask of a shard's fixed byte positions and the masks of its sub-shards."""
    subshard_positions = [
        positions
        for positions in combinations(
            range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance
        )
        if set(fixed_positions) <= set(positions)
    ]
    return struct(
        _byte_mask(fixed_positions).alias("coarse"),
        array(*map(_byte_mask, subshard_positions)).alias("fine"),
    )


def _byte_mask(positions: Iterable[int]) -> Column:
    mask_bytes = bytes(
        0xFF if position in positions else 0 for position in range(_FINGERPRINT_BYTES)
    )
    return lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("long")


def _search_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[dict]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for rows in slices_by_size(sizes, _MEMBERS_PER_BATCH):
            bits = batch["members"][rows].flatten().to_numpy()
            shard_ids = offsets_to_segment_ids(lengths_to_offsets(sizes[rows]))
            is_fixed = (
                _to_byte_matrix(batch["credited"][rows].to_numpy())[shard_ids] > 0
            )
            parents = np.arange(len(bits))
            for left, right in _candidate_pairs(
                bits, shard_ids, is_fixed, _FINGERPRINT_BYTES - max_distance
            ):
                is_match = (
                    np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64))
                    <= max_distance
                )
                parents = _union_sets(parents, left[is_match], right[is_match])
            has_parent = parents != np.arange(len(bits))
            yield {"a": bits[has_parent], "b": bits[parents[has_parent]]}


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _candidate_pairs(
    bits: np.ndarray, shard_ids: np.ndarray, is_fixed: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of same-shard index pairs that match in at least ``min_matches`` byte positions."""
    member, position = np.nonzero(~is_fixed)
    posting_keys = (
        shard_ids[member] * _FINGERPRINT_BYTES + position
    ) << 8 | _to_byte_matrix(bits)[member, position]
    order = np.argsort(posting_keys, kind="stable")
    postings = member[order]
    # For each member and indexed position: the offset and count of the later members in its posting list.
    starts = (np.argsort(order) + 1).reshape(len(bits), -1)
    counts = (
        np.searchsorted(posting_keys[order], posting_keys, "right").reshape(
            starts.shape
        )
        - starts
    )
    num_fixed = _FINGERPRINT_BYTES - starts.shape[1]
    entry_counts = counts.sum(axis=1)
    for probes in slices_by_size(entry_counts, _ENTRIES_PER_BATCH):
        left = np.repeat(np.arange(probes.start, probes.stop), entry_counts[probes])
        right = postings[concat_ranges(starts[probes].ravel(), counts[probes].ravel())]
        pairs, match_counts = np.unique(left * len(bits) + right, return_counts=True)
        yield np.divmod(pairs[num_fixed + match_counts >= min_matches], len(bits))


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find sets. On entry and exit, every member points to the smallest index in its set."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
