"""Pack documents into training sequences, with a lower bound that shows how close the packing is to optimal.

Chunks are hash-partitioned into pools of bounded size, and each pool is packed with best-fit decreasing. A pool
that meets its dual-feasible-function lower bound is optimal and final. Pools with an optimality gap are paired,
exchange the chunks of their underfilled sequences and are repacked. Token ids are shuffled only if requested;
packing itself needs just the lengths.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from foldwise.llm.batches import (
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    text_slices,
    sanitize_text,
)
from foldwise.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound, repack
from foldwise.llm.token_ids import Ragged, load_encoder
from foldwise.llm.tokenizer_files import read_tokenizer
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import with_row_number
from foldwise.storage import store

# Each distinct word is encoded once per slice, so large slices save work, but they need ten times their size in memory.
_SLICE_BYTES = 8 << 20
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_COLUMNS = ("pool", "pool_sequences", "pool_bound", "sequence_id", "offset")
# A sequence id holds the pool id in its high bits and the index within the pool in this many low bits.
_SEQUENCE_BITS = 32


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    separator_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``separator_id`` and split into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, its index ``piece``, its ``start`` and ``length`` in tokens, the CRC-32 of its
    little-endian 32-bit token ids and, if ``with_ids`` is set, the ``ids``. A null or empty text yields one chunk
    containing only the separator. Every row yields its own chunks, including duplicates and rows with a null id.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    encode = load_encoder(read_tokenizer(docs.sparkSession, tokenizer_path))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], _SLICE_BYTES):
                yield _split_into_chunks(
                    batch["doc_id"][row_slice],
                    encode(batch["text"][row_slice]),
                    capacity,
                    separator_id,
                )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return map_batches(
        texts,
        chunk_batches,
        f"{_CHUNK_SCHEMA}, ids array<int>" if with_ids else _CHUNK_SCHEMA,
    )


def _split_into_chunks(
    doc_ids: pa.Array, encoded: Ragged, capacity: int, separator_id: int
) -> dict:
    token_ids = np.insert(encoded.ids, encoded.offsets[1:], separator_id)
    doc_lengths = np.diff(encoded.offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx = offsets_to_segment_ids(lengths_to_offsets(chunk_counts))
    chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    lengths = np.minimum(capacity, doc_lengths[doc_idx] - chunk_idx * capacity)
    offsets = lengths_to_offsets(lengths)
    return {
        "doc_id": doc_ids.take(doc_idx),
        "piece": chunk_idx,
        "start": chunk_idx * capacity,
        "length": lengths,
        "ids_crc32": [
            zlib.crc32(chunk) for chunk in np.split(token_ids, offsets[1:-1])
        ],
        "ids": pa.ListArray.from_arrays(offsets, token_ids.view("<i4")),
    }


def pack_chunks(
    pieces: DataFrame,
    capacity: int,
    pool_pieces: int = 8192,
    max_exchanges: int | None = None,
) -> DataFrame:
    """Assign each chunk from :func:`tokenize_and_chunk` a ``sequence_id`` and an ``offset``, contiguous from 0.

    ``pool_sequences`` is the number of sequences used by the chunk's ``pool``, and ``pool_bound`` is a lower bound
    on that number. Exchange rounds run until fewer than two pools have an optimality gap, a round saves no
    sequences, or ``max_exchanges`` is reached. A round never increases the sequence count. Empty input gives
    empty output.
    """
    numbered = store(
        pieces.drop(*_PLACEMENT_COLUMNS).withColumn(
            "__row", monotonically_increasing_id()
        )
    )
    n_chunks, min_length, max_length = numbered.agg(
        F.count("*"), F.min("length"), F.max("length")
    ).first()
    if n_chunks and not 1 <= min_length <= max_length <= capacity:
        raise ValueError(f"Pieces must have 1 to {capacity} tokens.")
    # Hashing the materialized row id spreads even identical chunks across pools.
    pool_id = pmod(xxhash64("__row"), lit(max(1, math.ceil(n_chunks / pool_pieces))))
    pooled = numbered.withColumns(
        dict.fromkeys(_PLACEMENT_COLUMNS, lit(0).cast("long")) | {"pool": pool_id}
    )
    packed = store(
        pooled.groupBy("pool").applyInArrow(
            lambda table: _pack_pool(table, capacity), pooled.schema
        )
    )

    finalized = []
    repack_pair = partial(_repack_pool_pair, capacity=capacity)
    for iteration in islice(count(), max_exchanges if n_chunks > pool_pieces else 0):
        pairs, n_sequences = _pair_suboptimal_pools(packed, iteration)
        if not n_sequences:
            break
        paired = join_lookup(packed, pairs, "pool")
        finalized.append(paired.filter(isnull("__pair")).drop("__pair"))
        groups = paired.filter(isnotnull("__pair")).groupBy("__pair")
        packed = store(
            groups.applyInArrow(
                lambda table: repack_pair(table.drop_columns("__pair")), pooled.schema
            )
        )
        if packed.filter(col("offset") == 0).count() == n_sequences:
            break
    return reduce(DataFrame.unionByName, finalized, packed).drop("__row")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks with ``ids`` into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(chunks["ids"]).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def _pair_suboptimal_pools(packed: DataFrame, iteration: int) -> tuple[DataFrame, int]:
    """Return a ``__pair`` id for pools above their lower bound, and the number of sequences the paired pools use.

    If the number of such pools is odd, one is left unpaired.
    """
    pools = (
        packed.filter("pool_sequences > pool_bound")
        .select("pool", "pool_sequences")
        .distinct()
    )
    ranked = with_row_number(pools, [xxhash64("pool", lit(iteration)), "pool"], "place")
    paired = ranked.filter(col("place") < ranked.count() // 2 * 2)
    return (
        paired.selectExpr("pool", "place div 2 __pair"),
        paired.agg(F.sum("pool_sequences")).first()[0] or 0,
    )


def _pack_pool(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by("__row")
    bins = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return _with_placement(pieces, bins, pieces["pool"][0].as_py(), capacity)


def _repack_pool_pair(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack two pools together, then assign the fuller half of the sequences to one and the rest to the other.

    This keeps pools small and concentrates the unused capacity in one of them, while the other meets its bound.
    """
    pieces = pieces.sort_by("__row")
    lengths = pieces["length"].to_numpy()
    bins = repack(
        lengths,
        np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1],
        capacity,
    )
    bins_by_load = np.argsort(-np.bincount(bins, lengths), kind="stable")
    in_fuller_half = np.isin(
        bins, bins_by_load[np.cumsum(np.bincount(bins)[bins_by_load]) <= len(bins) // 2]
    )
    pool_masks = zip(
        np.unique(pieces["pool"].to_numpy()).tolist(), (in_fuller_half, ~in_fuller_half)
    )
    return pa.concat_tables(
        _with_placement(
            pieces.filter(mask),
            np.unique(bins[mask], return_inverse=True)[1],
            pool_id,
            capacity,
        )
        for pool_id, mask in pool_masks
        if mask.any()
    )


def _with_placement(
    pieces: pa.Table, bins: np.ndarray, pool_id: int, capacity: int
) -> pa.Table:
    lengths = pieces["length"].to_numpy()
    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(lengths)
    offsets[order] = (
        lengths_to_offsets(lengths[order])[:-1]
        - lengths_to_offsets(np.bincount(bins, lengths))[bins[order]]
    )
    placement = (
        pool_id,
        bins.max() + 1,
        bin_count_lower_bound(lengths, capacity),
        pool_id << _SEQUENCE_BITS | bins,
        offsets,
    )
    for name, values in zip(_PLACEMENT_COLUMNS, placement):
        index = pieces.schema.get_field_index(name)
        pieces = pieces.set_column(
            index,
            pieces.schema.field(index),
            pa.array(np.full(len(bins), values, np.int64)),
        )
    return pieces
