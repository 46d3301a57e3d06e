"""Vectorized byte-pair encoding (BPE) of many short sequences, stored as ragged arrays."""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from foldwise.llm.batches import lengths_to_offsets, concat_ranges, slices_by_size

# Sentinel for a position whose symbol was merged into its left neighbour.
MERGED_SLOT = -1
_NO_MERGE = (1 << 30) - 1
# Each vectorized round is linear in the total sequence length, so sequences longer than this use a heap instead.
_MAX_VECTORIZED_LENGTH = 256
# Small enough for a batch's arrays to fit in the CPU cache.
_BATCH_SYMBOLS = 1 << 16


class PairMerger:
    """Apply BPE ``merges``, a mapping from a pair of adjacent symbols to its rank and merged symbol.

    Each sequence repeatedly merges its lowest-ranked pair, leftmost first on ties, until no merge applies.
    """

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self.pairs = pd.Index(
            np.array([left << 32 | right for left, right in merges], np.int64)
        )
        # Looking up an unknown pair returns -1, which selects the sentinel entry appended here.
        self.ranks, self.results = np.array(
            [*merges.values(), (_NO_MERGE, MERGED_SLOT)], np.int64
        ).T.copy()

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge the sequences concatenated in ``symbols``, preserving positions. Vacated ones hold ``MERGED_SLOT``."""
        merged = np.full(len(symbols), MERGED_SLOT, np.int32)
        starts = lengths_to_offsets(lengths)[:-1]
        short_idx = np.flatnonzero((lengths > 0) & (lengths <= _MAX_VECTORIZED_LENGTH))
        for batch_slice in slices_by_size(lengths[short_idx], _BATCH_SYMBOLS):
            positions = concat_ranges(
                starts[short_idx[batch_slice]], lengths[short_idx[batch_slice]]
            )
            self._merge_in_rounds(
                symbols[positions].astype(np.int64),
                lengths[short_idx[batch_slice]],
                positions,
                merged,
            )
        for long_idx in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            positions = slice(starts[long_idx], starts[long_idx] + lengths[long_idx])
            merged[positions] = self._merge_by_heap(symbols[positions].astype(np.int64))
        return merged

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left << 32 | right)

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        positions: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Merge one pair per sequence per round. Finished sequences are written to ``out`` and dropped from the batch."""
        offsets = lengths_to_offsets(lengths)
        # Index of the merge rule for each symbol and the next one in its sequence, or -1 if there is none.
        merge_ids = self._find(symbols, np.roll(symbols, -1))
        merge_ids[offsets[1:] - 1] = -1
        while len(lengths):
            best = np.minimum.reduceat(
                self.ranks[merge_ids] << 32 | np.arange(len(merge_ids)), offsets[:-1]
            )
            active = best >> 32 < _NO_MERGE
            keep_mask = np.repeat(active, lengths)
            done_idx = np.flatnonzero(~keep_mask)
            out[positions[done_idx]] = symbols[done_idx]

            pos = best[active] & 0xFFFFFFFF
            symbols[pos], merge_ids[pos], keep_mask[pos + 1] = (
                self.results[merge_ids[pos]],
                -1,
                False,
            )
            with_left = pos[pos > offsets[:-1][active]]
            with_right = pos[pos + 2 < offsets[1:][active]]
            merge_ids[with_left - 1] = self._find(
                symbols[with_left - 1], symbols[with_left]
            )
            merge_ids[with_right] = self._find(
                symbols[with_right], symbols[with_right + 2]
            )

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            merge_ids = merge_ids[keep_idx]
            positions = positions[keep_idx]
            lengths = lengths[active] - 1
            offsets = lengths_to_offsets(lengths)

    def _merge_by_heap(self, sequence: np.ndarray) -> list[int]:
        symbols, end = sequence.tolist(), len(sequence)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        merge_ids = [*self._find(sequence[:-1], sequence[1:]).tolist(), -1]
        heap = [
            self.ranks.item(merge_id) << 32 | pos
            for pos, merge_id in enumerate(merge_ids)
            if merge_id >= 0
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if self.ranks.item(merge_ids[pos]) != rank:
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right], merge_ids[right] = (
                self.results.item(merge_ids[pos]),
                MERGED_SLOT,
                -1,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos) if prev_pos[pos] >= 0 else (pos,):
                merge_ids[left] = -1
                if (
                    next_pos[left] < end
                    and (key := symbols[left] << 32 | symbols[next_pos[left]])
                    in self.pairs
                ):
                    merge_ids[left] = self.pairs.get_loc(key)
                    heapq.heappush(heap, self.ranks.item(merge_ids[left]) << 32 | left)
        return symbols
