"""Best-fit decreasing bin packing for a single pool of items, with lower bounds to measure packing quality."""

from collections import defaultdict

import numpy as np

# The Fekete-Schepers functions are evaluated for k from 1 up to this value.
_NUM_STEP_FUNCTIONS = 32


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin index. Items are placed longest first, each in the fullest bin it fits."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has exactly r units of free space.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function maps lengths so that any items that fit in one bin still fit after mapping. The mapped
    total divided by the mapped capacity is therefore a lower bound. Returns the tightest bound from three families
    of such functions.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)

    def lower_bound(mapped_sizes: np.ndarray, mapped_capacity: int) -> int:
        return -(-int(mapped_sizes @ counts) // mapped_capacity)

    def step_bound(k: int) -> int:
        """Fekete and Schepers: round down to a multiple of 1 / (k + 1), and count each step as 1 / k."""
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        return lower_bound(
            np.where(remainder == 0, sizes * k, steps * capacity), capacity * k
        )

    def threshold_bound(k: int) -> int:
        """Martello and Toth: ignore items shorter than k, and count items that leave less than k as a full bin."""
        return lower_bound(
            np.where(sizes > capacity - k, capacity, sizes * (sizes >= k)), capacity
        )

    def counting_bound(k: int) -> int:
        """Carlier, Clautiaux and Moukrim: measure each item by the number of length-k units that it displaces."""
        units = capacity // k
        small = np.where(2 * sizes == capacity, units, 2 * (sizes // k))
        return lower_bound(
            np.where(
                2 * sizes > capacity, 2 * (units - (capacity - sizes) // k), small
            ),
            2 * units,
        )

    k_values = [1, *sizes[2 * sizes <= capacity].tolist()]
    return max(
        *map(step_bound, range(1, _NUM_STEP_FUNCTIONS + 1)),
        *map(threshold_bound, k_values),
        *map(counting_bound, k_values),
    )


def repack(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Try to reduce the bin count by rerunning best-fit decreasing on the items in the emptiest bins.

    Tries all bins with free space, then the emptier half of those, and so on. The packing is returned unchanged
    if no attempt improves it. Bins are numbered consecutively from 0.
    """
    num_candidates = len(bins)
    while True:
        loads = np.bincount(bins, lengths)
        num_candidates = min(num_candidates, int((loads < capacity).sum()))
        candidate_bins = np.argsort(loads, kind="stable")[:num_candidates]
        if (capacity - loads[candidate_bins]).sum() < capacity:
            return bins
        repack_mask = np.isin(bins, candidate_bins)
        repacked_bins = best_fit_decreasing(lengths[repack_mask], capacity)
        if repacked_bins.max() + 1 < num_candidates:
            updated_bins = bins.copy()
            updated_bins[repack_mask] = repacked_bins + len(loads)
            bins = np.unique(updated_bins, return_inverse=True)[1]
        num_candidates //= 2
