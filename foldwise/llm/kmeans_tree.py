"""A hierarchical k-means tree (Muja and Lowe, 2009) and its best-bin-first traversal (Beis and Lowe, 1997)."""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

_LLOYD_ITERATIONS = 15


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows with one matrix product, exact up to rounding of the squared norms."""
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. ``children[i]`` holds the child indices of node ``i`` and is empty for a leaf."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def of(cls, centroids: np.ndarray, child_counts: Sequence[int]) -> "KMeansTree":
        """Build a tree from per-node ``centroids`` and ``child_counts``, both in breadth-first order."""
        children = [
            range(*bounds) for bounds in pairwise(accumulate(child_counts, initial=1))
        ]
        return cls(centroids.reshape(len(children), -1), children)

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: float, seed: int
    ) -> "KMeansTree":
        """Split ``sample`` with k-means until each leaf has at most ``leaf_size`` vectors or only identical ones."""
        rng = np.random.default_rng(seed)
        node_rows = [np.arange(len(sample))]
        centroids = [sample.mean(axis=0)]
        child_counts = []
        for rows in node_rows:
            child_centroids = _k_means(
                sample[rows], min(branching, math.ceil(len(rows) / leaf_size)), rng
            )
            labels = _nearest_centre(sample[rows], child_centroids)
            unique_labels = (
                unique_labels if len(unique_labels := np.unique(labels)) > 1 else []
            )
            node_rows += [rows[labels == label] for label in unique_labels]
            centroids += [child_centroids[label] for label in unique_labels]
            child_counts.append(len(unique_labels))
        return cls.of(np.array(centroids), child_counts)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                labels = _nearest_centre(vectors[rows], self.centres[children])
                stack += [
                    (children[label], rows[labels == label])
                    for label in np.unique(labels)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins(
        self, query: np.ndarray, cost: float = 0.0
    ) -> Iterator[tuple[float, int]]:
        """Yield ``(cost, leaf)`` by increasing cost: descend to a leaf, queue skipped branches, resume at the cheapest.

        A branch's cost is its parent's ``cost`` plus the squared distance from the query to its boundary with the
        sibling nearest the query. Unlike centroid distance, this is comparable across wide and narrow bins. It also
        never decreases with depth, so traversals of separate subtrees can be merged into that of the whole tree.
        """
        queue = [(cost, 0)]
        while queue:
            cost, node = heapq.heappop(queue)
            while children := self.children[node]:
                centroids = self.centres[children.start : children.stop]
                distances = np.square(centroids - query).sum(axis=1)
                nearest = distances.argmin()
                separations = np.square(centroids - centroids[nearest]).sum(axis=1)
                node = children[nearest]
                for child, delta, separation in zip(
                    children,
                    (distances - distances[nearest]).tolist(),
                    separations.tolist(),
                ):
                    if child != node:
                        heapq.heappush(
                            queue,
                            (
                                cost
                                + (
                                    delta / (4 * separation) * delta
                                    if separation
                                    else 0.0
                                ),
                                child,
                            ),
                        )
            yield cost, node


def _nearest_centre(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid.

    Coordinates are taken relative to the first centroid to preserve precision for tight clusters far from the origin.
    """
    return squared_distances(vectors - centroids[0], centroids - centroids[0]).argmin(
        axis=1
    )


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialisation. May return fewer than ``k`` centroids."""
    centroids = [vectors[rng.integers(len(vectors))]]
    min_distances = np.square(vectors - centroids[0]).sum(axis=1)
    while len(centroids) < k and min_distances.any():
        centroids.append(
            vectors[rng.choice(len(vectors), p=min_distances / min_distances.sum())]
        )
        min_distances = np.minimum(
            min_distances, np.square(vectors - centroids[-1]).sum(axis=1)
        )
    labels = np.zeros(len(vectors), int)
    for _ in range(_LLOYD_ITERATIONS if len(centroids) > 1 else 0):
        previous_labels, labels = labels, _nearest_centre(vectors, np.array(centroids))
        if (labels == previous_labels).all():
            break
        centroids = [
            vectors[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
    return np.array(centroids)
