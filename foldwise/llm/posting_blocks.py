"""Geometric blocking of a segment's posting lists (Bruch et al., 2024), without that paper's approximations.

A document is a vector of impact scores, one per term. Each posting list is clustered into blocks of similar
documents, and a block's summary is their coordinate-wise maximum. Lists are never truncated and summaries are
always rounded up, so a query's score on a summary is an upper bound for every document in the block.

Term ids are assigned rarest first. A query traverses its posting lists in that order and evaluates each
document in the first list that contains it, so a list's summaries only need the coordinates of later terms.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from foldwise.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)

# Summaries are quantized to this many levels of a term's maximum impact.
_QUANTIZATION_LEVELS = 255
# Posting lists are clustered in batches to bound the size of the dense document-term matrix.
_LISTS_PER_BATCH = 4096


class PostingBlocks(NamedTuple):
    """The blocks of a posting list: their ``sizes`` and one ``summaries`` row each, over the terms in ``coordinates``."""

    coordinates: np.ndarray
    sizes: np.ndarray
    summaries: np.ndarray


class Segment:
    """An inverted index segment. Term ``t`` has its ``docs`` and ``impacts`` at ``starts[t]:starts[t + 1]``."""

    def __init__(
        self, n_docs: int, starts: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ):
        self.n_docs = n_docs
        self.starts = starts
        self.docs = docs
        self.impacts = impacts
        self.terms = offsets_to_segment_ids(starts)
        self.ceilings = np.zeros(len(starts) - 1, np.int64)
        np.maximum.at(self.ceilings, self.terms, impacts)
        self.steps = np.maximum(-(-self.ceilings // _QUANTIZATION_LEVELS), 1)

    def members(self, term: int) -> np.ndarray:
        return self.docs[self.starts[term] : self.starts[term + 1]]


def cluster_posting_lists(
    segment: Segment, coordinates: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, PostingBlocks]]:
    """For each non-empty posting list, yield the permutation that groups its postings by block, and the blocks."""
    lengths = np.diff(segment.starts)
    quantized_impacts = (-(-segment.impacts // segment.steps[segment.terms])).astype(
        np.uint8
    )
    nonempty_terms = np.flatnonzero(lengths)
    for start in range(0, len(nonempty_terms), _LISTS_PER_BATCH):
        terms = nonempty_terms[start : start + _LISTS_PER_BATCH]
        batch_coords = np.unique(np.concatenate([coordinates[term] for term in terms]))
        matrix = np.zeros((segment.n_docs, len(batch_coords)), np.uint8)
        indices = concat_ranges(segment.starts[batch_coords], lengths[batch_coords])
        matrix[
            segment.docs[indices],
            offsets_to_segment_ids(lengths_to_offsets(lengths[batch_coords])),
        ] = quantized_impacts[indices]
        for term in terms:
            term_coords = coordinates[term]
            points = matrix[
                segment.members(term)[:, None],
                np.searchsorted(batch_coords, term_coords),
            ]
            labels = _assign_nearest_centroid(
                points * segment.steps[term_coords].astype(np.float32)
            )
            order = np.argsort(labels, kind="stable")
            sizes = np.bincount(labels)
            sizes = sizes[sizes > 0]
            yield order, PostingBlocks(
                term_coords,
                sizes,
                np.maximum.reduceat(points[order], np.cumsum(sizes) - sizes),
            )


def _assign_nearest_centroid(points: np.ndarray) -> np.ndarray:
    """Run one k-means assignment step, using about sqrt(n) evenly spaced points as centroids."""
    centroids = points[:: math.isqrt(len(points) - 1) + 1]
    return (
        (points @ centroids.T - np.einsum("ij,ij->i", centroids, centroids) / 2)
        .argmax(axis=1)
        .astype(np.uint16)
    )


class SegmentSearcher:
    """Runs top-k queries on a segment whose postings are ordered by ``blocks``, and tracks pruning statistics."""

    def __init__(self, segment: Segment, blocks: dict[int, PostingBlocks]):
        self.segment, self.blocks = segment, blocks
        doc_order = np.argsort(segment.docs, kind="stable")
        self.terms = segment.terms[doc_order]
        self.impacts = segment.impacts[doc_order]
        self.lengths = np.bincount(segment.docs, minlength=segment.n_docs)
        self.starts = lengths_to_offsets(self.lengths)
        self.n_scored = self.n_skipped_blocks = 0

    def top(
        self, query: np.ndarray, k: int, previous_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents and their positive scores for a query of ascending term ids.

        Ties go to the lower document index. Documents outscored by at least ``k`` of the ``previous_scores``
        from other segments are omitted.
        """
        segment = self.segment
        query = query[segment.ceilings[query] > 0]
        in_query = np.zeros(len(segment.ceilings), bool)
        visited = np.zeros(segment.n_docs, bool)
        in_query[query] = True
        docs = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        threshold = _top_k_threshold(previous_scores, k)
        for term, upper_bound in zip(
            query.tolist(), np.cumsum(segment.ceilings[query][::-1])[::-1].tolist()
        ):
            if upper_bound < threshold:
                break
            # Terms in the summaries are bounded by their block maximum, all others by their segment-wide maximum.
            (coordinates, sizes, summaries), postings = self.blocks[
                term
            ], segment.members(term)
            query_mask = in_query[coordinates]
            shared_terms = coordinates[query_mask]
            is_competitive = (
                summaries[:, query_mask] @ segment.steps[shared_terms]
                + upper_bound
                - segment.ceilings[shared_terms].sum()
                >= threshold
            )
            candidates = postings[np.repeat(is_competitive, sizes) & ~visited[postings]]
            visited[postings] = True
            self.n_scored += len(candidates)
            self.n_skipped_blocks += len(sizes) - np.count_nonzero(is_competitive)
            if len(candidates):
                indices = concat_ranges(
                    self.starts[candidates], self.lengths[candidates]
                )
                candidate_scores = segment_sums(
                    self.impacts[indices] * in_query[self.terms[indices]],
                    lengths_to_offsets(self.lengths[candidates]),
                )
                docs = np.append(docs, candidates)
                scores = np.append(scores, candidate_scores)
                threshold = _top_k_threshold(np.append(previous_scores, scores), k)
                docs = docs[scores >= threshold]
                scores = scores[scores >= threshold]
        top_indices = np.lexsort((docs, -scores))[:k]
        return docs[top_indices], scores[top_indices]


def _top_k_threshold(scores: np.ndarray, k: int) -> int:
    """Return the minimum score needed to enter the top ``k`` or tie with the k-th result."""
    return max(1, int(np.partition(scores, -k)[-k])) if len(scores) >= k else 1
