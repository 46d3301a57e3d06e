import math
from collections import Counter

import numpy as np
import pytest

from foldwise.llm import jobs
from foldwise.llm.kmeans_tree import KMeansTree
from foldwise.llm.neighbours import (
    calibrate_leaf_visits,
    find_nearest_neighbours,
    search,
)
from foldwise.llm.tree_index import OVERSIZED_LEAF_FACTOR, TreeIndex, TreeShape
from foldwise.storage import store
from tests.llm.corpus import with_conflicting_columns
from tests.support import plans_that_scale, read_rows, values

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    results: list, vectors: dict[int, list[float]], k: int
) -> float:
    """Validate every score and rank, and return the mean recall@k against a brute-force search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    recalls = []
    for query_id in {row.query_id for row in results}:
        distances = dict(
            zip(ids.tolist(), np.linalg.norm(matrix - vectors[query_id], axis=1))
        )
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-12
        )
        exact_top_k = sorted(
            distances.keys() - {query_id},
            key=lambda vec_id: (distances[vec_id], vec_id),
        )[:k]
        recalls.append(len(set(exact_top_k) & {row.vec_id for row in rows}) / k)
    return np.mean(recalls)


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves():
    sample = np.random.default_rng(0).normal(size=(500, 4))
    tree = KMeansTree.fit(sample, branching=3, leaf_size=10, seed=0)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert [next(tree.best_bins(vector)) for vector in sample] == [
        (0, leaf) for leaf in tree.leaves_of(sample)
    ]
    costs, visited = zip(*tree.best_bins(sample[0]))
    assert (
        sorted(visited) == leaves and len(leaves) >= 50 and list(costs) == sorted(costs)
    )
    assert KMeansTree.fit(np.ones((99, 2)), 3, 10, 0).children == [range(1, 1)]


def test_clustered_data_needs_few_leaf_visits_and_calibrated_recall_generalizes(table):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (5 * rng.normal(size=(30, 1, 8)) + rng.normal(size=(30, 100, 8))).reshape(
                -1, 8
            )
        )
    )
    embeddings = table(EMBEDDING_SCHEMA, *vectors.items())
    options = {"leaf_size": 24, "max_sample": 1000, "max_calibration_queries": 60}
    results = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 10 = 0"), **options
    ).collect()
    assert (
        len(results) == 3000
        and results[0].leaf_visits < 20
        and results[0].calibrated_recall >= 0.97
    )
    assert validate_and_compute_recall(results, vectors, 10) >= 0.93


def make_clustered_vectors(n_rows: int) -> dict[int, np.ndarray]:
    rng = np.random.default_rng(3)
    centres = 8 * rng.normal(size=(1, 20, 4))
    noise = rng.normal(size=(n_rows // 20, 20, 4))
    return dict(enumerate((centres + noise).reshape(-1, 4)))


def test_stored_subtrees_are_traversed_as_single_tree(table):
    vectors = make_clustered_vectors(4000)
    vectors_df = store(table("vec_id long, vector array<double>", *vectors.items()))
    index = TreeIndex.build(
        vectors_df, len(vectors), TreeShape(branching=4, leaf_size=8, max_sample=64)
    )
    subtree_rows = [row for tier in index.tiers for row in tier.collect()]
    trees = {"": index.top} | {
        row.leaf: KMeansTree.of(np.array(row.centres), row.branches)
        for row in subtree_rows
    }

    def rank_leaves(
        query: np.ndarray, path: str = "", path_cost: float = 0.0
    ) -> list[tuple[float, str]]:
        if path not in trees:
            return [(path_cost, path)]
        child_leaves = [
            rank_leaves(query, f"{path}/{node}", cost)
            for cost, node in trees[path].best_bins(query, path_cost)
        ]
        return sorted(sum(child_leaves, []))

    assignments = index.rows.select("vec_id", "leaf").collect()
    leaf_sizes = dict(index.leaves.collect())
    assert (
        len(index.tiers) >= 2 and max(leaf_sizes.values()) <= OVERSIZED_LEAF_FACTOR * 8
    )
    assert (
        sorted(vec_id for vec_id, _ in assignments) == list(vectors)
        and Counter(leaf for _, leaf in assignments) == leaf_sizes
    )
    best_leaves_df = index.best_leaves(vectors_df.filter("vec_id % 199 = 0"), 12)
    expected = [
        (n, leaf)
        for n in range(0, 4000, 199)
        for _, leaf in rank_leaves(vectors[n])[:12]
    ]
    assert (
        values(best_leaves_df, "vec_id", "leaf", order=["vec_id", "turn"]) == expected
    )
    assert set(expected[::12]) <= set(map(tuple, assignments))


def test_candidates_per_query_grow_sublinearly(table, record_property):
    candidate_counts = []
    for vectors in (make_clustered_vectors(2000), make_clustered_vectors(32_000)):
        vectors_df = store(table("vec_id long, vector array<double>", *vectors.items()))
        index = TreeIndex.build(
            vectors_df,
            len(vectors),
            TreeShape(branching=8, leaf_size=24, max_sample=512),
        )
        leaf_visits, _ = calibrate_leaf_visits(
            index,
            vectors_df.filter("vec_id < 100"),
            k=10,
            recall=0.95,
            max_queries=100,
            seed=0,
        )
        held_out = vectors_df.filter("vec_id BETWEEN 100 AND 139")
        assert (
            validate_and_compute_recall(
                search(index, held_out, 10, leaf_visits).collect(), vectors, 10
            )
            >= 0.9
        )
        candidate_counts.append(
            index.best_leaves(held_out, leaf_visits)
            .join(index.leaves, "leaf")
            .groupBy()
            .sum("size")
            .first()[0]
        )
    record_property("rows_per_query", [total / 40 for total in candidate_counts])
    assert candidate_counts[1] < 4 * candidate_counts[0]


def test_handles_skew_from_duplicate_vectors_and_duplicate_rows(table):
    vectors = make_clustered_vectors(1500)
    duplicate_vectors = [(n, vectors[0]) for n in range(1500, 3000)]
    duplicate_rows = [(7, vectors[7])] * 1500
    embeddings = table(
        EMBEDDING_SCHEMA, *vectors.items(), *duplicate_vectors, *duplicate_rows
    )
    result = find_nearest_neighbours(
        embeddings,
        embeddings.filter("vec_id IN (7, 1500, 2999)"),
        k=3,
        recall=1,
        max_sample=64,
    )
    exact_neighbours = sorted(
        range(1, 1500), key=lambda vec_id: np.linalg.norm(vectors[vec_id] - vectors[7])
    )[1:4]
    neighbour_ids = [row.vec_id for row in result.orderBy("query_id", "rank").collect()]
    assert neighbour_ids == [*exact_neighbours, 0, 1501, 1502, 0, 1500, 1501]


def test_ties_between_duplicate_vectors_are_broken_by_id(table):
    vectors = np.random.default_rng(2).normal(size=(1800, 4)) + 1e4
    embeddings = table(
        EMBEDDING_SCHEMA, *[(n, vectors[n if n % 2 else 0]) for n in range(1800)]
    )
    result = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id IN (2, 1000)"), k=3
    )
    assert values(result, "vec_id", "score", order=["query_id", "rank"]) == [
        (n, 0) for n in (0, 4, 6, 0, 2, 4)
    ]


def test_handles_invalid_and_duplicate_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [4.0, 5.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
    ]
    embeddings = with_conflicting_columns(
        table(
            EMBEDDING_SCHEMA,
            *valid_rows,
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 3),
        )
    )
    result = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id NOT IN (1, 2)")
    )
    assert values(result, "query_id", "vec_id", "score", order="rank") == [
        (0, 2, 1),
        (0, 2, 1),
        (0, 1, 5),
    ]


def test_returns_empty_without_queries_or_candidates(table):
    empty_df = table(EMBEDDING_SCHEMA)
    single_row_df = table(EMBEDDING_SCHEMA, (0, [1.0]))
    for embeddings, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(embeddings, queries).isEmpty()


def test_job_meets_target_recall(spark, medium_data):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(medium_data, "embeddings")
    }
    with plans_that_scale(spark):
        results = jobs.embedding_neighbours(spark, medium_data).collect()
    assert {row.query_id for row in results} == {
        vec_id for vec_id in vectors if vec_id % 100 == 0
    }
    assert validate_and_compute_recall(results, vectors, 10) == pytest.approx(
        results[0].calibrated_recall
    )
    assert results[0].calibrated_recall >= 0.95
