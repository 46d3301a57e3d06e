import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from foldwise.operators import metrics
from foldwise.operators.graph import mirror_pairs, count_neighbours
from foldwise.operators.selection import score_features, select_k_best
from tests.support import reference_roc_auc, values


def test_neighbour_counts_match_adjacency_sets_on_dense_graph_with_hubs(table):
    rng = random.Random(0)
    nodes = ["hub"] * 12 + ["Hub"] * 6 + [None, ""] + [f"node {i}" for i in range(25)]
    edges = [
        (edge_id, rng.choice(nodes), rng.choice(nodes)) for edge_id in range(300)
    ] + [(300, "lone", "leaf")]
    neighbours = defaultdict(set)
    for _, src, dst in edges:
        if src is not None and dst is not None:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    expected = [
        (
            edge_id,
            len(neighbours[a]),
            len(neighbours[b]),
            len(neighbours[a] & neighbours[b]),
        )
        for edge_id, a, b in edges
    ]
    assert (
        values(
            count_neighbours(
                table("id int, a string, b string", *edges), "id", "a", "b"
            )
        )
        == expected
    )


def test_mirror_pairs_swaps_each_column_pair(table):
    mirrored_df = mirror_pairs(
        table("a string, b string, x int, y int", ("left", None, 1, 2)),
        [("a", "b"), ("x", "y")],
    )
    assert values(mirrored_df, order="mirrored") == [
        ("left", None, 1, 2, False),
        (None, "left", 2, 1, True),
    ]


def test_roc_auc_counts_ties_as_half(table):
    df = table(
        "label int, score double",
        (0, 0.1),
        (0, 0.5),
        (1, 0.5),
        (1, 0.9),
        (1, None),
        (None, 0.3),
    )
    assert values(metrics.roc_auc(df, col("label") == 1, "score")) == [(2, 2, 0.875)]
    assert values(metrics.roc_auc(df, col("label") >= 0, "score"), "auc") == [None]


def test_feature_auc_matches_rank_sum_reference(spark):
    df = spark.range(400).selectExpr(
        "id % 3 = 0 AS label",
        "id % 17 + IF(id % 3 = 0, 4, 0) AS useful",
        "-id AS noise",
    )
    pdf = df.toPandas()
    auc_df = metrics.feature_auc(
        df, col("label"), {"noise": "noise", "useful": "useful"}
    )
    assert values(auc_df, "auc") == pytest.approx(
        [reference_roc_auc(pdf.label, pdf[name]) for name in ("noise", "useful")]
    )


def test_regression_metrics(table):
    df = table(
        "y double, p double, flat double",
        (1.0, 2.0, 0.1),
        (3.0, 3.0, 0.1),
        (5.0, 2.0, 0.1),
    ).repartition(3)
    metrics_df = df.agg(
        metrics.rmse("y", "p"),
        metrics.r_squared("y", "p"),
        metrics.r_squared("flat", "p"),
        metrics.correlation("y", "flat"),
    )
    assert list(metrics_df.first()) == pytest.approx(
        [math.sqrt(10 / 3), 1 - 10 / 8, None, None]
    )


def test_log_losses_are_finite_and_apply_weights(table):
    df = table(
        "label int, p array<double>, weight double",
        (0, [0.5, 0.5], 1.0),
        (0, [0.5, 0.5], 1.0),
        (1, [1.0, 0.0], 2.0),
    )
    uniform_loss = math.log(2)
    clipped_loss = -math.log(1e-15)
    metrics_df = df.agg(
        metrics.log_loss("label", "p"),
        metrics.log_loss("label", "p", "weight"),
        metrics.balanced_log_loss("label", "p", 3),
    )
    assert list(metrics_df.first()) == pytest.approx(
        [
            (2 * uniform_loss + clipped_loss) / 3,
            (uniform_loss + clipped_loss) / 2,
            (uniform_loss + clipped_loss) / 2,
        ]
    )


def test_feature_scores_account_for_implicit_zeros(table):
    labels_df = table("id int, label string", (1, "a"), (2, "a"), (3, "b"), (4, "b"))
    features_df = table(
        "id int, feature string",
        (1, "perfect"),
        (2, "perfect"),
        (1, "rare"),
        (1, "useless"),
        (3, "useless"),
        (9, "rare"),
    )
    selected_df = select_k_best(
        score_features(features_df, labels_df, "id", "label"), "chi2", 2
    )
    assert values(selected_df) == [
        ("perfect", 2, 2, None, True),
        ("rare", 1, 1, 1, True),
        ("useless", 2, 0, 0, False),
    ]
