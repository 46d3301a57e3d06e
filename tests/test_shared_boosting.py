"""Test that grid search on large datasets trains its boosted trees jointly, in shared passes over the data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expr, lit

from foldwise.learning import search, shared_boosting
from foldwise.learning.learners import Boosting
from foldwise.learning.matrices import (
    with_array_features,
    with_class_label,
    with_regression_label,
)
from foldwise.learning.models import predict
from foldwise.learning.search import Metric, grid_search, read_trials
from foldwise.learning.shared_boosting import boost_together, can_boost_jointly
from foldwise.learning.training import prepare_training_data
from foldwise.operators.metrics import log_loss
from tests.support import recorded, values
from tests.test_tuning import count_trained_stumps

BOOSTING = Boosting(
    depth=2, rate=0.3, rounds=2, min_leaf=200, row_share=0.8, column_share="sqrt"
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return features with fewer distinct values than bins, so every learner uses the same split thresholds."""
    feature_exprs = [
        f"pmod(hash(id, {seed}), {n}) {name}"
        for seed, (name, n) in enumerate(zip("abc", (20, 9, 2)))
    ]
    df = spark.range(12_000).selectExpr("id", "INT(id % 3) fold", *feature_exprs)
    labelled_df = with_class_label(
        df, expr("INT(a + b * c + hash(id, 7) / 2e8D > 12)"), 2
    )
    return prepare_training_data(
        with_array_features(labelled_df, array("a", "b", "c"), 3), "id"
    )


@pytest.fixture
def loss(spark) -> Metric:
    return Metric("log_loss", log_loss("label", "prediction"), higher_is_better=False)


def probabilities(model, df) -> np.ndarray:
    return np.array(values(predict(model, df), "prediction", order="id"))


def test_joint_boosting_matches_individual_fits_without_subsampling(rows):
    base_learner = replace(BOOSTING, row_share=1.0, column_share=1.0)
    fits = [
        (replace(base_learner, depth=1, rounds=11), 0),
        (replace(base_learner, depth=5, rounds=3), 1),
    ]
    *_, models = boost_together(fits, rows)
    for (learner, fold), model in zip(fits, models):
        reference_model = learner.fit(rows.filter(col("fold") != fold))
        assert probabilities(model, rows) == pytest.approx(
            probabilities(reference_model, rows), abs=1e-5
        )


def test_grid_search_uses_one_pass_per_tree_level_for_all_fits(
    spark, rows, loss, monkeypatch
):
    original_reduce = shared_boosting.RDD.reduce
    passes = []
    monkeypatch.setattr(
        shared_boosting.RDD,
        "reduce",
        lambda *args: passes.append(1) or original_reduce(*args),
    )
    with recorded(spark, "SparkListenerJobStart") as jobs:
        candidates = grid_search(BOOSTING, {"depth": [1, 2]}, rows, loss)
    assert not count_trained_stumps(jobs) and len(passes) == 2 * BOOSTING.rounds
    assert all(candidate.result.mean < np.log(2) for candidate in candidates)


def test_interrupted_search_persists_trials_and_resumes_with_same_scores(
    spark, rows, loss, tmp_path, monkeypatch
):
    def boost_then_interrupt(*args):
        yield next(boost_together(*args))
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(search, "boost_together", boost_then_interrupt)
        grid_search(BOOSTING, {"rounds": [1, 2]}, rows, loss, str(tmp_path))
    assert (
        values(read_trials(spark, str(tmp_path)), "parameters") == [{"rounds": "1"}] * 3
    )
    resumed = grid_search(BOOSTING, {"rounds": [1, 2]}, rows, loss, str(tmp_path))
    assert read_trials(spark, str(tmp_path)).count() == 6

    monkeypatch.setattr(shared_boosting, "_ROWS_FOR_ONE_TASK", 2_000)
    monkeypatch.setattr(shared_boosting, "_MERGED_AT_ONCE", 2)
    assert (
        grid_search(BOOSTING, {"depth": [1, 2]}, rows, loss)[1].result.scores
        == resumed[1].result.scores
    )


def test_subsamples_rows_per_tree_and_features_per_node(rows, monkeypatch):
    original_best_splits = shared_boosting._best_splits
    calls = []

    def spy_best_splits(counts, sums, candidate_features, *args):
        calls.append((counts[:, 0].sum(), candidate_features.shape))
        return original_best_splits(counts, sums, candidate_features, *args)

    monkeypatch.setattr(shared_boosting, "_best_splits", spy_best_splits)
    list(boost_together([(BOOSTING, 0)], rows))
    sample_sizes, shapes = zip(*calls)
    assert (
        shapes == ((1, 2), (2, 2)) * 2
        and sample_sizes[0] == sample_sizes[1] != sample_sizes[2] == sample_sizes[3]
    )
    assert sample_sizes == pytest.approx([0.8 * 8_000] * 4, rel=0.02)


def test_joint_boosting_is_disabled_for_unsupported_data_and_deep_trees(rows):
    assert can_boost_jointly(BOOSTING, rows, 12_000) and not can_boost_jointly(
        BOOSTING, rows, 600
    )
    assert not can_boost_jointly(replace(BOOSTING, depth=20), rows, 12_000)
    for df in (
        with_regression_label(rows, "id"),
        with_class_label(rows, "fold", 3),
        rows.withColumn("weight", lit(2.0)),
    ):
        assert not can_boost_jointly(BOOSTING, df, 12_000)
