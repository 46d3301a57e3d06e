"""Tree training avoids redundant work and produces the same models as the unoptimized approach."""

import threading
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from foldwise import concurrency
from foldwise.learning import learners, rounds
from foldwise.learning.matrices import with_array_features, with_regression_label
from foldwise.learning.models import predict
from foldwise.learning.training import HOLDOUT, TEST
from foldwise.sources.outputs import OutputWriter
from tests.support import recorded, read_json_report, values
from tests.test_tuning import STUMPS, count_trained_stumps


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(0, 24_000, 1, 2).selectExpr(
        "id", "INT(id % 2) fold", "hash(id, 1) / 2e9D a"
    )
    return with_array_features(
        with_regression_label(df, expr("3 * a + hash(id, 3) / 1e9D")),
        array("a", lit(0)),
        2,
    )


def require_concurrent_fits(monkeypatch, n_fits: int) -> None:
    """Patch ``Boosting.train`` to block on a barrier until ``n_fits`` fits are running concurrently."""
    barrier = threading.Barrier(n_fits, timeout=120)
    original_train = learners.Boosting.train

    def train_after_barrier(learner, df):
        barrier.wait()
        return original_train(learner, df)

    monkeypatch.setattr(learners.Boosting, "train", train_after_barrier)


def test_does_not_refit_when_early_stopping_never_triggers(spark, rows):
    with recorded(spark, "SparkListenerJobStart") as jobs:
        _, curve = rounds.fit_with_validation_curve(
            replace(STUMPS, rounds=6), rows, rows, patience=1
        )
    assert len(curve) == count_trained_stumps(jobs) == 6


def test_validation_curve_of_large_table_needs_only_one_fit(spark, rows):
    boosting = replace(STUMPS, rounds=4)
    splits = (rows.filter("fold = 0"), rows.filter("fold = 1"))
    with recorded(spark, "SparkListenerJobStart") as jobs:
        _, curve = rounds.fit_with_validation_curve(
            boosting, *splits, patience=1, n_training=12_000
        )
    assert count_trained_stumps(jobs) == 4
    assert curve == pytest.approx(
        rounds.fit_with_validation_curve(boosting, *splits, patience=1)[1], rel=1e-12
    )


def test_phase_models_fit_concurrently_with_validation_and_truncate_to_tuned_rounds(
    spark, rows, tmp_path, monkeypatch
):
    noise_df = with_regression_label(rows, F.hash("id") % 100)
    boosting = replace(STUMPS, depth=3, rate=1.0, rounds=3)
    phase_dfs = {HOLDOUT: noise_df.filter("id % 10 > 0"), TEST: noise_df}
    tuned = rounds.tune_rounds_on_random_split(boosting, phase_dfs[HOLDOUT], "id")
    expected_models = {phase: tuned.fit(df) for phase, df in phase_dfs.items()}
    assert tuned.rounds < boosting.rounds

    require_concurrent_fits(monkeypatch, 3)
    for phase, model in rounds.tune_and_fit_phases(
        boosting, phase_dfs, "id", OutputWriter(spark, "job", str(tmp_path))
    ).items():
        actual, expected = (
            values(predict(fitted, rows), "prediction")
            for fitted in (model, expected_models[phase])
        )
        assert actual == pytest.approx(expected, rel=1e-12) and model.numFeatures == 2
    assert read_json_report(tmp_path, "rounds") == [{"rounds": tuned.rounds}]


def test_final_model_fits_concurrently_with_validation(rows, monkeypatch):
    require_concurrent_fits(monkeypatch, 2)
    assert (
        rounds.ValidatedBoosting(replace(STUMPS, rounds=2), "id").fit(rows).getNumTrees
        == 2
    )


@pytest.mark.parametrize("memory, at_once", [(1_000, 1), (9_000_000, 2)])
def test_concurrent_forest_fits_are_limited_by_executor_storage_memory(
    spark, rows, monkeypatch, memory, at_once
):
    barrier = threading.Barrier(at_once, timeout=120)
    running = []
    concurrency_samples = []

    def fake_fit(estimator, df):
        running.append(estimator)
        barrier.wait()
        time.sleep(0.5)
        concurrency_samples.append(len(running))
        running.remove(estimator)

    monkeypatch.setattr(concurrency, "storage_memory", lambda spark: memory)
    monkeypatch.setattr(learners.RandomForestRegressor, "fit", fake_fit)
    concurrency.map_concurrently(
        spark, learners.RandomForest(trees=5, depth=2).fit, [rows] * 4
    )
    assert len(concurrency_samples) == 4 and max(concurrency_samples) == at_once
