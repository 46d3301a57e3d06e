"""Tests for boosting round and hyperparameter tuning: tree and fit counts, and resuming an interrupted search."""

from dataclasses import dataclass, replace

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from foldwise.concurrency import CONCURRENCY_CONFIG_KEY
from foldwise.learning import learners, rounds
from foldwise.learning.explaining import unwrap_model
from foldwise.learning.matrices import (
    with_array_features,
    with_class_label,
    with_regression_label,
)
from foldwise.learning.models import predict
from foldwise.learning.search import Metric, grid_search, read_trials
from foldwise.learning.training import prepare_training_data
from foldwise.operators.metrics import rmse
from tests.support import recorded, settings, values

STUMPS = learners.Boosting(depth=1, rate=0.2, rounds=1000, min_leaf=5, column_share=1.0)


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(600).selectExpr(
        "id", "INT(id % 2) fold", "hash(id, 1) / 2e9D a", "hash(id, 2) / 2e9D b"
    )
    labelled_df = with_regression_label(df, expr("3 * a + b + hash(id, 3) / 1e9D"))
    return prepare_training_data(
        with_array_features(labelled_df, array("a", "b"), 2), "id"
    )


@pytest.fixture
def error(spark) -> Metric:
    return Metric("rmse", rmse("label", "prediction"), higher_is_better=False)


def count_trained_stumps(jobs: list[dict]) -> int:
    """Count trained stumps from job events. MLlib aggregates split statistics in one stage per tree level."""
    stage_names = [stage["Stage Name"] for job in jobs for stage in job["Stage Infos"]]
    return sum(name.startswith("mapPartitions at RandomForest") for name in stage_names)


def test_cross_validation_trains_each_tree_once(spark, rows):
    with recorded(spark, "SparkListenerJobStart") as jobs:
        tuned = rounds.tune_rounds_by_cv(STUMPS, rows)
    stop_rounds = []
    for fold in (0, 1):
        model = replace(tuned, rounds=tuned.rounds + 1).fit(
            rows.where(col("fold") != fold)
        )
        stop_rounds.append(
            np.flatnonzero(
                np.diff(rounds.error_curve(model, rows.where(col("fold") == fold))) > 0
            )[0]
            + 1
        )
    assert tuned.rounds == max(stop_rounds) > 3
    assert count_trained_stumps(jobs) == sum(stop_rounds) + len(stop_rounds)


def test_early_stopping_trains_bounded_number_of_extra_trees(spark, rows):
    train_df = rows.where("fold = 0")
    val_df = rows.where("fold = 1")
    with recorded(spark, "SparkListenerJobStart") as jobs:
        model, curve = rounds.fit_with_validation_curve(
            replace(STUMPS, rate=0.5), train_df, val_df
        )
    stop_round = np.flatnonzero(np.diff(curve) > 0)[0] + 1
    assert (
        len(curve)
        == np.argmin(curve) + 1 + rounds.EARLY_STOPPING_ROUNDS
        <= model.getNumTrees
        < 2 * len(curve)
    )
    assert (
        model.getNumTrees
        <= count_trained_stumps(jobs) - (stop_round + 1)
        <= 1.5 * model.getNumTrees
    )


@pytest.mark.parametrize(
    "stall, best, lengths",
    [
        (270, 270, [350]),
        (215, 270, [295]),
        (80, 270, [160, 320]),
        (900, 2000, [980, 1000]),
    ],
)
def test_validation_curve_refit_at_most_doubles_rounds(stall, best, lengths):
    fitted_rounds = []

    @dataclass
    class FakeBoosting:
        rounds: int
        getNumTrees = stall

        def fit_until_stalled(self, training, validation):
            return self

        def fit(self, training):
            fitted_rounds.append(self.rounds)
            return self

    def fake_error_curve(model, validation):
        return [abs(round_no - best) for round_no in range(1, model.rounds + 1)]

    _, curve = rounds.fit_with_validation_curve(
        FakeBoosting(1000), None, None, curve_of=fake_error_curve
    )
    assert fitted_rounds == lengths and len(curve) == min(
        best + rounds.EARLY_STOPPING_ROUNDS, 1000
    )


def test_fold_curves_stop_early_on_mean_error_and_rerun_trains_no_trees(
    spark, rows, tmp_path
):
    boosting, patience = replace(STUMPS, rate=0.5), 3
    curves = rounds.compute_fold_curves(boosting, rows, patience, str(tmp_path))
    fold_dfs = [rows.where(col("fold") == fold) for fold in (0, 1)]
    models = [
        replace(boosting, rounds=curves.best + patience).fit(fold_df)
        for fold_df in fold_dfs[::-1]
    ]
    train_errors, val_errors = (
        np.array([*map(rounds.error_curve, models, dfs)])
        for dfs in (fold_dfs[::-1], fold_dfs)
    )
    curves_pdf = curves.table(spark).toPandas()
    assert (
        list(curves_pdf.round_no[curves_pdf.is_best])
        == [val_errors.mean(0).argmin() + 1]
        == [len(curves_pdf) - patience]
    )
    expected_stats = [
        train_errors.mean(0),
        train_errors.std(0),
        val_errors.mean(0),
        val_errors.std(0),
    ]
    assert np.allclose(
        curves_pdf[["train_mean", "train_std", "val_mean", "val_std"]].T, expected_stats
    )
    with recorded(spark, "SparkListenerJobStart") as jobs:
        rerun = rounds.compute_fold_curves(boosting, rows, patience, str(tmp_path))
    assert (
        rerun.best == curves.best
        and np.allclose(rerun.validation, curves.validation)
        and not count_trained_stumps(jobs)
    )


def test_empty_validation_set_warns_and_uses_one_round(rows):
    with pytest.warns(learners.ValidationWarning, match="one round"):
        assert rounds.tune_rounds_on_holdout(STUMPS, rows, rows.limit(0)).rounds == 1


def test_mlp_continues_training_after_stage_without_improvement(rows, monkeypatch):
    losses = iter([0.7, 0.8, 0.69999, 0.9, 0.7, 0.1])
    warm_starts = []
    monkeypatch.setattr(
        learners.MultilayerPerceptron,
        "_stage",
        lambda self, df, start: warm_starts.append(start) or len(warm_starts),
    )
    monkeypatch.setattr(learners, "predict", lambda model, df: df)
    monkeypatch.setattr(learners, "log_loss", lambda *columns: F.max(lit(next(losses))))
    learners.MultilayerPerceptron([2]).fit(rows)
    # The third stage has the lowest loss, so it is refitted with a warm start from the second.
    assert warm_starts == [None, 1, 2, 3, 4, 2]


def test_truncated_ensemble_matches_model_trained_with_fewer_rounds(rows):
    multiclass_df = with_class_label(rows, expr("INT(label > -1) + INT(label > 1)"), 3)
    boosting = replace(STUMPS, depth=2, rounds=4)
    truncated_model = rounds.truncate_ensemble(boosting.fit(multiclass_df), 2)
    reference_model = replace(boosting, rounds=2).fit(multiclass_df)
    assert unwrap_model(truncated_model).getNumTrees == 2
    assert values(predict(truncated_model, multiclass_df), "prediction") == values(
        predict(reference_model, multiclass_df), "prediction"
    )


def test_grid_search_supports_mllib_estimators_and_breaks_ties_by_grid_order(
    rows, error
):
    candidates = grid_search(
        LinearRegression(), {"regParam": [5.0, 0.0], "maxIter": [7, 9]}, rows, error
    )
    assert [candidate.parameters for candidate in candidates if candidate.is_best] == [
        {"regParam": 0.0, "maxIter": 7}
    ]


def test_resumed_grid_search_runs_only_missing_trials(
    spark, rows, error, tmp_path, monkeypatch
):
    fitted_penalties = []
    original_train = learners.Ridge.train
    trials_dir = str(tmp_path / "trials")

    def run_search(
        penalties: list[float], df=rows, failing_penalty: float | None = None
    ) -> list:
        def spy_train(learner, train_df):
            if learner.penalty == failing_penalty:
                raise InterruptedError
            fitted_penalties.append(learner.penalty)
            return original_train(learner, train_df)

        fitted_penalties.clear()
        monkeypatch.setattr(learners.Ridge, "train", spy_train)
        with settings(spark, {CONCURRENCY_CONFIG_KEY: "1"}):
            return grid_search(
                learners.Ridge(), {"penalty": penalties}, df, error, trials_dir
            )

    with pytest.raises(InterruptedError):
        run_search([0.01, 5.0], failing_penalty=0.01)
    assert values(
        read_trials(spark, trials_dir), "parameters", "fold", order="fold"
    ) == [({"penalty": "5.0"}, fold) for fold in (0, 1)]
    resumed = run_search([0.01, 5.0])
    assert fitted_penalties == [0.01] * 2 and [
        candidate.is_best for candidate in resumed
    ] == [True, False]
    assert [c.result for c in run_search([0.01, 5.0])] == [
        c.result for c in resumed
    ] and not fitted_penalties
    run_search([5.0], rows.where("id > 0"))
    assert fitted_penalties == [5.0] * 2
