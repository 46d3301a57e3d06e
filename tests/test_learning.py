from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from foldwise.functions.vectors import feature_levels, feature_names
from foldwise.learning import learners, rounds
from foldwise.learning.explaining import feature_importance
from foldwise.learning.matrices import (
    MISSING_SENTINEL,
    LinearFeatures,
    TreeFeatures,
    store_with_sparse_features,
    with_class_label,
    with_regression_label,
)
from foldwise.learning.models import predict
from foldwise.learning.training import PhaseModels, prepare_training_data, with_split
from foldwise.operators.checks import DataCheckError
from foldwise.operators.metrics import accuracy, rmse
from tests.support import get_physical_plan, values

BOOSTING = learners.Boosting(depth=4, rate=0.3, rounds=3, min_leaf=5, column_share=1.0)


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Return synthetic regression data in which only ``signal`` is predictive of ``y``."""
    rng = np.random.default_rng(0)
    signal = rng.normal(0, 3, 400)
    noise = rng.normal(5, 1, 400)
    return pd.DataFrame(
        {
            "id": range(400),
            "fold": np.arange(400) % 4,
            "signal": signal,
            "noise": noise,
            "y": 7 * signal + rng.normal(0, 3, 400),
        }
    )


@pytest.fixture(scope="module")
def features(spark, planted):
    df = spark.createDataFrame(planted)
    return TreeFeatures(["signal", "noise"]).fit(df).transform(df)


def test_tree_features_encode_nulls_and_keep_rare_levels_distinct(table):
    df = table(
        "id int, x int, kind string",
        (0, None, "a"),
        (1, 2, "a"),
        (2, 3, "b"),
        (3, 4, None),
    )
    encoded = TreeFeatures(["x"], ["kind"]).fit(df).transform(df)
    assert [list(vector) for vector in values(encoded, "features")] == [
        [MISSING_SENTINEL, 1],
        [2, 1],
        [3, 2],
        [4, 0],
    ]
    assert feature_levels(encoded) == {"kind": 3}


def test_linear_features_impute_nulls_and_standardize(table):
    df = table(
        "id int, x int, kind string",
        (0, 1, "a"),
        (1, 3, "b"),
        (2, None, "a"),
        (3, None, "b"),
    )
    encoded = LinearFeatures(["x"], ["kind"], standardize=True).fit(df).transform(df)
    assert feature_names(encoded) == ["x", "kind=a", "kind=b"]
    assert [list(vector) for vector in values(encoded, "features")][:3] == [
        [-1, 1, -1],
        [1, -1, 1],
        [0, 1, -1],
    ]


def test_ridge_matches_closed_form_solution(features, planted):
    centred = (
        planted[["signal", "noise"]].to_numpy()
        - planted[["signal", "noise"]].mean().to_numpy()
    )
    norms = np.linalg.norm(centred, axis=0)
    scaled = centred / norms
    expected = (
        np.linalg.solve(scaled.T @ scaled + 0.05 * np.eye(2), scaled.T @ planted.y)
        / norms
    )
    df = with_regression_label(features, "y")
    assert list(
        feature_importance(learners.Ridge(0.05).fit(df), df).values()
    ) == pytest.approx(expected)


def test_logistic_minimizes_l2_regularized_objective(features, planted):
    model = learners.Logistic(c=0.02, tolerance=1e-12).fit(
        with_class_label(features, col("y") > 0, 2).coalesce(1)
    )
    x = planted[["signal", "noise"]].to_numpy()
    weights = model.coefficients.toArray()
    residuals = 1 / (1 + np.exp(-(x @ weights + model.intercept))) - (planted.y > 0)
    assert [
        *(0.02 * x.T @ residuals + weights),
        0.02 * residuals.sum(),
    ] == pytest.approx([0, 0, 0], abs=1e-4)


def test_multiclass_boosting_predicts_probabilities_for_all_classes(features):
    df = prepare_training_data(
        with_class_label(features, expr("INT(y > -10) + INT(y > 10)"), 4), "id"
    )
    model = BOOSTING.fit(df.where("fold > 0"))
    scored = predict(model, df.where("fold = 0")).toPandas()
    probabilities = np.stack(scored.prediction)
    assert probabilities.shape == (100, 4) and np.allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == scored.label).mean() > 0.75
    assert len(scored.features[0]) == 2
    assert "Exchange" not in get_physical_plan(predict(model, df.select("features")))
    assert feature_importance(model, df)["signal"] > 0.9

    staged_df = rounds.staged_predictions(model, df.where("fold = 0"), "id").where(
        "round = 2"
    )
    two_round_df = predict(
        replace(BOOSTING, rounds=2).fit(df.where("fold > 0")), df.where("fold = 0")
    )
    assert np.allclose(
        values(staged_df, "prediction"), values(two_round_df, "prediction")
    )


def test_composite_models_save_load_round_trip(features, tmp_path):
    multiclass_df = with_class_label(features, expr("INT(y > -10) + INT(y > 10)"), 3)
    multilabel_df = features.withColumn(
        "label", expr("array(INT(y > 0), INT(noise > 5))")
    )
    multilabel_learner = learners.MultiLabel(learners.DecisionTree(depth=2), 2)
    cases = [
        (BOOSTING, multiclass_df),
        (learners.Baseline(), multiclass_df),
        (multilabel_learner, multilabel_df),
    ]
    for i, (learner, df) in enumerate(cases):
        model = learner.fit(df)
        model.save(str(tmp_path / str(i)))
        loaded = type(model).load(str(tmp_path / str(i)))
        assert values(predict(loaded, df), "prediction") == values(
            predict(model, df), "prediction"
        )


def test_categorical_cardinality_can_exceed_training_row_count(spark):
    df = spark.range(60).selectExpr("id", "string(id) AS kind")
    labelled_df = with_regression_label(
        TreeFeatures(["id"], ["kind"]).fit(df).transform(df), "id"
    )
    assert learners.DecisionTree(depth=2).fit(labelled_df.where("id < 10")).depth == 2


def test_sparse_vectors(table):
    stored = store_with_sparse_features(
        table("id int, x array<int>", (0, [1, 4]), (1, [])), ["id"], 5, "x"
    )
    assert values(stored, "features") == [
        SparseVector(5, {1: 1, 4: 1}),
        SparseVector(5, {}),
    ]
    assert "json" not in get_physical_plan(stored)


def test_fit_warns_at_max_iterations(features):
    with pytest.warns(learners.ConvergenceWarning, match="2 iterations"):
        learners.Logistic(iterations=2).fit(with_class_label(features, col("y") > 0, 2))


def test_fit_is_independent_of_partitioning_and_parallelism(features, monkeypatch):
    df = with_regression_label(features, "y")
    models = []
    for parallelism, input_df in [(1, df), (64, df.orderBy("noise").repartition(5))]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        models.append(
            BOOSTING.fit(prepare_training_data(input_df, "id", cells_per_row=5_000))
        )
    assert values(predict(models[0], df), "prediction") == values(
        predict(models[1], df), "prediction"
    )
    importances = feature_importance(models[0], df)
    assert importances["signal"] > 0.9 and sum(importances.values()) == pytest.approx(1)


def test_holdout_rows_are_scored_without_label_leakage(features, planted):
    df = with_split(
        with_regression_label(features, expr("IF(fold = 0, NULL, y)")),
        "label",
        col("fold") == 1,
    )
    scored = PhaseModels.fit(
        {"mean": learners.Baseline()}, prepare_training_data(df, "id")
    ).score(df)
    expected = {
        "holdout": planted.y[planted.fold > 1].mean(),
        "test": planted.y[planted.fold > 0].mean(),
    }
    assert dict(scored.select("split", "mean").distinct().collect()) == pytest.approx(
        expected
    )


def test_early_stopping_best_round_is_one_based():
    assert rounds.find_best_round([5, 4, 4, 6, 1], patience=2) == 2
    assert rounds.find_best_round([5, 4, 4, 6, 1], patience=3) == 5


def test_boosting_continues_on_small_validation_improvements(spark):
    @dataclass
    class SlowBoosting:
        rounds: int
        getNumTrees = 3

        def fit(self, *dfs):
            return self

        fit_until_stalled = fit

        def evaluateEachIteration(self, df):
            return [
                1 + 1e-5 * abs(iteration - 150)
                for iteration in range(1, self.rounds + 1)
            ]

    assert (
        rounds.tune_rounds_on_holdout(
            SlowBoosting(700), spark.range(1), spark.range(1)
        ).rounds
        == 150
    )


def test_cv_tuning_selects_one_round_on_pure_noise(features):
    df = prepare_training_data(
        with_regression_label(features.where("fold < 2"), F.hash("id") % 100), "id"
    )
    assert (
        rounds.tune_rounds_by_cv(
            learners.Boosting(depth=4, rate=0.5, rounds=4, min_leaf=1), df
        ).rounds
        == 1
    )


def test_early_stopping_triggers_only_when_validation_error_plateaus(features):
    signal_df = prepare_training_data(with_regression_label(features, "y"), "id")
    stumps = learners.Boosting(depth=1, rate=0.02, rounds=60, column_share=1.0)
    assert rounds.tune_rounds_on_random_split(stumps, signal_df, "id").rounds > 50

    noise_df = prepare_training_data(
        with_regression_label(features, F.hash("id") % 100), "id"
    )
    splits = noise_df.where("fold > 0"), noise_df.where("fold = 0")
    model, curve = rounds.fit_with_validation_curve(
        replace(stumps, rate=0.5, rounds=1000), *splits, patience=5
    )
    assert len(curve) == rounds.find_best_round(curve, 5) + 5 and model.getNumTrees < 50


def test_training_data_without_labels_raises(features):
    with pytest.raises(DataCheckError, match="no labelled rows"):
        prepare_training_data(with_regression_label(features, lit(None)), "id")
