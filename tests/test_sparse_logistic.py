"""Test that logistic regression on large sparse datasets converges to MLlib's optimum in few passes."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, expr

from foldwise.learning import learners
from foldwise.learning.explaining import linear_weights
from foldwise.learning.matrices import (
    WEIGHT_COL,
    store_with_sparse_features,
    with_class_label,
)
from foldwise.learning.models import predict
from foldwise.operators.metrics import log_loss
from tests.support import recorded

NUM_FEATURES = 212


@pytest.fixture(scope="module")
def rows(spark):
    """Return sparse features: a year, a size, a one-hot category (of ten) and a one-hot item in that category.

    Some items are rare, and every ninth row has an empty feature vector.
    """
    df = spark.range(0, 21_000, 1, 2).selectExpr(
        "id", "INT(200 * pow(pmod(hash(id), 1000) / 1000, 4)) item"
    )
    df = df.selectExpr(
        "*", "pmod(item + pmod(hash(id, 1), 4), 5) % 3 y", "id % 9 > 0 stores"
    )
    indices = expr("IF(stores, array(0, 1, 2 + item % 10, 12 + item), array())")
    values = expr("IF(stores, array(2016D, id % 7 / 3D, 1D, 1D), array())")
    return store_with_sparse_features(df, ["id", "y"], NUM_FEATURES, indices, values)


def compute_objective_and_max_gradient(model, df, c: float) -> tuple[float, float]:
    """Return the objective value and its largest absolute gradient, with features scaled to unit norm."""
    scored, (weights, _) = predict(model, df).collect(), linear_weights(model)
    features = np.array([row.features.toArray() for row in scored])
    probabilities = np.array([row.prediction for row in scored])
    sample_weights = np.array([row.asDict().get(WEIGHT_COL, 1.0) for row in scored])[
        :, None
    ]
    one_hot_labels = np.eye(len(weights))[[int(row.label) for row in scored]]
    gradient = (
        (probabilities - one_hot_labels) * sample_weights
    ).T @ features + weights / c
    objective = -(
        sample_weights * one_hot_labels * np.log(probabilities)
    ).sum() + np.square(weights).sum() / (2 * c)
    return (
        objective,
        np.abs(gradient[1:] / np.linalg.norm(features, axis=0).clip(1)).max(),
    )


def test_multiclass_fit_converges_in_few_passes(spark, rows):
    df = with_class_label(rows, "y", 3)
    with recorded(spark, "SparkListenerJobStart") as jobs:
        model = learners.Logistic(c=0.02).fit(df)
    assert (
        len(jobs) < 30 and model.numClasses == 3 and model.numFeatures == NUM_FEATURES
    )
    assert compute_objective_and_max_gradient(model, df, 0.02)[1] < 0.01


def test_saved_model_loads_as_mllib_model(rows, tmp_path):
    df = with_class_label(rows, "y", 3)
    with pytest.warns(learners.ConvergenceWarning, match="1 iterations"):
        model = learners.Logistic(iterations=1).fit(df)
    model.save(str(tmp_path / "model"))
    loaded = LogisticRegressionModel.load(str(tmp_path / "model"))
    sample_df = df.filter("id < 20")
    assert predict(loaded, sample_df).collect() == predict(model, sample_df).collect()


@pytest.fixture
def few_rows(rows, monkeypatch):
    monkeypatch.setattr(learners, "_MANY_SPARSE_ROWS", 1)
    return (
        with_class_label(rows.filter("id < 900"), "y", 3)
        .withColumn("fold", (col("id") % 2).cast("int"))
        .coalesce(1)
    )
