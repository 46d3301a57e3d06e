"""Tests for multiclass boosting, decomposed into binary decisions by a class tree."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from foldwise.learning import rounds
from foldwise.learning.class_trees import ClassTree
from foldwise.learning.learners import Boosting
from foldwise.learning.matrices import with_array_features, with_class_label
from foldwise.learning.models import MulticlassBoostingModel, predict


def make_balanced_classes(spark, n_classes: int, declared: int | None = None):
    """Build equal-sized classes separable by the first feature, whose order differs from the label order."""
    df = spark.range(0, 60 * n_classes, 1, 2).selectExpr(
        "id", f"id % {n_classes} a", "hash(id) / 2e9D b"
    )
    labelled_df = with_class_label(
        df, (col("a") * 5 + 1) % n_classes, declared or n_classes
    )
    return with_array_features(labelled_df, array("a", "b"), 2)


def scores(model, df) -> tuple[np.ndarray, np.ndarray]:
    labels, probabilities = zip(
        *predict(model, df).orderBy("id").select("label", "prediction").collect()
    )
    return np.array(labels, int), np.array(probabilities)


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=30))
def test_paths_form_complete_prefix_code_within_one_bit_of_entropy(sizes):
    lengths = np.array(list(map(len, ClassTree.of_sizes(sizes).paths)))
    priors = np.array(sizes) / sum(sizes)
    assert (0.5**lengths).sum() == 1
    assert priors @ lengths < -(priors @ np.log2(priors)) + 1


def test_rows_are_replicated_per_binary_decision_not_per_class(spark):
    df = make_balanced_classes(spark, 16)
    assert ClassTree.fit(df).ask(df).count() == 4 * df.count()


@pytest.mark.parametrize("n_classes, depth, length", [(3, 4, 1), (8, 6, 3)])
def test_balanced_classes_are_learned_in_few_rounds(spark, n_classes, depth, length):
    df = make_balanced_classes(spark, n_classes)
    boosting = Boosting(
        depth=depth,
        rate=0.5,
        rounds=length,
        min_leaf=1,
        row_share=1.0,
        column_share=1.0,
    )
    labels, probabilities = scores(boosting.fit(df), df)
    assert (probabilities.argmax(axis=1) == labels).all() and probabilities.sum(
        axis=1
    ) == pytest.approx(1)


def test_training_loss_equals_multiclass_log_loss_after_save_and_load(spark, tmp_path):
    df = make_balanced_classes(spark, 3, declared=4)
    Boosting(depth=2, rate=0.3, rounds=2, min_leaf=1).fit(df).save(
        str(tmp_path / "model")
    )
    model = MulticlassBoostingModel.load(str(tmp_path / "model"))
    labels, probabilities = scores(model, df)
    total_loss = rounds.error_curve(model, df)[-1] * model.class_tree.ask(df).count()
    assert total_loss == pytest.approx(
        -np.log(probabilities[np.arange(len(labels)), labels]).sum()
    )
    assert probabilities.shape[1] == 4 and probabilities.mean(axis=0).argmin() == 3
