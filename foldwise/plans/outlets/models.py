"""Training, cross-validation and feature importance for outlet sales models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right

from foldwise.concurrency import map_concurrently, run_concurrently
from foldwise.learning.explaining import feature_importance
from foldwise.learning.learners import Baseline, RandomForest, Ridge, DecisionTree
from foldwise.learning.matrices import LABEL_COL, LinearFeatures, with_regression_label
from foldwise.learning.training import (
    TEST,
    PhaseModels,
    prepare_training_data,
    with_split,
)
from foldwise.learning.validation import cross_validate
from foldwise.operators.joins import drop_null_rows
from foldwise.operators.metrics import rmse
from foldwise.operators.sampling import block_folds
from foldwise.plans import job
from foldwise.plans.outlets.preparation import (
    CATEGORICAL_FEATURES,
    KEYS,
    NUMERIC_FEATURES,
    SALES_COLUMN,
    TABLE,
    prepare_features,
)
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import read_table, create_small_table

SIMPLE_MODELS = {
    "baseline": Baseline(),
    "linear": Ridge(),
    "ridge": Ridge(penalty=0.05),
    "tree": DecisionTree(depth=15, min_leaf=100),
}
SALES_FOREST = RandomForest(trees=400, depth=6, min_leaf=100)


def _build_model_input(prepared: DataFrame, categorical_cols: list[str]) -> DataFrame:
    return with_regression_label(
        LinearFeatures(NUMERIC_FEATURES, categorical_cols)
        .fit(prepared)
        .transform(prepared),
        SALES_COLUMN,
    )


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_rows(
        prepare_features(read_table(spark, data_dir, TABLE)), SALES_COLUMN
    )


@job
def outlet_sales_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: RandomForest = SALES_FOREST,
) -> DataFrame:
    """Predict sales with a mean baseline and with linear, ridge, decision tree and random forest models.

    Products whose identifier ends in 0 or 5 form the holdout set. Reports each model's training RMSE and
    exports its test predictions.
    """
    writer = OutputWriter(spark, "outlet_sales_models", output_dir)
    learners = {**SIMPLE_MODELS, "forest": forest}
    model_input = _build_model_input(
        prepare_features(read_table(spark, data_dir, TABLE)), CATEGORICAL_FEATURES
    )
    model_input = with_split(
        model_input, SALES_COLUMN, right("item_identifier", lit(1)).isin("0", "5")
    )
    train_df = prepare_training_data(model_input, KEYS)
    models = PhaseModels.fit(learners, train_df)
    training_rmse = models.score_training(train_df).agg(
        *[rmse(LABEL_COL, name).alias(name) for name in learners]
    )
    scored, _ = run_concurrently(
        spark,
        lambda: writer.table(
            "predictions", models.score(model_input).select(*KEYS, "split", *learners)
        ),
        lambda: writer.report("training_rmse", training_rmse),
    )
    test_predictions = TEST.scored(scored)
    map_concurrently(
        spark,
        lambda name: writer.csv(
            f"submission_{name}",
            test_predictions.select(*KEYS, col(name).alias(SALES_COLUMN)),
        ),
        learners,
    )
    return scored


@job
def outlet_sales_cross_validation(
    spark: SparkSession, data_dir: str, n_folds: int = 20
) -> DataFrame:
    """Cross-validate the simple sales models on contiguous folds and return per-fold RMSE with summary statistics."""
    model_input = _build_model_input(
        block_folds(_labelled(spark, data_dir), KEYS, n_folds), CATEGORICAL_FEATURES
    )
    results = cross_validate(
        SIMPLE_MODELS,
        prepare_training_data(model_input, KEYS),
        rmse(LABEL_COL, "prediction"),
    )
    return create_small_table(
        spark,
        [
            (
                name,
                *fold_metrics,
                result.mean,
                result.std,
                min(result.scores),
                max(result.scores),
            )
            for name, result in results.items()
            for fold_metrics in zip(result.folds, result.sizes, result.scores)
        ],
        "model_name string, fold int, n_rows bigint, rmse double,"
        " rmse_mean double, rmse_std double, rmse_min double, rmse_max double",
    )


@job
def outlet_feature_importance(
    spark: SparkSession, data_dir: str, forest: RandomForest = SALES_FOREST
) -> DataFrame:
    """Return each feature's per-unit ridge coefficient and forest importance (its share of the error reduction)."""
    train_df = prepare_training_data(
        _build_model_input(_labelled(spark, data_dir), ["outlet_type"]), KEYS
    )
    coefficients, importances = map_concurrently(
        spark,
        lambda learner: feature_importance(learner.fit(train_df), train_df),
        [SIMPLE_MODELS["ridge"], forest],
    )
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    return create_small_table(
        spark,
        [
            (name, coefficients[name], importances[name], rank)
            for rank, name in enumerate(ranked_features, 1)
        ],
        "feature string, coefficient double, importance double, place int",
    )
