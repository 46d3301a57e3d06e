"""Feature importances, coefficients and split statistics for fitted models."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, posexplode

from foldwise.functions.columns import index_to_level
from foldwise.functions.vectors import feature_names
from foldwise.learning.models import MulticlassBoostingModel, OneVsRestModel
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import with_row_number
from foldwise.sources.tables import create_small_table
from foldwise.storage import new_scratch_path

# Weights are sent to the executors in chunks of this size, one chunk per row.
_WEIGHTS_PER_ROW = 1 << 16


def unwrap_model(model: Model) -> Model:
    """Return the underlying MLlib model."""
    return model.parts[0] if isinstance(model, MulticlassBoostingModel) else model


def feature_importance(model: Model, df: DataFrame) -> dict[str, float]:
    """Map each feature name to its normalized importance (tree models) or its coefficient (linear models)."""
    model = unwrap_model(model)
    names = feature_names(df)
    if not hasattr(type(model), "featureImportances"):
        return dict(zip(names, model.coefficients.toArray().tolist(), strict=True))
    # A multiclass ensemble has an extra slot for the class-tree split index, which is not an input feature.
    gains = model.featureImportances.toArray()[: len(names)]
    return dict(zip(names, (gains / (gains.sum() or 1)).tolist(), strict=True))


def linear_weights(model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Return a linear classifier's coefficient matrix, with one row per class, and its intercepts.

    For a binary model with a single weight vector, the first class is the reference class and gets all zeros.
    """
    if isinstance(model, OneVsRestModel):
        weights, intercepts = (
            np.array(values) for values in zip(*map(linear_weights, model.parts))
        )
        return weights[:, 1] - weights[:, 0], intercepts[:, 1] - intercepts[:, 0]
    if (
        hasattr(type(model), "coefficientMatrix")
        and len(intercepts := model.interceptVector.toArray()) > 1
    ):
        return model.coefficientMatrix.toArray(), intercepts
    return np.outer([0, 1], model.coefficients.toArray()), np.array(
        [0, model.intercept]
    )


def coefficient_table(
    model: Model, slots_df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return a linear classifier's ``coefficient`` for each ``class_name`` and each ``slot`` in ``slots_df``.

    Rows also include the class's ``intercept`` and ``place``, the one-based rank within the class by descending
    coefficient, with ties broken by lowest slot. Feature names are not collected to the driver, and each class's
    ranking is distributed across as many tasks as needed.
    """
    weights, intercepts = linear_weights(model)
    if len(classes) != len(weights):
        raise ValueError(f"The model has {len(weights)} classes, not {len(classes)}.")
    class_cols = {
        "class_name": index_to_level("row", classes),
        "intercept": index_to_level("row", intercepts.tolist()),
    }
    return (
        _rank_slot_weights(weights, slots_df, "coefficient")
        .withColumns(class_cols)
        .drop("row")
    )


def importance_table(model: Model, slots_df: DataFrame) -> DataFrame:
    """Add a tree model's ``importance`` (fraction of total error reduction) and rank (``place``) to ``slots_df``."""
    gains = unwrap_model(model).featureImportances.toArray()
    gains = gains[:-1] if isinstance(model, MulticlassBoostingModel) else gains
    return _rank_slot_weights(
        gains[None] / (gains.sum() or 1), slots_df, "importance"
    ).drop("row")


def _rank_slot_weights(
    weights: np.ndarray, slots_df: DataFrame, weight_col: str
) -> DataFrame:
    """Join each ``row`` of ``weights`` to ``slots_df``, adding ``weight_col`` and its rank in the row as ``place``."""
    offsets = product(range(len(weights)), range(0, weights.shape[1], _WEIGHTS_PER_ROW))
    chunks = [
        (row, start, weights[row, start : start + _WEIGHTS_PER_ROW])
        for row, start in offsets
    ]
    chunks = create_small_table(
        slots_df.sparkSession, chunks, "row int, start int, run array<double>"
    )
    weights_df = chunks.select("*", posexplode("run")).selectExpr(
        "row", "start + pos AS slot", f"col AS {weight_col}"
    )
    ranked_df = with_row_number(
        join_lookup(weights_df, slots_df, "slot", "inner"),
        [desc(weight_col), "slot"],
        "place",
        by="row",
    )
    return ranked_df.withColumn("place", (col("place") + 1).cast("int"))


def tree_nodes(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per tree node in MLlib's saved format, keyed by ``treeID`` and the node's pre-order ``id``."""
    path = new_scratch_path(spark, "trees")
    unwrap_model(model).save(path)
    return spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")


def split_report(
    spark: SparkSession, model: Model, slot_names: Sequence[str]
) -> DataFrame:
    """Report each feature's split count and share of the gain in a tree ensemble, by descending split count.

    ``slot_names`` gives the feature name for each vector slot. A feature may span several slots.
    """
    splits_df = tree_nodes(spark, model).filter("leftChild >= 0")
    stats_df = splits_df.groupBy(index_to_level("split.featureIndex", slot_names)).agg(
        count("*"), F.sum(col("gain") * col("impurityStats")[0])
    )
    stats = dict.fromkeys(slot_names, (0, 0.0)) | {
        name: (n, gain) for name, n, gain in stats_df.collect() if name
    }
    total_splits, total_gain = (sum(values) or 1 for values in zip(*stats.values()))
    n_trees = unwrap_model(model).getNumTrees
    ranked = sorted(stats.items(), key=lambda item: (-item[1][0], item[0]))
    return create_small_table(
        spark,
        [
            (name, n_trees, n, n / total_splits, gain / total_gain, rank)
            for rank, (name, (n, gain)) in enumerate(ranked, 1)
        ],
        "feature string, n_trees int, n_splits bigint, split_share double, gain_share double, place int",
    )
