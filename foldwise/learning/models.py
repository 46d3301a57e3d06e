"""Model scoring, and model types that MLlib does not provide. All models support saving and loading."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    lit,
    transform,
    try_divide,
)

from foldwise.functions.vectors import FEATURES_COL
from foldwise.learning.class_trees import ClassTree
from foldwise.sources.filesystem import read_bytes, write_bytes


def predict(
    model: Model,
    df: DataFrame,
    output_col: str = "prediction",
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with an array of class probabilities if the model provides them, otherwise its prediction.

    Other columns added by the model are dropped unless listed in ``keep_cols``.
    """
    scored_df = model.transform(df)
    prediction = (
        vector_to_array(col("probability"))
        if "probability" in scored_df.columns
        else col("prediction")
    )
    drop_cols = set(scored_df.columns) - set(df.columns) - {output_col, *keep_cols}
    return scored_df.withColumn(output_col, prediction).drop(*drop_cols)


class CompositeModel(Model, MLWritable, MLReadable):
    """A model composed of sub-models (``parts``) and a JSON-serialisable ``setting``."""

    def __init__(self, parts: Sequence[Model], setting: Any = None):
        super().__init__()
        self.parts, self.setting = list(parts), setting

    def write(self) -> MLWriter:
        return _CompositeModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CompositeModelReader(cls)


class _CompositeModelWriter(MLWriter):
    def __init__(self, model: CompositeModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        PipelineModel(self.model.parts).save(f"{path}/parts")
        write_bytes(
            self.sparkSession,
            f"{path}/setting.json",
            json.dumps(self.model.setting).encode(),
        )


class _CompositeModelReader(MLReader):
    def __init__(self, kind: type[CompositeModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> CompositeModel:
        setting = json.loads(read_bytes(self.sparkSession, f"{path}/setting.json"))
        return self.kind(PipelineModel.load(f"{path}/parts").stages, setting)


class ConstantModel(CompositeModel):
    """Predicts ``setting`` for every row: either a single value or a list of class probabilities."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if isinstance(self.setting, list):
            return dataset.withColumn("probability", array_to_vector(lit(self.setting)))
        return dataset.withColumn("prediction", lit(self.setting).cast("double"))


class MultiLabelModel(CompositeModel):
    """Predicts one probability per label, each from its own sub-model. The probabilities need not sum to 1."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score_cols = [
            f"__answer_{label_index}" for label_index in range(len(self.parts))
        ]
        for model, score_col in zip(self.parts, score_cols):
            dataset = predict(model, dataset, score_col)
        return dataset.withColumn(
            "probability", array_to_vector(array(*score_cols))
        ).drop(*score_cols)


class OneVsRestModel(CompositeModel):
    """Predicts class probabilities from one binary sub-model per class, normalized to sum to 1."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score_cols = [
            f"__class_{class_index}" for class_index in range(len(self.parts))
        ]
        for model, score_col in zip(self.parts, score_cols):
            dataset = predict(model, dataset, score_col)
        return _with_normalized_probability(
            dataset, array(*[col(score_col)[1] for score_col in score_cols])
        ).drop(*score_cols)


def _with_normalized_probability(df: DataFrame, scores: Column) -> DataFrame:
    """Add ``probability``: the ``scores`` normalized to sum to 1, or a uniform distribution if all are 0."""
    total = aggregate("__scores", lit(0.0), lambda acc, score: acc + score)
    uniform = 1 / array_size("__scores")
    probabilities = transform(
        "__scores", lambda score: coalesce(try_divide(score, col("__total")), uniform)
    )
    summed_df = df.withColumn("__scores", scores).withColumn("__total", total)
    return summed_df.withColumn("probability", array_to_vector(probabilities)).drop(
        "__scores", "__total"
    )


class MulticlassBoostingModel(CompositeModel):
    """Multiclass gradient-boosted trees. ``setting`` holds the binary splits (``questions``) of a :class:`ClassTree`.

    A single binary ensemble predicts every split, so all classes share each training pass instead of repeating
    it in one ensemble per class. Scoring evaluates the splits as separate columns of a row and needs no shuffle.
    """

    @property
    def class_tree(self) -> ClassTree:
        return ClassTree(self.setting)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (ensemble,) = self.parts
        scored_df = self.answers(dataset, {ensemble.probabilityCol: "__answer"})
        probabilities = self.class_tree.probabilities(
            [col("answers")[split_index][1] for split_index in range(len(self.setting))]
        )
        return scored_df.withColumn("probability", array_to_vector(probabilities)).drop(
            "answers"
        )

    def answers(self, dataset: DataFrame, output_params: dict) -> DataFrame:
        """Add ``answers``: for each split, the ensemble output vector that ``output_params`` maps to ``__answer``."""
        (ensemble,) = self.parts
        ensemble = ensemble.copy(
            {
                ensemble.rawPredictionCol: "",
                ensemble.predictionCol: "",
                ensemble.probabilityCol: "",
            }
            | output_params
        )
        score_cols = [
            f"__answer_{split_index}" for split_index in range(len(self.setting))
        ]
        assembler = VectorAssembler(
            inputCols=[FEATURES_COL, "__asked"], outputCol="__question"
        )
        ensemble.setFeaturesCol("__question")
        for split_index, score_col in enumerate(score_cols):
            scored_df = ensemble.transform(
                assembler.transform(
                    dataset.withColumn("__asked", lit(float(split_index)))
                )
            )
            dataset = scored_df.withColumn(
                score_col, vector_to_array(col("__answer"))
            ).drop("__question", "__answer")
        return dataset.withColumn("answers", array(*score_cols)).drop(
            "__asked", *score_cols
        )
