"""Feed-forward classifiers trained on raw pixels or frozen image features."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, transform, when

from foldwise.concurrency import run_concurrently
from foldwise.functions.numbers import is_divisible
from foldwise.functions.scores import argmax
from foldwise.learning.learners import MultilayerPerceptron
from foldwise.learning.matrices import with_array_features, with_class_label
from foldwise.learning.models import predict
from foldwise.learning.training import SPLIT_COL, prepare_training_data
from foldwise.operators.checks import collect_distinct_values
from foldwise.operators.metrics import accuracy
from foldwise.operators.sampling import ordered_split, fraction_to_count
from foldwise.plans import job
from foldwise.sources.outputs import OutputWriter

ID = "image_id"
N_DIGITS = 10
MAX_PIXEL_VALUE = 255

DIGIT_NETWORK = MultilayerPerceptron(hidden=(500,))
HEAD_NETWORK = MultilayerPerceptron(hidden=(256,))


def _get_array_length(images: DataFrame, array_col: str) -> int:
    """Return the length of the arrays in ``array_col``, which must be the same for every row."""
    return sum(
        collect_distinct_values(
            images.select(array_size(array_col).alias(f"{array_col}_length")),
            f"{array_col}_length",
            at_most=1,
        )
    )


def _fit_network(network: MultilayerPerceptron, dataset: DataFrame) -> PipelineModel:
    return network.fit(
        prepare_training_data(dataset.filter(col(SPLIT_COL) == "train"), ID)
    )


@job
def classify_digits(
    spark: SparkSession,
    images: DataFrame,
    output_dir: str | None = None,
    train_fraction: float = 0.7,
    network: MultilayerPerceptron = DIGIT_NETWORK,
) -> DataFrame:
    """Classify a table of ``image_id, pixels, digit`` into the ten digit classes.

    The images with the lowest ids are used for training and the rest for validation. Reports validation accuracy.
    """
    writer = OutputWriter(spark, "classify_digits", output_dir)
    dataset = ordered_split(
        images, [ID], fraction_to_count(images.count(), train_fraction)
    )
    dataset = with_array_features(
        dataset,
        transform("pixels", lambda pixel: pixel / MAX_PIXEL_VALUE),
        _get_array_length(images, "pixels"),
    )
    scored = predict(
        _fit_network(network, with_class_label(dataset, "digit", N_DIGITS)),
        dataset,
        "probabilities",
    )
    scored = scored.select(
        ID,
        SPLIT_COL,
        "digit",
        "probabilities",
        argmax("probabilities").alias("predicted"),
    )
    scored = writer.table("predictions", scored)
    validation_metrics = scored.filter(col(SPLIT_COL) == "val").agg(
        accuracy("digit", "predicted").alias("accuracy")
    )
    run_concurrently(
        spark,
        lambda: writer.report("validation", validation_metrics),
        lambda: writer.csv("submission", scored.select(ID, "predicted")),
    )
    return scored


@job
def train_feature_head(
    spark: SparkSession,
    images: DataFrame,
    output_dir: str | None = None,
    network: MultilayerPerceptron = HEAD_NETWORK,
) -> DataFrame:
    """Train a small binary classifier on a table of ``image_id, frozen, image_class``.

    If the table has no ``split`` column, images whose id is divisible by 5 are used for validation. The model is
    saved, and the saved copy scores all images the same way :func:`score_feature_table` scores new ones.
    """
    writer = OutputWriter(spark, "train_feature_head", output_dir)
    if SPLIT_COL not in images.columns:
        images = images.withColumn(
            SPLIT_COL, when(is_divisible(ID, 5), "val").otherwise("train")
        )
    dataset = with_class_label(
        with_array_features(images, "frozen", _get_array_length(images, "frozen")),
        "image_class",
        2,
    )
    saved_model = writer.model("model", _fit_network(network, dataset))
    return _score_features(saved_model, images, writer).select(
        ID, SPLIT_COL, "image_class", "probability"
    )


@job
def score_feature_table(
    spark: SparkSession,
    images: DataFrame,
    model_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score a table of ``image_id, frozen`` with a classifier saved by :func:`train_feature_head`."""
    model = PipelineModel.load(model_path)
    return _score_features(
        model, images, OutputWriter(spark, "score_feature_table", output_dir)
    )


def _score_features(
    model: PipelineModel, images: DataFrame, writer: OutputWriter
) -> DataFrame:
    scored = predict(
        model, with_array_features(images, "frozen", model.stages[-1].numFeatures)
    )
    scored = scored.select(
        *images.drop("frozen").columns, col("prediction")[1].alias("probability")
    )
    scored = writer.table("predictions", scored)
    writer.csv("submission", scored.select(ID, "probability"))
    return scored
