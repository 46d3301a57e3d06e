"""Jobs that index and score directories of labelled images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, sha2

from foldwise.concurrency import run_concurrently
from foldwise.learning.pretrained import OnnxNetwork, score_images
from foldwise.operators.joins import join_lookup
from foldwise.plans import job
from foldwise.plans.images.classifiers import ID, train_feature_head
from foldwise.sources.binary_files import scan_images, scan_labelled_files
from foldwise.sources.delimited import read_csv
from foldwise.sources.filesystem import read_bytes
from foldwise.sources.outputs import OutputWriter

# Limit the model size because it is broadcast to the executors.
MAX_NETWORK_BYTES = 1 << 30


@job
def index_labelled_folders(
    spark: SparkSession,
    input_dir: str,
    manifest_path: str,
    manifest_label: str = "label",
) -> DataFrame:
    """List the files in a ``<split>/<class>/<id>`` directory tree with their size, SHA-256 digest and manifest label.

    The manifest is a CSV file with a header, a ``file_name`` column and the column named by ``manifest_label``.
    """
    manifest = read_csv(spark, manifest_path, f"file_name string, {manifest_label} int")
    manifest = manifest.withColumnRenamed(manifest_label, "manifest_label")
    # Hash before the join to avoid shuffling the file contents.
    files = (
        scan_labelled_files(spark, input_dir)
        .withColumn("digest", sha2("content", 256))
        .drop("content")
    )
    return join_lookup(files, manifest, "file_name").select(
        "file_id", "split", "class_name", "n_bytes", "digest", "manifest_label"
    )


@job
def score_photo_folders(
    spark: SparkSession,
    input_dir: str,
    network_path: str,
    output_dir: str | None = None,
    height: int = 150,
    width: int = 150,
    positive_class: str | None = None,
) -> DataFrame:
    """Score directories of images with a pretrained ONNX network.

    Writes ``frozen_features`` for training a classification head, exports a class probability per
    image, and lists the files that cannot be decoded in ``unreadable``.

    If ``positive_class`` is set, a head is trained on the class directories under ``train`` and predicts the
    ``probability`` of that class. The pretrained network's output is then kept as ``network_probability``.
    """
    writer = OutputWriter(spark, "score_photo_folders", output_dir)
    network = OnnxNetwork(read_bytes(spark, network_path, MAX_NETWORK_BYTES))
    scored = writer.table(
        "frozen_features",
        score_images(scan_images(spark, input_dir), network, height, width),
    )
    if positive_class is not None:
        scored = writer.table(
            "predictions",
            _score_with_head(
                scored, positive_class, output_dir and f"{output_dir}/head"
            ),
        )
    run_concurrently(
        spark,
        lambda: writer.csv(
            "submission",
            scored.filter(isnotnull("probability")).select("file_id", "probability"),
        ),
        lambda: writer.csv(
            "unreadable",
            scored.filter(isnull("probability")).select(
                "split", "class_name", "file_name"
            ),
        ),
    )
    return scored


def _score_with_head(
    images: DataFrame, positive_class: str, output_dir: str | None
) -> DataFrame:
    images = images.withColumnRenamed("probability", "network_probability")
    images = images.withColumn(ID, concat_ws("/", "split", "class_name", "file_name"))
    image_class = (col("class_name") == positive_class).cast("int").alias("image_class")
    readable = images.filter(isnotnull("features")).select(
        ID, "split", col("features").alias("frozen"), image_class
    )
    scored = train_feature_head(images.sparkSession, readable, output_dir)
    return join_lookup(images, scored.select(ID, "probability"), ID).drop(ID)
