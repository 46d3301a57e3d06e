"""Readers for directory trees of labelled files, laid out as ``<split>/<class>/<id>.<extension>``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, try_element_at, url_decode

from foldwise.functions.text import replace


def _parse_path_columns(uri: Column) -> list[Column]:
    # File sources return URIs, where "+" is a literal. Escape it so url_decode doesn't turn it into a space.
    path_parts = F.split(url_decode(replace(uri, "+", "%2B")), "/")
    split, class_name, file_name = (
        try_element_at(path_parts, lit(index)) for index in (-3, -2, -1)
    )
    return [
        split.alias("split"),
        class_name.alias("class_name"),
        file_name.alias("file_name"),
        regexp_replace(file_name, r"\.[^.]*$", "").alias("file_id"),
    ]


def scan_labelled_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file under ``root``, with its raw bytes and the split, class, name and id from its path.

    File contents are read only if the query uses the ``content`` column.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return files.select(
        *_parse_path_columns(col("_metadata.file_path")),
        col("length").alias("n_bytes"),
        "content",
    )


def scan_images(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`scan_labelled_files`, but decode each file to ``height, width, channels, pixels``.

    ``pixels`` holds one byte per channel, in row-major order with BGR channel ordering. Files that
    cannot be decoded as images have a height of -1.
    """
    files = spark.read.format("image").option("recursiveFileLookup", True).load(root)
    return files.select(
        *_parse_path_columns(col("image.origin")),
        "image.height",
        "image.width",
        col("image.nChannels").alias("channels"),
        col("image.data").alias("pixels"),
    )
