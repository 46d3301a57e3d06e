"""Locate and read tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from foldwise.sources.filesystem import read_bytes


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or any URI that Spark can access.

    The content is shipped with the tasks, so executors do not need their own copy of the file.
    """
    return read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
