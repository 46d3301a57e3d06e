"""Helpers for marker files, directory listings and small-file I/O on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def literal_path(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. If ``target`` is an existing directory, ``source`` is moved into it."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"{source} could not be renamed to {target}.")


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the entries directly in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing to a temporary file and renaming it."""
    directory, _, name = path.rpartition("/")
    write_bytes(spark, f"{directory}/.{name}.unfinished", content)
    rename(spark, f"{directory}/.{name}.unfinished", path)


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 64 << 20) -> bytes:
    """Read a file into memory. Raises ``ValueError`` if it is larger than ``max_bytes``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > max_bytes:
        raise ValueError(
            f"{path} has {size} bytes; at most {max_bytes} are read into memory."
        )
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
