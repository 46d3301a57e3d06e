"""Materialize intermediate results in the cluster's shared storage, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.sources.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_choosing_folder = threading.Lock()
_changing_cleanup = threading.Lock()
# Per-session stack of the cleanup setting as each active context found it. The first entry is the original value.
_saved_settings: dict[SparkSession, list[str]] = {}
# Scratch table paths for this job's innermost cleanup context. Jobs on other threads track their own.
_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Where it is unset, a local session falls back to a temporary folder. A cluster session fails
    instead, because its executors could not see that folder.
    """
    sc = spark.sparkContext
    with _choosing_folder:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_temp_dir(sc.master))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_local_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return tempfile.mkdtemp(prefix="foldwise-")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/foldwise-{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Materialize ``df`` as a scratch table and return a DataFrame that reads it.

    Besides truncating lineage, this gives the planner accurate size statistics, so later joins broadcast
    the table only if it really is small. Pass ``schema`` to read it back with another schema of the same layout.
    """
    path = new_scratch_path(df.sparkSession, "scratch")
    df.write.parquet(path)
    _register_scratch_path(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, key: str, buckets: int) -> Iterator[DataFrame]:
    """Like :func:`store`, but bucketed and sorted by ``key``, so repeated joins on it never shuffle this side."""
    spark = df.sparkSession
    table_name = f"foldwise_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "buckets")
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(
        table_name, "parquet", path=path
    )
    _register_scratch_path(path)
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _register_scratch_path(path: str) -> None:
    if (paths := _scratch_paths.get()) is not None:
        paths.append(path)


@contextmanager
def removing_scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`store` created within this context.

    A job's result may still read from them, so write it out before the context exits.
    """
    paths: list[str] = []
    token = _scratch_paths.set(paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when it finishes, rather than at a later garbage collection.

    This suits a chain of materialized tables, where no step reuses an earlier step's shuffle output. The setting
    is session-wide, so when contexts overlap, the last one to exit restores the original value.
    """
    with _changing_cleanup:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _changing_cleanup:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _saved_settings[spark].pop())


def checkpoint(df: DataFrame) -> DataFrame:
    """Like :func:`store`, but preserves partitioning and row order within each partition."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a stored or checkpointed DataFrame within this context, for reuse across many model fits.

    Data that does not fit in memory spills to disk, and a lost executor's partitions are reloaded from
    storage. A DataFrame already cached by an outer context is left for that context to unpersist.
    """
    if df.storageLevel.useMemory:
        yield df
        return
    try:
        # Populate the cache eagerly, or the fits would all read from storage at once.
        df.persist().count()
        yield df
    finally:
        df.unpersist()
