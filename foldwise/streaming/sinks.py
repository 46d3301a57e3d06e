"""A streaming file source, and exactly-once sinks that write to plain Parquet directories."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from foldwise.operators.cleaning import deduplicate
from foldwise.operators.reshape import union_all
from foldwise.sources.filesystem import (
    is_write_complete,
    list_directory,
    resolve_hadoop_path,
)
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import get_table_schema, write_table


@dataclass(frozen=True)
class BatchConfig:
    """Micro-batch size, state partitioning and retention settings for a stream.

    ``state_partitions`` is fixed by the stream's first run, and every batch writes one file per partition.
    It defaults to the session's number of shuffle partitions. ``keep_snapshots`` is the number of snapshots
    retained by the stream's :class:`KeyedTable`.
    """

    files_per_batch: int = 1_000
    state_partitions: int | None = None
    keep_snapshots: int = 2

    def partitions(self, spark: SparkSession) -> int:
        return self.state_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )


DEFAULT_BATCH_CONFIG = BatchConfig()


def read_input_stream(
    spark: SparkSession, input_dir: str, table: str, batching: BatchConfig
) -> DataFrame:
    reader = spark.readStream.schema(get_table_schema(table)).option(
        "maxFilesPerTrigger", batching.files_per_batch
    )
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, upserted by micro-batch.

    Each batch writes only its changed rows to a directory named after the batch id, so a replayed
    batch overwrites its earlier attempt. Every ``compact_every`` batches the table is compacted into
    a full snapshot, which limits the number of directories a reader has to merge.

    Directories superseded by the latest ``keep_snapshots`` snapshots are deleted if this run wrote
    them. Cleaning up those from earlier runs is left to the owner of the table directory.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    compact_every: int = 20
    keep_snapshots: int = 2
    _written: dict[str, int] = field(default_factory=dict, init=False)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        self._write(changes, "changes", batch_id)
        if (batch_id + 1) % self.compact_every == 0 and not is_write_complete(
            self.spark, f"{self.folder}/snapshots/{batch_id}"
        ):
            self._write(self.read(), "snapshots", batch_id)
            self._expire()

    def _write(self, df: DataFrame, subdir: str, batch_id: int) -> None:
        path = f"{self.folder}/{subdir}/{batch_id}"
        write_table(df, path, replace=True)
        self._written[path] = batch_id

    def _expire(self) -> None:
        retained_ids = list(
            islice(self._finished("snapshots", after=-1), max(self.keep_snapshots, 1))
        )
        min_retained_id = (
            retained_ids[-1] if len(retained_ids) >= self.keep_snapshots else 0
        )
        for path in [
            path
            for path, batch_id in self._written.items()
            if batch_id < min_retained_id
        ]:
            fs, hadoop_path = resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
            del self._written[path]

    def read(self) -> DataFrame:
        snapshot_id = next(self._finished("snapshots", after=-1), None)
        parts = [
            ("changes", batch_id)
            for batch_id in self._finished(
                "changes", after=-1 if snapshot_id is None else snapshot_id
            )
        ]
        if snapshot_id is not None:
            parts.append(("snapshots", snapshot_id))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        row_versions = union_all(
            reader.parquet(f"{self.folder}/{subdir}/{batch_id}").withColumn(
                "__batch", lit(batch_id)
            )
            for subdir, batch_id in parts
        )
        return deduplicate(row_versions, self.keys, "__batch", keep="last").drop(
            "__batch"
        )

    def _finished(self, subdir: str, after: int) -> Iterator[int]:
        """Return the ids of fully written batches in ``subdir`` that are greater than ``after``, newest first."""
        batch_ids = sorted(
            (
                int(name)
                for name in list_directory(self.spark, f"{self.folder}/{subdir}")
                if name.isdigit()
            ),
            reverse=True,
        )
        return (
            batch_id
            for batch_id in batch_ids
            if batch_id > after
            and is_write_complete(self.spark, f"{self.folder}/{subdir}/{batch_id}")
        )


def _build_stream_writer(
    stream_df: DataFrame, writer: OutputWriter, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", writer.path(f"progress/{name}")
    ).trigger(availableNow=True)


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    writer: OutputWriter,
    name: str,
    batching: BatchConfig,
) -> DataFrame:
    """Upsert a streaming aggregate into the keyed table ``name`` and return the table.

    The aggregate has no watermark, so late data is never dropped and the state holds one entry per key.
    """
    table = KeyedTable(
        writer.spark,
        writer.path(name),
        agg_df.schema,
        keys,
        keep_snapshots=batching.keep_snapshots,
    )
    # There is no per-query option for this setting, but a query copies the session config when it starts.
    conf_key = "spark.sql.shuffle.partitions"
    conf = writer.spark.conf
    original_value = conf.get(conf_key)
    conf.set(conf_key, batching.partitions(writer.spark))
    try:
        query = (
            _build_stream_writer(agg_df, writer, name)
            .outputMode("update")
            .foreachBatch(table.upsert)
            .start()
        )
    finally:
        conf.set(conf_key, original_value)
    _await_and_stop(query)
    return table.read()


def append_stream(stream_df: DataFrame, writer: OutputWriter, name: str) -> DataFrame:
    """Append a stream to the table ``name`` and return the table. Spark's file sink hides uncommitted batches."""
    _await_and_stop(
        _build_stream_writer(stream_df, writer, name)
        .format("parquet")
        .start(writer.path(name))
    )
    return writer.spark.read.schema(stream_df.schema).parquet(writer.path(name))
