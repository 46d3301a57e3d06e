"""Writer for a job run's output tables, exports and reports."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, isnotnull, isnull

from foldwise.concurrency import run_concurrently
from foldwise.functions.columns import Names, as_names
from foldwise.sources.delimited import write_csv
from foldwise.sources.filesystem import exists, read_bytes, write_bytes
from foldwise.sources.tables import write_table
from foldwise.storage import new_scratch_path

log = logging.getLogger(__name__)


class OutputWriter:
    """Writes a job's outputs to named subdirectories of ``output_dir``.

    Rerunning a job with the same directory overwrites those outputs and leaves other contents untouched.
    If ``output_dir`` is omitted, the run gets a new directory under the cluster's shared scratch location.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            output_dir.rstrip("/") if output_dir else new_scratch_path(spark, job)
        )
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        return write_table(df, self.path(name), replace=True, partition_by=partition_by)

    def stage(
        self, name: str, build: Callable[[], DataFrame], cache_key: object
    ) -> DataFrame:
        """Reuse the table ``name`` if a previous run completed it with the same ``cache_key``, else write ``build()``.

        To invalidate the stage when an input table changes, include its ``fingerprint_table`` result in ``cache_key``.
        """
        marker_path = self.path(f"{name}/_ARGUMENTS")
        serialized_key = repr(cache_key).encode()
        if (
            exists(self.spark, marker_path)
            and read_bytes(self.spark, marker_path) == serialized_key
        ):
            log.info("Resuming after the finished stage %s", name)
            return self.spark.read.parquet(self.path(name))
        table = self.table(name, build())
        write_bytes(self.spark, marker_path, serialized_key)
        return table

    def model(self, name: str, model: Model) -> Model:
        """Save an MLlib model and return the reloaded copy."""
        model.write().overwrite().save(self.path(name))
        return type(model).load(self.path(name))

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        write_csv(df, self.path(name), replace=True, partition_by=partition_by)

    def train_and_test_csv(self, df: DataFrame, label: str) -> None:
        """Export labelled rows as ``train`` and unlabelled rows, without the label column, as ``test``."""
        run_concurrently(
            self.spark,
            lambda: self.csv("train", df.filter(isnotnull(label))),
            lambda: self.csv("test", df.filter(isnull(label)).drop(label)),
        )

    def class_probabilities_csv(
        self,
        name: str,
        df: DataFrame,
        id_columns: Names,
        probabilities_column: str,
        classes: Sequence[str],
    ) -> None:
        """Export the id columns and a probability array expanded into one column per class."""
        class_columns = [
            get(probabilities_column, index).alias(label)
            for index, label in enumerate(classes)
        ]
        self.csv(name, df.select(*as_names(id_columns), *class_columns))

    def report_figures(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log precomputed metrics and write them as a single-line JSON report."""
        log.info("%s: %s", name, metrics)
        write_bytes(
            self.spark,
            self.path(f"reports/{name}/figures.json"),
            json.dumps(metrics).encode() + b"\n",
        )

    def report(self, name: str, df: DataFrame) -> None:
        """Write run metrics as JSON Lines under ``reports/``, and log the first 50 rows."""
        path = self.path(f"reports/{name}")
        df.write.json(path, mode="overwrite", ignoreNullFields=False)
        if log.isEnabledFor(logging.INFO):
            for line in self.spark.read.text(path).take(50):
                log.info("%s: %s", name, line.value)
