"""Ingestion of prediction files from a directory tree of external model runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, element_at, lit, split, try_element_at

from foldwise.plans import job
from foldwise.plans.listings.columns import CLASSES, ID
from foldwise.plans.submissions.files import FILE_NAME_COLUMN
from foldwise.sources.delimited import read_matching_files
from foldwise.sources.outputs import OutputWriter


@job
def load_prediction_files(
    spark: SparkSession,
    input_dir: str,
    pattern: str = "*/interest_*.csv",
    output_dir: str | None = None,
) -> DataFrame:
    """Load all class-probability files matching ``pattern`` into one table, regardless of their column order.

    ``file_name`` is parsed from the file path, and ``batch`` is the parent directory name cast to an integer.
    Rows are deduplicated per file, with the occurrence count in ``n_lines``. Reports the number of files read.
    """
    out = OutputWriter(spark, "load_prediction_files", output_dir)
    schema = ", ".join([f"{ID} bigint", *[f"{name} double" for name in CLASSES]])
    matched = read_matching_files(spark, input_dir, [pattern], schema)
    out.report_figures(
        "files", {"n_read": len(matched.paths), "n_headers": matched.n_headers}
    )
    deduplicated = matched.lines.groupBy("path", ID, *CLASSES).agg(
        count("*").alias("n_lines")
    )
    path_parts = split("path", "/")
    batch = try_element_at(path_parts, lit(-2)).try_cast("int").alias("batch")
    return out.table(
        "predictions",
        deduplicated.select(
            element_at(path_parts, -1).alias(FILE_NAME_COLUMN),
            ID,
            batch,
            "n_lines",
            *CLASSES,
        ),
    )
