"""Readers for the submissions table, which holds the rows of all external models' prediction files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from foldwise.sources.tables import read_table

FILE_NAME_COLUMN = "file_name"
INTEREST_PREFIX = "interest_"
PRICE_PREFIX = "price_"


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submissions")


def read_distinct_submissions(
    spark: SparkSession,
    data_dir: str,
    prefix: str,
    key: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the deduplicated rows with a non-null ``key`` from all files whose name starts with ``prefix``."""
    submissions = read_submissions(spark, data_dir).filter(
        col(FILE_NAME_COLUMN).startswith(prefix) & isnotnull(key)
    )
    return submissions.select(FILE_NAME_COLUMN, key, *value_columns).distinct()
