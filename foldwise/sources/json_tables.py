"""Readers for JSON Lines files and column-oriented JSON files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    flatten,
    inline,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from foldwise.functions.columns import quoted


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines, one record per line. Unlike column-oriented JSON, these files are splittable."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def read_json_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read column-oriented JSON files of the form ``{column: {row key: value}}``, as written by tools like pandas.

    Row keys only need to be unique within a file. Missing values and columns are read as null.
    Each file is exploded into rows by the task that reads it, so no shuffle is needed.
    """
    file_schema = StructType(
        [
            StructField(field.name, MapType(StringType(), field.dataType))
            for field in schema
        ]
    )
    files = spark.read.json(path, schema=file_schema, multiLine=True, mode="FAILFAST")
    key_lists = array_compact(array(*[map_keys(quoted(name)) for name in schema.names]))
    files = files.withColumn("__keys", array_distinct(flatten(key_lists)))
    files = files.withColumn("__rows", map_from_arrays("__keys", "__keys"))

    def align_column_values(name: str) -> Column:
        # Each map lookup is a linear search, whereas map_zip_with aligns all keys in one pass.
        aligned = map_zip_with(
            "__rows", quoted(name), lambda key, row_key, value: value
        )
        return coalesce(map_values(aligned), array()).alias(name)

    return files.select(inline(arrays_zip(*map(align_column_values, schema.names))))
