"""Data quality checks that fail a job before it publishes incorrect results."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from foldwise.functions.columns import Names, as_names


class DataCheckError(ValueError):
    """Raised when the data violates an assumption that the job depends on."""


def require_unique(df: DataFrame, key: Names) -> None:
    duplicates = df.groupBy(*as_names(key)).count().filter(col("count") > 1).take(3)
    if duplicates:
        raise DataCheckError(
            f"{key} is not unique, for example {[row.asDict() for row in duplicates]}."
        )


def require_same_columns(
    training: DataFrame, scoring: DataFrame, ignore: Iterable[str] = ()
) -> None:
    """Raise unless both schemas have the same column names, order, types and metadata (such as vector layouts)."""
    ignored = set(ignore)
    training_fields, scoring_fields = (
        [
            (field.name, field.dataType.simpleString(), field.metadata)
            for field in df.schema
            if field.name not in ignored
        ]
        for df in (training, scoring)
    )
    if training_fields != scoring_fields:
        mismatched = sorted(
            {
                f[0]
                for f in training_fields + scoring_fields
                if f not in training_fields or f not in scoring_fields
            }
        )
        raise DataCheckError(
            f"Training and scoring features differ in {mismatched or 'their order'}."
        )


def collect_distinct_values(df: DataFrame, column: str, at_most: int) -> list:
    """Collect the sorted distinct non-null values of a low-cardinality column. Raise if there are more than ``at_most``."""
    values = [
        row[0]
        for row in df.select(column)
        .filter(isnotnull(column))
        .distinct()
        .take(at_most + 1)
    ]
    if len(values) > at_most:
        raise DataCheckError(f"{column} has more than {at_most} distinct values.")
    return sorted(values)
