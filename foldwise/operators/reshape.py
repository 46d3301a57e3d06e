"""Column selection, unions and reshaping between wide and long formats."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    collect_set,
    lit,
    sort_array,
    stack,
    xxhash64,
)
from pyspark.sql.types import DataType

from foldwise.functions.columns import ColumnLike, as_column

# Approximate cap on cells per pivot task, since each task holds every output column for all of its keys.
_CELLS_PER_TASK = 4_000_000


def column_names(
    df: DataFrame,
    dtype: type[DataType] = DataType,
    prefixes: Sequence[str] = ("",),
    exclude: Iterable[str] = (),
) -> list[str]:
    """Return the names of ``dtype`` columns that start with one of ``prefixes`` and are not in ``exclude``."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, dtype)
        and field.name.startswith(tuple(prefixes))
        and field.name not in excluded
    ]


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    tables = list(tables)
    if not tables:
        raise ValueError("There is no table to stack.")
    if len(tables) == 1:
        return tables[0]
    # Build a balanced tree so the analyzer does not repeatedly traverse a growing chain of unions.
    middle = len(tables) // 2
    return union_all(tables[:middle]).unionByName(
        union_all(tables[middle:]), allowMissingColumns=True
    )


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets, adding a ``split`` column that identifies each row's source."""
    return union_all(
        [train.withColumn("split", lit("train")), test.withColumn("split", lit("test"))]
    )


def to_long(
    df: DataFrame,
    keep: Sequence[ColumnLike],
    values: Mapping[str, ColumnLike],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot to one row per input row and ``values`` entry, with its key in ``name`` and its value in ``value``."""
    stack_args = [
        arg
        for label, column in values.items()
        for arg in (lit(label), as_column(column))
    ]
    return df.select(*keep, stack(lit(len(values)), *stack_args).alias(name, value))


def sorted_set(item: ColumnLike) -> Column:
    """Collect a group's distinct items into an ascending array. Intended for columns with bounded cardinality."""
    return sort_array(collect_set(item))


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make data-derived column names unique by adding a numeric suffix to case-insensitive duplicates."""
    seen: set[str] = set()
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}#{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def to_wide(
    cells: DataFrame,
    keys: Sequence[str],
    index_column: str,
    value: str,
    names: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key and one zero-filled column per entry of ``names``, indexed by ``index_column``.

    The sparse input is repartitioned before the pivot, which would otherwise shuffle the dense wide rows. Input
    size is a poor estimate of output size, so the partition count is based on the approximate number of keys.
    """
    n_cells = cells.agg(approx_count_distinct(xxhash64(*keys))).first()[0] * len(names)
    n_partitions = max(
        math.ceil(n_cells / _CELLS_PER_TASK),
        cells.sparkSession.sparkContext.defaultParallelism,
    )
    wide_df = (
        cells.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .pivot(index_column, list(range(len(names))))
        .sum(value)
    )
    return wide_df.fillna(0, wide_df.columns[len(keys) :]).toDF(
        *keys, *deduplicate_column_names(names)
    )
