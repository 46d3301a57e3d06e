"""Helpers for aliasing, flagging and recoding columns."""

import enum
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    map_from_arrays,
    nullifzero,
    raise_error,
    transform,
    try_element_at,
    when,
)

ColumnLike = Column | str
Names = str | Sequence[str]


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def as_names(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. Use for data-derived names that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, also escaping ``{`` to prevent ``${name}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def sql_array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def literal_array(items: Iterable[Any]) -> Column:
    """Build an array literal. Strings are sent to the JVM in a single call instead of several per item."""
    items = list(items)
    if items and all(isinstance(item, str) for item in items):
        return expr(sql_array(map(text_literal, items)))
    return lit(items)


def evaluate_once(value: ColumnLike, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


class UnmappedPolicy(enum.Enum):
    """How :func:`recode` handles values that are missing from the mapping."""

    KEEP = enum.auto()
    FAIL = enum.auto()


def recode(
    column: ColumnLike, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Replace values using ``mapping``. ``otherwise`` is a default for unmapped values, or an ``UnmappedPolicy``."""
    value = as_column(column)
    mapped = try_element_at(
        map_from_arrays(literal_array(mapping), literal_array(mapping.values())), value
    )
    if otherwise is UnmappedPolicy.KEEP:
        return coalesce(mapped, value)
    if otherwise is UnmappedPolicy.FAIL:
        error = raise_error(concat(lit("No code for value: "), value.cast("string")))
        return coalesce(mapped, when(value.isNotNull(), error))
    return mapped if otherwise is None else coalesce(mapped, lit(otherwise))


def level_to_index(column: ColumnLike, levels: Sequence[Any]) -> Column:
    """Return the zero-based index of the value in ``levels``, or null if it is not found."""
    if not levels:
        return lit(None).cast("int")
    return (
        nullifzero(array_position(literal_array(levels), as_column(column))) - 1
    ).cast("int")


def index_to_level(index: ColumnLike, levels: Sequence[Any]) -> Column:
    """Return the level at a zero-based ``index``. This is the inverse of :func:`level_to_index`."""
    return get(literal_array(levels), as_column(index).cast("int"))
