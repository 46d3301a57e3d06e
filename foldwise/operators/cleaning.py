"""Rule-based cleaning, cell-level corrections, null imputation and deduplication."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from foldwise.functions.columns import Names, as_names, level_to_index
from foldwise.functions.numbers import finite_or_null, to_number
from foldwise.functions.randomness import Seed, random_choice
from foldwise.functions.text import missing_to_null
from foldwise.operators.checks import DataCheckError, require_unique
from foldwise.operators.joins import join_lookup


def normalize_missing(
    df: DataFrame, casts: Mapping[str, str] | None = None
) -> DataFrame:
    """Trim strings and replace empty strings, ``NA``, NaN and infinities with null.

    ``casts`` maps columns to numeric types. Strings are parsed as decimal numbers first, so ``1.0``
    is a valid integer. Values that cannot be cast become null.
    """
    casts = casts or {}
    cleaned = {}
    for name, dtype in df.dtypes:
        if dtype == "string":
            cleaned[name] = to_number(name) if name in casts else missing_to_null(name)
        elif dtype in ("float", "double"):
            cleaned[name] = finite_or_null(name)
    for name, dtype in casts.items():
        cleaned[name] = cleaned.get(name, col(name)).try_cast(dtype)
    return df.withColumns(cleaned)


@dataclass(frozen=True, eq=False)
class CleaningRule:
    """Set ``columns`` to ``value`` where ``when``, a boolean column or SQL condition, is true."""

    columns: Names
    when: Column | str
    value: Any = None


def apply_rules(df: DataFrame, rules: Iterable[CleaningRule]) -> DataFrame:
    """Apply rules in order, each to the output of the previous one. A null condition is treated as false."""
    for rule in rules:
        cond = expr(rule.when) if isinstance(rule.when, str) else rule.when
        df = df.withColumns(
            {
                name: F.when(cond, rule.value).otherwise(col(name))
                for name in as_names(rule.columns)
            }
        )
    return df


def patch_cells(df: DataFrame, key: str, patches: DataFrame) -> DataFrame:
    """Apply cell-level corrections and record the number applied to each row in ``n_patched``.

    ``patches`` has one row per ``key`` and ``column_name``. The new value is the original value of
    ``source_column`` if that is set, and otherwise ``constant``, which may be null.
    """
    require_unique(patches, [key, "column_name"])
    column_pairs = (
        patches.select("column_name", "source_column")
        .distinct()
        .take(len(df.columns) ** 2 + 1)
    )
    targets = {row.column_name for row in column_pairs}
    sources = sorted({row.source_column for row in column_pairs} - {None})
    if invalid := (targets - (set(df.columns) - {key})) | (
        set(sources) - set(df.columns)
    ):
        raise DataCheckError(
            f"Patches name columns that cannot be patched or copied: {sorted(invalid, key=str)}."
        )

    entry = struct("column_name", struct("constant", "source_column"))
    patches_by_key = patches.groupBy(key).agg(
        map_from_entries(collect_list(entry)).alias("__patches")
    )

    def patch_column(name: str) -> Column:
        patch = col("__patches")[name]
        dtype = df.schema[name].dataType
        source_index = level_to_index(patch["source_column"], sources)
        value = F.when(patch.isNull(), col(name))
        for index, source_name in enumerate(sources):
            if (name, source_name) in column_pairs:
                value = value.when(source_index == index, col(source_name).cast(dtype))
        return value.otherwise(patch["constant"].cast(dtype))

    patch_count = {"n_patched": zeroifnull(array_size(map_keys("__patches")))}
    return (
        join_lookup(df, patches_by_key, key)
        .withColumns({**{name: patch_column(name) for name in targets}, **patch_count})
        .drop("__patches")
    )


def fill_from_lookup(
    df: DataFrame, column: str, lookup: DataFrame, on: Names, default: Any = None
) -> DataFrame:
    """Fill nulls from the column of the same name in ``lookup``, falling back to ``default``."""
    fill_df = lookup.select(*as_names(on), col(column).alias("__fill"))
    return (
        join_lookup(df, fill_df, on)
        .withColumn(column, coalesce(column, "__fill", lit(default)))
        .drop("__fill")
    )


def fill_random(
    df: DataFrame, column: str, choices: Sequence[Any], ids: Names, seed: Seed = 0
) -> DataFrame:
    """Fill nulls with a uniform sample from ``choices``, deterministic for the given ``ids`` and ``seed``."""
    return df.withColumn(column, coalesce(column, random_choice(choices, ids, seed)))


def deduplicate(
    df: DataFrame, keys: Names, order_by: Names, keep: str = "first"
) -> DataFrame:
    """Keep the ``first`` or ``last`` row per key. Unlike a window, this drops duplicates before the shuffle."""
    keys = as_names(keys)
    agg_func = {"first": min_by, "last": max_by}[keep]
    row = struct(*[name for name in df.columns if name not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(row, struct(*as_names(order_by))).alias("__row")
    )
    return deduplicated_df.select(*keys, "__row.*").select(*df.columns)
