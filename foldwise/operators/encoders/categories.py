"""Unsupervised encoders for categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    lit,
    struct,
    when,
)

from foldwise.functions.columns import Names, as_names, quoted
from foldwise.operators.checks import DataCheckError
from foldwise.operators.encoders.base import Encoder
from foldwise.operators.joins import join_lookup, join_lookup_salted, drop_null_rows
from foldwise.operators.ordering import top_k_levels, with_row_number
from foldwise.operators.quantiles import column_quantiles
from foldwise.operators.reshape import to_long, deduplicate_column_names
from foldwise.storage import store


@dataclass(eq=False)
class CountEncoder(Encoder):
    """Encode each key as its row count in the training data. Null and unseen keys get 0.

    Here and in other encoders, ``salt`` names a row ID column used to salt the join on skewed keys.
    """

    key: Names
    output: str
    salt: str | None = None

    def learn(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*as_names(self.key)).agg(count("*").alias(self.output))

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        return join_lookup_salted(df, state, self.key, self.output, self.salt).fillna(
            0, [self.output]
        )


@dataclass(eq=False)
class LevelIndexer(Encoder):
    """Assign consecutive zero-based codes to a column of any cardinality.

    Values with fewer than ``pool_below`` rows are first pooled into the level ``pooled``. The outputs
    are ``<prefix>_level``, the value after pooling; ``<prefix>_code``, its index in sorted order; and,
    if ``seen_by`` is set, ``<prefix>_seen``, its index when ordered by minimum ``seen_by``. Unseen
    values map to the pooled level if it exists; otherwise they get -1, as nulls do. ``weight`` names
    a column of frequency weights for the training rows.
    """

    key: str
    prefix: str
    pool_below: int = 1
    pooled: str | int = "-1"
    seen_by: str | None = None
    weight: str | None = None

    @property
    def level(self) -> str:
        return f"{self.prefix}_level"

    @property
    def codes(self) -> list[str]:
        return [
            f"{self.prefix}_code",
            *([f"{self.prefix}_seen"] if self.seen_by else []),
        ]

    def _pooled(self, df: DataFrame) -> Column:
        return lit(self.pooled).cast(df.schema[self.key].dataType)

    def learn(self, df: DataFrame) -> DataFrame:
        row_count = F.sum(self.weight) if self.weight else count("*")
        levels_df = (
            drop_null_rows(df, self.key)
            .groupBy(col(self.key).alias(self.level))
            .agg(
                row_count.alias("__rows"),
                F.min(self.seen_by or lit(0)).alias("__first"),
            )
        )
        if self.pool_below > 1:
            level = when(col("__rows") < self.pool_below, self._pooled(df)).otherwise(
                col(self.level)
            )
            levels_df = levels_df.groupBy(level.alias(self.level)).agg(
                F.min("__first").alias("__first")
            )
        for code_col, order_by in zip(
            self.codes, ([self.level], ["__first", self.level])
        ):
            levels_df = with_row_number(levels_df, order_by, code_col)
        return levels_df.select(self.level, *self.codes)

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        entry = struct(self.level, *self.codes)
        joined_df = join_lookup(
            df,
            state.select(col(self.level).alias(self.key), entry.alias("__entry")),
            self.key,
        )
        if self.pool_below > 1:
            fallback = (
                state.filter(col(self.level) == self._pooled(df)).select(entry).scalar()
            )
            joined_df = joined_df.withColumn(
                "__entry", coalesce("__entry", when(isnotnull(self.key), fallback))
            )
        return joined_df.select("*", "__entry.*").drop("__entry").fillna(-1, self.codes)

    def decode(self, df: DataFrame, state: DataFrame, code_col: str) -> DataFrame:
        """Add ``<prefix>_level`` by looking up ``code_col``, which must be one of the ``codes`` columns."""
        return join_lookup(df, state.select(code_col, self.level), code_col)


@dataclass(eq=False)
class FrequencyTiers(Encoder):
    """Add ``top_<t>_<name>`` flags for keys in the top ``t`` percent of all keys by row count."""

    key: str
    name: str
    percents: Sequence[int] = (1, 2, 5, 10, 15, 20, 25, 30, 50)
    salt: str | None = None

    @property
    def outputs(self) -> list[str]:
        return [f"top_{percent}_{self.name}" for percent in self.percents]

    def learn(self, df: DataFrame) -> DataFrame:
        counts_df = store(
            drop_null_rows(df, self.key).groupBy(self.key).agg(count("*").alias("n"))
        )
        fractions = [(100 - percent) / 100 for percent in self.percents]
        quantiles = column_quantiles(counts_df, "n", fractions).get(
            "n", [0] * len(fractions)
        )
        flags = [
            f"INT(n * {q.denominator} >= {q.numerator}) AS {quoted(name)}"
            for q, name in zip(quantiles, self.outputs)
        ]
        return counts_df.selectExpr(quoted(self.key), "n AS __rows", *flags)

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        return (
            join_lookup_salted(df, state, self.key, "__rows", self.salt)
            .drop("__rows")
            .fillna(0, self.outputs)
        )


def collect_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int
) -> dict[str, list[str]]:
    """Collect each column's levels as sorted strings in one pass. Raise if any column exceeds ``max_levels``."""
    levels: dict[str, list[str]] = {name: [] for name in columns}
    if columns:
        long_df = to_long(
            df,
            [],
            {name: col(name).cast("string") for name in columns},
            "column_name",
            "level",
        )
        for row in top_k_levels(
            long_df, "level", max_levels + 1, by="column_name"
        ).collect():
            levels[row.column_name].append(row.level)
    if over_limit := [
        name for name, values in levels.items() if len(values) > max_levels
    ]:
        raise DataCheckError(
            f"{over_limit} have more than {max_levels} levels; encode them sparsely or as open-ended keys."
        )
    return {name: sorted(values) for name, values in levels.items()}


@dataclass(eq=False)
class OneHot(Encoder):
    """Add a 0/1 column ``<column>=<level>`` per fitted level. Null and unseen values encode as all zeros.

    Intended for exported tables. Fitting fails above ``max_levels``; ``SparseIndicators`` has no such limit.
    """

    columns: Sequence[str]
    max_levels: int = 500

    def learn(self, df: DataFrame) -> dict[str, list[str]]:
        return collect_levels(df, self.columns, self.max_levels)

    @staticmethod
    def indicators(state: dict[str, list[str]]) -> dict[str, Column]:
        pairs = [
            (column, level) for column, levels in state.items() for level in levels
        ]
        strings = {column: col(column).cast("string") for column in state}
        names = deduplicate_column_names(f"{column}={level}" for column, level in pairs)
        return {
            name: equal_null(strings[column], lit(level)).cast("int")
            for name, (column, level) in zip(names, pairs)
        }

    def apply(self, df: DataFrame, state: dict[str, list[str]]) -> DataFrame:
        return df.withColumns(self.indicators(state))
