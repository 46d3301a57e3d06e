"""Encoders based on per-group statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    posexplode,
    try_divide,
)

from foldwise.functions.columns import Names, as_names, quoted
from foldwise.operators.encoders.base import Encoder
from foldwise.operators.joins import join_lookup
from foldwise.operators.quantiles import exact_summary, group_mode


@dataclass(eq=False)
class GroupImputer(Encoder):
    """Impute missing values with the ``mean``, exact ``median`` or ``mode`` of the row's group.

    Without ``by``, the statistic is global. A ``sentinel`` value, such as 0, also counts as missing and is
    excluded from the statistic unless ``count_sentinel`` is set. Missing values stay null if a group key is
    null or the group has no values. ``statistic`` names an optional output column for the group statistic.
    """

    column: str
    by: Names = ()
    strategy: str = "mean"
    sentinel: float | str | None = None
    count_sentinel: bool = False
    statistic: str | None = None

    def _known(self) -> Column:
        return (
            col(self.column)
            if self.sentinel is None
            else nullif(col(self.column), lit(self.sentinel))
        )

    def learn(self, df: DataFrame) -> DataFrame:
        keys = as_names(self.by)
        values_df = df.select(
            *keys,
            (col(self.column) if self.count_sentinel else self._known()).alias(
                "__value"
            ),
        )
        if self.strategy == "mean":
            stats_df = values_df.groupBy(*keys).agg(avg("__value").alias("mean"))
        elif self.strategy == "median":
            stats_df = exact_summary(values_df, keys, "__value", {"median": 0.5})
        elif self.strategy == "mode":
            stats_df = group_mode(values_df, keys, "__value")
        else:
            raise ValueError(
                f"The strategy is mean, median or mode, not {self.strategy!r}."
            )
        return stats_df.select(*keys, col(self.strategy).alias("__fill"))

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        imputed_df = join_lookup(df, state, self.by).withColumn(
            self.column, coalesce(self._known(), "__fill")
        )
        return (
            imputed_df.withColumnRenamed("__fill", self.statistic)
            if self.statistic
            else imputed_df.drop("__fill")
        )


@dataclass(eq=False)
class GroupStats(Encoder):
    """Add the group's row count as ``<prefix>_count`` and its aggregates as ``<prefix>_<column>_<statistic>``.

    ``statistics`` maps each column to a subset of ``sum, mean, median, min, max``. Medians are exact.
    """

    key: Names
    statistics: Mapping[str, Sequence[str]]
    prefix: str

    def learn(self, df: DataFrame) -> DataFrame:
        keys = as_names(self.key)
        # Unpivot so that all columns are summarized in one pass. The leading constant provides the row count.
        values = array(lit(0.0), *self.statistics)
        long_df = df.select(*keys, posexplode(values).alias("variable", "cell"))
        summary_df = exact_summary(
            long_df, [*keys, "variable"], "cell", {"median": 0.5}
        )
        output_specs = [(0, "n", "count")] + [
            (index, statistic, f"{column}_{statistic}")
            for index, (column, statistics) in enumerate(self.statistics.items(), 1)
            for statistic in statistics
        ]
        pivot_exprs = [
            expr(
                f"max(IF(variable = {index}, {quoted(statistic)}, NULL)) AS {quoted(f'{self.prefix}_{name}')}"
            )
            for index, statistic, name in output_specs
        ]
        return summary_df.groupBy(*keys).agg(*pivot_exprs)

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        return join_lookup(df, state, self.key)


@dataclass(eq=False)
class GroupRatio(Encoder):
    """Divide each value by its group mean. The result is null if the key is null or the mean is 0."""

    column: str
    by: Names
    output: str

    def learn(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*as_names(self.by)).agg(avg(self.column).alias(self.output))

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        return join_lookup(df, state, self.by).withColumn(
            self.output, try_divide(self.column, self.output)
        )
