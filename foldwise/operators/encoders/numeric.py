"""Encoders for numeric columns. Each fits a few scalar parameters and is applied without a join."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    ln,
    stddev_pop,
    stddev_samp,
    when,
)

from foldwise.functions.numbers import box_cox, clip, is_finite
from foldwise.operators.encoders.base import Encoder
from foldwise.operators.quantiles import column_quantiles
from foldwise.storage import store

Range = Sequence[float | None]


@dataclass(eq=False)
class _QuantileBounds(Encoder):
    """Fit exact quantiles at each column's ``(low, high)`` fractions. ``None`` means unbounded."""

    fractions: Mapping[str, Range]

    def learn(self, df: DataFrame) -> dict[str, Range]:
        probs = sorted(
            {
                fraction
                for pair in self.fractions.values()
                for fraction in pair
                if fraction is not None
            }
        )
        quantiles = column_quantiles(df, list(self.fractions), probs)
        bounds = {
            name: dict(zip(probs, map(float, quantiles.get(name, ()))))
            for name in self.fractions
        }
        return {
            name: [bounds[name].get(fraction) for fraction in pair]
            for name, pair in self.fractions.items()
        }


@dataclass(eq=False)
class Winsorizer(_QuantileBounds):
    """Clip columns to their fitted quantiles."""

    def apply(self, df: DataFrame, state: dict[str, Range]) -> DataFrame:
        return df.withColumns(
            {
                name: clip(col(name).cast("double"), *bounds)
                for name, bounds in state.items()
            }
        )


@dataclass(eq=False)
class QuantileRangeFlagger(_QuantileBounds):
    """Flag the rows in which every column lies strictly between its fitted quantiles."""

    output: str = "in_box"

    def apply(self, df: DataFrame, state: dict[str, Range]) -> DataFrame:
        in_range = lit(True)
        for name, (low, high) in state.items():
            value = col(name)
            in_range &= (value > (-math.inf if low is None else low)) & (
                value < (math.inf if high is None else high)
            )
        return df.withColumn(self.output, coalesce(in_range, lit(False)))


@dataclass(eq=False)
class QuantileBinner(Encoder):
    """Assign zero-based equal-frequency bins. Values on an edge go to the lower bin, so ties share a bin."""

    column: str
    output: str
    bins: int = 5

    def learn(self, df: DataFrame) -> list[float]:
        fractions = [i / self.bins for i in range(1, self.bins)]
        return [
            float(edge)
            for edge in column_quantiles(df, self.column, fractions).get(
                self.column, ()
            )
        ]

    def apply(self, df: DataFrame, state: list[float]) -> DataFrame:
        value = col(self.column)
        return df.withColumn(
            self.output,
            sum(
                ((value > edge).cast("int") for edge in state),
                when(value.isNotNull(), 0),
            ),
        )


@dataclass(eq=False)
class Standardizer(Encoder):
    """Add z-scores as ``<column><suffix>``, 0 for constant columns. ``ddof=1`` uses the sample standard deviation."""

    columns: Sequence[str]
    suffix: str = "_z"
    ddof: int = 0

    def learn(self, df: DataFrame) -> dict[str, list[float]]:
        if not self.columns:
            return {}
        stddev_func = (stddev_pop, stddev_samp)[self.ddof]
        moments = df.agg(
            *[
                array(avg(name), when(F.min(name) < F.max(name), stddev_func(name)))
                for name in self.columns
            ]
        ).first()
        return {
            name: [mean or 0.0, stddev or 0.0]
            for name, (mean, stddev) in zip(self.columns, moments)
        }

    def apply(self, df: DataFrame, state: dict[str, list[float]]) -> DataFrame:
        def z_score(value: Column, mean: float, stddev: float) -> Column:
            return (value - mean) / stddev if stddev else when(value.isNotNull(), 0.0)

        return df.withColumns(
            {
                name + self.suffix: z_score(col(name), *moments)
                for name, moments in state.items()
            }
        )


@dataclass(eq=False)
class BoxCox(Encoder):
    """Apply the Box-Cox transform with the maximum-likelihood power, estimated to within ``tolerance``.

    The likelihood is unimodal, so each pass runs a grid search over powers on the distinct value counts and
    narrows the range around the best one. The power is null with fewer than two distinct positive values.
    """

    column: str
    output: str
    power_output: str = "fitted_power"
    limit: float = 5.0
    tolerance: float = 0.0004
    grid_steps: int = 50

    def learn(self, df: DataFrame) -> float | None:
        positive_df = df.filter(
            (col(self.column) > 0) & is_finite(col(self.column).cast("double"))
        )
        counts_df = store(
            positive_df.groupBy(ln(self.column).alias("log")).agg(count("*").alias("n"))
        )
        n_distinct, mean_log = counts_df.agg(
            count("*"), _weighted_mean(col("log"))
        ).first()
        if n_distinct < 2:
            return None
        # Dividing by the geometric mean makes the likelihood's Jacobian term constant, so only the
        # variance needs to be minimized. It also prevents overflow at extreme powers.
        scaled_df = counts_df.select(exp(col("log") - mean_log).alias("x"), "n")
        y = box_cox("x", col("power"))
        variance = _weighted_mean(y * y) - _weighted_mean(y) ** 2

        low, high = -self.limit, self.limit
        while True:
            step = (high - low) / self.grid_steps
            grid = lit([low + step * i for i in range(self.grid_steps + 1)])
            scores_df = (
                scaled_df.withColumn("power", explode(grid))
                .groupBy("power")
                .agg(variance.alias("variance"))
            )
            best_power = scores_df.orderBy("variance", "power").first().power
            if step <= self.tolerance:
                return best_power
            low, high = max(best_power - step, -self.limit), min(
                best_power + step, self.limit
            )

    def apply(self, df: DataFrame, state: float | None) -> DataFrame:
        return df.withColumns(
            {
                self.power_output: lit(state).cast("double"),
                self.output: box_cox(self.column, state),
            }
        )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("n")) / F.sum("n")
