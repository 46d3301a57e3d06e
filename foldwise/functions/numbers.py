"""Numeric features: parsing, clipping, scaling, target transforms and scorecard binning."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    expm1,
    lit,
    ln,
    log1p,
    nullif,
    regexp_extract,
    when,
)

from foldwise.functions.columns import ColumnLike, as_column

# Match decimal number characters only. A plain cast would also accept NaN, hexadecimal and type suffixes.
_PADDED_NUMBER = r"^\p{IsWhite_Space}*+([-+.0-9eE]++)\p{IsWhite_Space}*+\z"


def is_finite(column: ColumnLike) -> Column:
    # Spark orders NaN above infinity, so a single comparison excludes both.
    return F.abs(column) < math.inf


def finite_or_null(column: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), as_column(column))


def to_number(column: ColumnLike) -> Column:
    """Parse a finite decimal number, ignoring surrounding whitespace. Any other input returns null."""
    number = regexp_extract(column, _PADDED_NUMBER, 1).try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact where a double would lose precision."""
    return call_function("div", dividend, lit(divisor))


def is_divisible(column: ColumnLike, divisor: Column | int) -> Column:
    return as_column(column) % divisor == 0


def clip(
    column: ColumnLike,
    low: Column | float | None = None,
    high: Column | float | None = None,
) -> Column:
    """Clip values to ``[low, high]``. Null values are preserved and null bounds are ignored."""
    value = as_column(column)
    return when(value < low, low).when(value > high, high).otherwise(value)


def replace_below(column: ColumnLike, threshold: float, replacement: float) -> Column:
    value = as_column(column)
    return when(value < threshold, replacement).otherwise(value)


def clipped_min_max_scale(
    column: ColumnLike,
    low: float,
    high: float,
    default: float | None = None,
    digits: int | None = None,
) -> Column:
    """Fill nulls with ``default``, clip to ``[low, high]``, scale to [0, 1] and optionally round half to even."""
    scaled = (clip(coalesce(column, lit(default)), low, high) - low) / (high - low)
    return scaled if digits is None else bround(scaled, digits)


def score_by_thresholds(
    column: ColumnLike, thresholds: Sequence[float], points: Sequence[int]
) -> Column:
    """Return the points for the first threshold strictly above the value. Nulls and all others get ``points[-1]``."""
    if len(points) != len(thresholds) + 1:
        raise ValueError("A band needs one more points entry than it has bounds.")
    value = as_column(column)
    return coalesce(
        *[when(value < upper, score) for upper, score in zip(thresholds, points)],
        lit(points[-1])
    )


def box_cox(column: ColumnLike, power: Column | float | None) -> Column:
    """Apply the Box-Cox transform: ``(x^power - 1) / power``, or ``ln x`` at power 0. Returns null if ``x <= 0``."""
    exponent = lit(power).cast("double")
    log_value = ln(column)
    return when(exponent == 0, log_value).otherwise(
        expm1(exponent * log_value) / exponent
    )


@dataclass(frozen=True)
class TargetTransform:
    """An invertible target transform for training: ``factor * y + shift``, followed by ``log1p`` if ``log`` is set."""

    factor: float = 1.0
    shift: float = 0.0
    log: bool = False

    def forward(self, column: ColumnLike) -> Column:
        value = as_column(column) * self.factor + self.shift
        return log1p(value) if self.log else value

    def inverse(self, column: ColumnLike) -> Column:
        value = expm1(column) if self.log else as_column(column)
        return (value - self.shift) / self.factor
