"""Date parsing and calendar features. All timestamps are timezone-naive."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    datediff,
    dayofmonth,
    dayofyear,
    hour,
    lit,
    make_date,
    minute,
    month,
    quarter,
    second,
    timestamp_add,
    try_to_date,
    weekday,
    weekofyear,
    when,
    year,
)

from foldwise.functions.columns import ColumnLike, as_column, index_to_level
from foldwise.functions.numbers import integer_divide

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_timestamp(column: ColumnLike) -> Column:
    """Parse an ISO 8601 string, from ``yyyy-MM`` up to a full timestamp. Invalid input returns null."""
    return as_column(column).try_cast("timestamp_ntz")


def parse_short_date(column: ColumnLike, max_year: int | None = None) -> Column:
    """Parse a ``dd-MMM-yy`` date case-insensitively. Other formats and invalid dates return null.

    The year is 20yy, or 19yy if 20yy would exceed ``max_year``.
    """
    text = as_column(column)
    date = try_to_date(
        when(text.rlike(r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}\z"), text), "dd-MMM-yy"
    )
    if max_year is None:
        return date
    return add_months(date, when(year(date) > max_year, -1200).otherwise(0))


def from_epoch_seconds(column: ColumnLike) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp, or null outside the years 1970 to 9999."""
    seconds = as_column(column)
    valid_seconds = when(seconds.between(0, MAX_EPOCH_SECONDS), seconds)
    return timestamp_add("SECOND", valid_seconds, parse_timestamp(lit("1970-01-01")))


def _to_serial_seconds(column: ColumnLike) -> Column:
    # Avoid Spark's built-in timestamp difference, which depends on the session time zone and daylight saving time.
    days = datediff(as_column(column).cast("date"), lit("1899-12-30")).cast("bigint")
    return (
        days * SECONDS_PER_DAY
        + hour(column) * 3_600
        + minute(column) * 60
        + second(column)
    )


def whole_days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of complete 24-hour periods between two timestamps."""
    return integer_divide(
        _to_serial_seconds(end) - _to_serial_seconds(start), SECONDS_PER_DAY
    ).cast("int")


def serial_day(column: ColumnLike) -> Column:
    """Return the spreadsheet serial date: days since 1899-12-30, with the time of day as a fraction."""
    return _to_serial_seconds(column) / SECONDS_PER_DAY


def month_index(column: ColumnLike) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(column) * 12 + month(column) - 1


def date_from_month_index(column: ColumnLike, day: int) -> Column:
    """Build a date from a :func:`month_index` and a ``day`` of the month."""
    index = as_column(column)
    return make_date(integer_divide(index, 12).cast("int"), index % 12 + 1, lit(day))


def _month_third(column: ColumnLike) -> Column:
    day = dayofmonth(column)
    return when(day < 10, 1).when(day < 20, 2).when(day >= 20, 3)


CALENDAR_PARTS: dict[str, Callable[[ColumnLike], Column]] = {
    "date": lambda ts: as_column(ts).cast("date"),
    "year": year,
    "quarter": quarter,
    "month": month,
    "week": weekofyear,
    "day": dayofmonth,
    "day_of_year": dayofyear,
    "weekday": weekday,
    "weekday_name": lambda ts: index_to_level(weekday(ts), WEEKDAY_NAMES),
    "hour": hour,
    "weekend": lambda ts: (weekday(ts) >= 5).cast("int"),
    "workday": lambda ts: (weekday(ts) < 5).cast("int"),
    "month_third": _month_third,
    "month_key": lambda ts: year(ts) * 100 + month(ts),
    # Combines the calendar year with the ISO week, so January 1 can fall in week 52 or 53.
    "week_key": lambda ts: year(ts) * 100 + weekofyear(ts),
    "serial": serial_day,
}


def calendar_part(column: ColumnLike, part: str) -> Column:
    """Extract one of ``CALENDAR_PARTS``. Weeks are ISO weeks, and weekdays start at Monday = 0."""
    return CALENDAR_PARTS[part](column)


def calendar_parts(
    column: ColumnLike, parts: Sequence[str], prefix: str = ""
) -> dict[str, Column]:
    return {prefix + part: calendar_part(column, part) for part in parts}
