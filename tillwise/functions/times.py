"""Date and time expressions for timezone-naive timestamps.

Timestamps use ``timestamp_ntz``. Spark's ``date_format`` and ``timestamp_diff`` convert these
values through the session time zone and shift any that fall in a daylight saving gap, so this
module uses casts and subtraction instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    hour,
    quarter,
    substring,
    trunc,
    when,
)

from tillwise.functions.columns import ColumnOrName, as_column, label_by_index

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Labels for the days of the week and the months, in calendar order.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string. Return null if it is malformed or invalid."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a string that round-trips through ``parse_timestamp``."""
    return as_column(timestamp).cast("string")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return elapsed_seconds(start, end) / SECONDS_PER_HOUR


def fractional_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return elapsed_seconds(start, end) / SECONDS_PER_DAY


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count 24-hour periods, rounding down: 23:00 to 01:00 next day is 0, and the reverse is -1."""
    return floor(fractional_days(start, end)).cast("int")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(as_column(timestamp).cast("date"), "month")


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring(as_column(timestamp).cast("date").cast("string"), 1, 7)


def month_index(
    year: ColumnOrName, month: ColumnOrName, first_year: ColumnOrName
) -> Column:
    """Return a sequential month index, starting at 1 for January of ``first_year``."""
    return (as_column(year) - as_column(first_year)) * 12 + as_column(month)


def calendar_parts(timestamp: ColumnOrName, prefix: str = "") -> dict[str, Column]:
    """Extract year, month, day, hour, weekday (Monday is 0) and quarter, keyed by column name."""
    extractors = {
        "year": F.year,
        "month": F.month,
        "day": dayofmonth,
        "hour": hour,
        "dayofweek": F.weekday,
        "quarter": quarter,
    }
    return {prefix + name: extract(timestamp) for name, extract in extractors.items()}


def weekday_name(weekday: ColumnOrName) -> Column:
    """Map a weekday number (0-6) to its name, ``Monday`` to ``Sunday``."""
    return label_by_index(as_column(weekday) + 1, WEEKDAY_NAMES)


def month_name(month: ColumnOrName) -> Column:
    """Map a month number (1-12) to its abbreviation, ``Jan`` to ``Dec``."""
    return label_by_index(as_column(month), MONTH_NAMES)
