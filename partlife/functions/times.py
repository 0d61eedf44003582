"""Service timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from partlife.functions import ColumnOrName, as_column
from partlife.service import UNSET_TIME

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
MICROS_PER_YEAR = 365.25 * MICROS_PER_DAY

_ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def null_if_unset(text: ColumnOrName) -> Column:
    """Replace the `UNSET_TIME` sentinel with null. Other strings, even invalid ones, are kept."""
    return F.nullif(text, F.lit(UNSET_TIME))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset; null for `UNSET_TIME` or invalid input."""
    text = as_column(text)
    return F.when(
        (text != UNSET_TIME) & text.rlike(_ISO_TIMESTAMP_PATTERN),
        text.try_cast("timestamp"),
    )


def midnight(day: date) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return F.expr(f"TIMESTAMP '{day.isoformat()}T00:00:00Z'")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `micros_between`."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds as an integer, so comparisons and sums are exact."""
    return F.unix_micros(end) - F.unix_micros(start)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return micros_between(start, end) / MICROS_PER_DAY
