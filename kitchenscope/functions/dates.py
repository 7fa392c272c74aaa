"""Time-zone-naive timestamps and calendar periods, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import named

# Maps each summary frequency to its calendar unit. Weeks start on Monday.
FREQUENCIES = {
    "h": "hour",
    "D": "day",
    "W": "week",
    "M": "month",
    "Q": "quarter",
    "Y": "year",
}

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{3})?)?\z"
_MONTH_DAY_YEAR = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse `yyyy-MM-dd` (with an optional time) or `M/d/yyyy`; return null if unparseable.

    The format is validated first because a plain cast reads `44197` as a year and `2021-06` as a
    date. `extra_formats` are Spark datetime patterns to try as fallbacks.
    """
    iso_text = F.when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_MONTH_DAY_YEAR), F.regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")
    )
    fallbacks = [_parse_timestamp(text, pattern) for pattern in extra_formats]
    return F.coalesce(iso_text.try_cast("timestamp_ntz"), *fallbacks)


def _parse_timestamp(text: Column, pattern: str) -> Column:
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    since_epoch = F.unix_micros(utc_timestamp) * F.expr("INTERVAL '0.000001' SECOND")
    return start_of_day("1970-01-01") + since_epoch


def column_as_timestamp(df: DataFrame, column_name: str) -> Column:
    """Convert a string or date column to `timestamp_ntz`."""
    if isinstance(df.schema[column_name].dataType, StringType):
        return parse_date(named(column_name))
    return named(column_name).cast("timestamp_ntz")


def start_of_day(date_str: str) -> Column:
    """Return a timestamp literal for midnight on a `yyyy-MM-dd` date."""
    return F.lit(date_str).cast("timestamp_ntz")


def is_placeholder_date(timestamp: Column) -> Column:
    """Return true for the feed's sentinel date, which marks establishments not yet inspected."""
    return timestamp == start_of_day("1900-01-01")


def period_start(timestamp: Column, frequency: str = "M") -> Column:
    """Truncate `timestamp` to the start of its period."""
    if frequency not in FREQUENCIES:
        raise InputError(
            f"unknown frequency {frequency!r}; use one of {', '.join(FREQUENCIES)}"
        )
    date = timestamp.cast("date")
    if frequency == "h":
        return date.cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(timestamp))
    if frequency == "D":
        return date.cast("timestamp_ntz")
    return F.trunc(date, FREQUENCIES[frequency]).cast("timestamp_ntz")


def month_index(timestamp: Column) -> Column:
    """Return an index that increments by one each calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour days elapsed: 23:00 to 01:00 gives 0, whereas `datediff` gives 1."""
    return F.extract(F.lit("DAY"), end - start).cast("long")
