"""Time expressions. All of them work in UTC, whatever the session's time zone is."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    weekday,
    when,
)
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from turnfold.functions.columns import ColumnOrName, as_column

# Lengths of time in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?\z"
)


def today() -> date:
    return datetime.now(UTC).date()


def to_micros(length: timedelta) -> int:
    return length // timedelta(microseconds=1)


def utc_day_start(day: date) -> Column:
    """The instant at which a UTC day begins."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def parse_log_time(text: ColumnOrName) -> Column:
    """The instant of an ISO date and time, taken as UTC if it has no offset; null for any other text.

    The shape is checked first, because a plain cast would also accept bare dates, years and zone names.
    """
    text = as_column(text)
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    zoned = when(has_zone, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def to_instant(value: Column, data_type: DataType) -> Column:
    """A log time of any supported type as an instant. A time without a zone counts as UTC."""
    if isinstance(data_type, TimestampType):
        return value
    if isinstance(data_type, TimestampNTZType):
        return timestamp_seconds((value - _epoch()).cast("decimal(20, 6)"))
    if isinstance(data_type, StringType):
        return parse_log_time(value)
    raise TypeError(
        f"A log time must be a timestamp or text, not {data_type.simpleString()}"
    )


def to_utc_ntz(instant: ColumnOrName) -> Column:
    """The UTC wall clock of an instant, as ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch())


def period_index(instant: ColumnOrName, length: int) -> Column:
    """Which period of ``length`` microseconds since 1970 holds the instant."""
    return call_function("div", _floor_micros(instant, length), lit(length))


def period_start(instant: ColumnOrName, length: int) -> Column:
    """The start of the period of ``length`` microseconds that holds the instant."""
    return timestamp_micros(_floor_micros(instant, length))


def utc_day(instant: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def week_start(day: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return date_sub(day, weekday(day))


def parse_date_prefix(text: ColumnOrName) -> Column:
    """The real ``yyyy-MM-dd`` date that a text starts with, else null."""
    head = substring(text, 1, 10)
    return when(head.rlike(_DATE_PATTERN), head.try_cast("date"))


def shift_timestamp(instant: ColumnOrName, by: timedelta) -> Column:
    """The instant that lies an exact length of time later. Adding an interval would follow daylight saving."""
    return timestamp_micros(unix_micros(instant) + to_micros(by))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds elapsed. The fraction is dropped after subtracting, so 00.9 to 02.1 gives 1."""
    return call_function("div", micros_between(start, end), lit(SECOND))


def format_duration(seconds: ColumnOrName) -> Column:
    """Seconds as ``HH:MM:SS``. Hours neither wrap at 24 nor lose digits at 100."""
    seconds = as_column(seconds)
    text = format_string(
        "%02d:%02d:%02d", floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    )
    return when(seconds.isNotNull(), text)


def format_time_of_day(instant: ColumnOrName) -> Column:
    """The 24-hour UTC clock as ``HH:mm:ss``."""
    return substring(to_utc_ntz(instant).cast("string"), 12, 8)


def format_timestamp(wall_clock: ColumnOrName) -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

    ``date_format`` would pass through the session's zone and shift times that daylight saving skips there.
    """
    text = as_column(wall_clock).cast("string")
    return concat(
        substring(text, 1, 19), lit("."), rpad(substring(text, 21, 6), 6, "0")
    )


def _floor_micros(instant: ColumnOrName, length: int) -> Column:
    micros = unix_micros(instant)
    return micros - pmod(micros, lit(length))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
