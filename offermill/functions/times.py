"""UTC timestamp arithmetic and ISO 8601 conversion, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def periods_since_epoch(time: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods from the Unix epoch to ``time``, rounded down."""
    micros = F.unix_micros(time)
    return F.call_function(
        "div", micros - F.pmod(micros, period_micros), F.lit(period_micros)
    )


def period_start(time: Column | str, period_micros: int) -> Column:
    """Truncate ``time`` to the start of its second, minute, hour or UTC day."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, period_micros))


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(periods_since_epoch(time, DAY))


def utc_hour(time: Column | str) -> Column:
    return (F.pmod(F.unix_micros(time), DAY) / HOUR).cast("int")


def hour_start(date_col: str, hour_col: str) -> Column:
    """Return the timestamp at the start of the given UTC date and hour."""
    return F.timestamp_micros(F.unix_date(date_col) * DAY + F.col(hour_col) * HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return micros_between(start, end) / SECOND


def format_utc_seconds(time: Column | str) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS`` in UTC, truncating fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", periods_since_epoch(time, SECOND), epoch).cast(
        "string"
    )


def format_iso_timestamp(time: Column | str) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS.ffffff`` in UTC, omitting the offset and a zero fraction."""
    micros = F.pmod(F.unix_micros(time), SECOND)
    fraction = F.when(micros > 0, F.lpad(micros.cast("string"), 6, "0"))
    iso_seconds = F.replace(format_utc_seconds(time), F.lit(" "), F.lit("T"))
    return F.when(micros.isNotNull(), F.concat_ws(".", iso_seconds, fraction))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input returns null."""
    return (
        F.when(text.rlike(rf"{_ISO_TIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_ISO_TIME_PATTERN}{_ISO_ZONE_PATTERN}\z"), text)
        .try_cast("timestamp")
    )
