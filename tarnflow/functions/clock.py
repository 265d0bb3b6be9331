"""UTC time and ingestion timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Timestamp strings are ISO-8601 in UTC with no zone suffix; zero fractional seconds may be omitted.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\z"


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    """Return the datetime at the start of the given UTC hour."""
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)


def to_timestamp_column(timestamp: datetime | Column) -> Column:
    """Convert a datetime to a timestamp literal. Columns are returned unchanged."""
    if isinstance(timestamp, Column):
        return timestamp
    return F.timestamp_micros(F.lit(epoch_micros(timestamp)))


def periods_since_epoch(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of `period_micros` between the Unix epoch and `timestamp`."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(periods_since_epoch(timestamp, HOUR) * HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_timestamp(timestamp_str: Column | str) -> Column:
    """Parse a timestamp string, returning null unless it is a valid time matching `TIMESTAMP_PATTERN`."""
    is_well_formed = F.regexp_like(timestamp_str, F.lit(TIMESTAMP_PATTERN))
    return F.when(
        is_well_formed, F.concat(timestamp_str, F.lit("Z")).try_cast("timestamp")
    )


def is_at_or_before(column_name: str, cutoff: datetime) -> Column:
    """Check whether a column of valid timestamp strings is at or before `cutoff`.

    The strings sort chronologically, so comparing them directly allows predicate pushdown to skip later data.
    """
    naive_cutoff = EPOCH.replace(tzinfo=None) + timedelta(
        microseconds=epoch_micros(cutoff)
    )
    return F.col(column_name) <= naive_cutoff.isoformat(timespec="microseconds")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, with six fractional digits or none for a whole second."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_str = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )
    iso_str = F.replace(utc_str, F.lit(" "), F.lit("T"))
    return F.when(iso_str.contains("."), F.rpad(iso_str, 26, "0")).otherwise(iso_str)
