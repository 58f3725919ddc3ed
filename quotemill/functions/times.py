"""UTC time arithmetic that does not depend on the session's time zone."""

from datetime import UTC, date, datetime, time
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC on the given day."""
    return F.lit(datetime.combine(day, time(), UTC))


def floor_time(timestamp: Column, seconds: Column | int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds).cast("long") * MICROS_PER_SECOND)
    )


def shift_time(timestamp: Column, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp. Negative values shift it earlier."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp for ``time_now``: UTC ``yyyy-MM-dd HH:mm:ss``, truncated to seconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def parse_timestamp(text: Column) -> Column:
    """Parse a ``time_now`` string. Return null unless it is a valid time in exactly that format."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def time_sort_key(time_col: str, tiebreaker_col: str) -> Column:
    """Pack a timestamp and a long tiebreaker into a single numeric sort key.

    A numeric key allows hash aggregation, whereas a struct forces sort-based aggregation.
    """
    return F.unix_micros(time_col) * F.lit(Decimal(2**64)) + F.col(tiebreaker_col)
