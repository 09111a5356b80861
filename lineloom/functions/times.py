"""Parse and format the timestamps that producers write to events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineloom.functions.columns import ColumnOrName, as_column

ISO_DATE_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
_END_OF_YEAR_9999 = 253_402_300_800


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC; return null for other formats and invalid dates."""
    return F.regexp_extract(text, rf"\A{ISO_DATE_TIME}\z", 0).try_cast("timestamp")


def event_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp or epoch milliseconds; return null for anything else."""
    millis = F.regexp_extract(text, r"\A\d+\z", 0).try_cast("bigint")
    epoch_timestamp = F.when(
        millis < _END_OF_YEAR_9999 * 1000, F.timestamp_millis(millis)
    )
    return F.coalesce(parse_iso_timestamp(text), epoch_timestamp)


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp rounded to the nearest microsecond; return null if out of range."""
    seconds = as_column(seconds)
    whole_seconds = F.floor(seconds)
    # Scale the fractional part separately to keep enough precision to round to the nearest microsecond.
    micros = whole_seconds * 1_000_000 + F.floor((seconds - whole_seconds) * 1e6 + 0.5)
    return F.when(F.abs(seconds) < _END_OF_YEAR_9999, F.timestamp_micros(micros))


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in canonical ISO 8601 form, e.g. 2024-03-04T05:06:07.000000Z."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / 1e6
