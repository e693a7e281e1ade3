"""Date and time expressions evaluated in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of `period_seconds`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(period_seconds * MICROS_PER_SECOND))
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    day_start_seconds = unix_seconds(period_start(timestamp, SECONDS_PER_DAY))
    return date_from_unix_date((day_start_seconds / SECONDS_PER_DAY).cast("int"))


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading YYYY-MM-DD date, returning null if it is missing or invalid."""
    return regexp_extract(text, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")
