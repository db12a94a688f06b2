"""Time parsing and conversion that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def parse_strict(text: Column, fmt: str) -> Column:
    """TIMESTAMP from text in exactly ``fmt`` (UTC session); other forms and impossible dates give NULL."""
    return F.call_function("try_to_timestamp", text, F.lit(fmt))


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


#: The last millisecond of the year 9999; later times have no timestamp.
LAST_MS = 253_402_300_799_999


def from_epoch_ms(ms: Column | str) -> Column:
    """TIMESTAMP of epoch milliseconds; NULL beyond the years that have one, so that a message with an absurd
    time does not end a job."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(F.when(F.abs(ms) <= LAST_MS, ms).cast("bigint"))


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def utc_day(ts: Column) -> Column:
    return utc_day_of_ms(F.unix_millis(ts))


def format_in_zone(ts: Column, fmt: str, offset: str) -> Column:
    """Render an instant as wall-clock text at a fixed UTC offset such as ``+08:00``."""
    return F.date_format(F.from_utc_timestamp(ts, offset), fmt)
