"""UTC calendar arithmetic that does not depend on the session time zone.

Timestamps are instants; dates and hours are taken from their microseconds
since the epoch, so results are the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = utc_micros(ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = utc_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def day_end_micros(date_col: str | Column) -> Column:
    """Microseconds of the midnight that ends a date (UTC)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.unix_date(d).cast("long") + 1) * F.lit(MICROS_PER_DAY)
