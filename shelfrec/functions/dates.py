"""Calendar dates in UTC, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_date(moment: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(moment)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int"))


def utc_midnight(date: Column) -> Column:
    """The moment at which a UTC calendar date begins."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * 86_400)
