"""Time parsing and the time-label spellings used in product names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a configured start time: compact and ISO, both with a literal Z.
INIT_TIME_FORMATS = ("yyyyMMdd'T'HHmmss'Z'", "yyyy-MM-dd'T'HH:mm:ss'Z'")
# Product-name time labels.
LABEL_ISO = "yyyy-MM-dd'T'HH:mm:ss'Z'"
LABEL_SHORT = "yyyyMMdd'T'HHmm'Z'"
LABEL_LONG = "yyyyMMdd'T'HHmmss'Z'"


def parse_init_time(text: Column) -> Column:
    """Configured start time in either spelling; NULL when neither matches."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in INIT_TIME_FORMATS])


def add_hours(ts: Column, hours: Column) -> Column:
    """``ts + hours``; fractional hours keep their minutes and seconds."""
    micros = F.round(hours * F.lit(3.6e9)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, ts)


def add_whole_hours(ts: Column, hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours.cast("bigint"), ts)


def hours_between(later: Column, earlier: Column) -> Column:
    """Signed difference in (fractional) hours."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3.6e9)


def label(ts: Column, fmt: str) -> Column:
    return F.date_format(ts, fmt)
