"""Front matter date handling.

Dates in front matter come as ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS +HHMM``,
``DD/MM/YYYY`` or free text.  These helpers classify and parse them into
UTC instants without depending on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressroom.functions.text import col

DATE_ONLY = r"^(\d{4})-(\d{2})-(\d{2})$"
DATETIME_OFFSET = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})$"
DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4})$"
DATE_PREFIX = r"^(\d{4}-\d{2}-\d{2})"
# What a build accepts: a date, optionally with a time and an offset.
ACCEPTED = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}( [+-]\d{4})?)?$"


def _int(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).cast("int")


def date_prefix(value: str | Column) -> Column:
    """The leading YYYY-MM-DD of a value as a date; null when absent or invalid."""
    v = col(value)
    return F.when(
        v.rlike(DATE_PREFIX), F.try_to_date(F.regexp_extract(v, DATE_PREFIX, 1), "yyyy-MM-dd")
    )


def midnight_utc(d: Column) -> Column:
    """A date as the instant 00:00 UTC of that day."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * 86400)


def offset_instant(value: str | Column) -> Column:
    """UTC instant of 'YYYY-MM-DD HH:MM:SS +HHMM'; null for other forms or invalid values."""
    v = col(value)
    p = DATETIME_OFFSET
    offset = F.concat(F.regexp_extract(v, p, 7), F.regexp_extract(v, p, 8), F.lit(":"), F.regexp_extract(v, p, 9))
    return F.when(
        v.rlike(p),
        F.try_make_timestamp(
            _int(v, p, 1), _int(v, p, 2), _int(v, p, 3), _int(v, p, 4), _int(v, p, 5),
            _int(v, p, 6).cast("decimal(16,6)"), offset,
        ),
    )


def date_only_instant(value: str | Column) -> Column:
    v = col(value)
    return F.when(v.rlike(DATE_ONLY), midnight_utc(F.try_to_date(v, "yyyy-MM-dd")))


def day_first_instant(value: str | Column) -> Column:
    v = col(value)
    return F.when(v.rlike(DAY_FIRST), midnight_utc(F.try_to_date(v, "dd/MM/yyyy")))


def date_format_class(value: str | Column) -> Column:
    v = col(value)
    return (
        F.when(v.isNull(), "missing")
        .when(v.rlike(DATE_ONLY), "date")
        .when(v.rlike(DATETIME_OFFSET), "datetime_offset")
        .when(v.rlike(DAY_FIRST), "day_first")
        .otherwise("other")
    )


def post_time(value: str | Column) -> Column:
    """Publication instant of a post: the value with its offset when it has a
    time and an offset, else its leading date at 00:00 UTC."""
    v = col(value)
    return F.coalesce(offset_instant(v), midnight_utc(date_prefix(v)))


def utc_text(instant: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]`` of an instant in UTC, whatever the session's time zone."""
    micros = F.unix_micros(col(instant))
    in_day = F.pmod(micros, F.lit(86_400_000_000))
    days = ((micros - in_day) / 86_400_000_000).cast("int")
    seconds = (in_day.cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return (epoch + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds)).cast("string")
