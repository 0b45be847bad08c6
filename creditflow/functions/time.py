"""UTC calendar fields and durations.

Every calendar field is computed from the instant's microseconds since the
epoch, so results are in UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(a: Column, b: int) -> Column:
    """Integer division truncating toward zero, exact for BIGINT."""
    return F.call_function("div", a, F.lit(b))


def _floor_div(a: Column, b: int) -> Column:
    """Integer division rounding down, exact for BIGINT."""
    return _int_div(a - F.pmod(a, F.lit(b)), b)


def _epoch_day(ts: Column | str) -> Column:
    return _floor_div(F.unix_micros(_col(ts)), _MICROS_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(_epoch_day(ts))


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour 0-23 as BIGINT."""
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY))
    return _int_div(micros, _MICROS_PER_HOUR).cast("bigint")


def day_of_week(ts: Column | str) -> Column:
    """UTC weekday as BIGINT, Sunday = 1 to Saturday = 7 (1970-01-01 was a
    Thursday, weekday 5)."""
    return (F.pmod(_epoch_day(ts) + F.lit(4), F.lit(7)) + F.lit(1)).cast("bigint")


def month_of_year(ts: Column | str) -> Column:
    """UTC month 1-12 as BIGINT."""
    return F.month(utc_date(ts)).cast("bigint")


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def week_start_monday(ts: Column | str) -> Column:
    """Monday starting the UTC week of an instant."""
    day = _epoch_day(ts)
    # 1970-01-05 (epoch day 4) was a Monday.
    return F.date_from_unix_date(day - F.pmod(day - F.lit(4), F.lit(7)))


def duration_ms(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole milliseconds, truncated toward zero; negative
    when the end is earlier, NULL when either side is NULL."""
    return _int_div(F.unix_micros(_col(end)) - F.unix_micros(_col(start)), 1000).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, truncated toward zero."""
    return _int_div(F.unix_micros(_col(end)) - F.unix_micros(_col(start)), 1_000_000).cast(
        "bigint"
    )


def instant(value) -> Column:
    """A TIMESTAMP literal for an instant given as an aware ``datetime``, as
    ISO text (text without an offset is UTC) or as microseconds since the
    epoch, independent of the session time zone."""
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value).cast("bigint"))
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (value - epoch) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
