"""Safe casts from JSON scalar text: NULL instead of an error on bad input.

Spark's own casts are more lenient than the event format allows (they accept
time-only text, a bare year, surrounding blanks, ``1.5d`` or ``NaN``), so each
cast is guarded by a pattern of what the format accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text: a calendar date, an optional time of day, an optional UTC offset.
TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?"
    r"(Z|[+-]\d{2}(:\d{2})?)?\z"
)
INTEGER_PATTERN = r"^-?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

_ZONE_AT_END = r"(Z|[+-]\d{2}(:\d{2})?)$"


def _canonical_timestamp_text(text: Column) -> Column:
    """Rewrite accepted timestamp text into ``yyyy-mm-dd hh:mm:ss[.f]<zone>``,
    the form Spark's cast reads; text without an offset is UTC."""
    with_time = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2})(?=Z|[+-]|$)", "$1 00:00")
    with_secs = F.regexp_replace(
        with_time, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?=Z|[+-]|$)", "$1:00"
    )
    return F.when(with_secs.rlike(_ZONE_AT_END), with_secs).otherwise(
        F.concat(with_secs, F.lit("Z"))
    )


def safe_timestamp(text: Column) -> Column:
    """Timestamp instant of accepted text, else NULL (time-only text, a bare
    year, an impossible date, a stray blank all give NULL)."""
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        _canonical_timestamp_text(text).try_cast("timestamp"),
    )


def safe_long(text: Column) -> Column:
    """BIGINT of an optional minus and digits, else NULL ('9.5', 'n/a',
    overflow)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def safe_double(text: Column) -> Column:
    """DOUBLE of a decimal number (optionally with an exponent), else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
