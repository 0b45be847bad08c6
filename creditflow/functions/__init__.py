"""Column expressions shared by every job. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from creditflow.functions.casts import safe_double, safe_long, safe_timestamp
from creditflow.functions.json import (
    has_key,
    is_json_null,
    json_node,
    json_scalar,
    looks_like_object,
    parse_json_text,
)
from creditflow.functions.time import (
    day_of_week,
    duration_ms,
    hour_of_day,
    month_of_year,
    month_start,
    utc_date,
    week_start_monday,
)

__all__ = [
    "day_of_week",
    "duration_ms",
    "has_key",
    "hour_of_day",
    "is_json_null",
    "json_node",
    "json_scalar",
    "looks_like_object",
    "month_of_year",
    "month_start",
    "parse_json_text",
    "safe_double",
    "safe_long",
    "safe_timestamp",
    "utc_date",
    "week_start_monday",
]
