"""Column-level helpers shared by staging, models and reports."""

from pitwall.functions.columns import (
    NULL_KEY_PART,
    TEXT_FORMS,
    coalesce_default,
    concat_skip_nulls,
    conversion_sql,
    date_plus_time,
    lap_time_to_ms,
    millis_to_seconds,
    null_safe_flag,
    quoted,
    strict_sql,
    surrogate_key,
)

__all__ = [
    "NULL_KEY_PART",
    "TEXT_FORMS",
    "coalesce_default",
    "concat_skip_nulls",
    "conversion_sql",
    "date_plus_time",
    "lap_time_to_ms",
    "millis_to_seconds",
    "null_safe_flag",
    "quoted",
    "strict_sql",
    "surrogate_key",
]
