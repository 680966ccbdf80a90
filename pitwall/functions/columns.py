"""Scalar column expressions.

All helpers return built-in Spark ``Column`` expressions, so they stay inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part inside a surrogate key. Published keys were
# built with exactly this sentinel, so it must not change or keys stop matching.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Separator between the parts of a surrogate key before hashing.
KEY_SEPARATOR = "-"

#: Name of the conversion target that Spark has no type name for: a clock time, as the interval since midnight.
TIME_OF_DAY = "time"

#: The only text that converts to each type. Spark's own casts also take padded, shortened and suffixed forms.
TEXT_FORMS = {
    "boolean": r"^(?i)(true|false)\z",
    "int": r"^[+-]?[0-9]+\z",
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z",
    TIME_OF_DAY: r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    """A column or table name as SQL."""
    return "`" + name.replace("`", "``") + "`"


def conversion_sql(src: str, source_type: str, target: str) -> str:
    """SQL that converts ``src`` exactly, and gives NULL for NULL and for what does not convert.

    Text must have the form that ``TEXT_FORMS`` states for the target. A number converts only to an equal one, so
    3.7 is no int. Clock times become day-time intervals, which add to a zoneless timestamp whatever the session's
    time zone.
    """
    if source_type == target:
        return src
    converted = f"try_cast({src} AS {target.upper()})"
    if target == TIME_OF_DAY:
        converted = f"(try_cast(concat('1970-01-01 ', {src}) AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    if target == "string":
        return converted
    form = TEXT_FORMS.get(target, "").replace("\\", "\\\\")
    exact = f"{src} RLIKE '{form}'" if source_type == "string" else f"{converted} = {src}"
    return f"CASE WHEN {exact} THEN {converted} END"


def strict_sql(src: str, source_type: str, target: str, label: str) -> str:
    """:func:`conversion_sql` that fails the job, naming ``label``, on a value that does not convert."""
    if source_type == target:
        return src
    converted = conversion_sql(src, source_type, target)
    message = f"cannot convert {label} to {target}: ".replace("\\", "\\\\").replace("'", "\\'")
    # Each value is converted once: a condition on the result would convert it again.
    return f"coalesce({converted}, CASE WHEN {src} IS NOT NULL THEN raise_error(concat('{message}', CAST({src} AS STRING))) END)"


def null_safe_flag(c: Column | str, value) -> Column:
    """Equality that is FALSE, never NULL, when the column is NULL."""
    return _col(c).eqNullSafe(F.lit(value))


def concat_skip_nulls(*parts: Column | str) -> Column:
    """Concatenate values as text, reading each NULL as empty text.

    Literal separators must be passed as ``F.lit(...)`` parts; unlike
    ``concat_ws(sep, ...)`` no separator is dropped when a neighbour is NULL.
    """
    return F.concat_ws("", *[_col(p).cast("string") for p in parts])


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``.

    Each NULL part is replaced by ``NULL_KEY_PART`` before joining, so a key
    is never NULL. Pass text and integer columns only: doubles print
    differently across engines.
    """
    text = [F.coalesce(_col(p).cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *text))


def date_plus_time(date: Column | str, time: Column | str) -> Column:
    """Zoneless timestamp: the date at midnight plus a time-of-day interval.

    NULL when either side is NULL. The date is widened to ``timestamp_ntz``
    before adding, so daylight-saving gaps of the session zone never shift it.
    """
    return _col(date).cast("timestamp_ntz") + _col(time)


def coalesce_default(c: Column | str, default) -> Column:
    """The value, or ``default`` when it is NULL."""
    return F.coalesce(_col(c), F.lit(default))


def millis_to_seconds(c: Column | str) -> Column:
    """Milliseconds as fractional seconds, unrounded."""
    return _col(c).cast("double") / F.lit(1000.0)


def lap_time_to_ms(c: Column | str) -> Column:
    """Lap-time text ``M:SS.mmm`` as milliseconds; NULL when NULL or malformed.

    Minutes may have several digits; seconds are two digits below 60 and the
    fraction has exactly three digits.
    """
    text = _col(c)
    pattern = r"^(\d+):([0-5]\d)\.(\d{3})\z"
    ok = text.rlike(pattern)
    minutes = F.regexp_extract(text, pattern, 1).try_cast("bigint")
    seconds = F.regexp_extract(text, pattern, 2).try_cast("bigint")
    millis = F.regexp_extract(text, pattern, 3).try_cast("bigint")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis)
