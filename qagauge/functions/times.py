"""Message times, retry delays and back-off policies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .json_fields import NUMBER_KINDS, OBJECT, STRING, _in, _path, kind_sql

DEFAULT_RETRY_DELAY = 60.0


def linear_backoff(attempt, step: float = 5.0, cap: float = 20.0) -> Column:
    """``min(step * attempt, cap)`` seconds."""
    a = F.col(attempt) if isinstance(attempt, str) else attempt
    return F.least(F.lit(step) * a, F.lit(cap)).cast("double")


def exponential_backoff(base, attempt) -> Column:
    """``base * 2^(attempt - 1)`` seconds."""
    b = F.col(base) if isinstance(base, str) else base
    a = F.col(attempt) if isinstance(attempt, str) else attempt
    return (b * F.pow(F.lit(2.0), a - 1)).cast("double")


def add_seconds(ts, seconds) -> Column:
    """Timestamp plus a (fractional) number of seconds, to the microsecond."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_micros(F.unix_micros(ts) + F.round(seconds * 1000000).try_cast("bigint"))


def event_time_sql(v: str, kind: str, key: str = "timestamp") -> str:
    """SQL for the message time, given the field's kind column: a JSON number is
    epoch seconds, a string an ISO date-time, read as UTC when it has no zone."""
    p = _path(key)
    return (f"CASE WHEN {kind} IN ({_in(NUMBER_KINDS)}) THEN timestamp_micros(TRY_CAST("
            f"try_variant_get({v}, '{p}', 'decimal(24,6)') * 1000000 AS BIGINT)) "
            f"WHEN {kind} = '{STRING}' AND try_variant_get({v}, '{p}', 'string') LIKE '%____-__-__%' "
            f"THEN try_to_timestamp(try_variant_get({v}, '{p}', 'string')) END")


def delay_sql(v: str, kind: str, key: str = "retry_delay", default: float = DEFAULT_RETRY_DELAY) -> str:
    """SQL for the seconds to wait, given the field's kind column: the field if a
    number, its ``seconds`` if an object holding a number, else the default."""
    p, inner = _path(key), _path(f"{key}.seconds")
    inner_kind = kind_sql(v, f"{key}.seconds")
    return (f"CASE WHEN {v} IS NULL THEN NULL "
            f"WHEN {kind} IN ({_in(NUMBER_KINDS)}) THEN try_variant_get({v}, '{p}', 'double') "
            f"WHEN {kind} = '{OBJECT}' AND {inner_kind} IN ({_in(NUMBER_KINDS)}) "
            f"THEN try_variant_get({v}, '{inner}', 'double') ELSE {float(default)} END")
