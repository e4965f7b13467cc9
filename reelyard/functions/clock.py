"""Instants and ages as column expressions.

The jobs take an explicit ``as_of`` instead of reading the clock, so a rerun
gives the same answer. Instants are built from epoch microseconds, which does
not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)
MICROS_PER_HOUR = 3_600_000_000.0


def to_utc(value) -> datetime:
    """Accept an aware datetime, a naive one (taken as UTC) or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(value) -> int:
    dt = to_utc(value)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value) -> Column:
    """A timestamp literal for an instant (a Column passes through)."""
    if isinstance(value, Column):
        return value
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def _micros(value) -> Column:
    return F.unix_micros(value) if isinstance(value, Column) else F.lit(epoch_micros(value))


def hours_before(value, hours: float) -> Column:
    return F.timestamp_micros(_micros(value) - F.lit(int(round(hours * MICROS_PER_HOUR))))


def age_hours(ts: Column, as_of) -> Column:
    """Fractional hours from ``ts`` to ``as_of`` (negative for later rows)."""
    return (_micros(as_of) - F.unix_micros(ts)).cast("double") / F.lit(MICROS_PER_HOUR)


def utc_text(ts: Column) -> Column:
    """Render an instant as 'yyyy-MM-dd HH:mm:ss.SSSSSS' in UTC whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
