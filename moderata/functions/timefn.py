"""Time expressions that do not depend on the session time zone: every report groups by
UTC minutes, hours and days, and renders instants as ISO-8601 UTC text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def utc_trunc(unit: str, ts: str | Column) -> Column:
    """``ts`` truncated to the whole UTC minute, hour or day."""
    c = F.col(ts) if isinstance(ts, str) else ts
    size = F.lit(UNIT_MICROS[unit])
    return F.timestamp_micros(F.floor(F.unix_micros(c) / size) * size)


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of a wall-clock UTC time such as '2025-06-02 00:00:00'."""
    t = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def utc_instant(text: str) -> Column:
    return F.timestamp_micros(F.lit(utc_micros(text)))


def iso_utc(ts: str | Column) -> Column:
    """ISO-8601 text of an instant in UTC, with microseconds and a 'Z' suffix."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    day = F.floor(us / UNIT_MICROS["day"])
    rest = us - day * UNIT_MICROS["day"]
    # From the microseconds alone: a session zone with daylight saving has no text for some instants.
    return F.when(us.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%06dZ", F.date_add(F.lit(dt.date(1970, 1, 1)), day.cast("int")).cast("string"),
        F.floor(rest / 3_600_000_000), F.floor(rest / 60_000_000) % 60, F.floor(rest / 1_000_000) % 60, rest % 1_000_000))
