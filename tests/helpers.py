"""Small builders for hand-made inputs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from tagpulse.sources import SCHEMAS

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """A time ``seconds`` after an even epoch second."""
    return T0 + timedelta(seconds=seconds)


def posts(spark, rows):
    """Posts from ``(seconds, text)`` or ``(post_id, seconds, text)`` or full tuples."""
    out = []
    for i, r in enumerate(rows):
        if len(r) == 2:
            s, text = r
            out.append((i + 1, at(s) if s is not None else None, at(s if s is not None else 0), 7, "en", text))
        elif len(r) == 3:
            pid, s, text = r
            out.append((pid, at(s) if s is not None else None, at(s if s is not None else 0), 7, "en", text))
        else:
            out.append(r)
    return spark.createDataFrame(out, SCHEMAS["posts"])


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def naive(ts):
    """A timestamp as naive UTC (collected values are naive in the UTC session time zone)."""
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc)
    return ts.replace(tzinfo=None)
