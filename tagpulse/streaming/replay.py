"""Running streaming jobs over landed folders to completion (replays, backfills, checks).

A replay processes everything that has landed with ``availableNow`` and stops. Event-time jobs
close their last windows with clock ticks after the last event time seen, landed in the job's own
clock folder and read by further ``availableNow`` runs from the same checkpoint.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


AVAILABLE_NOW = {"availableNow": True}


def clock_stream(spark: SparkSession, clock_dir: str, time_col: str = "received_at") -> DataFrame:
    """Ticks landed as Parquet in ``clock_dir`` (posts-shaped rows without text).

    The folder is created, on any file system, by landing an empty clock file.
    """
    schema = T.StructType([T.StructField(time_col, T.TimestampType()), T.StructField("text", T.StringType())])
    spark.createDataFrame([], schema).write.mode("append").parquet(clock_dir)
    return spark.readStream.schema(schema).parquet(clock_dir)


def _micros(text: str) -> int:
    dt = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * 1_000_000 + dt.microsecond


def max_event_micros(query) -> int | None:
    """The largest event time a finished query has seen (microseconds since the epoch)."""
    seen = [_micros(p["eventTime"]["max"]) for p in (query.recentProgress or [])
            if (p.get("eventTime") or {}).get("max")]
    return max(seen) if seen else None


def flush_tick(spark: SparkSession, at_us: int, time_col: str = "received_at") -> DataFrame:
    """One clock row at ``at_us`` microseconds since the epoch."""
    schema = T.StructType([T.StructField(time_col, T.TimestampType()), T.StructField("text", T.StringType())])
    return spark.createDataFrame([(datetime.fromtimestamp(at_us / 1e6, tz=timezone.utc), None)], schema)


def replay(spark: SparkSession, start, clock_dir: str | None = None, time_col: str = "received_at",
           delay_us: int = 0, close_us: int = 0) -> None:
    """Run a query over everything landed; then, if it keeps a clock, land one tick that moves
    the watermark ``close_us`` past the last event time seen and run once more from the same
    checkpoint, so every window or timer up to the end of the data closes."""
    query = run_to_end(start)
    if clock_dir is None:
        return
    last_event = max_event_micros(query)
    if last_event is None:
        return
    flush_tick(spark, last_event + delay_us + close_us, time_col).write.mode("append").parquet(clock_dir)
    run_to_end(start)


def run_to_end(start) -> object:
    """Start a query with ``availableNow`` via ``start(trigger)`` and wait for it to finish."""
    query = start(AVAILABLE_NOW)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
