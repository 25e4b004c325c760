"""Device-log streams: command log, decoded telemetry, device state, sessions and idle timers."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tagpulse.functions.codes import is_sensor
from tagpulse.operators.commands import route_commands
from tagpulse.operators.telemetry import decode
from tagpulse.operators.sessions import IDLE_GAP_US, IDLE_WARN_US
from tagpulse.sources import SCHEMAS
from tagpulse.sources.keyed_table import KeyedTable

def command_log(messages: DataFrame) -> DataFrame:
    """Streaming command log: a per-row projection, appended exactly once by a file sink."""
    return route_commands(messages)


def decoded_events(telemetry: DataFrame) -> DataFrame:
    """Decoded telemetry, one row per event id across micro-batches, however late a delivery.

    The state store remembers every event id seen (one small key each, no time bound, since a
    redelivery may come at any delay); for large logs run it with the RocksDB state store
    provider, which keeps that state on local disk rather than in executor memory.
    """
    return decode(telemetry.dropDuplicates(["event_id"]))


def latest_reports(telemetry: DataFrame) -> DataFrame:
    """Each device's latest row, ties to the larger event id."""
    return (telemetry.groupBy("device_id").agg(F.max(F.struct("ts", "event_id", "code")).alias("l"))
            .select("l.event_id", "l.ts", "device_id", "l.code"))


def stored_sensor_reports(spark: SparkSession, path: str, buckets: int = 16) -> KeyedTable:
    """The table at ``path`` with the latest sensor report of each device. Older reports that arrive late,
    and rows merged again, change nothing."""
    return KeyedTable(spark, path, SCHEMAS["telemetry"], "device_id", latest_reports, buckets)


def start_sensor_state(telemetry: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Merge the sensor reports of a telemetry stream into `stored_sensor_reports`; returns the ``StreamingQuery``."""
    table = stored_sensor_reports(telemetry.sparkSession, path)
    return (telemetry.where(is_sensor()).writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .foreachBatch(lambda reports, _: table.merge(reports)).start())


def session_windows(messages: DataFrame, watermark: str = "5 minutes",
                    gap: str = "25 seconds") -> DataFrame:
    """Idle sessions of socket messages on event time; a session is emitted once the watermark
    passes its end, and its state is dropped."""
    socket = messages.where(F.col("channel") == "socket").withWatermark("ts", watermark)
    # Clock ticks have no device. They are dropped by a condition on an aggregate value: a
    # condition on the grouping key would be pushed below the watermark and drop the ticks
    # before they move event time.
    return (socket.groupBy("device_id", F.session_window("ts", gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count("device_id").alias("_keyed"))
            .where(F.col("_keyed") > 0)
            .select("device_id", F.col("s.start").alias("session_start"),
                    F.col("s.end").alias("session_end"), "n_messages"))


ALERT_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("alert_ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
])
TIMER_STATE = T.StructType([
    T.StructField("last_us", T.LongType()),      # latest message time the watermark has passed
    T.StructField("warned", T.BooleanType()),    # warn already raised for the silence after it
    T.StructField("starts", T.ArrayType(T.LongType())),  # pending intervals above the watermark
    T.StructField("ends", T.ArrayType(T.LongType())),
])


def _intervals(segments: list[list[int]]) -> list[list[int]]:
    """Message times and already merged intervals as intervals whose inner gaps are at most the
    warning limit (a single time ``t`` is the segment ``[t, t]``).

    Only gaps longer than that limit raise alerts, and later messages only shorten gaps, so an
    interval's two ends carry all it can contribute; a device that keeps talking keeps one.
    """
    out: list[list[int]] = []
    for a, b in sorted(segments):
        if out and a - out[-1][1] <= IDLE_WARN_US:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _advance(device_id, last_us, warned, intervals, watermark_us):
    """Alerts made final by the watermark; returns ``(alerts, last_us, warned, pending, done)``.

    A message time at or below the watermark is final: no earlier message can still arrive. The
    silence before a final interval is measured from ``last_us``; a silence still open after the
    last final time raises its alerts once the watermark proves it long enough.
    """
    out = []
    pending = []
    for a, b in intervals:
        if pending or a > watermark_us:
            pending.append([a, b])
            continue
        if last_us is not None and a > last_us:
            silence = a - last_us
            if silence > IDLE_WARN_US and not warned:
                out.append((device_id, last_us + IDLE_WARN_US, "warn"))
            if silence > IDLE_GAP_US:
                out.append((device_id, last_us + IDLE_GAP_US, "timeout"))
        if last_us is None or a > last_us:
            last_us, warned = a, False
        if b <= watermark_us:
            if b > last_us:
                last_us, warned = b, False
        else:
            pending.append([a, b])  # partly final: no silence can open inside it
    done = False
    open_silence = last_us is not None and (not pending or pending[0][0] > watermark_us)
    if open_silence and watermark_us > last_us + IDLE_WARN_US and not warned:
        out.append((device_id, last_us + IDLE_WARN_US, "warn"))
        warned = True
    if open_silence and not pending and watermark_us > last_us + IDLE_GAP_US:
        out.append((device_id, last_us + IDLE_GAP_US, "timeout"))
        done = True
    return out, last_us, warned, pending, done


def _opt_int(v):
    return None if v is None or pd.isna(v) else int(v)


def idle_timer(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per-device idle timer on event time (``applyInPandasWithState``).

    Message times above the watermark are kept as intervals; once the watermark passes them they
    close silences in order. A timer set at the next moment something can become final (the
    next interval's ends, the warn and timeout deadlines) fires when the watermark passes it and
    raises the alerts of a silence that is still going on.
    """
    if key[0] is None or pd.isna(key[0]):  # clock ticks carry no device; they only move event time
        for _ in frames:
            pass
        return
    device_id = int(key[0])
    last_us, warned, segments = None, False, []
    if state.exists:
        last_us, warned_v, starts, ends = state.get
        last_us = _opt_int(last_us)
        warned = bool(warned_v) if warned_v is not None and not pd.isna(warned_v) else False
        segments = [[int(a), int(b)] for a, b in zip(list(starts if starts is not None else []),
                                                     list(ends if ends is not None else []))]
    for pdf in frames:
        segments.extend([int(x), int(x)] for x in pdf["ts_us"].unique())
    watermark_us = int(state.getCurrentWatermarkMs()) * 1000
    out, last_us, warned, pending, done = _advance(device_id, last_us, warned, _intervals(segments),
                                                   watermark_us)
    if done:
        state.remove()
    else:
        state.update((last_us, warned, [a for a, _ in pending], [b for _, b in pending]))
        wake = [t for iv in pending[:1] for t in iv]
        if last_us is not None:
            wake += [last_us + IDLE_WARN_US, last_us + IDLE_GAP_US]
        wake = [t for t in wake if t >= watermark_us]
        if wake:
            state.setTimeoutTimestamp(min(wake) // 1000 + 1)
    if out:
        yield pd.DataFrame({
            "device_id": [o[0] for o in out],
            "alert_ts": pd.to_datetime([o[1] for o in out], unit="us", utc=True),
            "kind": [o[2] for o in out]})


def idle_alert_stream(messages: DataFrame, watermark: str = "1 minute") -> DataFrame:
    """Streaming ``(device_id, alert_ts, kind)`` from per-device event-time timers.

    The timer function is shipped to the Python workers by value, so the job does not depend on
    this package being installed on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    socket = (messages.where(F.col("channel") == "socket")
              .select("device_id", "ts", F.unix_micros("ts").alias("ts_us"))
              .withWatermark("ts", watermark))
    return socket.groupBy("device_id").applyInPandasWithState(
        idle_timer, ALERT_SCHEMA, TIMER_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def message_ticks(ticks: DataFrame) -> DataFrame:
    """Clock ticks ``(ts)`` shaped as socket messages without a device."""
    return ticks.select(F.lit(None).cast("long").alias("msg_id"), "ts",
                        F.lit(None).cast("long").alias("device_id"), F.lit("socket").alias("channel"),
                        F.lit(None).cast("binary").alias("payload"))
