"""Idle sessions and idle alerts of the robots' socket links.

The phone's socket times out after 15 seconds of silence, extends once by 10 seconds, and
disconnects after 25. Over the message log that becomes: a session of a device ends when more
than 25 seconds pass without a socket message (exactly 25 continues it), and every silence
longer than 15 (25) seconds raises a warning (a timeout). Both are ordered scans per device,
computed with bucketed carries so one chatty device does not serialise the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.timebins import SECOND_US, micros, to_ts
from tagpulse.operators.ordered import carry_last, next_within, with_bucket

IDLE_WARN_US = 15 * SECOND_US
IDLE_GAP_US = 25 * SECOND_US


def socket_messages(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("channel") == "socket").select("device_id", "ts")


def session_times(messages: DataFrame, gap_us: int = IDLE_GAP_US) -> DataFrame:
    """``(device_id, ts, n, session_start)``: each instant with socket messages and their number.

    An instant starts a session when the previous one of its device is more than ``gap_us``
    earlier (or there is none). Messages at the same time are one row from the start, so they
    can't fall into different sessions.
    """
    rows = socket_messages(messages).groupBy("device_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    rows = with_bucket(rows, "ts")
    rows = carry_last(rows, ["device_id"], ["ts"], F.col("ts"), "prev_ts")
    starts = F.col("prev_ts").isNull() | ((micros("ts") - micros("prev_ts")) > gap_us)
    rows = carry_last(rows, ["device_id"], ["ts"], F.when(starts, F.col("ts")), "session_start",
                      include_current=True)
    return rows.select("device_id", "ts", "n", "session_start")


def idle_sessions(messages: DataFrame, gap_us: int = IDLE_GAP_US) -> DataFrame:
    """``(device_id, session_start, session_end, n_messages)``; ``session_end`` is the last
    message plus the gap."""
    return (session_times(messages, gap_us).groupBy("device_id", "session_start")
            .agg(F.max("ts").alias("last_ts"), F.sum("n").alias("n_messages"))
            .select("device_id", "session_start",
                    to_ts(micros("last_ts") + gap_us).alias("session_end"), "n_messages"))


def device_session_summary(messages: DataFrame, gap_us: int = IDLE_GAP_US) -> DataFrame:
    """``(device_id, n_sessions, n_messages, avg_session_seconds, max_messages)`` per device."""
    dur = (micros("session_end") - micros("session_start")) / F.lit(float(SECOND_US))
    return (idle_sessions(messages, gap_us).groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.sum("n_messages").cast("long").alias("n_messages"),
                 F.avg(dur).alias("avg_session_seconds"),
                 F.max("n_messages").alias("max_messages")))


def approx_session_length_quantiles(messages: DataFrame, gap_us: int = IDLE_GAP_US,
                                    accuracy: int = 10_000) -> DataFrame:
    """One row: ``n_sessions`` and approximate 50th/90th percentiles of session duration (s) and
    size, from mergeable quantile summaries (rank error at most ``1 / accuracy``)."""
    dur = (micros("session_end") - micros("session_start")) / F.lit(float(SECOND_US))
    return (idle_sessions(messages, gap_us)
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.percentile_approx(dur, [0.5, 0.9], accuracy).alias("d"),
                 F.percentile_approx("n_messages", [0.5, 0.9], accuracy).alias("m"))
            .select("n_sessions", F.col("d")[0].alias("dur_p50"), F.col("d")[1].alias("dur_p90"),
                    F.col("m")[0].cast("long").alias("msg_p50"),
                    F.col("m")[1].cast("long").alias("msg_p90")))


def idle_alerts(messages: DataFrame, warn_us: int = IDLE_WARN_US,
                gap_us: int = IDLE_GAP_US) -> DataFrame:
    """``(device_id, alert_ts, kind)``: a ``warn`` ``warn_us`` into every silence longer than
    that, and a ``timeout`` ``gap_us`` into every silence longer than that (the silence after a
    device's last message never ends)."""
    nxt = next_within(socket_messages(messages), ["device_id"], "ts", max(warn_us, gap_us), "next_ts")
    silence = micros("next_ts") - micros("ts")
    alerts = F.array_compact(F.array(
        F.when(F.col("next_ts").isNull() | (silence > warn_us),
               F.struct(to_ts(micros("ts") + warn_us).alias("alert_ts"), F.lit("warn").alias("kind"))),
        F.when(F.col("next_ts").isNull() | (silence > gap_us),
               F.struct(to_ts(micros("ts") + gap_us).alias("alert_ts"), F.lit("timeout").alias("kind")))))
    return (nxt.select("device_id", F.explode(alerts).alias("a"))
            .select("device_id", "a.alert_ts", "a.kind"))

