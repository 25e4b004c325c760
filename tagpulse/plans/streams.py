"""Streaming jobs replayed over the landed folder ``root`` to completion.

Each job streams the landed table(s) with ``availableNow``, writes its output under a fresh run
folder in the session's shared checkpoint location, and returns the output table. The same
functions in ``tagpulse.streaming`` run the jobs live with a processing-time trigger.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.feed import stored_posts
from tagpulse.operators.keywords import load_terms
from tagpulse.operators.telemetry import latest_sensor_state
from tagpulse.functions.tags import hashtags
from tagpulse.functions.timebins import SECOND_US
from tagpulse.sources import read_landed_stream, read_table
from tagpulse.streaming import devices as sd
from tagpulse.streaming import ingest as si
from tagpulse.streaming import replay
from tagpulse.streaming import trends as st
from tagpulse.streaming.sinks import Sender
from tagpulse.streaming.workspace import new_run_dir


# How far past the last event the closing tick moves the watermark: beyond the last window
# (10 s) and beyond the idle timeout (25 s), each with a slide to spare.
CLOSE_WINDOWS_US = 12 * SECOND_US
CLOSE_IDLE_US = 27 * SECOND_US


# Landed files that one micro-batch of a replay takes.
FILES_PER_BATCH = 200

log = logging.getLogger(__name__)


def _log_message(window_end: datetime, message: str) -> None:
    """The announcement sink of replays: no phone listens to past windows."""
    log.info("%s %s", window_end, message)


def _seconds(duration: str) -> int:
    """Microseconds in a ``'<n> seconds|minutes|hours'`` duration."""
    n, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]
    return int(n) * scale * SECOND_US


def _file_sink(df: DataFrame, out: str, checkpoint: str, mode: str = "append"):
    def start(trigger):
        return (df.writeStream.format("parquet").outputMode(mode)
                .option("checkpointLocation", checkpoint).option("path", out)
                .trigger(**trigger).start())
    return start


def route_commands_stream(spark: SparkSession, root: str) -> DataFrame:
    """Command log appended by a file sink (exactly once per message, resumable)."""
    run = new_run_dir(spark, "route_commands")
    log = sd.command_log(read_landed_stream(spark, root, "messages"))
    replay.run_to_end(_file_sink(log, f"{run}/commands", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/commands")


def decode_telemetry_stream(spark: SparkSession, root: str) -> DataFrame:
    """Decoded telemetry appended once per event id, redeliveries dropped across micro-batches."""
    run = new_run_dir(spark, "decode_telemetry")
    decoded = sd.decoded_events(read_landed_stream(spark, root, "telemetry"))
    replay.run_to_end(_file_sink(decoded, f"{run}/decoded", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/decoded")


def sensor_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Device state table with each robot's latest sensor indicators, merged from the telemetry stream."""
    run = new_run_dir(spark, "sensor_state")
    reports = read_landed_stream(spark, root, "telemetry", FILES_PER_BATCH)
    replay.run_to_end(lambda trigger: sd.start_sensor_state(reports, f"{run}/reports", f"{run}/checkpoint", trigger))
    return latest_sensor_state(sd.stored_sensor_reports(spark, f"{run}/reports").read())


def ingest_posts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Clean posts table maintained from the landed post stream (see ``streaming.ingest``)."""
    run = new_run_dir(spark, "ingest_posts")
    posts = read_landed_stream(spark, root, "posts", FILES_PER_BATCH)
    replay.run_to_end(lambda trigger: si.start_ingest(
        posts, f"{run}/posts", f"{run}/quarantine", f"{run}/checkpoint", trigger))
    return stored_posts(spark, f"{run}/posts", buckets=64).read()


def _announcer(spark: SparkSession, root: str, job: str, send: Sender | None,
               with_terms: bool) -> tuple[str, DataFrame]:
    run = new_run_dir(spark, job)
    word_sets = None
    if with_terms:
        # The live job takes the whole term list at start-up, as its filter expression.
        n_terms, sets = load_terms(read_table(spark, root, "track_terms"))
        word_sets = sets if n_terms else None
    posts = read_landed_stream(spark, root, "posts", FILES_PER_BATCH)
    st.replay_trend_announcer(posts, f"{run}/summary", f"{run}/checkpoint", f"{run}/deliveries", send,
                              log.info, word_sets)
    return run, spark.read.parquet(f"{run}/summary").select(*st.SUMMARY_COLUMNS)


def trend_announcer_stream(spark: SparkSession, root: str) -> DataFrame:
    """The live job replayed on arrival time: one summary row per window, empty ones included."""
    return _announcer(spark, root, "trend_announcer", _log_message, False)[1]


def keyword_trend_announcer_stream(spark: SparkSession, root: str) -> DataFrame:
    """The live job started with the tracked terms."""
    return _announcer(spark, root, "keyword_trend_announcer", _log_message, True)[1]


def deliver_announcements(spark: SparkSession, root: str) -> DataFrame:
    """What the announcement sink delivered: ``(window_end, seq, message)`` in window order."""
    run, _ = _announcer(spark, root, "deliver_announcements", _log_message, False)
    return spark.read.parquet(f"{run}/deliveries").select("window_end", "seq", "message")


def trend_summary_event_stream(spark: SparkSession, root: str, watermark: str = "30 seconds") -> DataFrame:
    """Trend summary on event time over the post stream; rows later than the watermark drop."""
    run = new_run_dir(spark, "trend_summary_event")
    posts = read_landed_stream(spark, root, "posts")
    ticks = replay.clock_stream(spark, f"{run}/clock", time_col="ts")

    def start(trigger):
        return st.start_event_trends(posts, f"{run}/summary", f"{run}/checkpoint", ticks, "ts", watermark,
                                     trigger)
    replay.replay(spark, start, f"{run}/clock", "ts", _seconds(watermark), CLOSE_WINDOWS_US)
    return spark.read.parquet(f"{run}/summary").select("window_end", "n_distinct", "top_tag", "top_n")


def window_tag_counts_stream(spark: SparkSession, root: str, watermark: str = "30 seconds") -> DataFrame:
    """Sliding-window tag counts on event time, appended by a file sink as windows close."""
    run = new_run_dir(spark, "window_tag_counts")
    posts = read_landed_stream(spark, root, "posts")
    ticks = replay.clock_stream(spark, f"{run}/clock", time_col="ts")
    rows = (posts.where(F.col("ts").isNotNull()).select("ts", "text").unionByName(ticks)
            .withWatermark("ts", watermark))
    counts = (rows.select(F.window("ts", st.WINDOW, st.SLIDE).alias("w"),
                          F.explode(hashtags("text")).alias("tag"))
              .groupBy("w", "tag").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.end").alias("window_end"), "tag", "n"))
    start = _file_sink(counts, f"{run}/counts", f"{run}/checkpoint")
    replay.replay(spark, start, f"{run}/clock", "ts", _seconds(watermark), CLOSE_WINDOWS_US)
    return spark.read.parquet(f"{run}/counts")


def idle_sessions_stream(spark: SparkSession, root: str, watermark: str = "5 minutes") -> DataFrame:
    """Idle sessions of socket messages on event time, emitted as the watermark closes them."""
    run = new_run_dir(spark, "idle_sessions")
    messages = read_landed_stream(spark, root, "messages").unionByName(
        sd.message_ticks(replay.clock_stream(spark, f"{run}/clock", "ts")))
    sessions = sd.session_windows(messages, watermark)
    replay.replay(spark, _file_sink(sessions, f"{run}/sessions", f"{run}/checkpoint"), f"{run}/clock",
                  "ts", _seconds(watermark), CLOSE_IDLE_US)
    return spark.read.parquet(f"{run}/sessions")


def idle_alerts_stream(spark: SparkSession, root: str, watermark: str = "1 minute") -> DataFrame:
    """Idle warnings and timeouts raised by per-device event-time timers."""
    run = new_run_dir(spark, "idle_alerts")
    messages = read_landed_stream(spark, root, "messages").unionByName(
        sd.message_ticks(replay.clock_stream(spark, f"{run}/clock", "ts")))
    alerts = sd.idle_alert_stream(messages, watermark)
    replay.replay(spark, _file_sink(alerts, f"{run}/alerts", f"{run}/checkpoint"), f"{run}/clock",
                  "ts", _seconds(watermark), CLOSE_IDLE_US)
    return spark.read.parquet(f"{run}/alerts")

