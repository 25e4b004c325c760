"""Announcement delivery and report printing.

The live job hands one sentence per window to the robot's phone over a fresh TCP connection,
UTF-8 encoded with no terminator, and goes on when a delivery fails. Delivery here is at most once
and in window order: the windows of a micro-batch are first recorded in the delivery log (with
their sequence number), then sent one by one from an ordered iterator, so a replayed micro-batch
never resends a window that is already in the log. ``window_end`` is passed to the sender as an
idempotency key.
"""

from __future__ import annotations

import logging
import socket
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.sources.tables import read_if_present

log = logging.getLogger(__name__)

Sender = Callable[[datetime, str], None]


def tcp_sender(host: str, port: int, timeout: float = 5.0) -> Sender:
    """Send each message on a new TCP connection to ``host:port`` (UTF-8, no terminator)."""
    def send(window_end: datetime, message: str) -> None:
        with socket.create_connection((host, port), timeout=timeout) as conn:
            conn.sendall(message.encode("utf-8"))
    return send


class RecordingSender:
    """A sender that keeps what it was given, for replays and checks."""

    def __init__(self) -> None:
        self.received: list[tuple[datetime, str]] = []

    def __call__(self, window_end: datetime, message: str) -> None:
        self.received.append((window_end, message))


def _logged(done: DataFrame | None) -> tuple[int | None, int]:
    if done is None:
        return None, 0
    stats = done.agg(F.max(F.unix_micros("window_end")).alias("last"), F.max("seq").alias("n")).first()
    return stats["last"], stats["n"] or 0


def delivery_cursor(spark: SparkSession, log_path: str) -> tuple[int | None, int]:
    """``(last window end in microseconds, deliveries)`` of the whole log; read once when a job
    starts, then carried along by the job."""
    return _logged(read_if_present(spark, log_path))


def deliver(windows: DataFrame, send: Sender, log_path: str, batch_id: int,
            cursor: tuple[int | None, int] | None = None) -> tuple[int | None, int]:
    """Deliver ``(window_end, message)`` rows after the cursor, in window order; returns the
    advanced cursor.

    The rows to deliver are appended to the log (partition ``batch_id``) before sending, which
    makes delivery at most once: a replayed micro-batch finds its windows in the log, leaves them
    there and sends nothing. A failed send is logged and skipped.
    """
    spark = windows.sparkSession
    own = f"{log_path}/batch_id={batch_id}"
    last, offset = cursor if cursor is not None else delivery_cursor(spark, log_path)
    again, n = _logged(read_if_present(spark, own))
    if again is not None:
        last, offset = max(last or again, again), max(offset, n)
    todo = windows.select("window_end", "message")
    if last is not None:
        todo = todo.where(F.unix_micros("window_end") > F.lit(last))
    lo = todo.agg(F.min(F.unix_micros("window_end")).alias("lo")).first()["lo"]
    if lo is None:
        return last, offset
    # Every slide of the spine is present, so a window's position follows from its end.
    numbered = todo.select("window_end", "message", (
        F.lit(offset + 1) + (F.unix_micros("window_end") - F.lit(lo)) / F.lit(2_000_000))
        .cast("long").alias("seq"))
    numbered.write.mode("append").parquet(own)
    recorded = spark.read.parquet(own).where(F.unix_micros("window_end") >= F.lit(lo)).orderBy("window_end")
    for row in recorded.toLocalIterator():
        try:
            send(row["window_end"], row["message"])
        except Exception as exc:  # the live job logs a failed delivery and goes on
            log.warning("announcement for %s not delivered: %s", row["window_end"], exc)
        last, offset = max(last or 0, _micros(row["window_end"])), max(offset, row["seq"])
    return last, offset


def _micros(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def print_report(lines: DataFrame, printer: Callable[[str], None] = print) -> None:
    """Print report lines in window order, with a blank line before each window."""
    for row in lines.orderBy("window_end", "line_no").toLocalIterator():
        if row["line_no"] == 1:
            printer("")
        printer(row["line"])
