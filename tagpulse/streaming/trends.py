"""The live trend job and its event-time variant on Structured Streaming.

Every 2 seconds the job summarises the hashtags of the last 10 seconds of posts: the number of
distinct tags (announced to the robot's phone), and the leading tag with its count (printed).

The live job goes by arrival time and keeps no streaming state. Each micro-batch logs its counts
per 2-second pane and tag, in a folder of its own, so a repeated micro-batch replaces what it wrote.
When the clock passes the end of a window, the window is summed up from the logged panes, written to
the summary table, announced and printed. So posts may land in any order until then. A post that
lands after the first of its windows was announced counts in those still open and is listed in the
table of late posts. A replay has no clock: it closes all windows after its last micro-batch.

The event-time variant counts in streaming state, under a watermark: posts -> sliding window x tag
counts -> per-window distinct count and leader, each window once, when the watermark passes its end.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.tags import hashtags
from tagpulse.functions.timebins import SLIDE_US, micros, to_ts
from tagpulse.operators.keywords import blank_unmatched, load_terms
from tagpulse.operators.trends import announcement, report_lines
from tagpulse.operators.windows import (
    PANES_PER_WINDOW, end_index_spine, end_ts, pane_of, spread_to_windows, window_summary_by_end)
from tagpulse.sources.tables import read_if_present
from tagpulse.streaming.sinks import Sender, deliver, print_report

WINDOW = "10 seconds"
SLIDE = "2 seconds"
SUMMARY_COLUMNS = ["window_end", "n_distinct", "top_tag", "top_n", "message"]


def clock_ticks(spark: SparkSession, rows_per_second: int = 1, time_col: str = "received_at",
                lag_seconds: int = 5) -> DataFrame:
    """Live clock: processing-time ticks shaped like posts without text.

    Ticks trail the wall clock by ``lag_seconds``: windows are announced that much later, and a
    post that reaches the stream up to that long after its arrival stamp counts in all of them.
    Choose it longer than the feed takes to land a file.
    """
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
            .select((F.col("timestamp") - F.make_interval(secs=F.lit(lag_seconds))).alias(time_col),
                    F.lit(None).cast("string").alias("text")))


def window_summaries(posts: DataFrame, time_col: str = "ts", watermark: str = "30 seconds",
                     ticks: DataFrame | None = None) -> DataFrame:
    """Streaming ``(window_end, n_distinct, top_tag, top_n, message)``, one row per closed window
    holding at least one row (post or tick)."""
    rows = posts.where(F.col(time_col).isNotNull()).select(time_col, "text")
    if ticks is not None:
        rows = rows.unionByName(ticks.select(time_col, "text"))
    rows = rows.withWatermark(time_col, watermark)
    # explode_outer keeps rows without tags, so every window holding a row is emitted.
    counts = (rows.select(F.window(time_col, WINDOW, SLIDE).alias("window"),
                          F.explode_outer(hashtags("text")).alias("tag"))
              .groupBy("window", "tag").agg(F.count("tag").alias("n")))
    lead = F.min(F.when(F.col("tag").isNotNull(),
                        F.struct((-F.col("n")).alias("neg_n"), F.col("tag").alias("tag"))))
    summary = counts.groupBy("window").agg(F.count("tag").alias("n_distinct"), lead.alias("lead"))
    return summary.select(
        F.col("window.end").alias("window_end"), F.col("n_distinct"),
        F.col("lead.tag").alias("top_tag"), (-F.col("lead.neg_n")).cast("long").alias("top_n"),
        announcement().alias("message"))


def fill_gaps(closed: DataFrame, last_end_us: int | None) -> DataFrame:
    """Closed windows plus an empty row for every slide between the last window already
    emitted (``last_end_us``) and the last window of this batch that held no row."""
    b = closed.agg(F.min(F.unix_micros("window_end")).alias("lo"),
                   F.max(F.unix_micros("window_end")).alias("hi"))
    if last_end_us is not None:
        b = b.select(F.lit(last_end_us + SLIDE_US).alias("lo"), "hi")
    spine = end_index_spine(F.col("lo") / SLIDE_US, F.col("hi") / SLIDE_US, b)
    spine = spine.select(to_ts(F.col("e") * SLIDE_US).alias("window_end"))
    zero = F.lit(0).cast("long")
    filled = (spine.join(closed, "window_end", "left")
              .select("window_end", F.coalesce("n_distinct", zero).alias("n_distinct"),
                      "top_tag", "top_n"))
    return filled.withColumn("message", announcement())


class TrendBatchWriter:
    """``foreachBatch`` handler: fill empty windows, append the summary, announce, print."""

    def __init__(self, summary_path: str, deliveries_path: str | None = None,
                 send: Sender | None = None, printer: Callable[[str], None] | None = None) -> None:
        self.summary_path = summary_path
        self.deliveries_path = deliveries_path
        self.send = send
        self.printer = printer
        # Where the job left off, read from its tables at the first micro-batch of a run and
        # carried along afterwards, so no batch rereads the growing tables.
        self._last_end: int | None = None
        self._delivered: tuple[int | None, int] | None = None
        self._started = False

    def _resume(self, spark: SparkSession, batch_id: int) -> None:
        self._started = True
        prior = read_if_present(spark, self.summary_path)
        if prior is not None:
            prior = prior.where(F.col("batch_id") < batch_id)
            self._last_end = prior.agg(F.max(F.unix_micros("window_end")).alias("m")).first()["m"]

    def _publish(self, windows: DataFrame, batch_id: int, mode: str = "overwrite") -> None:
        """Write closed windows to the micro-batch's folder of the summary, then announce and print them."""
        folder = f"{self.summary_path}/batch_id={batch_id}"
        windows.write.mode(mode).parquet(folder)
        written = windows.sparkSession.read.parquet(folder)
        if self._last_end is not None:
            written = written.where(F.unix_micros("window_end") > self._last_end)
        self._last_end = written.agg(F.max(F.unix_micros("window_end")).alias("m")).first()["m"]
        if self.send is not None and self.deliveries_path is not None:
            self._delivered = deliver(written, self.send, self.deliveries_path, batch_id,
                                      self._delivered)
        if self.printer is not None:
            print_report(report_lines(written), self.printer)

    def __call__(self, closed: DataFrame, batch_id: int) -> None:
        # Every action on the micro-batch would run its stateful plan again; keep it once.
        closed = closed.persist()
        try:
            if closed.isEmpty():
                return
            if not self._started:
                self._resume(closed.sparkSession, batch_id)
            self._publish(fill_gaps(closed, self._last_end), batch_id)
        finally:
            closed.unpersist()


class ArrivalTrendWriter(TrendBatchWriter):
    """``foreachBatch`` handler of the live job: log counts per pane, close windows by the clock.

    Takes posts and ticks, told apart by the column ``tick``. Beside the summary table lie the log
    (``<summary_path>-panes``) and the late posts (``<summary_path>-late``).
    """

    def __init__(self, summary_path: str, time_col: str = "received_at",
                 word_sets: list[list[str]] | None = None, **outputs) -> None:
        super().__init__(summary_path, **outputs)
        self.panes_path = f"{summary_path}-panes"
        self.late_path = f"{summary_path}-late"
        self.time_col = time_col
        self.word_sets = word_sets
        # First and last pane of each logged micro-batch that open windows still need.
        self._open: dict[int, tuple[int, int]] = {}

    def _resume(self, spark: SparkSession, batch_id: int) -> None:
        super()._resume(spark, batch_id)
        log = read_if_present(spark, self.panes_path)
        if log is not None:
            log = log.where(F.col("batch_id") < batch_id)
            if self._last_end is not None:
                log = log.where(F.col("pane") + PANES_PER_WINDOW > self._last_end // SLIDE_US)
            spans = log.groupBy("batch_id").agg(F.min("pane").alias("lo"), F.max("pane").alias("hi"))
            self._open = {r["batch_id"]: (r["lo"], r["hi"]) for r in spans.collect()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self._started:
            self._resume(batch.sparkSession, batch_id)
        pane = pane_of(self.time_col)
        rows = blank_unmatched(batch.where(F.col(self.time_col).isNotNull()), self.word_sets).persist()
        try:
            late = F.lit(False)
            if self._last_end is not None:
                late = (pane < self._last_end // SLIDE_US) & F.col("text").isNotNull()
            seen = rows.agg(F.min(pane).alias("lo"), F.max(pane).alias("hi"), F.count_if(late).alias("late"),
                            F.max(F.when(F.col("tick"), micros(self.time_col))).alias("clock")).first()
            if seen["lo"] is None:
                return
            # explode_outer keeps panes whose posts have no tag, so their windows are announced too.
            (rows.select(pane.alias("pane"), F.explode_outer(hashtags("text")).alias("tag"))
             .groupBy("pane", "tag").agg(F.count("tag").alias("n"))
             .write.mode("overwrite").parquet(f"{self.panes_path}/batch_id={batch_id}"))
            if seen["late"]:
                rows.where(late).drop("tick").write.mode("overwrite").parquet(f"{self.late_path}/batch_id={batch_id}")
        finally:
            rows.unpersist()
        self._open[batch_id] = seen["lo"], seen["hi"]
        if seen["clock"] is not None:
            self._close_until(batch.sparkSession, seen["clock"] // SLIDE_US, batch_id, "overwrite")

    def close(self, spark: SparkSession) -> None:
        """Close every window that holds a logged post, at the end of a replay."""
        if not self._started:
            self._resume(spark, sys.maxsize)
        if self._open:
            last = max(hi for _, hi in self._open.values())
            self._close_until(spark, last + PANES_PER_WINDOW, max(self._open), "append")

    def _close_until(self, spark: SparkSession, hi: int, batch_id: int, mode: str) -> None:
        """Publish the windows after the last published one, up to the one with end index ``hi``."""
        lo = min(p for p, _ in self._open.values()) if self._last_end is None else self._last_end // SLIDE_US
        lo += 1
        if hi < lo:
            return
        log = spark.read.parquet(*[f"{self.panes_path}/batch_id={b}" for b in sorted(self._open)])
        needed = log.where(F.col("tag").isNotNull() & F.col("pane").between(lo - PANES_PER_WINDOW, hi - 1))
        counts = (needed.groupBy("pane", "tag").agg(F.sum("n").alias("n")).transform(spread_to_windows)
                  .where(F.col("e").between(lo, hi)).groupBy("e", "tag").agg(F.sum("n").alias("n")))
        windows = (spark.range(lo, hi + 1).toDF("e").join(window_summary_by_end(counts), "e", "left")
                   .select(end_ts("e").alias("window_end"),
                           F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"), "top_tag", "top_n"))
        self._publish(windows.withColumn("message", announcement()), batch_id, mode)
        self._open = {b: span for b, span in self._open.items() if span[1] + PANES_PER_WINDOW > hi}


def _start_arrival_trends(posts: DataFrame, summary_path: str, checkpoint: str,
                          deliveries_path: str | None, send: Sender | None,
                          printer: Callable[[str], None] | None, word_sets: list[list[str]] | None,
                          keywords: list[str] | None, ticks: DataFrame | None, time_col: str, trigger: dict):
    if keywords:
        terms = posts.sparkSession.createDataFrame([(k,) for k in keywords], "term string")
        word_sets = load_terms(terms)[1]
    rows = posts.withColumn("tick", F.lit(False))
    if ticks is not None:
        rows = rows.unionByName(ticks.withColumn("tick", F.lit(True)), allowMissingColumns=True)
    handler = ArrivalTrendWriter(summary_path, time_col, word_sets, deliveries_path=deliveries_path,
                                 send=send, printer=printer)
    query = (rows.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
             .foreachBatch(handler).start())
    return query, handler


def start_trend_announcer(posts: DataFrame, summary_path: str, checkpoint: str,
                          deliveries_path: str | None = None, send: Sender | None = None,
                          printer: Callable[[str], None] | None = print,
                          word_sets: list[list[str]] | None = None, keywords: list[str] | None = None,
                          ticks: DataFrame | None = None, time_col: str = "received_at",
                          trigger: dict | None = None):
    """Start the live trend job on a posts stream; returns the ``StreamingQuery``.

    Windows close when ``ticks`` (see `clock_ticks`) pass their end. With ``keywords``, each a word
    or several words, only posts that mention one of them count.
    """
    return _start_arrival_trends(posts, summary_path, checkpoint, deliveries_path, send, printer, word_sets,
                                 keywords, ticks, time_col, trigger or {"processingTime": "2 seconds"})[0]


def replay_trend_announcer(posts: DataFrame, summary_path: str, checkpoint: str,
                           deliveries_path: str | None = None, send: Sender | None = None,
                           printer: Callable[[str], None] | None = print,
                           word_sets: list[list[str]] | None = None, keywords: list[str] | None = None,
                           time_col: str = "received_at") -> None:
    """Run the live trend job over everything that has landed, then close all of its windows."""
    query, handler = _start_arrival_trends(posts, summary_path, checkpoint, deliveries_path, send, printer,
                                           word_sets, keywords, None, time_col, {"availableNow": True})
    query.awaitTermination()
    handler.close(posts.sparkSession)


def start_event_trends(posts: DataFrame, summary_path: str, checkpoint: str, ticks: DataFrame | None = None,
                       time_col: str = "ts", watermark: str = "30 seconds", trigger: dict | None = None):
    """Start the event-time trend summary; posts later than ``watermark`` are left out."""
    summaries = window_summaries(posts, time_col, watermark, ticks=ticks)
    return (summaries.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"}))
            .foreachBatch(TrendBatchWriter(summary_path)).start())


class PreviewBatchWriter:
    """``foreachBatch`` handler printing the first rows of each micro-batch by arrival time.

    ``orderBy(...).limit(n)`` keeps the ``n`` first rows per task before merging them, so a busy
    micro-batch is never sorted whole.
    """

    def __init__(self, n: int = 10, printer: Callable[[str], None] = print) -> None:
        self.n = n
        self.printer = printer

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = batch.orderBy("received_at", "post_id").limit(self.n).collect()
        self.printer(f"Batch {batch_id}")
        for row in first:
            self.printer(f"{row['received_at']} {row['post_id']} {row['text']!r}")


def start_batch_preview(posts: DataFrame, checkpoint: str, n: int = 10,
                        printer: Callable[[str], None] = print, trigger: dict | None = None):
    """Print the first ``n`` raw posts of every micro-batch (the live job's batch preview)."""
    return (posts.select("post_id", "received_at", "text").writeStream
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"}))
            .foreachBatch(PreviewBatchWriter(n, printer)).start())
