"""Hashtag counts over epoch-aligned sliding windows, counted pane by pane.

A window is named by its end. With a 10-second window sliding by 2 seconds, the 2-second pane
``p = floor(t / 2 s)`` lies in the five windows whose end index ``e`` (``window_end = e * 2 s``) is
``p + 1 .. p + 5``. Instead of copying every tag occurrence into five windows before aggregating,
occurrences are first counted per pane (partial aggregation absorbs hot tags map-side), and only
the much smaller pane counts are copied into their five windows and summed ("no pane, no gain").
The window counts are shuffled by ``(window, tag)``, never by window alone: one window of a large
feed holds millions of distinct tags, so per-window results (distinct count, leader) are reduced
map-side first and top-k rankings are limited per task before their shuffle by window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.tags import TAG_PREFIX, TAG_SEPARATOR
from tagpulse.functions.timebins import SLIDE_US, WINDOW_US, bin_index, micros, to_ts



@dataclass(frozen=True)
class Sliding:
    """Epoch-aligned windows of ``size_us`` sliding by ``slide_us`` (equal values: tumbling).

    The size must be a whole number of slides; window ends are multiples of the slide, and the
    end index ``e`` names the window ending at ``e * slide_us``.
    """

    size_us: int = WINDOW_US
    slide_us: int = SLIDE_US

    def __post_init__(self) -> None:
        if self.slide_us <= 0 or self.size_us <= 0 or self.size_us % self.slide_us:
            raise ValueError("window size must be a positive multiple of the slide")

    @property
    def panes(self) -> int:
        """Number of slide-sized panes in one window."""
        return self.size_us // self.slide_us


# The live job's windows: 10 seconds sliding by the 2-second batch interval.
TREND_WINDOWS = Sliding()
PANES_PER_WINDOW = TREND_WINDOWS.panes
# Window ends are generated in blocks of this many, so no single array holds a whole long span.
SPINE_BLOCK = 4096


def tag_occurrences(posts: DataFrame, time_col: str = "ts", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per hashtag occurrence: ``(*keep, <time_col>, tag)``.

    Rows with a null time or null text give nothing; repeats, redeliveries and duplicate rows all
    repeat. Tokens are exploded and then filtered on their first character, so the filter runs in
    generated code in the same stage as the scan.
    """
    cols = [F.col(c) for c in keep if c != time_col] + [F.col(time_col)]
    return (posts.where(F.col(time_col).isNotNull() & F.col("text").isNotNull())
            .select(*cols, F.explode(F.split("text", TAG_SEPARATOR, -1)).alias("tag"))
            .where(F.col("tag").startswith(TAG_PREFIX)))


def pane_of(time_col: str, pane_us: int = SLIDE_US) -> Column:
    return bin_index(micros(time_col), pane_us)


def pane_tag_counts(posts: DataFrame, time_col: str = "ts", pane_us: int = SLIDE_US) -> DataFrame:
    """``(pane, tag, n)``: occurrences of each tag per pane."""
    occ = tag_occurrences(posts, time_col)
    return (occ.groupBy(pane_of(time_col, pane_us).alias("pane"), "tag")
            .agg(F.count(F.lit(1)).alias("n")))


def spread_to_windows(panes: DataFrame, panes_per_window: int = PANES_PER_WINDOW) -> DataFrame:
    """Copy each pane row into the ``panes_per_window`` windows that contain it (adds ``e``)."""
    ends = F.sequence(F.col("pane") + 1, F.col("pane") + panes_per_window)
    return panes.select("*", F.explode(ends).alias("e")).drop("pane")


def window_tag_counts_by_end(posts: DataFrame, time_col: str = "ts",
                             spec: Sliding = TREND_WINDOWS) -> DataFrame:
    """``(e, tag, n)`` for every sliding window end index ``e`` and tag with ``n >= 1``."""
    per_window = spread_to_windows(pane_tag_counts(posts, time_col, spec.slide_us), spec.panes)
    return per_window.groupBy("e", "tag").agg(F.sum("n").alias("n"))


def window_summary_by_end(counts: DataFrame) -> DataFrame:
    """``(e, n_distinct, top_tag, top_n)`` from ``(e, tag, n)``; ties go to the smaller tag.

    One aggregate gives both numbers: the leader is the minimum of ``(-n, tag)``.
    """
    lead = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("tag").alias("tag")))
    return (counts.groupBy("e")
            .agg(F.count("tag").alias("n_distinct"), lead.alias("lead"))
            .select("e", "n_distinct", F.col("lead.tag").alias("top_tag"),
                    (-F.col("lead.neg_n")).alias("top_n")))


def end_index_spine(lo: Column, hi: Column, bounds: DataFrame) -> DataFrame:
    """Every integer ``e`` with ``lo <= e <= hi`` (columns of the one-row frame ``bounds``).

    Built lazily in two explodes (blocks, then ends within a block), so no action runs at plan
    time and no array grows with the span.
    """
    b = (bounds.select(lo.cast("long").alias("lo"), hi.cast("long").alias("hi"))
         .where(F.col("lo").isNotNull()))
    blocks = b.select("lo", "hi", F.explode(F.sequence(
        F.floor(F.col("lo") / SPINE_BLOCK).cast("long"),
        F.floor(F.col("hi") / SPINE_BLOCK).cast("long"))).alias("block"))
    return (blocks.repartition("block")
            .select(F.explode(F.sequence(
                F.greatest(F.col("lo"), F.col("block") * SPINE_BLOCK),
                F.least(F.col("hi"), F.col("block") * SPINE_BLOCK + SPINE_BLOCK - 1))).alias("e")))


def window_spine(posts: DataFrame, time_col: str = "ts", spec: Sliding = TREND_WINDOWS) -> DataFrame:
    """``(e)`` for every sliding window from the first to the last containing any row's time."""
    pane = pane_of(time_col, spec.slide_us)
    bounds = posts.where(F.col(time_col).isNotNull()).agg(
        F.min(pane).alias("p_lo"), F.max(pane).alias("p_hi"))
    return end_index_spine(F.col("p_lo") + 1, F.col("p_hi") + spec.panes, bounds)


def tumbling_spine(posts: DataFrame, time_col: str, width_us: int) -> DataFrame:
    """``(e)`` for every tumbling bin end index from the first to the last bin holding a row."""
    b = bin_index(micros(time_col), width_us)
    bounds = posts.where(F.col(time_col).isNotNull()).agg(
        F.min(b).alias("lo"), F.max(b).alias("hi"))
    return end_index_spine(F.col("lo") + 1, F.col("hi") + 1, bounds)


def end_ts(e: str | Column = "e", slide_us: int = SLIDE_US) -> Column:
    """Window end timestamp of end index ``e``."""
    e = F.col(e) if isinstance(e, str) else e
    return to_ts(e * F.lit(slide_us))


def window_summary(posts: DataFrame, time_col: str = "ts", spine_from: DataFrame | None = None,
                   spec: Sliding = TREND_WINDOWS) -> DataFrame:
    """``(window_end, n_distinct, top_tag, top_n)`` for every window of the spine.

    The spine runs from the first to the last window containing any row of ``spine_from``
    (default ``posts``); windows without tags get ``n_distinct = 0`` and null leaders.
    """
    summary = window_summary_by_end(window_tag_counts_by_end(posts, time_col, spec))
    spine = window_spine(posts if spine_from is None else spine_from, time_col, spec)
    return (spine.join(summary, "e", "left")
            .select(end_ts("e", spec.slide_us).alias("window_end"),
                    F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
                    "top_tag", F.col("top_n").cast("long").alias("top_n")))
