"""Bounded-memory summaries of hashtag windows.

* Distinct tags per window: one HyperLogLog sketch per 2-second pane, unioned over the window's
  five panes (sketches merge, so panes are sketched once and reused by five windows).
* Heavy tags per window: a frequent-items sketch per pane, merged over the window's panes. It counts
  at most ``COUNTERS`` tags at a time and lowers all counts when it runs out of room. An estimate
  adds back the most that a tag can have lost, so it is never below the true count, and above it by at most
  3.5 / 1024 of the window's occurrences.
* Totals per tag: one counter per distinct tag, which is exact and already the least memory a
  per-tag answer can take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.windows import (
    end_ts, pane_of, spread_to_windows, tag_occurrences, window_spine)

# HyperLogLog precision: 2^12 registers, about 1.6% relative standard error.
HLL_LG_K = 12
# Tags that a sketch of heavy tags counts at a time.
COUNTERS = 1000


def approx_window_distinct_tags(posts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(window_end, n_distinct)`` for every window of the spine; 0 for windows without tags."""
    sketches = (tag_occurrences(posts).groupBy(pane_of("ts").alias("pane"))
                .agg(F.hll_sketch_agg("tag", lg_k).alias("sk")))
    per_window = (spread_to_windows(sketches).groupBy("e")
                  .agg(F.hll_union_agg("sk", True).alias("sk"))
                  .select("e", F.hll_sketch_estimate("sk").alias("n")))
    return (window_spine(posts).join(per_window, "e", "left")
            .select(end_ts("e").alias("window_end"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_distinct")))


def approx_top_tags(posts: DataFrame, k: int = 10, counters: int = COUNTERS) -> DataFrame:
    """``(window_end, rnk, tag, est_n)``: up to ``k`` heaviest tags per window by estimate."""
    panes = (tag_occurrences(posts).groupBy(pane_of("ts").alias("pane"))
             .agg(F.expr(f"approx_top_k_accumulate(tag, {counters})").alias("summary")))
    windows = spread_to_windows(panes).groupBy("e").agg(F.expr(f"approx_top_k_combine(summary, {counters})").alias("summary"))
    # All counted tags are asked for, so that ties at the last place go to the smaller tag.
    counted = F.transform(F.expr(f"approx_top_k_estimate(summary, {counters})"),
                          lambda t: F.struct((-t["count"]).alias("less"), t["item"].alias("tag")))
    top = F.slice(F.array_sort(counted), 1, k)
    return (windows.select("e", F.posexplode(top).alias("at", "t"))
            .select(end_ts("e").alias("window_end"), (F.col("at") + 1).alias("rnk"), "t.tag", (-F.col("t.less")).alias("est_n")))


def approx_tag_totals(posts: DataFrame) -> DataFrame:
    """``(tag, est_n)`` for every distinct tag; one counter per tag, combined map-side."""
    return tag_occurrences(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("est_n"))
