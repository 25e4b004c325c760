"""Bursts: times in which a hashtag was used far more often than its usual share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.timebins import WINDOW_US, to_ts
from tagpulse.operators.ordered import running_sum, with_bucket
from tagpulse.operators.windows import pane_tag_counts

#: A burst is explained by a share this many times the usual one.
RISE = 3
#: Windows of one bucket of the running total.
BUCKET_WINDOWS = 4096


def _best_runs(uses: Column, rest: Column, price: Column) -> Column:
    """The runs of windows with the greatest total gain, from a tag's ``uses``: its windows in order, each as
    (w, n, others, seen), where ``seen`` counts all tags' occurrences up to the window's end.

    A window gains ``n * ln(RISE) + others * rest``, and each run costs ``price``. One pass keeps two plans for
    the windows so far: ``idle``, the best one without an open run, and ``burst``, the best one whose last run
    is still open. The windows between two uses cost an open run what others wrote in them. Equal gains are
    decided by fewer windows.
    """
    plan = "struct<total:double,saved:bigint,runs:array<struct<first:bigint,last:bigint,n:bigint,gain:double>>{}>"
    nothing = F.from_json(F.lit('{"total": 0, "saved": 0, "runs": []}'), plan.format(""))
    start = F.struct(nothing.alias("idle"),
                     F.struct(F.lit(-math.inf).alias("total"), F.lit(0).cast("long").alias("saved"), nothing["runs"].alias("runs"),
                              *[F.lit(0).cast(t).alias(c) for c, t in (("first", "long"), ("last", "long"), ("n", "long"), ("gain", "double"))]).alias("burst"),
                     F.lit(0).cast("long").alias("seen"))

    def closed(state: Column) -> Column:
        burst = state["burst"]
        run = F.struct(*[burst[c].alias(c) for c in ("first", "last", "n", "gain")])
        return F.greatest(state["idle"], F.struct(burst["total"].alias("total"), burst["saved"].alias("saved"),
                                                  F.concat(burst["runs"], F.array(run)).alias("runs")))

    def step(state: Column, use: Column) -> Column:
        idle, burst = closed(state), state["burst"]
        gain = use["n"] * F.lit(math.log(RISE)) + use["others"] * rest
        held = gain + (use["seen"] - use["n"] - use["others"] - state["seen"]) * rest
        fields = lambda total, saved, runs, first, n, sum_: F.struct(
            total.alias("total"), saved.alias("saved"), runs.alias("runs"), first.alias("first"), use["w"].alias("last"), n.alias("n"), sum_.alias("gain"))
        return F.struct(idle.alias("idle"), F.greatest(
            fields(burst["total"] + held, burst["saved"] - (use["w"] - burst["last"]), burst["runs"], burst["first"], burst["n"] + use["n"], burst["gain"] + held),
            fields(idle["total"] - price + gain, idle["saved"] - 1, idle["runs"], use["w"], use["n"], gain)).alias("burst"), use["seen"].alias("seen"))

    return F.aggregate(uses, start, step, lambda state: closed(state)["runs"])


def tag_bursts(posts: DataFrame) -> DataFrame:
    """``(tag, burst_start, burst_end, n, gain)``: each hashtag's bursts over 10-second windows.

    With a share ``p`` of all occurrences, a tag has bursts where a share of ``3 p`` explains its windows
    better, by more than the logarithm of the number of windows for each burst. Tags that write a third of
    all occurrences have none, and tags too rare for any burst are dropped before their windows are gathered:
    an occurrence gains ``ln 3`` at most. A tag gathers one row for each window that it occurs in.
    """
    counts = pane_tag_counts(posts, "ts", WINDOW_US).withColumnRenamed("pane", "w")
    # All windows are one sequence, so the running total's key is the same for each.
    totals = (counts.groupBy("w").agg(F.sum("n").alias("all")).withColumn("start", to_ts(F.col("w") * WINDOW_US))
              .withColumn("feed", F.when(F.col("all") > 0, 0)))
    seen = running_sum(with_bucket(totals, "start", BUCKET_WINDOWS * WINDOW_US), ["feed"], ["start"], F.col("all"), "seen").select("w", "all", "seen")
    span = counts.agg(F.struct(F.sum("n").alias("whole"), F.log(F.max("w") - F.min("w") + F.lit(1)).alias("price"))).scalar()
    tags = (counts.groupBy("tag").agg(F.sum("n").alias("tag_n")).withColumn("span", span).select("tag", "tag_n", "span.*")
            .where((F.col("tag_n") * math.log(RISE) > F.col("price")) & (RISE * F.col("tag_n") < F.col("whole"))))
    share = F.col("tag_n") / F.col("whole")
    tags = tags.select("tag", "price", F.log((1 - RISE * share) / (1 - share)).alias("rest"))
    use = F.struct("w", "n", (F.col("all") - F.col("n")).alias("others"), "seen")
    uses = (counts.join(tags, "tag").join(seen, "w").groupBy("tag", "rest", "price").agg(F.array_sort(F.collect_list(use)).alias("uses")))
    return (uses.select("tag", F.explode(_best_runs(F.col("uses"), F.col("rest"), F.col("price"))).alias("b"))
            .select("tag", to_ts(F.col("b.first") * WINDOW_US).alias("burst_start"), to_ts((F.col("b.last") + 1) * WINDOW_US).alias("burst_end"),
                    "b.n", "b.gain"))
