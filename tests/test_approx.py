"""The approximate summaries stay within their stated error bounds against exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import approx, feed, sessions, trends
from tagpulse.sources import read_table


@pytest.fixture(scope="module")
def posts(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "posts")


def test_distinct_tags_estimate(posts):
    exact = trends.window_distinct_tags(posts).withColumnRenamed("n_distinct", "exact")
    est = approx.approx_window_distinct_tags(posts)
    both = exact.join(est, "window_end", "full").collect()
    assert all(r.exact is not None and r.n_distinct is not None for r in both)
    assert all(r.n_distinct == 0 for r in both if r.exact == 0)
    err = [abs(r.n_distinct - r.exact) / r.exact for r in both if r.exact]
    assert max(err) <= 0.15
    assert sum(e <= 0.05 for e in err) >= 0.95 * len(err)


def test_heavy_tags_guarantees(posts):
    ranked = trends.rank_tags(posts)
    totals = ranked.groupBy("window_end").agg(F.sum("n").alias("total"))
    tenth = ranked.where("rnk = 10").select("window_end", F.col("n").alias("n10"))
    est = approx.approx_top_tags(posts)
    joined = (est.join(ranked.select("window_end", "tag", "n"), ["window_end", "tag"], "left")
              .join(totals, "window_end").join(tenth, "window_end", "left")
              .join(ranked.select("window_end", "tag", F.col("rnk").alias("true_rnk")),
                    ["window_end", "tag"], "left")).collect()
    for r in joined:
        assert r.n is not None and r.n <= r.est_n <= r.n + 0.01 * r.total
        if r.true_rnk > 10 and r.n10 is not None:
            assert r.n >= r.n10 - 0.01 * r.total
    heavy = (ranked.join(totals, "window_end").where(F.col("n") > 0.1 * F.col("total"))
             .select("window_end", "tag"))
    assert heavy.join(est, ["window_end", "tag"], "left_anti").count() == 0
    per_window = est.groupBy("window_end").agg(F.max("rnk").alias("k"), F.count("*").alias("c"))
    assert per_window.where("k <> c OR k > 10").count() == 0


def _rank_ok(values, q, got, slack):
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    lo = vals.index(got) + 1
    hi = n - vals[::-1].index(got)
    return lo - slack <= target <= hi + slack


def test_lag_quantiles(posts):
    rows = feed.approx_arrival_lag_quantiles(posts).collect()
    lags = (posts.where(F.col("ts").isNotNull())
            .select(F.date_trunc("hour", "received_at").alias("hour"),
                    ((F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6).alias("lag"))
            .groupBy("hour").agg(F.collect_list("lag").alias("lags")).collect())
    by_hour = {r.hour: r.lags for r in lags}
    for r in rows:
        vals = by_hour[r.hour]
        assert r.n_rows == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, got, 0.01 * len(vals))


def test_session_quantiles(spark, data_dir):
    m = read_table(spark, os.path.join(data_dir, "sf0.01"), "messages")
    exact = sessions.idle_sessions(m).select(
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6).alias("d"),
        "n_messages").collect()
    r = sessions.approx_session_length_quantiles(m).first()
    assert r.n_sessions == len(exact)
    durs, sizes = [e.d for e in exact], [e.n_messages for e in exact]
    slack = 0.01 * len(exact)
    assert _rank_ok(durs, 0.5, r.dur_p50, slack) and _rank_ok(durs, 0.9, r.dur_p90, slack)
    assert _rank_ok(sizes, 0.5, r.msg_p50, slack) and _rank_ok(sizes, 0.9, r.msg_p90, slack)


def test_tag_totals_cover_every_tag(posts):
    from tagpulse.operators.windows import tag_occurrences
    exact = tag_occurrences(posts).groupBy("tag").count()
    est = approx.approx_tag_totals(posts)
    both = exact.join(est, "tag", "full")
    assert both.where(F.col("count").isNull() | F.col("est_n").isNull()).count() == 0
    assert both.where(F.col("est_n") < F.col("count")).count() == 0
