"""Hashtag trend operators: counts, rankings, leaders, the per-window summary and its texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.tags import hashtags
from tagpulse.functions.timebins import SLIDE_US, bin_index, micros
from tagpulse.operators.windows import (
    PANES_PER_WINDOW, Sliding, TREND_WINDOWS, end_ts, pane_of, pane_tag_counts,
    spread_to_windows, tag_occurrences, tumbling_spine, window_spine, window_summary,
    window_summary_by_end, window_tag_counts_by_end)
from tagpulse.streaming.workspace import new_run_dir

# Texts of the live job: the announcement sent to the robot's phone (the number is written
# directly before the text, with no space) and the two lines printed per window.
ANNOUNCEMENT_TEXT = "tweets analyzed in 10 seconds window"
REPORT_HEADER = "Popular topics in last 10 seconds (%d total):"
REPORT_TOP_LINE = "%s (%d tweets)"


def window_tag_counts(posts: DataFrame, time_col: str = "ts",
                      spec: Sliding = TREND_WINDOWS) -> DataFrame:
    """``(window_end, tag, n)`` per window (default: 10 seconds sliding by 2 seconds)."""
    return (window_tag_counts_by_end(posts, time_col, spec)
            .select(end_ts("e", spec.slide_us).alias("window_end"), "tag", "n"))


def tumbling_tag_counts(posts: DataFrame, time_col: str = "ts") -> DataFrame:
    """``(window_end, tag, n)`` per 2-second tumbling window (the live job's batch interval)."""
    return (pane_tag_counts(posts, time_col)
            .select(end_ts(F.col("pane") + 1).alias("window_end"), "tag", "n"))


def _ranked(counts_by_end: DataFrame) -> DataFrame:
    order = Window.partitionBy("e").orderBy(F.col("n").desc(), F.col("tag").asc())
    return counts_by_end.withColumn("rnk", F.row_number().over(order))


def rank_tags(posts: DataFrame, time_col: str = "ts", spec: Sliding = TREND_WINDOWS,
              folder: str | None = None) -> DataFrame:
    """``(window_end, tag, n, rnk)``: every tag of every window, ranked by descending count.

    Ties go to the smaller tag in code-point order, so ranks are unique.

    A window can hold millions of tags. All counts are therefore sorted in ranges, cut anywhere, and each
    row notes its range and its place there. Both are kept in a table in the new folder ``folder`` (default:
    below the session's shared one), as the cuts follow a sample and would differ if computed again. A
    rank is the place within the range's part of the window, after the window's rows in earlier ranges.
    """
    spark, folder = posts.sparkSession, folder or new_run_dir(posts.sparkSession, "rank-tags")
    order = F.col("e"), F.desc("n"), F.col("tag")
    (window_tag_counts_by_end(posts, time_col, spec).repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("range", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()).write.parquet(folder))
    placed = spark.read.parquet(folder)
    earlier = Window.partitionBy("e").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("e", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
             .select("e", "range", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift")))
    return (placed.join(parts, ["e", "range"])
            .select(end_ts("e", spec.slide_us).alias("window_end"), "tag", "n", (F.col("place") + F.col("shift")).cast("int").alias("rnk")))


def top_tags(posts: DataFrame, k: int = 1, time_col: str = "ts",
             spec: Sliding = TREND_WINDOWS) -> DataFrame:
    """``(window_end, tag, n, rnk)``: the ``k`` leading tags of each window with tags.

    ``k = 1`` is a plain aggregate (minimum of ``(-n, tag)``) reduced map-side; larger ``k`` ranks
    and keeps ``rnk <= k``, which Spark plans as a window group limit applied in each task
    before the shuffle by window.
    """
    counts = window_tag_counts_by_end(posts, time_col, spec)
    if k == 1:
        return (window_summary_by_end(counts)
                .select(end_ts("e", spec.slide_us).alias("window_end"), F.col("top_tag").alias("tag"),
                        F.col("top_n").cast("long").alias("n"), F.lit(1).alias("rnk")))
    return (_ranked(counts).where(F.col("rnk") <= k)
            .select(end_ts("e", spec.slide_us).alias("window_end"), "tag", "n",
                    F.col("rnk").cast("int")))


def trend_summary(posts: DataFrame, time_col: str = "ts", spine_from: DataFrame | None = None,
                  spec: Sliding = TREND_WINDOWS) -> DataFrame:
    """``(window_end, n_distinct, top_tag, top_n)`` for every window, empty ones included."""
    return window_summary(posts, time_col, spine_from, spec)


def window_distinct_tags(posts: DataFrame, time_col: str = "ts",
                         spec: Sliding = TREND_WINDOWS) -> DataFrame:
    """``(window_end, n_distinct)`` for every window, 0 when it holds no tag.

    Only counts are needed, so no leader is computed (a hash aggregate, reduced map-side).
    """
    distinct = (window_tag_counts_by_end(posts, time_col, spec).groupBy("e")
                .agg(F.count(F.lit(1)).alias("n_distinct")))
    return (window_spine(posts, time_col, spec).join(distinct, "e", "left")
            .select(end_ts("e", spec.slide_us).alias("window_end"),
                    F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct")))


def announcement(n_distinct: str = "n_distinct"):
    """The sentence announced for a window: ``<n_distinct>tweets analyzed in 10 seconds window``."""
    return F.concat(F.col(n_distinct).cast("string"), F.lit(ANNOUNCEMENT_TEXT))


def announcements(summary: DataFrame) -> DataFrame:
    """``(window_end, message)`` from a trend summary."""
    return summary.select("window_end", announcement().alias("message"))


def report_lines(summary: DataFrame) -> DataFrame:
    """``(window_end, line_no, line)``: the printed report of each window.

    Line 1 is the header with the distinct-tag count; line 2, only when the window has a tag,
    names the leader and its count.
    """
    header = F.struct(F.lit(1).alias("line_no"),
                      F.format_string(REPORT_HEADER, F.col("n_distinct")).alias("line"))
    top = F.when(F.col("top_tag").isNotNull(), F.struct(
        F.lit(2).alias("line_no"),
        F.format_string(REPORT_TOP_LINE, F.col("top_tag"), F.col("top_n")).alias("line")))
    return (summary.select("window_end", F.explode(F.array_compact(F.array(header, top))).alias("l"))
            .select("window_end", F.col("l.line_no").cast("int").alias("line_no"),
                    F.col("l.line").alias("line")))


def tied_top_windows(posts: DataFrame, time_col: str = "ts") -> DataFrame:
    """``(window_end, top_n, n_tied, tags)`` for windows whose largest count is shared.

    Spark drops all rows below a task's largest count of a window before the shuffle by window, so only
    the leaders of tasks meet.
    """
    place = F.rank().over(Window.partitionBy("e").orderBy(F.desc("n")))
    return (window_tag_counts_by_end(posts, time_col).withColumn("place", place).where("place = 1")
            .groupBy("e", F.col("n").alias("top_n"))
            .agg(F.count(F.lit(1)).cast("int").alias("n_tied"),
                 F.sort_array(F.collect_list("tag")).alias("tags"))
            .where(F.col("n_tied") >= 2)
            .select(end_ts("e").alias("window_end"), F.col("top_n").cast("long").alias("top_n"),
                    "n_tied", "tags"))


def top_tag_streaks(posts: DataFrame, time_col: str = "ts") -> DataFrame:
    """``(first_end, last_end, tag, n_windows, peak_n)``: runs of consecutive windows led by one tag.

    Gaps and islands: for one leader, ``e - row_number()`` is constant along a run of consecutive
    window ends, and any window led by another tag (or empty) breaks the run.
    """
    leaders = (window_summary_by_end(window_tag_counts_by_end(posts, time_col))
               .select("e", F.col("top_tag").alias("tag"), "top_n"))
    run = F.col("e") - F.row_number().over(Window.partitionBy("tag").orderBy("e"))
    return (leaders.withColumn("run", run)
            .groupBy("tag", "run")
            .agg(F.min("e").alias("first_e"), F.max("e").alias("last_e"),
                 F.count(F.lit(1)).alias("n_windows"), F.max("top_n").alias("peak_n"))
            .select(end_ts("first_e").alias("first_end"), end_ts("last_e").alias("last_end"),
                    "tag", "n_windows", F.col("peak_n").cast("long").alias("peak_n")))


def tag_lifetime(posts: DataFrame, k: int = 10, time_col: str = "ts") -> DataFrame:
    """``(tag, n_windows, first_end, last_end, longest_run, longest_run_end)``: how long each tag
    stays among the ``k`` leading tags of the sliding windows.

    ``n_windows`` counts windows where the tag ranks within ``k``; a run is a stretch of
    consecutive window ends (2 s apart) in which it does, found as gaps and islands per tag (a
    tag has at most one row per window, so its partition is bounded by the time span).
    ``longest_run_end`` is the last window of its longest run (the earliest such run on ties).
    """
    ranked = (_ranked(window_tag_counts_by_end(posts, time_col)).where(F.col("rnk") <= k)
              .select("e", "tag"))
    run = F.col("e") - F.row_number().over(Window.partitionBy("tag").orderBy("e"))
    runs = (ranked.withColumn("run", run).groupBy("tag", "run")
            .agg(F.count(F.lit(1)).alias("len"), F.min("e").alias("lo"), F.max("e").alias("hi")))
    best = F.min(F.struct((-F.col("len")).alias("neg_len"), F.col("hi").alias("hi")))
    per_tag = runs.groupBy("tag").agg(
        F.sum("len").alias("n_windows"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        best.alias("best"))
    return per_tag.select(
        "tag", F.col("n_windows").cast("long"), end_ts("lo").alias("first_end"),
        end_ts("hi").alias("last_end"), (-F.col("best.neg_len")).cast("long").alias("longest_run"),
        end_ts(F.col("best.hi")).alias("longest_run_end"))


def tag_first_seen(posts: DataFrame) -> DataFrame:
    """``(tag, first_ts, first_post_id, first_window_end, n_total, n_posts)`` per distinct tag."""
    occ = tag_occurrences(posts, "ts", keep=("post_id",))
    per_post = occ.groupBy("tag", "post_id").agg(F.count(F.lit(1)).alias("k"),
                                                 F.min("ts").alias("ts"))
    agg = per_post.groupBy("tag").agg(
        F.min(F.struct("ts", "post_id")).alias("first"),
        F.sum("k").alias("n_total"), F.count(F.lit(1)).alias("n_posts"))
    return agg.select(
        "tag", F.col("first.ts").alias("first_ts"), F.col("first.post_id").alias("first_post_id"),
        end_ts(bin_index(micros(F.col("first.ts")), SLIDE_US) + 1).alias("first_window_end"),
        F.col("n_total").cast("long"), F.col("n_posts").cast("long"))


def tag_case_variants(posts: DataFrame) -> DataFrame:
    """``(folded_tag, n_variants, variants, n_total)`` for tags equal up to letter case."""
    totals = tag_occurrences(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return (totals.groupBy(F.lower("tag").alias("folded_tag"))
            .agg(F.count(F.lit(1)).cast("int").alias("n_variants"),
                 F.sort_array(F.collect_list("tag")).alias("variants"),
                 F.sum("n").cast("long").alias("n_total"))
            .where(F.col("n_variants") >= 2))


def window_post_counts(posts: DataFrame, time_col: str = "ts") -> DataFrame:
    """``(window_end, n_posts, n_tagged, n_tags, n_distinct)`` for every window of the spine."""
    n_tags = F.when(F.col("text").isNotNull(), F.size(hashtags("text"))).otherwise(0)
    panes = (posts.where(F.col(time_col).isNotNull())
             .select(pane_of(time_col).alias("pane"), n_tags.alias("k"))
             .groupBy("pane")
             .agg(F.count(F.lit(1)).alias("n_posts"),
                  F.count(F.when(F.col("k") > 0, 1)).alias("n_tagged"),
                  F.sum("k").alias("n_tags")))
    per_window = (spread_to_windows(panes).groupBy("e")
                  .agg(F.sum("n_posts").alias("n_posts"), F.sum("n_tagged").alias("n_tagged"),
                       F.sum("n_tags").alias("n_tags")))
    distinct = window_tag_counts_by_end(posts, time_col).groupBy("e").agg(
        F.count(F.lit(1)).alias("n_distinct"))
    zero = F.lit(0).cast("long")
    return (window_spine(posts, time_col).join(per_window, "e", "left").join(distinct, "e", "left")
            .select(end_ts("e").alias("window_end"),
                    *[F.coalesce(F.col(c).cast("long"), zero).alias(c)
                      for c in ("n_posts", "n_tagged", "n_tags", "n_distinct")]))


def author_share_of_tags(posts: DataFrame, time_col: str = "ts") -> DataFrame:
    """``(window_end, n_tags, top_author, top_author_n, share)`` for every window of the spine: the
    author of most tag occurrences and the share of all that they wrote. Ties go to the smaller id."""
    panes = (tag_occurrences(posts, time_col, keep=("author_id",))
             .groupBy(pane_of(time_col).alias("pane"), "author_id").agg(F.count(F.lit(1)).alias("n")))
    lead = F.min(F.when(F.col("author_id").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), "author_id")))
    per_window = (spread_to_windows(panes).groupBy("e", "author_id").agg(F.sum("n").alias("n"))
                  .groupBy("e").agg(F.sum("n").alias("n_tags"), lead.alias("lead")))
    top_n = -F.col("lead.neg_n")
    return (window_spine(posts, time_col).join(per_window, "e", "left")
            .select(end_ts("e").alias("window_end"), F.coalesce("n_tags", F.lit(0)).cast("long").alias("n_tags"),
                    F.col("lead.author_id").alias("top_author"), top_n.alias("top_author_n"),
                    (top_n / F.col("n_tags")).alias("share")))


def arrival_vs_event_top_tags(posts: DataFrame) -> DataFrame:
    """Each window's leader on arrival time (``received_at``) next to its leader on event time."""
    def leaders(time_col: str, prefix: str) -> DataFrame:
        return (window_summary_by_end(window_tag_counts_by_end(posts, time_col))
                .select("e", F.col("top_tag").alias(f"{prefix}_tag"),
                        F.col("top_n").cast("long").alias(f"{prefix}_n")))
    both = leaders("received_at", "arrival").join(leaders("ts", "event"), "e", "full")
    return both.select(end_ts("e").alias("window_end"), "arrival_tag", "arrival_n", "event_tag",
                       "event_n", F.coalesce(F.col("arrival_tag") == F.col("event_tag"),
                                             F.lit(False)).alias("same"))


def batch_preview(posts: DataFrame, n: int = 10, time_col: str = "received_at") -> DataFrame:
    """``(batch_end, rn, post_id, received_at, text)``: the first ``n`` rows of each 2-second batch.

    Rows are ordered by arrival time, then post id; the row limit is applied per batch before
    the shuffle (window group limit), so a busy batch ships at most ``n`` rows per task.
    """
    batch = bin_index(micros(time_col), SLIDE_US)
    order = Window.partitionBy("b").orderBy(F.col(time_col), F.col("post_id"))
    return (posts.select(batch.alias("b"), "post_id", time_col, "text")
            .withColumn("rn", F.row_number().over(order))
            .where(F.col("rn") <= n)
            .select(end_ts(F.col("b") + 1).alias("batch_end"), F.col("rn").cast("int"),
                    "post_id", time_col, "text"))


def arrival_batch_sizes(posts: DataFrame, time_col: str = "received_at") -> DataFrame:
    """``(batch_end, n_rows, n_tags, text_bytes)`` for every 2-second arrival batch, empty included."""
    b = bin_index(micros(time_col), SLIDE_US)
    per = (posts.where(F.col(time_col).isNotNull())
           .select((b + 1).alias("e"),
                   F.when(F.col("text").isNotNull(), F.size(hashtags("text"))).otherwise(0).alias("k"),
                   F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
           .groupBy("e")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("k").alias("n_tags"),
                F.sum("bytes").alias("text_bytes")))
    zero = F.lit(0).cast("long")
    return (tumbling_spine(posts, time_col, SLIDE_US).join(per, "e", "left")
            .select(end_ts("e").alias("batch_end"),
                    *[F.coalesce(F.col(c).cast("long"), zero).alias(c)
                      for c in ("n_rows", "n_tags", "text_bytes")]))


def rising_tags(posts: DataFrame, k: int = 10, time_col: str = "ts") -> DataFrame:
    """``(window_end, rnk, tag, n, prev_n, delta)``: per window, the ``k`` tags whose count grew
    most since the window one slide earlier (``prev_n`` is 0 for a tag new to the window).

    From one window to the next, a tag gains its count in the newest pane and loses the one in the
    pane that has just left. So each pane count goes to its windows and to the one after them, and
    one aggregate gives both numbers. The rank limit is applied per window before the final shuffle.
    """
    panes = pane_tag_counts(posts, time_col).withColumn("first", F.col("pane") + 1)
    age, n = F.col("e") - F.col("first"), F.col("n")
    left = age == PANES_PER_WINDOW
    grown = (spread_to_windows(panes, PANES_PER_WINDOW + 1).groupBy("e", "tag")
             .agg(F.sum(F.when(left, 0).otherwise(n)).alias("n"),
                  F.sum(F.when(age == 0, n).when(left, -n).otherwise(0)).alias("delta"))
             .where(F.col("delta") > 0).withColumn("prev_n", F.col("n") - F.col("delta")))
    order = Window.partitionBy("e").orderBy(F.col("delta").desc(), F.col("tag"))
    return (grown.withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= k)
            .select(end_ts("e").alias("window_end"), F.col("rnk").cast("int"), "tag",
                    F.col("n").cast("long"), "prev_n", F.col("delta").cast("long")))


def original_trends(posts: DataFrame, post_refs: DataFrame, time_col: str = "ts") -> DataFrame:
    """``(window_end, top_tag, top_n, top_n_original, original_tag, original_n)`` for every window of the
    spine: its leading hashtag over all posts, next to the leader among posts that are no reposts."""
    reposts = post_refs.where("kind = 'repost'").select("post_id", F.lit(0).alias("original")).distinct()
    panes = (tag_occurrences(posts, time_col, keep=("post_id",)).join(reposts, "post_id", "left")
             .groupBy(pane_of(time_col).alias("pane"), "tag")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("original", F.lit(1))).alias("n_original")))
    counts = spread_to_windows(panes).groupBy("e", "tag").agg(F.sum("n").alias("n"), F.sum("n_original").alias("n_original"))
    lead = F.min(F.struct((-F.col("n")).alias("neg_n"), "tag", "n_original"))
    original = F.min(F.when(F.col("n_original") > 0, F.struct((-F.col("n_original")).alias("neg_n"), "tag")))
    leaders = counts.groupBy("e").agg(lead.alias("lead"), original.alias("original"))
    return (window_spine(posts, time_col).join(leaders, "e", "left")
            .select(end_ts("e").alias("window_end"), F.col("lead.tag").alias("top_tag"), (-F.col("lead.neg_n")).alias("top_n"),
                    F.col("lead.n_original").alias("top_n_original"), F.col("original.tag").alias("original_tag"),
                    (-F.col("original.neg_n")).alias("original_n")))


def related_tags(posts: DataFrame) -> DataFrame:
    """``(tag_a, tag_b, n_both, n_a, n_b, similarity)``: pairs of hashtags that posts hold together, and
    the share of the posts with either that hold both. All deliveries of a post count as one."""
    tags = (tag_occurrences(posts, "ts", keep=("post_id",)).groupBy("post_id")
            .agg(F.sort_array(F.collect_set("tag")).alias("tags")))
    posts_of = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = (tags.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("at", "tag_a"))
             .select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_both")))
    return (pairs.join(posts_of.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a")
            .join(posts_of.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b")
            .select("tag_a", "tag_b", "n_both", "n_a", "n_b",
                    (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("similarity")))
