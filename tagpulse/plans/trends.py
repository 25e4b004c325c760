"""Hashtag trend jobs over the posts table (event time ``ts`` unless stated)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import approx, bursts, campaigns, cascades, enriched, feed, influence, keywords, trends
from tagpulse.operators.windows import tag_occurrences
from tagpulse.plans.output import write_table
from tagpulse.sources import check_landed_schema, read_table
from tagpulse.streaming.workspace import new_run_dir


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def extract_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """One row per hashtag occurrence: ``(post_id, ts, tag)``."""
    return tag_occurrences(_posts(spark, root), "ts", keep=("post_id",)).select("post_id", "ts", "tag")


def window_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    return trends.window_tag_counts(_posts(spark, root))


def tumbling_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    return trends.tumbling_tag_counts(_posts(spark, root))


def window_distinct_tags(spark: SparkSession, root: str) -> DataFrame:
    return trends.window_distinct_tags(_posts(spark, root))


def rank_tags(spark: SparkSession, root: str) -> DataFrame:
    return trends.rank_tags(_posts(spark, root))


def top_tags(spark: SparkSession, root: str) -> DataFrame:
    """The leading hashtag of each 10-second window sliding by 2 seconds."""
    return trends.top_tags(_posts(spark, root), k=1)


def top_tags_k10(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_tags(_posts(spark, root), k=10)


def trend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Batch replay of the live job on event time: distinct-tag count and leader per window."""
    return trends.trend_summary(_posts(spark, root))


def announcements(spark: SparkSession, root: str) -> DataFrame:
    return trends.announcements(trends.window_distinct_tags(_posts(spark, root)))


def trend_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The printed report lines; with ``out``, also written as text files in window order."""
    lines = trends.report_lines(trends.trend_summary(_posts(spark, root)))
    if out:
        # A blank line opens each window, as printed by the live job; range partitioning keeps
        # the files in window order without a single-task sort.
        text = (lines.withColumn("text", F.when(F.col("line_no") == 1, F.concat(F.lit("\n"), "line"))
                                 .otherwise(F.col("line")))
                .repartitionByRange("window_end", "line_no")
                .sortWithinPartitions("window_end", "line_no").select("text"))
        text.write.mode("overwrite").text(out)
    return lines


def keyword_trend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trend summary over posts mentioning a tracked term; the window spine spans all posts."""
    posts = _posts(spark, root)
    kept = keywords.keyword_filter(posts, read_table(spark, root, "track_terms"))
    return trends.trend_summary(kept, spine_from=posts)


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    return keywords.keyword_filter(_posts(spark, root), read_table(spark, root, "track_terms"))


def window_post_counts(spark: SparkSession, root: str) -> DataFrame:
    return trends.window_post_counts(_posts(spark, root))


def author_share_of_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per window, the share of tag occurrences written by the busiest author, to spot bots."""
    return trends.author_share_of_tags(_posts(spark, root))


def tied_top_windows(spark: SparkSession, root: str) -> DataFrame:
    return trends.tied_top_windows(_posts(spark, root))


def top_tag_streaks(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_tag_streaks(_posts(spark, root))


def rising_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per window, the ten tags that grew most since the window one slide earlier."""
    return trends.rising_tags(_posts(spark, root))


def tag_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Per tag, its windows among the ten leaders and its longest unbroken stay there."""
    return trends.tag_lifetime(_posts(spark, root))


def tag_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return trends.tag_first_seen(_posts(spark, root))


def tag_case_variants(spark: SparkSession, root: str) -> DataFrame:
    return trends.tag_case_variants(_posts(spark, root))


def arrival_vs_event_top_tags(spark: SparkSession, root: str) -> DataFrame:
    return trends.arrival_vs_event_top_tags(_posts(spark, root))


def batch_preview(spark: SparkSession, root: str) -> DataFrame:
    return trends.batch_preview(_posts(spark, root))


def arrival_batch_sizes(spark: SparkSession, root: str) -> DataFrame:
    return trends.arrival_batch_sizes(_posts(spark, root))


def arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return feed.arrival_lag_profile(_posts(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return feed.duplicate_deliveries(_posts(spark, root))


def invalid_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantined landed rows with their reason; written to ``out`` (Parquet) when given."""
    bad = feed.invalid_posts(_posts(spark, root))
    return write_table(bad, out) if out else bad


def ingest_posts(spark: SparkSession, root: str, table: str | None = None,
                 quarantine: str | None = None) -> DataFrame:
    """The clean posts table built from the landed rows (see ``feed.ingest_posts``).

    Landed files must carry the fixed posts schema. With ``table``, valid rows are merged into the table
    at that path: a load costs what its posts' buckets hold, a rerun leaves the content unchanged, and a
    load that fails leaves the table as it was. With ``quarantine``, invalid rows are written there with
    their reason.
    """
    check_landed_schema(spark, root, "posts")
    landed = _posts(spark, root)
    if quarantine:
        write_table(feed.invalid_posts(landed), quarantine)
    if not table:
        return feed.ingest_posts(landed)
    stored = feed.stored_posts(spark, table)
    stored.merge(feed.valid_posts(landed))
    return stored.read()


def approx_window_distinct_tags(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_window_distinct_tags(_posts(spark, root))


def approx_top_tags(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_tags(_posts(spark, root))


def approx_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_tag_totals(_posts(spark, root))


def approx_arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return feed.approx_arrival_lag_quantiles(_posts(spark, root))


def original_trends(spark: SparkSession, root: str) -> DataFrame:
    return trends.original_trends(_posts(spark, root), read_table(spark, root, "post_refs"))


def related_tags(spark: SparkSession, root: str) -> DataFrame:
    return trends.related_tags(_posts(spark, root))


def post_cascades(spark: SparkSession, root: str) -> DataFrame:
    """Cascades of reposts and replies; intermediate tables lie under the session's shared folder."""
    return cascades.post_cascades(_posts(spark, root), read_table(spark, root, "post_refs"), new_run_dir(spark, "post-cascades"))


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """Influence of every author who reposts or is reposted; rounds lie under the session's shared folder."""
    return influence.author_influence(_posts(spark, root), read_table(spark, root, "post_refs"), new_run_dir(spark, "author-influence"))


def tag_bursts(spark: SparkSession, root: str) -> DataFrame:
    """When each hashtag was used unusually often, to tell real trends from tags that are always common."""
    return bursts.tag_bursts(_posts(spark, root))


def coordinated_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of accounts that repeatedly repost the same posts within seconds, to find campaigns behind a trend.

    The reposts lie under the session's shared folder.
    """
    return campaigns.coordinated_accounts(_posts(spark, root), read_table(spark, root, "post_refs"),
                                          folder=new_run_dir(spark, "coordinated-accounts"))


def enriched_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the table that dashboards read and, beside it, the unusable landed rows with their reason.

    Both lie below ``out``, or below a new folder of the session's shared one. Returns the written posts.
    """
    out = out or new_run_dir(spark, "enriched-posts")
    landed = _posts(spark, root)
    write_table(feed.invalid_posts(landed), f"{out}/quarantine")
    table = enriched.enriched_posts(landed, read_table(spark, root, "post_refs"), read_table(spark, root, "track_terms"))
    return write_table(table, f"{out}/posts")
