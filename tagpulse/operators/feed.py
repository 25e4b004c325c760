"""Feed hygiene: quarantine, deduplicated ingestion, redeliveries and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.timebins import SECOND_US, WINDOW_US, duration_seconds, floor_to
from tagpulse.sources import SCHEMAS
from tagpulse.sources.keyed_table import KeyedTable

MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US


def invalid_posts(posts: DataFrame) -> DataFrame:
    """``(post_id, received_at, reason)``: landed rows that cannot be windowed or tagged.

    ``null_ts`` when ``ts`` is null, else ``null_text``. Copies (equal ``post_id`` and
    ``received_at``) give one row. Empty or blank text is valid.
    """
    bad = posts.where(F.col("ts").isNull() | F.col("text").isNull())
    reason = F.when(F.col("ts").isNull(), "null_ts").otherwise("null_text")
    return (bad.select("post_id", "received_at", reason.alias("reason"))
            .dropDuplicates(["post_id", "received_at"]))


def valid_posts(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("ts").isNotNull() & F.col("text").isNotNull())


def earliest_per_post(rows: DataFrame) -> DataFrame:
    """One row per ``post_id``: its row with the earliest ``received_at``.

    Rows sharing ``post_id`` and ``received_at`` are copies, so the minimum of the row as a
    struct led by ``received_at`` is that row.
    """
    first = F.min(F.struct("received_at", "ts", "author_id", "lang", "text")).alias("r")
    return rows.groupBy("post_id").agg(first).select("post_id", "r.ts", "r.received_at",
                                                     "r.author_id", "r.lang", "r.text")


def ingest_posts(landed: DataFrame) -> DataFrame:
    """The clean posts table: one row per post id with a valid row, its earliest delivery."""
    return earliest_per_post(valid_posts(landed))


def stored_posts(spark: SparkSession, path: str, buckets: int = 256) -> KeyedTable:
    """The clean posts table kept at ``path``. Merging valid landed rows again leaves it unchanged."""
    return KeyedTable(spark, path, SCHEMAS["posts"], "post_id", earliest_per_post, buckets)


def duplicate_deliveries(posts: DataFrame) -> DataFrame:
    """``(post_id, n_rows, n_arrivals, first_received_at, last_received_at)`` for redelivered posts.

    Copies of one delivery are combined map-side first (``(post_id, received_at)``), then the
    deliveries of a post, so even a post delivered millions of times is spread over many tasks.
    """
    per_arrival = posts.groupBy("post_id", "received_at").agg(F.count(F.lit(1)).alias("k"))
    return (per_arrival.groupBy("post_id")
            .agg(F.sum("k").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_arrivals"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("n_rows") > 1))


def arrival_lag_profile(posts: DataFrame, late_after_us: int = WINDOW_US) -> DataFrame:
    """``(minute, n_rows, n_late, max_lag_seconds, mean_lag_seconds)`` per minute of arrival."""
    lag = duration_seconds("received_at", "ts")
    return (posts.where(F.col("ts").isNotNull())
            .select(floor_to("received_at", MINUTE_US).alias("minute"), lag.alias("lag"))
            .groupBy("minute")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("lag") > late_after_us / SECOND_US, 1)).alias("n_late"),
                 F.max("lag").alias("max_lag_seconds"), F.avg("lag").alias("mean_lag_seconds")))


def approx_arrival_lag_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(hour, n_rows, p50, p90, p99)``: approximate arrival-lag percentiles per hour of arrival.

    ``percentile_approx`` keeps a mergeable quantile summary per group (partial aggregation), so
    a busy hour never sorts its rows; rank error is at most ``1 / accuracy`` of the hour's rows,
    and every returned value is a lag that occurs.
    """
    lag = duration_seconds("received_at", "ts")
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (posts.where(F.col("ts").isNotNull())
            .select(floor_to("received_at", HOUR_US).alias("hour"), lag.alias("lag"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("hour", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
