"""Accounts that pass on the same posts at the same time, a sign of an automated campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.timebins import SECOND_US, bin_index, micros


def reposts_by_author(posts: DataFrame, post_refs: DataFrame) -> DataFrame:
    """``(ref_post_id, author_id, us)``: who reposted what and when, by each repost's earliest delivery.

    Reposts that never landed, have no time or refer to an unknown post are left out.
    """
    first = posts.groupBy("post_id").agg(F.min(F.struct("received_at", "author_id", micros("ts").alias("us"))).alias("r"))
    refs = post_refs.where((F.col("kind") == "repost") & F.col("ref_post_id").isNotNull()).select("post_id", "ref_post_id").distinct()
    return (refs.join(first, "post_id").where(F.col("r.us").isNotNull())
            .select("ref_post_id", "r.author_id", "r.us").distinct())


def _side(rows: DataFrame, name: str, *shared: str) -> DataFrame:
    """``rows`` with ``name`` at the end of all columns but the ``shared`` ones."""
    return rows.select(*[F.col(c).alias(c if c in shared else f"{c}_{name}") for c in rows.columns])


def coordinated_accounts(posts: DataFrame, post_refs: DataFrame, within_us: int = 10 * SECOND_US,
                         folder: str | None = None) -> DataFrame:
    """``(author_a, author_b, n_posts, overlap)``: accounts that reposted at least two posts at most ``within_us`` apart.

    ``overlap`` is the share of those posts in all that the less active account reposted.

    Two accounts that meet on two posts meet on one that isn't the most reposted one. So pairs are made on all other
    posts, by time bins, and the viral post is only looked up for pairs that exist already. The lookup starts from the
    account that reposted the viral post less often, so a very active account doesn't multiply its pairs.

    Several steps read the reposts, a small part of all posts. With a new ``folder`` they are found once and written there.
    """
    reposts = reposts_by_author(posts, post_refs)
    if folder:
        reposts.write.parquet(f"{folder}/reposts")
        reposts = posts.sparkSession.read.schema(reposts.schema).parquet(f"{folder}/reposts")
    active = reposts.groupBy("author_id").agg(F.countDistinct("ref_post_id").alias("n_reposted")).where("n_reposted > 1")
    viral = F.broadcast(reposts.join(active, "author_id", "left_semi").groupBy("ref_post_id").count()
                        .orderBy(F.desc("count"), "ref_post_id").limit(1).select("ref_post_id"))
    on_viral = reposts.join(viral, "ref_post_id", "left_semi").select("author_id", "us")
    authors = active.join(on_viral.groupBy("author_id").agg(F.count("*").alias("n_viral")), "author_id", "left").fillna(0, ["n_viral"])

    # Each repost is in its own time bin and the next one, so two that are near meet in the bin of the later one.
    bin_of = lambda us: bin_index(F.col(us) if isinstance(us, str) else us, within_us)
    usual = (reposts.join(viral, "ref_post_id", "left_anti").join(authors, "author_id")
             .withColumn("bin", F.explode(F.array(bin_of("us"), bin_of("us") + 1))))
    a, b = (_side(usual, name, "ref_post_id", "bin") for name in "ab")
    near = F.abs(F.col("us_a") - F.col("us_b")) <= within_us
    rarer = F.struct("n_viral_a", "author_id_a") < F.struct("n_viral_b", "author_id_b")
    pairs = (a.join(b, ["ref_post_id", "bin"]).where(near & rarer & (F.col("bin") == bin_of(F.greatest("us_a", "us_b"))))
             .groupBy("author_id_a", "author_id_b", "n_viral_a", F.least("n_reposted_a", "n_reposted_b").alias("n_least"))
             .agg(F.countDistinct("ref_post_id").alias("n")).where("n > 1 or n_viral_a > 0"))

    a = _side(on_viral, "a").withColumn("bin", bin_of("us_a"))
    b = _side(on_viral, "b").withColumn("bin", F.explode(F.array(bin_of("us_b") - 1, bin_of("us_b"), bin_of("us_b") + 1)))
    return (pairs.join(a, "author_id_a", "left").join(b, ["author_id_b", "bin"], "left")
            .groupBy("author_id_a", "author_id_b", "n", "n_least").agg(F.max(near.cast("int")).alias("more"))
            .select(F.least("author_id_a", "author_id_b").alias("author_a"), F.greatest("author_id_a", "author_id_b").alias("author_b"),
                    (F.col("n") + F.coalesce("more", F.lit(0))).alias("n_posts"), "n_least")
            .where("n_posts > 1").select("author_a", "author_b", "n_posts", (F.col("n_posts") / F.col("n_least")).alias("overlap")))
