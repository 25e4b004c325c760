"""The posts table that dashboards read: clean posts with their hashtags, tracked terms and references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.tags import hashtags, words
from tagpulse.operators.feed import ingest_posts


def mentioned_terms(posts: DataFrame, track_terms: DataFrame) -> DataFrame:
    """``(post_id, term_ids)`` of posts with a term: the terms of which the text has every word, ascending."""
    term_words = track_terms.select("term_id", words("term").alias("w")).select("term_id", F.size("w").alias("k"), F.explode("w").alias("word"))
    post_words = posts.select("post_id", F.explode(words("text")).alias("word"))
    return (post_words.join(term_words, "word").groupBy("post_id", "term_id", "k").agg(F.count(F.lit(1)).alias("met"))
            .where("met = k").groupBy("post_id").agg(F.sort_array(F.collect_list("term_id")).alias("term_ids")))


def enriched_posts(landed: DataFrame, post_refs: DataFrame, track_terms: DataFrame) -> DataFrame:
    """One row per post with a valid delivery: its text's hashtags and tracked terms, what it reposts or answers
    (``kind``, ``ref_post_id``), and how often it was reposted and answered.

    Landing the same rows again changes nothing.
    """
    posts = ingest_posts(landed)
    refs = post_refs.groupBy("post_id").agg(F.min(F.struct("kind", "ref_post_id")).alias("r")).select("post_id", "r.*")
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    passed_on = (refs.where("ref_post_id is not null").groupBy(F.col("ref_post_id").alias("post_id"))
                 .agg(count("repost").alias("n_reposts"), count("reply").alias("n_replies")))
    return (posts.join(mentioned_terms(posts, track_terms), "post_id", "left").join(refs, "post_id", "left").join(passed_on, "post_id", "left")
            .select("post_id", "ts", "author_id", "lang", "text", hashtags("text").alias("tags"),
                    F.coalesce("term_ids", F.array().cast("array<bigint>")).alias("term_ids"), "kind", "ref_post_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_reposts", "n_replies")]))
