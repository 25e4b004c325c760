"""Influence of accounts: how far posts are passed on, where reposts by influential accounts count more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of an account's influence that its reposts hand on; the rest is spread over all accounts.
HANDED_ON = 0.85


def repost_links(posts: DataFrame, post_refs: DataFrame) -> DataFrame:
    """``(source, target, n)``: how often one author reposted another one's posts.

    A post's author is that of its earliest delivery. Reposts of oneself and posts that never landed
    give no link; repeated rows count once.
    """
    authors = (posts.groupBy("post_id").agg(F.min(F.struct("received_at", "author_id")).alias("r"))
               .select("post_id", "r.author_id"))
    reposts = post_refs.where((F.col("kind") == "repost") & F.col("ref_post_id").isNotNull()).select("post_id", "ref_post_id").distinct()
    return (reposts.join(authors.select("post_id", F.col("author_id").alias("source")), "post_id")
            .join(authors.select(F.col("post_id").alias("ref_post_id"), F.col("author_id").alias("target")), "ref_post_id")
            .where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))


def author_influence(posts: DataFrame, post_refs: DataFrame, folder: str, tolerance: float = 5e-5) -> DataFrame:
    """``(author_id, n_reposted, n_reposts, influence)`` for every author with a repost link.

    Influence is the chance to end at an author by following reposts to the reposted author, with a fresh
    start at a random one in 15 of 100 steps and wherever an author reposts nobody. All influences add up to 1.

    Fresh starts reach every author alike. So the influences are in proportion to ``1 + 0.85 * (what links hand
    on)``, which needs no total over all authors in between. Every round hands on only what arrived in the
    round before: chains of reposts run dry after as many rounds as they are long, and only loops go on. It ends
    once no author gained more than ``tolerance`` of its sum. Each round is a table in the new folder ``folder``.
    """
    spark = posts.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = written(repost_links(posts, post_refs), "links")
    sent = links.groupBy(F.col("source").alias("author_id")).agg(F.sum("n").alias("n_reposts"))
    received = links.groupBy(F.col("target").alias("author_id")).agg(F.sum("n").alias("n_reposted"))
    authors = sent.join(received, "author_id", "full").na.fill(0)
    shares = written(links.join(sent, F.col("source") == F.col("author_id"))
                     .select("source", "target", (HANDED_ON * F.col("n") / F.col("n_reposts")).alias("share")), "shares")

    state = written(authors.withColumn("total", F.lit(1.0)).withColumn("gain", F.lit(1.0)), "round-0")
    rounds = 0
    while not state.where(F.col("gain") > tolerance * F.col("total")).isEmpty():
        rounds += 1
        handed = (shares.join(state.where("gain > 0").select(F.col("author_id").alias("source"), "gain"), "source")
                  .groupBy(F.col("target").alias("author_id")).agg(F.sum(F.col("share") * F.col("gain")).alias("new")))
        gain = F.coalesce("new", F.lit(0.0))
        state = written(state.join(handed, "author_id", "left")
                        .select("author_id", "n_reposts", "n_reposted", (F.col("total") + gain).alias("total"), gain.alias("gain")),
                        f"round-{rounds}")
    whole = state.agg(F.sum("total")).first()[0]
    return state.select("author_id", "n_reposted", "n_reposts", (F.col("total") / F.lit(whole)).alias("influence"))
