"""Cascades of reposts and replies, traced back to the posts that started them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def posts_below_roots(post_refs: DataFrame, folder: str) -> DataFrame:
    """``(post_id, kind, top, depth)``: the first post of every post's chain and the steps to it.

    Every round doubles how far each post looks up: it takes over where the post it has reached looks.
    So chains of any length end after as many rounds as their length has binary digits. Each round
    writes the posts still on their way to a table in the new folder ``folder``. Chains that run into a
    loop have no first post: once a round brings no chain to its end, only those are left, and they
    are dropped.
    """
    spark = post_refs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    refs = post_refs.where("ref_post_id is not null").select("post_id", "kind", F.col("ref_post_id").alias("top")).distinct()
    parents = refs.select(F.col("post_id").alias("top"), F.lit(False).alias("ended")).distinct()
    current = written(refs.join(parents, "top", "left")
                      .select("post_id", "kind", "top", F.lit(1).cast("long").alias("depth"),
                              F.coalesce("ended", F.lit(True)).alias("ended")), "0")
    done, rounds = current.where("ended"), 0
    reached = done
    while not reached.isEmpty():
        ahead = done.union(current.where("not ended")).select(
            F.col("post_id").alias("top"), F.col("top").alias("next_top"), F.col("depth").alias("more"), F.col("ended").alias("next_ended"))
        rounds += 1
        current = written(current.where("not ended").join(ahead, "top")
                          .select("post_id", "kind", F.col("next_top").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
                                  F.col("next_ended").alias("ended")), str(rounds))
        reached = current.where("ended")
        done = done.union(reached)
    return done.drop("ended")


def post_cascades(posts: DataFrame, post_refs: DataFrame, folder: str) -> DataFrame:
    """``(root_post_id, n_posts, n_reposts, max_depth, n_authors)``: size, depth and reach of the cascade
    below every post that others repost or answer. ``folder`` is a new folder for intermediate tables."""
    below = posts_below_roots(post_refs, folder)
    sizes = below.groupBy("top").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count(F.when(F.col("kind") == "repost", 1)).alias("n_reposts"),
        F.max("depth").alias("max_depth"))
    authors = (posts.select("post_id", "author_id").join(below.select("post_id", "top"), "post_id")
               .select("top", "author_id").distinct().groupBy("top").agg(F.count("author_id").alias("n_authors")))
    return (sizes.join(authors, "top", "left")
            .select(F.col("top").alias("root_post_id"), "n_posts", "n_reposts", "max_depth",
                    F.coalesce("n_authors", F.lit(0)).cast("long").alias("n_authors")))
