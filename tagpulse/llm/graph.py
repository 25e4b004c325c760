"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import cut_lineage


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns node, component.

    ``links`` has the columns a and b (long). Null ends and links of a node to itself are ignored; a
    node without any other link is absent. Alternates two steps until nothing changes: every node hands
    its larger neighbours to its smallest one, then its smaller neighbours. Both keep the components as
    they are and leave a star around each component's smallest node after a number of rounds that grows
    with the logarithm of the longest path. Minima are combined before the shuffle, and every round is
    checkpointed.
    """
    links = (links.filter("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = cut_lineage(links)
    before = _fingerprint(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        upward = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        upward = cut_lineage(upward.distinct())
        low = upward.groupBy("a").agg(F.min("b").alias("low"))
        links = (upward.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).distinct())
        links = cut_lineage(links)
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return (links.union(links.select("b", "b").distinct())
            .select(F.col("a").alias("node"), F.col("b").alias("component")))
