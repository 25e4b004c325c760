"""Near-duplicate detection by the bit distance of SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.common import cut_lineage
from tagpulse.llm.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints in one posting list up to which all of its pairs are compared.
LIST_LIMIT = 256


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, letters A-Z in lower case; 0 without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) < words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
        starts = np.concatenate(([0], ends[:-words])).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[words - 1:] - 1).tolist())]
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.array(hashes[at:at + 65536], dtype="<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and bits, the fingerprint's 64 bits as a signed long, of every row."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), bits(F.col(text_col)).alias("bits"))


def _signed(pattern: int) -> int:
    """The long with the same 64 bits."""
    return pattern - (1 << 64) if pattern >= 1 << 63 else pattern


def links_within(nodes: DataFrame, max_bits: int = MAX_BITS, list_limit: int = LIST_LIMIT) -> DataFrame:
    """Links that join all fingerprints at most ``max_bits`` (an even number up to 6) bits apart.

    ``nodes`` has one row for each fingerprint: bits, and node, its id. Returns the ids a and b.

    The index lists fingerprints by the bytes at their positions. ``max_bits`` differing bits touch at
    most as many of the 8 bytes, so a pair has at least ``8 - max_bits`` positional bytes in common. The
    lists are keyed by that many positions at once: a pair that meets has reached the count, and pairs
    below it are never made. A pair meets once for each such set of its common bytes; only the first set
    counts it, and the bit distance is then verified.

    Lists longer than ``list_limit`` would make pairs with the square of their length. Their fingerprints
    take an exact way without pairs: two of them are within ``max_bits`` just if some pattern lies within
    half that distance of both. Each enumerates the patterns around itself, and those that meet at a
    pattern are linked to their smallest.
    """
    if max_bits not in (0, 2, 4, 6):
        raise ValueError("max_bits is 0, 2, 4 or 6")
    sets = list(combinations(range(8), 8 - max_bits))
    masks = [sum(255 << (8 * p) for p in chosen) for chosen in sets]
    keys = F.array(*[F.struct(F.lit(i).alias("set"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("value"))
                     for i, m in enumerate(masks)])
    lists = nodes.select("bits", "node", F.explode(keys).alias("key")).select("bits", "node", "key.set", "key.value")
    lists = (lists.withColumn("n", F.count("*").over(Window.partitionBy("set", "value"))).filter("n > 1"))
    lists = cut_lineage(lists)

    # Positions before a set's last one that the set leaves out: were one of them common too, an earlier set has the pair.
    earlier = F.array(*[F.array(*[F.lit(_signed(255 << (8 * p))) for p in range(max(chosen)) if p not in chosen])
                        .cast("array<bigint>") for chosen in sets])
    short = (lists.filter(F.col("n") <= list_limit).groupBy("set", "value")
             .agg(F.sort_array(F.collect_list(F.struct("node", "bits"))).alias("members"))
             .withColumn("others", F.element_at(earlier, F.col("set") + 1)))
    short = short.select("members", "others", F.posexplode("members").alias("at", "one"))
    near = F.filter(F.slice("members", F.col("at") + 2, F.size("members")), lambda other: (
        (F.bit_count(other["bits"].bitwiseXOR(F.col("one.bits"))) <= max_bits)
        & F.forall("others", lambda m: other["bits"].bitwiseXOR(F.col("one.bits")).bitwiseAND(m) != 0)))
    pairs = short.select(F.col("one.node").alias("a"), F.explode(near).alias("other")).select("a", F.col("other.node").alias("b"))

    half = max_bits // 2
    flips = [_signed(sum(1 << b for b in chosen)) for k in range(half + 1) for chosen in combinations(range(64), k)]
    long = lists.filter(F.col("n") > list_limit).select("bits", "node").distinct()
    around = long.select("node", F.explode(F.transform(F.lit(np.array(flips, dtype=np.int64)), lambda f: f.bitwiseXOR(F.col("bits")))).alias("pattern"))
    stars = (around.withColumn("low", F.min("node").over(Window.partitionBy("pattern")))
             .filter("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct())
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, list_limit: int = LIST_LIMIT) -> DataFrame:
    """Each row's fingerprint and its group of near duplicates: doc_id, fingerprint, component_id.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits; a group is all that links
    can reach, named by its smallest id. Equal fingerprints are one node of the search, so copies cost
    nothing there. Texts without words (null, empty, blank) have the fingerprint 0 and are linked like any
    other. Repeated ids stay as they are; rows without an id get a group only through rows that have one.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text_col, words))
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("node")).filter("node is not null")
    nodes = cut_lineage(nodes)
    groups = connected_components(links_within(nodes, max_bits, list_limit))
    nodes = (nodes.join(groups, "node", "left")
             .select("bits", F.coalesce("component", "node").alias("component_id")))
    return marked.join(nodes, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
