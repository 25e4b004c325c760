"""Near-duplicate detection by MinHash signatures of word shingles, confirmed on the full shingle sets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import cut_lineage
from tagpulse.llm.graph import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 85
BANDS, BAND_ROWS = 30, 5
MINIMA = BANDS * BAND_ROWS
#: Members of a list that one task compares with each other.
BLOCK = 512

_DRAW = np.random.default_rng(20)
#: The universal hash functions ``factor * x + shift`` modulo 2^32, one for each minimum.
FACTORS = _DRAW.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
SHIFTS = _DRAW.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def shingle_set(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the different shingles of a UTF-8 text, letters A-Z in lower case.

    A text with fewer words is one shingle as a whole; without words the set is empty. Words are hashed
    once, and a shingle's hash is a sum of its words' hashes, each times a factor for its place.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    words = min(words, len(tokens))
    digest = xxhash.xxh3_64_intdigest
    hashed = np.fromiter(map(digest, tokens), np.uint64, len(tokens))
    total = np.full(len(tokens) - words + 1, digest(b"%d" % words), np.uint64)
    for place in range(words):
        total += hashed[place:len(tokens) - words + 1 + place] * np.uint64(digest(b"place%d" % place) | 1)
    total ^= total >> np.uint64(32)
    total *= np.uint64(0x9E3779B97F4A7C15)
    total = np.sort(total ^ (total >> np.uint64(29)))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a shingle set that isn't empty."""
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    narrow = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(narrow), 1024):
        hashed = narrow[at:at + 1024, None] * FACTORS
        hashed += SHIFTS
        np.minimum(low, hashed.min(axis=0), out=low)
    return low


def _signatures(words: int):
    @F.pandas_udf("n long, digest binary, keys array<long>")
    def signed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, words)
            if not len(shingles):
                rows.append((0, None, None))
                continue
            minima = signature(shingles)
            # The band is the key's highest bits, so a list belongs to one band.
            keys = [xxhash.xxh3_64_intdigest(band) >> 6 | at << 58 for at, band in enumerate(minima.reshape(BANDS, BAND_ROWS))]
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles), keys))
        return pd.DataFrame(rows, columns=["n", "digest", "keys"])
    return signed


def _shingles(words: int):
    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, words).tobytes() for text in texts])
    return shingles


def _common(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """The size of the intersection of each two sets, from products of slices of their membership matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    inside = shared[place]
    owner, column = owner[inside], column[place[inside]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, [start, start + columns])
        member = np.zeros((len(sets), column[b - 1] + 1 - start), np.float32)
        member[owner[a:b], column[a:b] - start] = 1
        total += member @ member.T
    return total


def similar(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Which two of some sets, none of them empty, have at least ``min_percent`` of their union in common.

    Signatures come first: sets of the wanted similarity agree in that share of their minima, less five
    standard deviations at most. Only sets with such a partner are compared as a whole.
    """
    agree = np.zeros((len(sets), len(sets)), np.uint8)
    minima, width = np.stack([signature(s) for s in sets], axis=1), max(1, 500_000 // len(sets) ** 2)
    for at in range(0, MINIMA, width):
        part = minima[at:at + width]
        agree += (part[:, :, None] == part[:, None, :]).sum(axis=0, dtype=np.uint8)
    share = min_percent / 100
    linked = agree >= MINIMA * share - 5 * (MINIMA * share * (1 - share)) ** 0.5
    np.fill_diagonal(linked, False)
    rows = np.flatnonzero(linked.any(axis=1))
    if len(rows):
        common, size = _common([sets[i] for i in rows]), np.array([len(sets[i]) for i in rows])
        linked[np.ix_(rows, rows)] &= 100 * common >= min_percent * (size[:, None] + size - common)
    return linked


def _star_links(min_percent: int):
    def stars(members: pa.Table) -> pa.Table:
        nodes, low = members["node"].to_numpy(), np.arange(len(members))
        sets = [np.frombuffer(s, np.uint64) for s in members["shingles"].to_pylist()]
        linked = similar(sets, min_percent) | np.eye(len(sets), dtype=bool)
        while True:  # Each node takes over the smallest place that its neighbours have reached.
            lower = np.where(linked, low, len(low)).min(axis=1)
            if (lower == low).all():
                break
            low = lower
        moved = low != np.arange(len(low))
        return pa.table({"a": nodes[moved], "b": nodes[low[moved]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    return stars


def _block(name: str, blocks: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(name)), F.col(blocks))


def links(nodes: DataFrame, texts: DataFrame, words: int, min_percent: int, block: int = BLOCK) -> DataFrame:
    """Links a, b that join all nodes with at least ``min_percent`` of their shingles in common.

    ``nodes`` has node and keys for each different set, ``texts`` has node and text. Nodes with an
    equal band meet in a list; lists with the same nodes count once. A list of up to ``block`` nodes is compared
    by one task, which returns no pairs, only one link from each node to the first one it is joined with.

    Longer lists are cut into blocks, and each block is compared with itself and with the first one. That joins
    large groups of near copies at a cost that grows with the list. Whatever is still apart from the list's
    largest part is then compared with the whole list, block by block.
    """
    entries = nodes.select("node", F.explode("keys").alias("key"))
    lists = (entries.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
             .filter("size > 1").groupBy("size", "x", "y").agg(F.min("key").alias("key")))
    entries = cut_lineage(entries.join(lists.select("key", "size"), "key")
                          .withColumn("blocks", F.ceil(F.col("size") / block)).drop("size"))
    listed = (texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
              .join(entries.select("node").distinct(), "node", "left_semi").distinct())
    sets = cut_lineage(listed.select("node", _shingles(words)(F.col("text").cast("binary")).alias("shingles")))

    def compared(groups: DataFrame) -> DataFrame:
        return (groups.join(sets, "node").groupBy("key", "left", "right")
                .applyInArrow(_star_links(min_percent), "a long, b long"))

    own = _block("own", "blocks")
    every = F.when(own == 0, F.sequence(F.lit(0).cast("long"), F.greatest(F.col("blocks") - 1, F.lit(0)))).otherwise(F.array(own))
    found = cut_lineage(compared(entries.select("key", "node", F.explode(every).alias("left"), F.lit(0).alias("right"))))
    long = entries.filter("blocks > 1")
    if long.isEmpty():
        return found
    parts = (long.join(connected_components(found).withColumnRenamed("component", "part"), "node", "left")
             .withColumn("part", F.coalesce("part", "node")))
    sizes = parts.groupBy("key", "part").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("size", "part")).alias("top"), F.sum("size").alias("total"))
    largest = (largest.filter("top.size < total")
               .select("key", "top.part", F.ceil((F.col("total") - F.col("top.size")) / block).alias("rest_blocks")))
    parts = cut_lineage(parts.join(largest.withColumnRenamed("part", "top"), "key"))
    to = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    rest = parts.filter("part <> top").select("key", "node", _block("rest", "rest_blocks").alias("left"), F.explode(to("blocks")).alias("right"))
    whole = parts.select("key", "node", F.explode(to("rest_blocks")).alias("left"), own.alias("right"))
    return found.union(compared(rest.union(whole)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    min_percent: int = MIN_PERCENT, block: int = BLOCK) -> DataFrame:
    """Each row's group of near duplicates: doc_id, n_shingles, component_id, kept.

    Rows are linked when their sets of different word shingles have at least ``min_percent`` percent of their
    union in common; a group is all that links can reach, named by its smallest id, whose row is kept. Two texts
    at the limit of 85 % share none of the 30 bands, and are missed, once in 40 million cases.

    Texts without words (null, empty, blank) are linked with nothing. Rows with the same id count as one
    document with the links of each; if it is its group's first, all of them are kept. Rows without an id are in
    the group of an equal text that has one, or else have a null group, and are not kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    marked = cut_lineage(texts.select("doc_id", _signatures(words)(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*"))
    first = marked.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node")).filter("node is not null")
    first = cut_lineage(first)
    nodes = (marked.withColumnRenamed("doc_id", "node").join(first, ["node", "digest"], "left_semi")
             .select("node", "keys"))
    found = links(nodes, texts.withColumnRenamed("doc_id", "node"), words, min_percent, block)
    groups = first.join(connected_components(found), "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (marked.select("doc_id", F.col("n").alias("n_shingles"), "digest").join(groups, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")))
