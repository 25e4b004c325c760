"""Approximate nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
PARTS = 8
#: Number of set bits of each byte, and the bits in which two bytes differ.
DIFFER = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


@dataclass
class BinaryCoder:
    """A learned rotation; the signs of a rotated vector are its code of 64 bits, as 8 bytes."""

    rotation: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, rounds: int = 30, seed: int = 7) -> BinaryCoder:
        """Rotates the principal axes of the sample so that signs lose as little as possible (iterative quantisation).

        Vectors of fewer than 64 components are padded with zeros; of longer ones, the 64 strongest axes count.
        """
        dims = sample.shape[1]
        sample = np.pad(sample, ((0, 0), (0, max(0, BITS - dims))))
        axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :BITS]
        points = sample @ axes
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(BITS, BITS)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(points @ turn > 0, 1.0, -1.0).T @ points)
            turn = (left @ right).T
        return cls((axes @ turn)[:dims])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.rotation > 0, axis=1)


class CodeIndex:
    """The codes of one block of rows, indexed by each of their 8 bytes."""

    def __init__(self, codes: np.ndarray, radius: int):
        """Differing bits spread over 8 parts: with ``radius = 8 * s + r``, one of the first r + 1 parts
        differs in at most s bits, or one of the others in at most s - 1. ``reach[part][value]`` marks the
        rows whose part is that near to the value: the posting lists that a probe of the value opens."""
        self.codes, self.radius = codes, radius
        whole, more = divmod(radius, PARTS)
        self.reach = [(DIFFER <= whole - (part > more))[:, codes[:, part]] for part in range(PARTS)]

    def within(self, queries: np.ndarray) -> np.ndarray:
        """For each query and row, whether the codes differ in at most ``radius`` bits."""
        found = np.zeros((len(queries), len(self.codes)), bool)
        for part in range(PARTS):
            found |= self.reach[part][queries[:, part]]
        return found & (self._apart(queries) <= self.radius)

    def _apart(self, queries: np.ndarray) -> np.ndarray:
        return np.bitwise_count(queries.view(np.uint64) ^ self.codes.view(np.uint64).T)

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query and row, whether the row's code is among the ``k`` nearest ones; ties at the last place count."""
        apart = self._apart(queries)
        return apart <= np.partition(apart, min(k, len(self.codes)) - 1, axis=1)[:, min(k, len(self.codes)) - 1, None]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and vector (doubles) of the rows that take part: no null, non-finite or only zero components."""
    vector = F.col("vector")
    return (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                    & F.exists(vector, lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, radius: int = 30, id_col: str = "vec_id",
                       vector_col: str = "embedding", sample_rows: int = 20_000, block_rows: int = 4096) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query: query_id, rank, vec_id, score.

    The coder learns from at most ``sample_rows`` vectors; every row is coded and indexed. Blocks of queries
    meet blocks of ``block_rows`` rows. In each, probing the byte index retrieves every row whose code is
    within ``radius`` bits of the query's, retrieved rows are ranked by their original components in double
    precision, and the best ``k`` of each block meet in a ranking per query. Where a query finds too few rows
    of a block, its radius grows until it has ``k``; so it gets ``k`` neighbours, or all if there are fewer.

    A query is not its own neighbour (equal ids); ties go to the smaller id. Vectors that `usable` refuses,
    or whose length isn't the most frequent one of the sample, take no part. An empty table gives no rows.
    """
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    schema = "query_id long, vec_id long, score double"
    sample = [r["vector"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toLocalIterator()]
    if not sample:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths, counts = np.unique([len(v) for v in sample], return_counts=True)
    dims = int(lengths[counts.argmax()])
    coder = BinaryCoder.learn(np.array([v for v in sample if len(v) == dims]))
    rows, asked = rows.filter(F.size("vector") == dims), asked.filter(F.size("vector") == dims)
    row_blocks = max(1, -(-rows.count() // block_rows))
    query_blocks = max(1, -(-asked.count() // block_rows))
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = rows.select("vec_id", "vector", own(row_blocks).alias("rb"), every(query_blocks).alias("qb"))
    asked = asked.select("vec_id", "vector", own(query_blocks).alias("qb"), every(row_blocks).alias("rb"))

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        out = [], [], []
        if len(block) and len(wanted):
            ids, x = block["vec_id"].to_numpy(), _matrix(block["vector"])
            query_ids, q = wanted["vec_id"].to_numpy(), _matrix(wanted["vector"])
            index, codes = CodeIndex(coder.encode(x), radius), coder.encode(q)
            for at in range(0, len(q), 256):
                part = slice(at, at + 256)
                near = index.within(codes[part])
                few = near.sum(axis=1) <= k
                if few.any():
                    near[few] |= index.nearest(codes[part][few], k + 1)
                near &= query_ids[part, None] != ids
                score = np.where(near, q[part] @ x.T, -np.inf)
                least = np.partition(score, -k, axis=1)[:, -k] if k < len(x) else np.full(len(score), -np.inf)
                for i, floor in enumerate(least):
                    # Products of a matrix may differ in the last bits: rows close to the k-th are ranked by exact ones.
                    best = np.flatnonzero((score[i] >= floor - 1e-9 * abs(floor)) & near[i]) if floor > -np.inf else np.flatnonzero(near[i])
                    exact = (x[best] * q[at + i]).sum(axis=1)
                    order = np.lexsort((ids[best], -exact))[:k]
                    out[0].append(np.full(len(order), query_ids[at + i]))
                    out[1].append(ids[best][order])
                    out[2].append(exact[order])
        types = pa.int64(), pa.int64(), pa.float64()
        return pa.table([pa.array(np.concatenate(c) if c else [], t) for c, t in zip(out, types)],
                        names=["query_id", "vec_id", "score"])

    found = rows.groupBy("rb", "qb").cogroup(asked.groupBy("rb", "qb")).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
