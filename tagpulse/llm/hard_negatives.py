"""Hard-negative mining: rows of other labels that score almost as high for an anchor as its positives do.

Candidates lie in Parquet blocks in the order of a Hilbert curve, so that a block holds vectors near to each
other, and each block has a zone map: the smallest and the largest value of every dimension. By interval
arithmetic, an anchor's inner products with the rows of a block lie between two bounds. An anchor reads only the
blocks whose bounds meet one of its windows of wanted scores and can still improve what it found in other blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.common import cut_lineage, shared_folder

#: Components are counted in steps of 1/256.
SCALE = 256
BLOCK_ROWS = 1024
#: The curve runs through the dimensions of largest variance, each cut into 2^7 cells.
CURVE_DIMS, CURVE_BITS = 8, 7
#: Anchors and blocks that one task compares, and the anchors that it compares with a block at once.
PART, CHUNK, SLICE = 32768, 32, 256
LOWEST, HIGHEST = 1 - (1 << 63), (1 << 63) - 1


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point, a row of cell numbers below 2^bits, on the Hilbert curve (Skilling, 2004)."""
    x = list(cells.astype(np.int64).T)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i, axis in enumerate(x):
            upper = axis >> level & 1
            swapped = np.where(upper, 0, (x[0] ^ axis) & below)
            if i:
                x[i] = axis ^ swapped
            x[0] = x[0] ^ np.where(upper, below, swapped)
    gray = np.bitwise_xor.accumulate(np.array(x), axis=0)
    turn = np.bitwise_xor.reduce([(gray[-1] >> level & 1) * ((1 << level) - 1) for level in range(bits)], axis=0)
    place = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in gray ^ turn:
            place = place << 1 | (axis >> level & 1)
    return place


def scaled_rows(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """vec_id, label and vector (whole steps of 1/256) of the rows that take part, one for each id."""
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
                    & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))))
    steps = F.transform("vector", lambda x: F.floor(x * SCALE)).alias("vector")
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", steps)).alias("r")).select("vec_id", "r.label", "r.vector")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _cut(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``rows`` rows; the last one may be smaller."""
    waiting, missing = [], rows
    for batch in batches:
        while len(batch):
            waiting.append(batch.slice(0, missing))
            batch, missing = batch.slice(missing), missing - len(waiting[-1])
            if not missing:
                yield pa.Table.from_batches(waiting)
                waiting, missing = [], rows
    if waiting:
        yield pa.Table.from_batches(waiting)


def write_blocks(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows as a Parquet table with one row for each block: block, ids, labels, vectors, low, high.

    ``low`` and ``high`` are the zone map. The table lies in a new folder below the session's shared one.
    """
    dims = (rows.select(F.posexplode("vector").alias("dim", "x")).groupBy("dim")
            .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.var_pop("x").alias("spread"))
            .orderBy(F.desc("spread"), "dim").limit(CURVE_DIMS).collect())
    chosen, low, high = [r["dim"] for r in dims], *np.array([(r["low"], r["high"]) for r in dims], float).T

    @F.pandas_udf("long")
    def place(vectors: pd.Series) -> pd.Series:
        inside = (np.stack(vectors.to_numpy())[:, chosen] - low) / (high - low + 1)
        return pd.Series(hilbert_place(inside * (1 << CURVE_BITS), CURVE_BITS))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _cut(batches, block_rows):
            x = _matrix(part["vector"])
            columns = part["vec_id"].to_numpy(), part["label"].to_numpy(), x.ravel(), x.min(axis=0), x.max(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([c], pa.list_(pa.int64())) for c in columns],
                                             ["ids", "labels", "vectors", "low", "high"])

    path = f"{shared_folder(rows.sparkSession)}/vector-blocks-{uuid.uuid4().hex}"
    (rows.withColumn("place", place("vector")).repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
     .select("vec_id", "label", "vector")
     .mapInArrow(blocks, "ids array<long>, labels array<long>, vectors array<long>, low array<long>, high array<long>")
     .withColumn("block", F.monotonically_increasing_id()).write.parquet(path))
    return rows.sparkSession.read.parquet(path)


def _windows(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, lowest and highest scores of each anchor's windows; rows are filled up with windows that hold nothing."""
    rows = column.to_pylist()
    width = max(map(len, rows)) // 3
    filled = [row + [0, HIGHEST, LOWEST] * (width - len(row) // 3) for row in rows]
    return tuple(np.array(filled, np.int64).reshape(len(rows), width, 3).transpose(2, 0, 1))


def blocks_to_read(anchors: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each anchor has a window (from ``least`` to ``most``) that a block's scores can meet, and their upper bounds.

    Bounds are widened a little, as sums of large numbers are rounded.
    """
    up, down = np.maximum(anchors, 0).astype(float), np.minimum(anchors, 0).astype(float)
    top, bottom = up @ high.T + down @ low.T, up @ low.T + down @ high.T
    slack = 1 + 1e-9 * np.maximum(abs(top), abs(bottom))
    meets = (least[:, :, None] <= (top + slack)[:, None]) & (most[:, :, None] >= (bottom - slack)[:, None])
    return (meets & (least <= most)[:, :, None]).any(axis=1), top + slack


def _products(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, int]:
    """Exact inner products, in the smallest type that holds them, and a bound that they don't reach."""
    largest = float(abs(a).max()) * float(abs(x).max()) * a.shape[1]
    for kind, bits in ((np.float32, 24), (np.float64, 53)):
        if largest < 1 << bits:
            return a.astype(kind) @ x.T.astype(kind), 1 << bits
    return a @ x.T, HIGHEST


def _best_of_slice(asked: pa.Table, blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], low: np.ndarray, high: np.ndarray,
                   take: int, same_label: bool) -> np.ndarray:
    """anchor_id, key, vec_id and score, one row of the array each, of the ``take`` best rows in each window.

    Once a window has ``take`` rows, only better ones count, so few rows of later blocks are looked at.
    """
    anchors, own, label = _matrix(asked["vector"]), asked["vec_id"].to_numpy(), asked["label"].to_numpy()
    keys, least, most = _windows(asked["windows"])
    reads, top = blocks_to_read(anchors, low, high, least, most)
    width, floor, last = keys.shape[1], least.copy(), np.full(keys.shape, HIGHEST)
    best = np.zeros((3, 0), np.int64)
    for at in np.argsort(-top.max(axis=0), kind="stable"):
        ids, labels, x = blocks[at]
        rows = np.flatnonzero(reads[:, at] & (top[:, at] >= floor.min(axis=1)))
        if not len(rows):
            continue
        scores, bound = _products(anchors[rows], x)
        start, end = (np.clip(v, -bound, bound).astype(scores.dtype)[:, None] for v in (floor[rows].min(axis=1), most[rows].max(axis=1)))
        i, j = np.nonzero((scores >= start) & (scores <= end) & ((labels == label[rows, None]) == same_label))
        score, i, found = scores[i, j].astype(np.int64)[:, None], rows[i], ids[j][:, None]
        better = (score > floor[i]) | (score == floor[i]) & (found <= last[i])
        hit, window = np.nonzero(better & (score <= most[i]) & (found != own[i, None]))
        if not len(hit):
            continue
        best = np.concatenate([best, [i[hit] * width + window, -score[hit, 0], found[hit, 0]]], axis=1)
        best = best[:, np.lexsort(best[::-1])]
        rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        best, rank = best[:, rank < take], rank[rank < take]
        slots, worst, ids = best[:, rank == take - 1]
        floor.flat[slots], last.flat[slots] = -worst, ids
    return np.stack([own[best[0] // width], keys.ravel()[best[0]], best[2], -best[1]])


def _best_rows(take: int, same_label: bool):
    def search(asked: pa.Table, chunk: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if len(asked) and len(chunk):
            lists = [[row.values.to_numpy() for row in chunk[c]] for c in ("ids", "labels", "vectors")]
            blocks = [(ids, labels, x.reshape(len(ids), -1)) for ids, labels, x in zip(*lists)]
            low, high = _matrix(chunk["low"]), _matrix(chunk["high"])
            found += [_best_of_slice(asked.slice(at, SLICE), blocks, low, high, take, same_label) for at in range(0, len(asked), SLICE)]
        return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "key", "vec_id", "score"])
    return search


def _search(index: DataFrame, anchors: DataFrame, take: int, same_label: bool) -> DataFrame:
    """The ``take`` rows with the highest scores in each window of each anchor: anchor_id, key, vec_id, score, rank.

    Every part of the anchors meets every chunk of the blocks in one task, which returns the best rows of that chunk.
    """
    parts, chunks = (max(1, -(-df.count() // size)) for df, size in ((anchors, PART), (index, CHUNK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    asked = anchors.withColumn("part", dealt("vec_id", parts)).withColumn("chunk", every(chunks))
    blocks = index.withColumn("chunk", dealt("block", chunks)).withColumn("part", every(parts))
    found = (asked.groupBy("part", "chunk").cogroup(blocks.groupBy("part", "chunk"))
             .applyInArrow(_best_rows(take, same_label), "anchor_id long, key long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= take)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low_percent: int = 50,
                   high_percent: int = 95, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor's positives are the ``positives`` other rows of its label with the highest inner products, in whole
    steps of 1/256 per component. For each of them follow the ``negatives`` rows of other labels that score
    highest within ``low_percent`` to ``high_percent`` percent of the positive's score. Ties go to the smaller id.

    Rows with a null id, label, vector or component, with an infinite one, with an empty vector, or whose vector
    hasn't the most frequent length take no part. Of rows with equal ids, the smallest label and vector count.
    Scores must fit 64 bits. Empty tables give no rows.
    """
    spark, result = vectors.sparkSession, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = cut_lineage(scaled_rows(vectors, id_col, vector_col, label_col))
    length = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if length is None:
        return spark.createDataFrame([], result)
    rows = rows.filter(F.size("vector") == length["dims"])
    index = write_blocks(rows, block_rows)
    window = lambda key, low, high: F.array(*[c.cast("long") for c in (key, low, high)])
    anchors = rows.join(anchors.select(F.col(id_col).cast("long").alias("vec_id")), "vec_id", "left_semi")

    asked = anchors.withColumn("windows", window(F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
    best = cut_lineage(_search(index, asked, positives, True)
                       .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    bounds = (best.filter("positive_score >= 0").withColumn("low", F.expr(f"({low_percent} * positive_score + 99) div 100"))
              .withColumn("high", F.expr(f"{high_percent} * positive_score div 100")).filter("low <= high")
              .groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.flatten(F.collect_list(window(F.col("positive_id"), F.col("low"), F.col("high")))).alias("windows")))
    found = _search(index, cut_lineage(anchors.join(bounds, "vec_id")), negatives, False)
    return (found.withColumnsRenamed({"key": "positive_id", "vec_id": "negative_id", "score": "negative_score"})
            .join(best, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
