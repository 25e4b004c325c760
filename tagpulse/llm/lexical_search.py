"""Ranked lexical search: hashed max-sketches of documents bound every score, and only promising texts are scored.

A document's score for a query is the sum of ``weight(term) * impact(term, document)`` over the query's terms,
where impacts saturate with the term's occurrences and fall with the document's length. All of it is integer
arithmetic, so ranks never depend on the order of additions.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Coordinates of a sketch.
WIDTH = 4096
#: Terms are runs of ASCII letters, ASCII digits and any characters beyond ASCII; A-Z count as a-z.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in their order; null has none."""
    return (text or b"").translate(_LETTERS).split()


def weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def relative_length(length: int, documents: int, all_terms: int) -> int:
    """The length of a document of ``length`` terms, of which 90 in 100 parts follow its ratio to the average one."""
    return 10 + 90 * length * documents // all_terms


def impact(count: int | np.ndarray, relative: int) -> int | np.ndarray:
    """The impact of a term that occurs ``count`` times in a document of that relative length."""
    return 1_000_000_000 * count // (1000 * count + 8 * relative)


def coordinates(terms: Iterable[bytes], count: int) -> np.ndarray:
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, count) % WIDTH).astype(np.int64)


def _column(batch: pa.RecordBatch, name: str) -> list:
    return batch.column(batch.schema.get_field_index(name)).to_pylist()


def corpus_statistics(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """The documents with a term, all their terms with repeats, and how many documents hold each of ``terms``."""
    known = {term: at for at, term in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, length, holding = 0, 0, np.zeros(len(known), np.int64)
        for batch in batches:
            for text in _column(batch, "text"):
                found = terms_of(text)
                documents += bool(found)
                length += len(found)
                holding[[known[term] for term in known.keys() & set(found)]] += 1
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *at.tolist()], pa.int64()),
                                          pa.array([documents, length, *holding[at].tolist()], pa.int64())], ["at", "n"])

    total = {r["at"]: r["n"] for r in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()}
    return total.get(-2, 0), total.get(-1, 0), {term: total.get(at, 0) for term, at in known.items()}


@dataclass
class Queries:
    """A batch of queries, prepared for lookups in sketches."""

    ids: list[int]
    #: The weight of each term of each query.
    weights: list[dict[bytes, int]]
    documents: int
    all_terms: int

    def __post_init__(self) -> None:
        """``lookup[i, q]`` sums the weights of query q's terms that fall on coordinate ``used[i]``."""
        used = np.unique(np.concatenate([coordinates(terms, len(terms)) for terms in self.weights]))
        self.column = np.full(WIDTH, len(used))
        self.column[used] = np.arange(len(used))
        self.lookup = np.zeros((len(used), len(self.ids)))
        for query, terms in enumerate(self.weights):
            np.add.at(self.lookup[:, query], self.column[coordinates(terms, len(terms))], list(terms.values()))

    def sketches(self, counted: list[Counter], relative: list[int]) -> np.ndarray:
        """Each document's largest impact on each coordinate that a query looks up."""
        out = np.zeros((len(counted), len(self.lookup) + 1))
        for row, counts, length in zip(out, counted, relative):
            at = self.column[coordinates(counts, len(counts))]
            np.maximum.at(row, at, impact(np.fromiter(counts.values(), np.int64, len(counts)), length))
        return out[:, :-1]

    def score(self, query: int, counts: Counter, relative: int) -> int:
        weights = self.weights[query]
        return sum([weights[term] * impact(counts[term], relative) for term in weights.keys() & counts.keys()])


def _best_of(queries: Queries, k: int, group: int = 256):
    """Each task's best ``k`` documents for each query.

    A sketch's largest impacts are at least those of the terms themselves, so the sum that a query looks up
    is never below its score. Documents are scored exactly in descending order of that bound, until it
    falls below the ``k``-th best score that the task has found so far.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries.ids]
        for batch in batches:
            for start in range(0, len(batch), group):
                part = batch.slice(start, group)
                ids, texts = _column(part, "doc_id"), _column(part, "text")
                found = [terms_of(text) for text in texts]
                counted = [Counter(f) for f in found]
                relative = [relative_length(len(f), queries.documents, queries.all_terms) for f in found]
                bounds = queries.sketches(counted, relative) @ queries.lookup
                for query, mine in enumerate(best):
                    bound = bounds[:, query]
                    floor = mine[0][0] if len(mine) == k else 1
                    likely = np.flatnonzero(bound >= floor)
                    for doc in likely[np.argsort(-bound[likely], kind="stable")].tolist():
                        if len(mine) == k and bound[doc] < mine[0][0]:
                            break
                        entry = queries.score(query, counted[doc], relative[doc]), -ids[doc]
                        if entry[0] > 0:
                            (heapq.heappush if len(mine) < k else heapq.heappushpop)(mine, entry)
        rows = [(queries.ids[query], -doc, score) for query, mine in enumerate(best) for score, doc in mine]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))],
                                         ["item_id", "doc_id", "score"])
    return search


def lexical_search(docs: DataFrame, items: DataFrame, k: int = 10, batch_items: int = 2000, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: item_id, rank, doc_id, score.

    Equal scores rank by ascending id. Items are taken ``batch_items`` at a time, and each batch reads the documents
    twice: once for the statistics of its terms, once for the search, which shuffles only the best of each task.

    Null and empty texts have no terms: such documents count in no statistic, and such items give no rows.
    Items with the same id are one item with the terms of all. Rows without an id take no part; repeated
    documents rank as often as they occur. Empty tables give no rows.
    """
    docs = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    items = items.filter(F.col(item_col).isNotNull()).select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("binary").alias("text"))
    batches = max(1, -(-items.select("item_id").distinct().count() // batch_items))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for batch in range(batches):
        asked: dict[int, set[bytes]] = {}
        for row in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(batches)) == batch).toLocalIterator():
            asked.setdefault(row["item_id"], set()).update(terms_of(row["text"] and bytes(row["text"])))
        documents, all_terms, holding = corpus_statistics(docs, sorted(set().union(*asked.values())))
        if not any(holding.values()):
            continue
        queries = Queries(list(asked), [{t: weight(documents, holding[t]) for t in sorted(terms) if holding[t]} for terms in asked.values()],
                          documents, all_terms)
        found = found.union(docs.mapInArrow(_best_of(queries, k), found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
