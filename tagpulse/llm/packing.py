"""Packing of tokenised documents into training sequences of balanced cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.byte_bpe import ByteBpe

#: Tokens that are packed together: what a task holds in memory besides one document.
GROUP_TOKENS = 2_000_000

SCHEMA = ("doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, "
          "`offset` long")


def assign(lengths: np.ndarray, capacity: int = 2048, quadratic: float = 1 / 2048) -> np.ndarray:
    """Places documents of the given token counts: rows of (document, start, length, sequence, offset).

    The cost of a piece of n tokens is ``n + quadratic * n * n``, its linear layers and its attention.
    There are as many sequences of ``capacity`` (a power of two) tokens as the documents fill; the rest
    of fewer tokens is divided among shorter sequences whose lengths are powers of two, so that nothing
    needs padding. Documents of a whole sequence or more fill sequences of their own. What remains of
    them and the other documents follow from the longest to the shortest: each goes to the sequence of
    the lowest cost among those with room for all of it. If there is none, it is cut, and the sequence
    with the most room takes the first part.
    """
    total = int(lengths.sum())
    rest = total % capacity
    room = np.array([capacity] * (total // capacity) + [1 << b for b in range(capacity.bit_length()) if rest >> b & 1][::-1],
                    dtype=np.int64)
    cost, used, placed, next_whole = np.zeros(len(room)), np.zeros(len(room), np.int64), [], 0
    start = np.zeros(len(lengths), np.int64)
    for doc in np.flatnonzero(lengths >= capacity).tolist():
        for _ in range(int(lengths[doc]) // capacity):
            placed.append((doc, start[doc], capacity, next_whole, 0))
            start[doc] += capacity
            next_whole += 1
    room[:next_whole] = 0
    used[:next_whole] = capacity
    left = lengths - start
    for doc in np.argsort(-left, kind="stable").tolist():
        todo = int(left[doc])
        while todo:
            fits = np.flatnonzero(room >= todo)
            to = int(fits[cost[fits].argmin()]) if len(fits) else int(room.argmax())
            n = min(todo, int(room[to]))
            placed.append((doc, start[doc], n, to, used[to]))
            start[doc] += n
            used[to] += n
            room[to] -= n
            cost[to] += n + quadratic * n * n
            todo -= n
    return np.array(placed, dtype=np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: ByteBpe, end_id: int, capacity: int = 2048, id_col: str = "doc_id",
         text_col: str = "text", group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row for each piece of a document: doc_id, start, length, tokens, doc_tokens, sequence_id, offset.

    A document's ids are those of its text and then ``end_id``; null texts are empty, so they are that id
    alone. ``tokens`` holds the piece's ids as little-endian unsigned 32-bit numbers. Each task packs the
    documents it reads in groups of about ``group_tokens`` tokens (`assign`), so nothing is shuffled and
    memory stays bounded; a longer document is a group by itself. Sequence ids are unique, not gapless.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        tokens, ids, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                tokens.append(np.append(shared.value.encode(text.as_py() or ""), np.array([end_id], "<u4")))
                held += len(tokens[-1])
                if held >= group_tokens:
                    yield ids, tokens
                    tokens, ids, held = [], [], 0
        if ids:
            yield ids, tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        for ids, tokens in groups(batches):
            lengths = np.array([len(t) for t in tokens], dtype=np.int64)
            doc, start, length, to, offset = assign(lengths, capacity).T
            for at in range(0, len(doc), 4096):
                part = slice(at, at + 4096)
                pieces = [tokens[d][s:s + n].tobytes() for d, s, n in zip(doc[part], start[part], length[part])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[d] for d in doc[part]], pa.int64()), pa.array(start[part]), pa.array(length[part]),
                    pa.array(pieces, pa.binary()), pa.array(lengths[doc[part]]), pa.array(sequence + to[part]),
                    pa.array(offset[part])],
                    names=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])
            sequence += int(to.max()) + 1

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, SCHEMA)
