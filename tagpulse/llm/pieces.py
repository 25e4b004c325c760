"""SentencePiece encoding by unigram Viterbi search, and decoding."""

from __future__ import annotations

import math
import re
from array import array
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Stands for the white-space marker inside this module; UTF-8 has no such byte, so texts can hold the marker's own character.
SPACE = b"\xff"
#: A run of spaces and what follows up to the next one. No piece reaches across.
CHUNK = re.compile(" +[^ ]*")
#: Characters of a chunk up to which many are searched at once, and their ids kept.
SHORT = 48
#: What a character without a piece costs beyond the worst piece.
UNKNOWN_COST = 10.0
#: Chunks whose ids a worker keeps before it starts anew, and characters of the texts that are cut together.
KEPT_CHUNKS = 200_000
GROUP_CHARS = 1_000_000
#: Texts of a column that are held as strings at once.
HELD_TEXTS = 256


def double_array(keys: dict[bytes, int]) -> tuple[list[int], list[int], list[int]]:
    """A trie of the keys in two arrays, and the value of each of its nodes or -1.

    The child of node n by byte b is ``base[n] + b`` if ``check`` names n there. The root is node 0.
    """
    tree: dict = {}
    for key, value in keys.items():
        node = tree
        for byte in key:
            node = node.setdefault(byte, {})
        node[-1] = value
    base, check, values = [0] + [-1] * 256, [0] + [-1] * 256, [-1] * 257
    free = wide = 257  # every byte can have its child from here on
    queue = [(0, tree)]
    for at, children in queue:
        values[at] = children.pop(-1, -1)
        if not children:
            continue
        labels = sorted(children)
        while free < len(check) and check[free] >= 0:
            free += 1
        # Single children fill gaps. Others search from a mark that moves on after failures, so building stays linear.
        start = first = (free if len(labels) == 1 else wide) - labels[0]
        while any(start + b < len(check) and check[start + b] >= 0 for b in labels):
            start += 1
        if len(labels) > 1 and start - first > 20:
            wide = start + labels[0] - 10
        more = start + labels[-1] + 1 - len(check)
        if more > 0:
            base += [0] * more
            check += [-1] * more
            values += [-1] * more
        base[at] = start
        for b in labels:
            check[start + b] = at
            queue.append((start + b, children[b]))
    return base, check, values


@dataclass
class PieceModel:
    """Pieces with log scores. A piece is bytes; ``byte_ids`` are the pieces of single bytes for the fallback."""

    pieces: list[bytes]
    scores: list[float]
    byte_ids: list[int]
    searchable: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str, ranked: bool) -> PieceModel:
        """Reads a public SentencePiece model with byte fallback.

        Unigram models hold log probabilities. Models made by merging hold minus the rank instead
        (``ranked``); a piece's log score is then that of Zipf's law for its rank.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, scores, byte_ids, searchable = [], [], [0] * 256, {}
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                piece = bytes([int(name[3:5], 16)])
                byte_ids[piece[0]] = i
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                piece = b""
            else:
                piece = name.encode().replace("▁".encode(), SPACE)
                searchable[piece] = i
            pieces.append(piece)
            scores.append(-math.log(2 - model.get_score(i)) if ranked else model.get_score(i))
        return cls(pieces, scores, byte_ids, searchable)

    def __post_init__(self):
        if any(SPACE in p.lstrip(SPACE) for p in self.searchable):
            raise ValueError("a piece reaches across a space")
        used = list(self.searchable.values())
        scale = math.log(sum(math.exp(self.scores[i]) for i in used)) if used else 0.0
        self.log_scores = [s - scale for s in self.scores]
        self.unknown = min((self.log_scores[i] for i in used), default=0.0) - UNKNOWN_COST
        arrays = double_array(self.searchable)
        # Padding lets a lookup run past the last node.
        self.base, self.check, self.values = (np.array(x + [-1] * 256, dtype=np.int32) for x in arrays)
        self.plain = tuple(array("i", x.tobytes()) for x in (self.base, self.check, self.values))
        self.known: dict[str, bytes] = {}

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def best(self, chunks: list[bytes]) -> list[bytes]:
        """For each chunk, the ids (32 bits each) of the segmentation with the highest sum of scores; ties go to the longer last piece.

        All chunks walk the trie together: from every place that a segmentation reaches, one byte at a time.
        A character may also stand without a piece; its bytes are then pieces of their own.
        """
        size, count = max(map(len, chunks)), len(chunks)
        lengths = np.array([len(c) for c in chunks])
        text = np.frombuffer(b"".join(c.ljust(size, b"\0") for c in chunks), np.uint8).reshape(count, size).astype(np.int32)
        scores = np.append(self.log_scores, 0.0)
        total = np.full((size + 5, count), -np.inf)
        total[0] = 0
        came, by = np.zeros((size + 5, count), np.int32), np.full((size + 5, count), -1, np.int32)
        for start in range(size):
            rows = np.flatnonzero((total[start] > -np.inf) & (lengths > start))
            lead = text[rows, start]
            width = 1 + np.where(lead == SPACE[0], 0, (lead >= 0xC0).astype(int) + (lead >= 0xE0) + (lead >= 0xF0))
            node, end = np.zeros(len(rows), np.int32), start
            walking = rows
            while len(walking):
                child = self.base[node] + text[walking, end]
                on = (self.check[child] == node) & (child > 0)
                walking, node, end = walking[on], child[on], end + 1
                piece = self.values[node]
                score = np.where(piece >= 0, total[start, walking] + scores[piece], -np.inf)
                better = score > total[end, walking]
                at = walking[better]
                total[end, at], came[end, at], by[end, at] = score[better], start, piece[better]
                on = lengths[walking] > end
                walking, node = walking[on], node[on]
            better = total[start, rows] + self.unknown > total[start + width, rows]
            at, to = rows[better], (start + width)[better]
            total[to, at], came[to, at], by[to, at] = total[start, at] + self.unknown, start, -1
        found = []
        for at in range(0, count, 512):  # lists of numbers take much more memory than arrays
            part = slice(at, at + 512)
            found += map(self._ids, chunks[part], came[:, part].T.tolist(), by[:, part].T.tolist())
        return found

    def best_of_long(self, chunk: bytes) -> bytes:
        """The same as `best` for one chunk, place by place; for texts without spaces, where a chunk is a whole text."""
        base, check, values = self.plain
        scores, size = self.log_scores, len(chunk)
        total = array("d", [-math.inf]) * (size + 5)
        total[0] = 0.0
        came, by = array("i", [0]) * (size + 5), array("i", [-1]) * (size + 5)
        for start in range(size):
            reached = total[start]
            if reached == -math.inf:
                continue
            node, end = 0, start
            while end < size:
                child = base[node] + chunk[end]
                if child <= 0 or check[child] != node:
                    break
                node, end = child, end + 1
                piece = values[node]
                if piece >= 0 and reached + scores[piece] > total[end]:
                    total[end], came[end], by[end] = reached + scores[piece], start, piece
            lead = chunk[start]
            end = start + 1 + (0 if lead == SPACE[0] else (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0))
            if reached + self.unknown > total[end]:
                total[end], came[end], by[end] = reached + self.unknown, start, -1
        return self._ids(chunk, came, by)

    def _ids(self, chunk: bytes, starts, pieces) -> bytes:
        """The ids on the way back from a chunk's end, given where each place's last piece starts and which it is."""
        ids, end = [], len(chunk)
        while end:
            start, piece = starts[end], pieces[end]
            ids += [piece] if piece >= 0 else [
                self.searchable[SPACE] if b == SPACE[0] else self.byte_ids[b] for b in reversed(chunk[start:end])]
            end = start
        return array("i", reversed(ids)).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, with the marker of white space before it; none for an empty or null text.

        Texts are cut in groups of about `GROUP_CHARS`, so that memory does not grow with their number.
        """
        found, group, size = [], [], 0
        for text in texts:
            group.append(text)
            size += len(text or "")
            if size >= GROUP_CHARS:
                found += self._encoded(group)
                group, size = [], 0
        return found + self._encoded(group)

    def _encoded(self, texts: list[str | None]) -> list[np.ndarray]:
        known = self.known
        if len(known) > KEPT_CHUNKS:
            known.clear()
        # The usual text has single spaces only; its chunks are known by what follows the space.
        cut = [[] if not t else CHUNK.findall(" " + t) if "  " in t or t[0] == " " else t.split(" ") for t in texts]
        marked = lambda c: (c if c[:1] == " " else " " + c).encode().replace(b" ", SPACE)
        new = sorted({c for chunks in cut for c in chunks if c not in known}, key=len)
        short = bisect_right(new, SHORT, key=len)
        for at in range(0, short, 8192):
            part = new[at:min(at + 8192, short)]
            known.update(zip(part, self.best([marked(c) for c in part])))
        known.update((c, self.best_of_long(marked(c))) for c in new[short:])
        found = [np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.int32) for chunks in cut]
        for chunk in new[short:]:
            del known[chunk]
        return found

    def decode(self, ids) -> str:
        """The text of the ids: markers become spaces and the first one is dropped."""
        return b"".join(map(self.pieces.__getitem__, ids)).replace(SPACE, b" ")[1:].decode("utf-8", "replace")


def encoded_column(model: PieceModel, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The ids of each text, and whether decoding them gives it back. Few texts and ids are Python objects at a time."""
    ids, restored = [], []
    for at in range(0, len(texts) or 1, HELD_TEXTS):
        part = texts.slice(at, HELD_TEXTS).to_pylist()
        found = model.encode(part)
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        ids.append(pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *found])))
        restored += [model.decode(i) == (t or "") for i, t in zip(found, part)]
    return pa.concat_arrays(ids), pa.array(restored, pa.bool_())


def piece_columns(spark: SparkSession, model: PieceModel):
    """Three column functions of the model.

    ``encode(text)`` is an array of ids, and ``decode(ids)`` the text. ``encode_and_check(text)`` has the ids and
    whether decoding them gives the text back (``restored``), found in one pass by one worker.

    Decoding an encoded text gives it back exactly, whatever its characters. Null counts as empty. The ids
    are marked as nondeterministic, so that using them twice doesn't encode every text twice.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.encode(texts.tolist()), dtype=object)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([shared.value.decode(i if i is not None else ()) for i in ids], dtype=object)

    @F.arrow_udf("ids array<int>, restored boolean")
    def encode_and_check(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(encoded_column(shared.value, texts), ["ids", "restored"])

    return encode.asNondeterministic(), decode, encode_and_check.asNondeterministic()
