"""Language identification by unigram pieces, summed over all ways to cut a word."""

from __future__ import annotations

import base64
import re
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import labelled_sample

WORD = re.compile(r"[^\W\d_]+")
#: Letters of a run that are looked up together. Scores run on from part to part; learning takes each for a word.
PART = 40
#: Probability of a letter that no piece covers.
UNKNOWN = 1e-7
#: Words whose scores a worker keeps before it starts anew.
KEPT_WORDS = 1_000_000
#: Words of a group of texts that are looked up together, and new words that are scored in one step.
GROUP_WORDS = 500_000
SCORED_WORDS = 8192
UNDETERMINED = "und"
#: Odd factor of the hash of letters.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """The runs of letters of a text in lower case. Signs such as ½, ² and ③ match `WORD` but are no letters."""
    words = WORD.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return [part for word in words for part in "".join(c if c.isalpha() else " " for c in word).split()]


def read_pieces(path: str) -> list[str]:
    """The pieces of a public rank file that are letters only, with or without the space that starts a word."""
    pieces = set()
    with open(path, "rb") as f:
        for line in f:
            try:
                piece = base64.b64decode(line.split()[0]).decode("utf-8").lower()
            except (UnicodeDecodeError, IndexError):
                continue
            if piece.removeprefix(" ").isalpha():
                pieces.add(piece)
    return sorted(pieces)


def parts_of(words: list[str]) -> tuple[list[str], np.ndarray]:
    """The words with a space before each, long ones in parts, and the word that each part belongs to."""
    parts, owner = [], []
    for i, word in enumerate(words):
        parts.append(" " + word[:PART])
        parts += [word[at:at + PART] for at in range(PART, len(word), PART)]
        owner += [i] * (len(parts) - len(owner))
    return parts, np.array(owner, dtype=np.int64)


@dataclass
class LanguageModel:
    """Piece probabilities of each language, and the sum over all segmentations of a word under them."""

    pieces: list[str]
    languages: list[str]
    probability: np.ndarray

    def __post_init__(self):
        """Sorts the pieces of each length by a 64-bit polynomial hash, to look up many substrings at once."""
        self.by_length = {}
        for length in sorted({len(p) for p in self.pieces}):
            ids = np.array([i for i, p in enumerate(self.pieces) if len(p) == length])
            codes = np.array([self.pieces[i] for i in ids], dtype=f"<U{length}").view(np.uint32).reshape(len(ids), length)
            hashes = np.zeros(len(ids), np.uint64)
            for column in codes.T:
                hashes = hashes * FACTOR + column
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], ids[order]

    def edges(self, parts: list[str]) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """By end and length of a piece: the parts that have a piece there, and the pieces; the last id is a letter without one."""
        size = max(map(len, parts), default=0)
        if not size:
            return {}
        codes = np.array(parts, dtype=f"<U{size}").view(np.uint32).reshape(len(parts), size).astype(np.uint64)
        lengths = np.array([len(p) for p in parts])
        hashes, found = np.zeros((len(parts), size + 1), np.uint64), {}
        for length in range(1, min(size, max(self.by_length, default=1)) + 1):
            hashes = hashes[:, :-1] * FACTOR + codes[:, length - 1:]
            table, ids = self.by_length.get(length, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
            for start in range(hashes.shape[1]):
                rows = np.flatnonzero(lengths >= start + length)
                piece = np.full(len(rows), len(self.pieces))
                if len(table):
                    at = np.minimum(np.searchsorted(table, hashes[rows, start]), len(table) - 1)
                    piece = np.where(table[at] == hashes[rows, start], ids[at], piece)
                if length > 1:
                    rows, piece = rows[piece < len(self.pieces)], piece[piece < len(self.pieces)]
                if len(rows):
                    found[start + length, length] = rows, piece
        return dict(sorted(found.items()))

    def forward(self, words: list[str], edges=None) -> np.ndarray:
        """Probability of each prefix of each word in each language, over all its segmentations."""
        edges = self.edges(words) if edges is None else edges
        total = np.zeros((max(map(len, words), default=0) + 1, len(words), len(self.languages)))
        total[0] = 1
        for (end, length), (word, piece) in edges.items():
            total[end, word] += total[end - length, word] * self.probability[piece]
        return total

    def log_probability(self, words: list[str]) -> np.ndarray:
        """Natural logarithm of each word's probability in each language."""
        short = [" " + w for w in words if len(w) <= PART]
        total = self.forward(short)[[len(w) for w in short], np.arange(len(short))]
        found = np.zeros((len(words), len(self.languages)))
        found[[len(w) <= PART for w in words]] = np.log(np.maximum(total, 1e-300))
        for i, word in enumerate(words):
            if len(word) > PART:
                found[i] = self.long_log_probability(" " + word)
        return found

    def long_log_probability(self, text: str) -> np.ndarray:
        """The same for one long text: each part goes on from the prefixes that its first pieces can start at."""
        reach = max(self.by_length, default=1)
        starts = range(0, len(text), PART)
        parts = [text[max(0, at - reach):at + PART] for at in starts]
        pieces: list[list[tuple[int, int, int]]] = [[] for _ in parts]
        for (end, length), found in self.edges(parts).items():
            for part, piece in zip(*found):
                pieces[part].append((end, length, piece))
        recent, logarithm = np.ones((1, len(self.languages))), np.zeros(len(self.languages))
        for part, mine in zip(parts, pieces):
            total = np.zeros((len(part) + 1, len(self.languages)))
            total[:len(recent)] = recent
            for end, length, piece in mine:
                if end >= len(recent):
                    total[end] += total[end - length] * self.probability[piece]
            recent = total[-reach - 1:]
            scale = recent.max(axis=0)
            recent, logarithm = recent / scale, logarithm + np.log(scale)
        return logarithm + np.log(np.maximum(recent[-1], 1e-300))

    def blocks(self, words: list[str], weight: np.ndarray) -> list[tuple[list[str], np.ndarray, dict]]:
        """The words' parts in blocks of about one length, with the words' counts and the pieces found in them."""
        parts, owner = parts_of(words)
        order = sorted(range(len(parts)), key=lambda i: len(parts[i]))
        found = []
        for at in range(0, len(order), SCORED_WORDS):
            chosen = order[at:at + SCORED_WORDS]
            block = [parts[i] for i in chosen]
            found.append((block, weight[owner[chosen]], self.edges(block)))
        return found

    def relearned(self, blocks: list[tuple[list[str], np.ndarray, dict]], smooth: float = 0.1) -> LanguageModel:
        """The model after one step of expectation maximisation on `blocks` of words with their counts in each language."""
        counts = np.full_like(self.probability, smooth)
        for words, weight, edges in blocks:
            forward, own = self.forward(words, edges), np.arange(len(words))
            lengths = np.array([len(w) for w in words])
            whole = np.maximum(forward[lengths, own], 1e-300)
            back = np.zeros_like(forward)
            back[lengths, own] = 1
            for (end, length), (word, piece) in reversed(edges.items()):
                through = back[end, word] * self.probability[piece]
                share = forward[end - length, word] * through / whole[word] * weight[word]
                for k in range(len(self.languages)):
                    counts[:, k] += np.bincount(piece, share[:, k], len(counts))
                back[end - length, word] += through
        counts[-1] = 0
        probability = counts / counts.sum(axis=0)
        probability[-1] = UNKNOWN
        return replace(self, probability=probability)


class WordScores:
    """Keeps the scores of words already seen, and scores the new words of many texts at once."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.place: dict[str, int] = {}
        self.table = np.zeros((0, len(model.languages)))

    def add(self, texts: list[list[str]]) -> None:
        """Scores the words that are not known yet. Words of about one length go together, so that few are padded."""
        new = {w for words in texts for w in words if w not in self.place}
        if len(self.place) + len(new) > KEPT_WORDS:
            self.place, self.table = {}, self.table[:0]
            new = {w for words in texts for w in words}
        ordered, size = sorted(new, key=len), len(self.place)
        self.place.update((w, size + i) for i, w in enumerate(ordered))
        if len(self.place) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros((len(self.place), len(self.model.languages)))])
        for at in range(0, len(ordered), SCORED_WORDS):
            part = ordered[at:at + SCORED_WORDS]
            self.table[size + at:size + at + len(part)] = self.model.log_probability(part)

    def judged(self, texts: list[list[str]]) -> list[tuple[str, float]]:
        """The language of each text, given as its words, and the posterior probability."""
        if not self.model.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        self.add(texts)
        found = []
        for words in texts:
            if not words:
                found.append((UNDETERMINED, 0.0))
                continue
            total = self.table[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))].sum(axis=0)
            best = int(total.argmax())
            found.append((self.model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return found


def learn_languages(docs: DataFrame, pieces: list[str], label_col: str = "lang", id_col: str = "doc_id",
                    text_col: str = "text", per_language: int = 400, steps: int = 4,
                    most_words: int = 200_000) -> LanguageModel:
    """Learns piece probabilities from at most ``per_language`` documents of each value of ``label_col``.

    The documents' words are counted by Spark; the ``most_words`` most frequent of this bounded sample are
    what expectation maximisation sees. Without labelled words, the model has no language.
    """
    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(words_of)

    labels = docs.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    sample = labelled_sample(docs, labels, per_language, id_col, text_col)
    counted = (sample.select("label", F.explode(split("text")).alias("word")).groupBy("label", "word").count()
               .orderBy(F.desc("count"), "word", "label").limit(most_words).collect())
    languages = sorted({r["label"] for r in counted})
    words = sorted({r["word"] for r in counted})
    at, lang = {w: i for i, w in enumerate(words)}, {k: i for i, k in enumerate(languages)}
    weight = np.zeros((len(words), len(languages)))
    for r in counted:
        weight[at[r["word"]], lang[r["label"]]] = r["count"]
    start = np.full((len(pieces) + 1, len(languages)), 1 / max(len(pieces), 1))
    start[-1] = UNKNOWN
    model = LanguageModel(pieces, languages, start)
    blocks = model.blocks(words, weight)
    for _ in range(steps if words else 0):
        model = model.relearned(blocks)
    return model


def detect_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A column with the language of every whole text and its posterior probability: lang_pred, score.

    Each word counts with its probability under each language, summed over all its segmentations; all
    languages are equally likely beforehand and ties go to the first in order. A text that is null or has
    no letter is `UNDETERMINED` with score 0, as is every text if the model knows no language.

    The column is marked as nondeterministic, so that a filter on it doesn't score every text a second time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept: list[WordScores] = []

    @F.pandas_udf("lang_pred string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        if not kept:
            kept.append(WordScores(shared.value))
        scores, found, group, size = kept[0], [], [], 0
        for text in texts:
            group.append(words_of(text) if text else [])
            size += len(group[-1])
            if size >= GROUP_WORDS:
                found += scores.judged(group)
                group, size = [], 0
        return pd.DataFrame(found + scores.judged(group), columns=["lang_pred", "score"])

    return detect.asNondeterministic()(F.col(text_col))
