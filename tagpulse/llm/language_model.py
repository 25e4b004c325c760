"""Log-probabilities of texts under a hashed maximum-entropy model with class-factored softmax."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import cut_lineage

#: Classes and words in each: the words that the model predicts one by one.
CLASSES, PER_CLASS = 48, 43
PREDICTED = CLASSES * PER_CLASS
#: Hash rows of a feature for the choice of a class, and for that of a word in its class.
CLASS_ROWS, WORD_ROWS = 4096, 256
FEATURES = 3
#: Tokens more frequent than one in this many are looked up in tasks; so there are at most as many. The others are joined.
LOOKED_UP = 500_000
#: Tokens that a task counts before it passes its counts on.
HELD_COUNTS = 1_000_000
#: Kinds of `context_counts` after those of the feature rows: where a class is chosen, and where a word of a class.
CLASS_CONTEXT, WORD_CONTEXT = 2, 3
#: Contexts that a task goes through in each round of fitting, and parts in which it sends its sums for the choice of a class.
TASK_CONTEXTS, SLICES = 2_000_000, 16
#: Training tokens for each part of `context_counts`, and bits of a feature row in the key of a context.
PART_TOKENS, ROW_BITS = 1_000_000, 14
#: Logarithm of the largest factor in each row of `MaxentModel.factors`. Products of three fit a 32-bit float with room below.
HEIGHT = 25


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end, an empty token."""
    found = (text or b"").lower().split()
    found.append(b"")
    return found


def token_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every token of all texts and how often it occurs: token (binary), n. Counted in tasks before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def counted() -> Iterator[pa.RecordBatch]:
            keys, values = list(held), list(held.values())
            held.clear()
            for at in range(0, len(keys), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + 50_000], pa.binary()),
                                                  pa.array(values[at:at + 50_000], pa.int64())], names=["token", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(tokens_of(text.as_py()))
                if len(held) > HELD_COUNTS:
                    yield from counted()
        yield from counted()

    return (docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(run, "token binary, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def feature_rows(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash keys of each token's features: the token before, the one before that (a skip), and both together.

    ``ids`` are places in the list of tokens by frequency, or -1; ``first`` marks the first token of a text.
    """
    before = np.where(first, 1, np.concatenate(([0], ids[:-1])) + 3)
    skipped = np.where(first, 1, np.concatenate(([1], before[:-1])))
    return np.stack([before, skipped, before * 1_000_003 + skipped * 8191 + 7])


def class_rows(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Row of each feature for the choice of a class. Frequent tokens keep rows of their own, the others share the rest."""
    keys = feature_rows(ids, first)
    spread = (keys * np.int64(-7046029254386353131)) >> 40 & 0xFFFFFF
    own = CLASS_ROWS // 2
    # Numbers of rows are powers of two, so a mask is the remainder.
    rows = np.where(keys < own, keys, own + (spread & own - 1))
    rows[2] = spread[2] & CLASS_ROWS - 1
    return rows


def word_rows(rows: np.ndarray) -> np.ndarray:
    """Row of each feature for the choice of a word, from that for the class: fewer tokens have rows of their own."""
    own = WORD_ROWS // 2
    found = np.where(rows < own, rows, own + (rows & own - 1))
    found[2] = rows[2] & WORD_ROWS - 1
    return found


def parts_of(ids: np.ndarray, first: np.ndarray, size: int = 8192) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of at most ``size`` tokens at a time, and their `class_rows`."""
    for at in range(0, len(ids), size):
        # Two tokens of context go before the part.
        start = max(0, at - 2)
        yield ids[at:at + size], class_rows(ids[start:at + size], first[start:at + size])[:, at - start:]


@dataclass
class MaxentModel:
    """Weights of both choices. The last class holds all tokens that aren't predicted one by one."""

    class_bias: np.ndarray
    word_bias: np.ndarray
    class_weights: np.ndarray
    word_weights: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, others: float) -> MaxentModel:
        """The model without features: relative frequencies of the most frequent tokens and of all others."""
        words = np.full(PREDICTED, 1e-3)
        words[:len(counts)] = counts
        words = words.reshape(PER_CLASS, CLASSES).T  # class of a token: its place modulo the number of classes
        classes = np.append(words.sum(axis=1), others)
        return cls(np.log(classes / classes.sum()).astype("f4"), np.log(words / words.sum(axis=1, keepdims=True)).astype("f4"),
                   np.zeros((FEATURES * CLASS_ROWS, CLASSES + 1), "f4"), np.zeros((FEATURES * WORD_ROWS, CLASSES, PER_CLASS), "f4"))

    def factors(self) -> list[np.ndarray]:
        """For the choice of a class and that of a word: the factor of each feature, row and outcome.

        The probabilities of the outcomes are in proportion to the products of the rows of all features, so
        neither fitting nor scoring takes an exponential.
        """
        found = []
        for weights, bias in ((self.class_weights, self.class_bias), (self.word_weights, self.word_bias)):
            scores = weights.astype("f8")
            scores[:len(scores) // FEATURES] += bias
            scores = scores.reshape(FEATURES, -1, scores.shape[-1])
            found.append(np.exp(scores - scores.max(axis=2, keepdims=True) + HEIGHT).astype("f4"))
        return found

    def stepped(self, seen: list[np.ndarray], expected: list[np.ndarray], smooth: float = 2.0) -> MaxentModel:
        """The model after a step along the gradient, scaled per weight as in generalised iterative scaling.

        The gradient is the difference of the ``seen`` and ``expected`` counts of classes and of words.
        """
        step = lambda seen, expected: np.log((seen + smooth * 0.05) / (expected + smooth * 0.05)) * (expected / (expected + smooth)) / 2
        return MaxentModel(self.class_bias, self.word_bias, self.class_weights + step(seen[0], expected[0]),
                           self.word_weights + step(seen[1], expected[1]))


def choices_of(ids: np.ndarray, rows: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """The choices that lead to the tokens: of a class for each, and of a word for those predicted one by one.

    Each choice has the rows of its features and the outcome. The places of the tokens predicted one by one follow.
    """
    single = np.flatnonzero((ids >= 0) & (ids < PREDICTED))
    words = ids[single] // CLASSES
    classes = np.full(len(ids), CLASSES)
    classes[single] = ids[single] - words * CLASSES
    return [(rows, classes), (word_rows(rows.take(single, axis=1)) * CLASSES + classes[single], words)], single


def _products(factors: np.ndarray, rows: np.ndarray, features: tuple[int, ...] = (0, 1, 2)) -> np.ndarray:
    """For each column of ``rows``, the product of the factors of these features."""
    found = factors[features[0]].take(rows[features[0]], axis=0)
    for i in features[1:]:
        found *= factors[i].take(rows[i], axis=0)
    return found


def log_shares(factors: np.ndarray, rows: np.ndarray, outcomes: np.ndarray, size: int = 2048) -> np.ndarray:
    """Log probability of the outcome of each choice."""
    found = np.zeros(len(outcomes))
    for at in range(0, len(found), size):
        products = _products(factors, rows[:, at:at + size])
        chosen = products[np.arange(len(products)), outcomes[at:at + size]]
        total = (products @ np.ones(products.shape[1], "f4")).astype("f8")
        found[at:at + size] = np.log(np.maximum(chosen, np.finfo("f4").tiny) / total)
    return found


def token_log10(factors: list[np.ndarray], ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log10 probability of each token given those before it; of its class alone if it is not predicted by itself."""
    found = [np.zeros(0)]
    for part, rows in parts_of(ids, first, 65_536):
        (classes, words), single = choices_of(part, rows)
        logs = log_shares(factors[0], *classes)
        logs[single] += log_shares(factors[1], *words)
        found.append(logs)
    return np.concatenate(found) / math.log(10)


def expected_counts(factors: np.ndarray, rows: np.ndarray, n: np.ndarray, size: int = 4096) -> np.ndarray:
    """How often the model expects each outcome with each row of each feature, if contexts with ``rows`` occur ``n`` times.

    Contexts are taken in the order of one feature's rows after the other's, so that those with the same row
    are summed by one product of a vector and a matrix.
    """
    sums, weights = np.zeros(factors.shape), np.zeros(len(n), "f4")
    for feature, others in enumerate(((1, 2), (0, 2), (0, 1))):
        order = np.argsort(rows[feature], kind="stable")
        for at in range(0, len(order), size):
            part = order[at:at + size]
            near = rows.take(part, axis=1).astype(np.int64)
            own, products = near[feature], _products(factors, near, others)
            if feature == 0:
                weights[part] = n[part] / np.einsum("ij,ij->i", products, factors[0].take(own, axis=0))
            weight = weights[part]
            changes = own[1:] != own[:-1]
            changes[511::512] = True  # longer sums of 32-bit floats would round too much
            starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
            for row, start, end in zip(own[starts].tolist(), starts, [*starts[1:], len(part)]):
                sums[feature, row] += weight[start:end] @ products[start:end]
    return sums * factors


def _packed(rows: np.ndarray) -> np.ndarray:
    return (rows[0] << ROW_BITS | rows[1]) << ROW_BITS | rows[2]


def _unpacked(keys: np.ndarray) -> np.ndarray:
    return np.stack([(keys >> shift & (1 << ROW_BITS) - 1).astype(np.uint16) for shift in (2 * ROW_BITS, ROW_BITS, 0)])


def _placed(batch: pa.RecordBatch, column: int, places: dict[bytes, int]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of each text, the places of all in one array, and where texts start and how long they are."""
    tokens = [tokens_of(t.as_py()) for t in batch.column(column)]
    lengths = np.array([len(t) for t in tokens], dtype=np.int64)
    ids = np.fromiter(map(places.get, chain.from_iterable(tokens), repeat(-1)), np.int64, int(lengths.sum()))
    return tokens, ids, np.cumsum(lengths) - lengths, lengths


def _planes(values: np.ndarray) -> bytes:
    """Integers from 0 on in a form that compresses well: bytes of equal weight lie side by side, without those that are zero in all."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return values.astype("<i8").view("u1").reshape(-1, 8)[:, :width].T.tobytes()


def _integers(planes: pa.Buffer, size: int) -> np.ndarray:
    """The ``size`` integers of `_planes`."""
    found = np.zeros((size, 8), "u1")
    planes = np.frombuffer(planes, "u1").reshape(-1, max(size, 1))
    found[:, :len(planes)] = planes.T
    return found.view("<i8").reshape(-1)


def _merged(rows: pa.Table) -> pa.Table:
    """One row for a part of `context_counts`: counts of feature rows are added, those of contexts by their keys."""
    sizes = rows["size"].to_pylist()
    counts = (_integers(r.as_buffer(), size) for r, size in zip(rows["n"], sizes))
    if rows["kind"][0].as_py() < CLASS_CONTEXT:
        keys, n = np.zeros(0, np.int64), sum(counts)
    else:
        n = np.concatenate(list(counts))
        keys = np.concatenate([np.cumsum(_integers(r.as_buffer(), size)) for r, size in zip(rows["keys"], sizes)])
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, n = keys[starts], np.add.reduceat(n[order], starts)
    return pa.table({"kind": rows["kind"][:1], "part": rows["part"][:1],
                     "keys": pa.array([keys.tobytes()], pa.binary()), "n": pa.array([n.tobytes()], pa.binary())})


def context_counts(docs: DataFrame, places: Broadcast, text_col: str, parts: int, shares: np.ndarray | None = None) -> DataFrame:
    """All that fitting needs to know of the texts: kind, part, keys, n. The last two are arrays of 64-bit integers.

    The first two kinds count how often a class or a word follows each feature row; they have no keys. The others
    count the contexts in which a class, or a word of a class, is chosen: tokens with the same rows are one
    context. Each kind has at most ``parts`` rows. Contexts of one class of words stand in few of them, which
    are of like size if ``shares`` has the share of each class in the tokens.
    """
    ends = np.cumsum(np.ones(CLASSES) if shares is None else shares)
    begins, widths = np.append(0, ends[:-1]) / ends[-1], np.diff(ends, prepend=0) / ends[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = [(CLASS_ROWS, CLASSES + 1), (WORD_ROWS * CLASSES, PER_CLASS)]
        seen = [np.zeros(FEATURES * rows * outcomes, np.int64) for rows, outcomes in shapes]
        held = [[], []]

        def sent(kind: int, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            # Keys are in ascending order, so the steps between them are small.
            return pa.RecordBatch.from_arrays([
                pa.array([kind] * len(found), pa.int64()), pa.array([p for p, _, _ in found], pa.int64()),
                pa.array([len(n) for _, _, n in found], pa.int64()),
                pa.array([_planes(np.diff(k, prepend=0)) for _, k, _ in found], pa.binary()),
                pa.array([_planes(n) for _, _, n in found], pa.binary())], names=["kind", "part", "size", "keys", "n"])

        def contexts(choice: int) -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held[choice]), return_counts=True)
            held[choice].clear()
            place = (keys * np.int64(-7046029254386353131) >> 32 & 0x7FFFFFFF) / 2.0 ** 31
            if CLASS_CONTEXT + choice == WORD_CONTEXT:
                classes = _unpacked(keys)[0] % CLASSES
                place = begins[classes] + widths[classes] * place
            part = np.minimum(place * parts, parts - 1).astype(np.min_scalar_type(parts))
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            found = [(int(part[at[0]]), keys[at], n[at]) for at in np.split(order, cuts) if len(at)]
            return sent(CLASS_CONTEXT + choice, found)

        for whole in batches:
            for begin in range(0, len(whole), 500):
                _, ids, starts, _ = _placed(whole.slice(begin, 500), 0, places.value)
                first = np.zeros(len(ids), bool)
                first[starts] = True
                for part, near in parts_of(ids, first, 500_000):
                    for choice, (rows, outcomes) in enumerate(choices_of(part, near)[0]):
                        size, width = shapes[choice]
                        for i in range(FEATURES):
                            np.add.at(seen[choice], (rows[i] + i * size) * width + outcomes, 1)
                        held[choice].append(_packed(rows))
                        if sum(map(len, held[choice])) > 2 * HELD_COUNTS:
                            yield contexts(choice)
        for choice, counts in enumerate(seen):
            if held[choice]:
                yield contexts(choice)
                yield sent(choice, [(p, counts[:0], n) for p, n in enumerate(np.array_split(counts, parts))])

    return (docs.select(F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "kind long, part long, size long, keys binary, n binary")
            .repartition(2 * parts, "kind", "part").groupBy("kind", "part")
            .applyInArrow(_merged, "kind long, part long, keys binary, n binary"))


def _added(rows: pa.Table) -> pa.Table:
    """One row with the sum of the arrays of all rows."""
    total = sum(np.frombuffer(r.as_buffer(), "f4") for r in rows["sums"])
    return pa.table({"part": rows["part"][:1], "sums": pa.array([total.tobytes()], pa.binary())})


def _slices(kind: int, rows: np.ndarray, sums: np.ndarray) -> dict[int, np.ndarray]:
    """The sums of `expected_counts` in numbered parts. Those for the choice of a word have a part for each class in ``rows``."""
    if kind == 0:
        return dict(enumerate(np.array_split(sums.reshape(-1), SLICES)))
    by_class = sums.reshape(-1, CLASSES, PER_CLASS)
    return {SLICES + c: by_class[:, c] for c in np.unique(rows[0] % CLASSES).tolist()}


def train(docs: DataFrame, places: dict[bytes, int], start: MaxentModel, tokens: int, text_col: str, rounds: int = 6) -> MaxentModel:
    """Fits the features to all documents, which hold so many ``tokens``, in ``rounds`` steps.

    The texts are read once, for their `context_counts`. In each round tasks sum what the current weights
    expect in all contexts, and one step is taken along the difference to what was seen. The sums have a fixed
    size, and are sent in `_slices`, so that no task adds up whole ones.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(places)
    counts = cut_lineage(context_counts(docs, shared, text_col, tokens // PART_TOKENS + 1, np.exp(start.class_bias[:CLASSES])))
    shared.destroy()
    shapes = [start.class_weights.shape, start.word_weights.shape]
    seen = [np.zeros(shape, "f4") for shape in shapes]
    for kind, total in enumerate(seen):
        found = counts.filter(F.col("kind") == kind).select("part", "n").toArrow().sort_by("part")
        if len(found):
            total.reshape(-1)[:] = np.concatenate([np.frombuffer(n.as_buffer(), "i8") for n in found["n"]])
    # A task sees contexts of one kind, so it sends the sums of that kind only.
    sizes = dict(counts.groupBy("kind").agg(F.sum(F.octet_length("keys")) / 8).collect())
    by_class, by_word = (counts.filter(F.col("kind") == kind).coalesce(int(sizes.get(kind, 0)) // TASK_CONTEXTS + 1)
                         for kind in (CLASS_CONTEXT, WORD_CONTEXT))
    contexts = by_class.unionAll(by_word).select("kind", "keys", "n")
    model = start
    for _ in range(rounds):
        current = spark.sparkContext.broadcast(model.factors())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = {}
            for batch in batches:
                for kind, *arrays in zip(*batch.columns):
                    held.setdefault(kind.as_py() - CLASS_CONTEXT, []).append([np.frombuffer(a.as_buffer(), "i8") for a in arrays])
            for i, parts in held.items():
                keys, n = map(np.concatenate, zip(*parts))
                rows = _unpacked(keys)
                slices = _slices(i, rows, expected_counts(current.value[i], rows, n))
                yield pa.RecordBatch.from_arrays([pa.array(list(slices), pa.int64()),
                                                  pa.array([s.astype("f4").tobytes() for s in slices.values()], pa.binary())], names=["part", "sums"])

        found = contexts.mapInArrow(run, "part long, sums binary").groupBy("part").applyInArrow(_added, "part long, sums binary").toArrow()
        sums = [np.zeros(shape, "f4") for shape in shapes]
        slices = _slices(0, None, sums[0]) | _slices(1, np.arange(CLASSES)[None], sums[1])
        for part, total in zip(found["part"].to_pylist(), found["sums"]):
            slices[part][:] = np.frombuffer(total.as_buffer(), "f4").reshape(slices[part].shape)
        model = model.stepped(seen, sums)
        current.destroy()
    return model


def language_model_scores(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          rounds: int = 6) -> DataFrame:
    """Log10 probability of every whole text: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Both scores learn from all texts of ``training``. ``base_score`` is the smoothed unigram probability from
    the counts of its tokens. ``score`` is the maximum-entropy model's: it chooses a class of words given the two tokens before,
    then a word of the class. All but the `PREDICTED` most frequent tokens form one class, in which they have
    their smoothed unigram share. Both therefore add up to 1 over the known tokens and one for all unknown.

    Counts of frequent tokens are broadcast (at most `LOOKED_UP`). Each text's other tokens are joined with
    the counts, which spread evenly as none of them is frequent. Null texts are empty: only the end counts.
    Repeated ids are scored row by row. Without training texts, ``train_tokens`` is 0 and all tokens are unknown.
    """
    spark = docs.sparkSession
    counts = cut_lineage(token_counts(training, text_col))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = (counts.filter(F.col("n") * LOOKED_UP >= total).orderBy(F.desc("n"), "token").limit(LOOKED_UP).toArrow())
    places = {t: i for i, t in enumerate(common["token"].to_pylist())}
    n = common["n"].to_numpy().astype(np.float64)
    mass = total + 0.5 * (distinct + 1)
    others = mass - float((n[:PREDICTED] + 0.5).sum())
    model = train(training, places, MaxentModel.start(n[:PREDICTED] + 0.5, others), total, text_col, rounds)
    shared = spark.sparkContext.broadcast((places, np.log10(n + 0.5), model.factors()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, logs, factors = shared.value
        logs = np.append(logs, 0.0)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                tokens, ids, starts, lengths = _placed(batch, 2, places)
                first = np.zeros(len(ids), bool)
                first[starts] = True
                sums = lambda values: np.add.reduceat(values.astype(np.float64), starts)
                flags = (ids < 0).tobytes()
                rare = [Counter(compress(t, flags[start:start + len(t)])) for t, start in zip(tokens, starts.tolist())]
                offsets = np.concatenate(([0], np.cumsum([len(r) for r in rare]))).astype(np.int32)
                inner = pa.StructArray.from_arrays([pa.array([t for r in rare for t in r], pa.binary()),
                                                    pa.array([c for r in rare for c in r.values()], pa.int64())], names=["token", "times"])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), pa.array(lengths), pa.array(sums(ids >= 0).astype(np.int64)),
                    pa.array(sums((ids < 0) | (ids >= PREDICTED))), pa.array(sums(logs[ids])),
                    pa.array(sums(np.where(ids >= PREDICTED, logs[ids], 0.0)) + sums(token_log10(factors, ids, first))),
                    pa.ListArray.from_arrays(pa.array(offsets), inner)],
                    names=["row", "doc_id", "n_tokens", "n_known", "n_other", "logs", "model", "rare"])

    # The batch's columns are long, doc id, text; a text's id and the sums of its frequent tokens stand in its first row only.
    parts = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                         F.col(text_col).cast("binary").alias("text"))
             .mapInArrow(run, "row long, doc_id long, n_tokens long, n_known long, n_other double, logs double, model double, "
                              "rare array<struct<token: binary, times: long>>")
             .select("row", "doc_id", "n_tokens", "n_known", "n_other", "logs", "model", F.posexplode_outer("rare").alias("at", "one")))
    once = lambda c: F.when(F.coalesce("at", F.lit(0)) == 0, F.col(c)).otherwise(0).alias(c)
    parts = parts.select("row", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("doc_id")).alias("doc_id"),
                         *map(once, ("n_tokens", "n_known", "n_other", "logs", "model")), "one.token", "one.times")
    seen = F.coalesce("n", F.lit(0))
    summed = (parts.join(counts, "token", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum("n_other").alias("n_other"), F.sum("logs").alias("logs"), F.sum("model").alias("model"),
        F.coalesce(F.sum(F.col("times") * F.log10(seen + 0.5)), F.lit(0.0)).alias("rare")))
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("rare") - F.col("n_tokens") * math.log10(mass)).alias("base_score"),
        (F.col("model") + F.col("rare") - F.col("n_other") * math.log10(others)).alias("score"))
