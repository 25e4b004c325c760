"""Text quality by pairwise ranking."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import cut_lineage

SIGNS = re.compile(r"[^\w\s.,;:'\"?()-]")
UPPER = re.compile(r"[A-ZÀ-Þ]")
#: Documents of a group whose pairs are compared, and how many of each label it has at least on average.
GROUP, LEAST = 128, 16
#: Weight of the squared weights next to the mean loss.
PENALTY = 1e-3


def describe(text: str) -> list[float]:
    """Measures of a whole text: signs, capitals, repetition, word lengths and line structure."""
    words = text.split()
    if not words:
        return [0.0] * 14
    n, chars = len(words), len(text)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    pairs = set(zip(words, words[1:]))
    signs, upper = len(SIGNS.findall(text)) / chars, len(UPPER.findall(text)) / chars
    same = sum(a == b for a, b in zip(words, words[1:])) / n
    short = sum(c for w, c in counts.items() if len(w) <= 3) / n
    distinct = len(counts) / n
    return [1.0, min(signs, 0.2), float(signs > 0.02), min(upper, 0.5), float(upper > 0.1), same, float(same > 0.1), distinct,
            len(pairs) / n, math.log(len(pairs) + 1) / math.log(n + 1), short, min(chars / n, 20.0) / 10,
            len(set(lines)) / len(lines), min(math.log10(n), 5.0) / 5]


@dataclass
class QualityModel:
    """Weights of the measures, and the score that separates the two sides."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, measures: np.ndarray) -> np.ndarray:
        return (measures - self.mean) / self.scale @ self.weights

    def score(self, texts: list[str | None]) -> np.ndarray:
        """From 0 to 1; 0.5 is the threshold."""
        raw = self.raw(np.array([describe(t or "") for t in texts]).reshape(len(texts), len(self.mean)))
        return 1 / (1 + np.exp(-np.clip(raw - self.threshold, -35, 35)))


def _groups(rows: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """All rows (id, label, x) dealt to groups by a hash: good and bad, the measures of either label.

    Documents of a rare label go to several groups, so that every document meets some of the other label.
    """
    groups = -(-sum(sizes.values()) // GROUP)
    copies = F.when(F.col("label") == 1, -(-LEAST * groups // sizes[1])).otherwise(-(-LEAST * groups // sizes[0]))
    turns = F.sequence(F.lit(1), F.least(copies, F.lit(groups)))
    side = lambda label: F.sort_array(F.collect_list(F.when(F.col("label") == label, F.col("x"))))
    return (rows.withColumn("turn", F.explode(turns)).groupBy(F.pmod(F.pmod(F.xxhash64("id"), F.lit(groups)) + F.col("turn"), F.lit(groups)).alias("group"))
            .agg(side(1).alias("good"), side(0).alias("bad")))


def _pair_sums(groups: DataFrame, scale: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, slope and curvature at ``weights``, over all pairs of a good and a bad document of one group.

    Each task adds up its own groups.
    """
    width = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 + width + width * width)
        for batch in batches:
            for good, bad in zip(batch["good"].to_pylist(), batch["bad"].to_pylist()):
                worse = np.array(bad).reshape(-1, width)
                for better in good:
                    x = (np.array(better) - worse) / scale
                    raw = x @ weights
                    wrong = 1 / (1 + np.exp(np.clip(raw, -35, 35)))
                    bend = (x * (wrong * (1 - wrong))[:, None]).T @ x
                    total += np.concatenate([[len(x), np.logaddexp(0, -raw).sum()], -wrong @ x, bend.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    n, loss, *rest = np.sum([r["sums"] for r in groups.mapInArrow(add, "sums array<double>").collect()], axis=0)
    n, rest = max(n, 1), np.array(rest)
    return (loss / n + PENALTY * weights @ weights, rest[:width] / n + 2 * PENALTY * weights,
            rest[width:].reshape(width, width) / n + 2 * PENALTY * np.eye(width))


def _fit_pairs(groups: DataFrame, scale: np.ndarray) -> np.ndarray:
    """Weights of least loss, by Newton steps that are halved where they overshoot."""
    weights = np.zeros(len(scale))
    loss, slope, bend = _pair_sums(groups, scale, weights)
    while True:
        step = np.linalg.solve(bend, slope)
        while slope @ step > 1e-9:
            sums = _pair_sums(groups, scale, weights - step)
            if sums[0] < loss:
                break
            step = step / 2
        else:
            return weights.round(9)
        weights, (loss, slope, bend) = weights - step, sums


def _threshold(scores: DataFrame, below: int) -> float:
    """The value between the ``below`` lowest scores and the others, from counts of all scores in ever finer bins."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    for _ in range(3):
        width = (high - low) / 1000
        if not width:
            break
        place = F.greatest(F.lit(0), F.least(F.lit(1000), F.ceil((F.col("score") - low) / width)))
        counts = sorted(scores.groupBy(place.alias("place")).count().collect())
        reached = np.cumsum([c for _, c in counts])
        at = counts[int(np.searchsorted(reached, below))][0]
        low, high = low + max(at - 1, 0) * width, low + at * width
    following = scores.filter(F.col("score") > high).agg(F.min("score")).first()[0]
    return high if following is None else (high + following) / 2


def labelled_measures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures of all labelled texts: id, label, x. Texts are measured where they are read; only measures are joined."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(describe)

    known = labels.filter("id is not null and label in (0, 1)").select("id", "label").distinct()
    texts = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    return texts.select(F.col(id_col).alias("id"), measured(text_col).alias("x")).join(known, "id").select("id", "label", "x")


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learns from preference pairs: a document labelled 1 is preferred to one labelled 0.

    ``labels`` has the columns id and label. All labelled documents are measured, and dealt to groups. The pairs
    within the groups are fitted by the logistic loss on the differences of their measures (Bradley-Terry), so
    only the order of documents counts. The threshold leaves as many labelled documents below it as are labelled
    0. With fewer than two labels every score is 0.5.
    """
    rows = cut_lineage(labelled_measures(docs, labels, id_col, text_col))
    sizes, width = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}, len(describe(""))
    if len(sizes) < 2:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    spread = rows.select(F.posexplode("x")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    _, mean, scale = np.array(spread).T.round(12)
    scale = scale + 1e-6
    model = QualityModel(mean, scale, _fit_pairs(cut_lineage(_groups(rows, sizes)), scale), 0.0)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(x.to_numpy())))

    model.threshold = _threshold(cut_lineage(rows.select(score("x").alias("score"))), sizes[0])
    return model


def quality_score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """A column with the quality of every whole text from 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return score(F.col(text_col))
