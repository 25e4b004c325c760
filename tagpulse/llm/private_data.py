"""Personal data in texts: fixed patterns, and a semi-Markov model for what they miss."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import hashed_sample

KINDS = ("email", "ip", "card", "phone")
#: Start, end (exclusive) and kind of personal data, in code points.
Span = tuple[int, int, str]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Where the model looks: runs of digits with the usual separators, and what stands around an @.
REGION = re.compile(r"[+(]{0,2}[0-9][0-9 ().+-]*+|(?<![\w.%+-])[\w.%+-]++@[\w.-]*+")
ATOM = re.compile(r"[0-9]+|[^\W\d_]+|[\W_]")
#: Atoms (runs of digits, runs of letters, single signs) in one span at most.
LONGEST = 15
#: Log odds against any span, before its features count.
AGAINST = 4.0


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number is its check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def fixed_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans of the fixed patterns by kind and start, and stretches of the right shape whose check failed."""
    found, failed = [], []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free, "email"))
        at = text.find("@", max(at + 1, free))
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append((*m.span(), "ip"))
        else:
            failed.append(m.span())
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
        elif len(digits) >= 13:
            failed.append(m.span())
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((*m.span(), "phone"))
    return found, failed


def features(segment: str, before: str, after: str) -> tuple[str, ...]:
    """What describes a whole candidate span: its digits, their grouping, its signs and its neighbours."""
    groups = [len(g) for g in re.findall("[0-9]+", segment)]
    signs = "".join(sorted(set(re.sub(r"[\w]", "", segment))))
    return (f"digits {min(sum(groups), 20)}", f"groups {min(len(groups), 6)} {signs}", f"longest {min(max(groups, default=0), 20)}",
            f"first {'9' if segment[0].isdigit() else 'a' if segment[0].isalpha() else segment[0]}",
            f"letters {any(c.isalpha() for c in segment)}", f"bounds {before.isalnum()} {after.isalnum()}",
            f"dots {min(segment.count('.'), 4)}")


@dataclass
class SpanModel:
    """Weights of a semi-Markov conditional random field over the atoms of a region."""

    weights: dict[tuple[str, str], float]

    def __post_init__(self):
        self.known: dict[tuple, list[float]] = {}

    def candidates(self, region: str, before: str, after: str) -> tuple[list[int], list[tuple[int, int, tuple]]]:
        """Atom borders, and each span of at most `LONGEST` atoms that starts and ends like personal data."""
        borders = [m.start() for m in ATOM.finditer(region)] + [len(region)]
        found = []
        for i in range(len(borders) - 1):
            if not (region[borders[i]].isalnum() or region[borders[i]] in "+("):
                continue
            for j in range(i + 1, min(i + LONGEST, len(borders) - 1) + 1):
                start, end = borders[i], borders[j]
                if region[end - 1].isalnum():
                    found.append((i, j, features(region[start:end], region[start - 1] if start else before,
                                                 region[end] if end < len(region) else after)))
        return borders, found

    def scores(self, feats: tuple) -> list[float]:
        found = self.known.get(feats)
        if found is None:
            if len(self.known) > 200_000:
                self.known.clear()
            found = self.known[feats] = [sum(self.weights.get((k, f), 0.0) for f in feats) - AGAINST for k in KINDS]
        return found

    def decode(self, region: str, before: str, after: str) -> list[Span]:
        """The best set of spans in a region: boundaries and kinds are chosen together, atoms outside count 0."""
        borders, found = self.candidates(region, before, after)
        ending = defaultdict(list)
        for i, j, feats in found:
            scores = self.scores(feats)
            best = max(scores)
            if best > 0:
                ending[j].append((i, best, KINDS[scores.index(best)]))
        total, back = [0.0] * len(borders), [None] * len(borders)
        for j in range(1, len(borders)):
            total[j] = total[j - 1]
            for i, score, kind in ending[j]:
                if total[i] + score > total[j]:
                    total[j], back[j] = total[i] + score, (i, kind)
        spans, j = [], len(borders) - 1
        while j > 0:
            if back[j]:
                spans.append((borders[back[j][0]], borders[j], back[j][1]))
                j = back[j][0]
            else:
                j -= 1
        return spans[::-1]

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Spans of the fixed patterns, and those that the model adds between them."""
        if not REGION.search(text):
            return [], []
        fixed, _ = fixed_spans(text)
        taken, added = sorted((s, e) for s, e, _ in fixed), []
        at = 0
        for m in REGION.finditer(text):
            start = m.start()
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            parts, i = [], at
            while i < len(taken) and taken[i][0] < m.end():
                parts.append((start, taken[i][0]))
                start = max(start, taken[i][1])
                i += 1
            for a, b in [*parts, (start, m.end())]:
                if b - a > 3:
                    added += [(a + s, a + e, k) for s, e, k in self.decode(text[a:b], text[a - 1:a], text[b:b + 1])]
        return fixed, added


def learn_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 20_000,
                most_regions: int = 1500, rounds: int = 12) -> SpanModel:
    """Learns from what the fixed patterns mark in at most ``sample_rows`` documents.

    Regions without a mark are examples of other numbers. Stretches that look right but fail a check (a
    wrong check digit, two card numbers in a row) are left out, neither right nor wrong: the model judges
    them by their likeness to the rest. Regions that differ in their digits only count once. The likelihood
    of the marked segmentation among all is maximised by gradient steps. Without marks, nothing is added.
    """
    @F.pandas_udf("array<string>")
    def regions(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            fixed, failed = fixed_spans(text)
            here = []
            for m in REGION.finditer(text):
                a, b = m.span()
                if not any(s < b and e > a for s, e in failed):
                    inside = [f"{max(s - a, 0)}:{e - a}:{k}" for s, e, k in sorted(fixed) if s < b and e > a and e <= b]
                    here.append("\n".join([re.sub("[0-9]", "0", text[max(a - 1, 0):a] or " "), re.sub("[0-9]", "0", m[0]),
                                           re.sub("[0-9]", "0", text[b:b + 1] or " "), ",".join(inside)]))
            found.append([h for h in here if h.count("\n") == 3 and len(h) < 200])
        return pd.Series(found, dtype=object)

    counted = (hashed_sample(docs, sample_rows, id_col, text_col).select(F.explode(regions("text")).alias("region"))
               .groupBy("region").count().orderBy(F.desc("count"), "region").limit(most_regions).collect())
    model, weights = SpanModel({}), defaultdict(float)
    examples = []
    for row in counted:
        before, region, after, marks = row["region"].split("\n")
        borders, found = model.candidates(region, before, after)
        gold = {(int(s), int(e), k) for s, e, k in (m.split(":") for m in marks.split(",") if m)}
        if gold <= {(borders[i], borders[j], k) for i, j, _ in found for k in KINDS}:
            examples.append((borders, found, gold, math.log1p(row["count"])))
    for step in range(rounds if any(e[2] for e in examples) else 0):
        rate = 0.5 / (1 + step / 4)
        for borders, found, gold, weight in examples:
            n = len(borders)
            scored = [(i, j, k, feats, sum(weights[k, f] for f in feats) - AGAINST) for i, j, feats in found for k in KINDS]
            ahead, behind = np.full(n, -np.inf), np.full(n, -np.inf)
            ahead[0] = behind[-1] = 0
            by_end, by_start = defaultdict(list), defaultdict(list)
            for i, j, _, _, s in scored:
                by_end[j].append((i, s))
                by_start[i].append((j, s))
            for j in range(1, n):
                ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i, s in by_end[j])])
            for i in range(n - 2, -1, -1):
                behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[j] + s for j, s in by_start[i])])
            for i, j, k, feats, s in scored:
                slope = ((borders[i], borders[j], k) in gold) - math.exp(ahead[i] + s + behind[j] - ahead[-1])
                if abs(slope) > 1e-3:
                    for f in feats:
                        weights[k, f] += rate * slope * min(weight, 3.0) / 3
    return SpanModel({k: round(w, 4) for k, w in weights.items() if abs(w) > 1e-3})


def written(spans: list[Span]) -> str:
    """``kind:start:end`` of each span by kind, then start, joined by commas."""
    return ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (KINDS.index(x[2]), x[0], x[1])))


def private_spans(docs: DataFrame, model: SpanModel, text_col: str = "text") -> Column:
    """A column with the spans of the fixed patterns and with all spans: fixed string, spans string.

    Works on whole texts; null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("fixed string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.spans(t) if t else ([], []) for t in texts]
        return pd.DataFrame({"fixed": [written(a) for a, _ in found], "spans": [written(a + b) for a, b in found]}, dtype=object)

    return find(F.col(text_col))


def masked_text(docs: DataFrame, model: SpanModel, text_col: str = "text") -> Column:
    """The text with each span of personal data replaced by its kind in brackets, such as ``[email]``; null stays null.

    Spans that overlap are replaced together, under the kind of the first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def masked(text: str | None) -> str | None:
        if not text:
            return text
        fixed, added = shared.value.spans(text)
        parts, done = [], 0
        for start, end, kind in sorted(fixed + added):
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t) for t in texts], dtype=object)

    return mask(F.col(text_col))
