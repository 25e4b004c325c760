"""Toxicity by weak supervision: voters, a label model, and a classifier trained on its posteriors."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import hashed_sample, labelled_sample
from tagpulse.llm.logistic import fit_logistic

WORD = re.compile(r"[^\W\d_]+")
#: Lexicon voters: each votes for toxic if the text has one of its words.
LEXICONS = {
    "intelligence": "idiot idiots moron morons stupid imbecile dumb dumbass cretin dimwit halfwit",
    "worth": "loser losers pathetic worthless lowlife nobody failure",
    "dehumanising": "scum trash vermin filth parasite parasites subhuman",
    "contempt": "disgusting clown clowns disgrace creep freak repulsive",
    "profanity": "fuck fucking shit bullshit bitch bastard asshole cunt prick whore slut",
    "german": "arschloch trottel dummkopf abschaum scheisse scheiße wichser hurensohn",
    "french": "connard connasse abruti salaud crétin enculé ordure",
    "spanish": "gilipollas pendejo cabrón estúpido estúpida imbécil escoria",
}
#: Pattern voters, over the text in lower case, each with the words of which any match has at least one.
PATTERNS = {
    "threat": ("kill hurt hang drop", r"\b(?:kill|hurt|hang) (?:you|yourself|them all)\b|\bdrop dead\b"),
    "dismissal": ("shut go get", r"\bshut up\b|\bgo to hell\b|\bget lost\b"),
    "address": ("you", r"\byou(?: are|'re|) (?:a |an |all |such a |so )?(?:idiot|moron|loser|clown|stupid|pathetic|worthless|disgusting|scum|trash)"),
}
#: Voters whose word stems are learned from labelled texts. The first ones vote for any word with one of their
#: stems, the others only if a text has two different words with the same stem.
ONCE, TWICE = 3, 3
VOTERS = [*LEXICONS, *PATTERNS, *(f"learned {i}" for i in range(ONCE)), *(f"learned twice {i}" for i in range(TWICE))]
_LEXICONS = [frozenset(words.split()) for words in LEXICONS.values()]
_LISTED = frozenset().union(*_LEXICONS)
_PATTERNS = [(frozenset(words.split()), re.compile(pattern)) for words, pattern in PATTERNS.values()]
#: Lengths of stems, the beginnings of words that share an ending's place.
STEMS = range(3, 10)
#: Words without a learned stem that a worker remembers before it starts anew.
KEPT_WORDS = 500_000


def distinct_words(text: str) -> set[str]:
    """The different words of a text in lower case. Most lie between spaces; only parts with other characters are searched."""
    parts = set(text.lower().split())
    mixed = {part for part in parts if not part.isalpha()}
    return (parts - mixed).union(WORD.findall(" ".join(mixed)))


@dataclass
class Voters:
    """The lexicon and pattern voters, and the learned stems with the voter that each belongs to."""

    stems: dict[str, int]

    def __post_init__(self):
        self.lengths, self.plain = sorted({len(s) for s in self.stems}), set()

    def __reduce__(self):
        return Voters, (self.stems,)

    def stems_of(self, words: set[str]) -> dict[str, str]:
        """The learned stem of each word that has one. Words without one are remembered, so few are looked up twice."""
        found = {}
        for word in words - self.plain:
            stem = next((word[:n] for n in self.lengths if word[:n] in self.stems), None)
            if stem is None:
                self.plain.add(word)
            else:
                found[word] = stem
        if len(self.plain) > KEPT_WORDS:
            self.plain.clear()
        return found

    def terms(self, words: set[str]) -> set[str]:
        """The terms of a text's distinct words in lower case; a word with a learned stem is only the stem and a dash.

        Two or more different words with the same stem add the stem and a plus sign. Words of the lexicons also add a term for the first and one for the second of them, so rare ones count too.
        """
        stems = self.stems_of(words)
        found = words.difference(stems)
        for stem, n in Counter(stems.values()).items():
            found.update((stem + "-", stem + "+")[:n])
        found.update(("1 listed", "2 listed")[:len(words & _LISTED)])
        return found

    def votes(self, text: str | None) -> int:
        """The voters that find a text toxic, as bits."""
        text = text or ""
        words = distinct_words(text)
        stems = self.stems_of(words)
        learned = {self.stems[stem] for stem, n in Counter(stems.values()).items() if n > 1 or self.stems[stem] < ONCE}
        listed = (words & _LISTED).difference(stems)
        found = [not listed.isdisjoint(x) for x in _LEXICONS]
        found += [not words.isdisjoint(cues) and bool(p.search(text.lower())) for cues, p in _PATTERNS]
        return sum(v << i for i, v in enumerate([*found, *(i in learned for i in range(ONCE + TWICE))]))


def learn_stems(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_label: int = 5000,
                most: int = 300, odds: float = 30.0) -> Voters:
    """Stems of words that texts labelled 1 use and others don't, from at most ``per_label`` texts of each label.

    A stem counts if at least three different words with it occur in toxic texts, ``odds`` times as often as
    in others. So a word that only copies of one text share doesn't count. A stem that other texts use as well
    may still tell toxic ones by two different words with it in one text; those pairs are held to the same
    measure and come first. Then the most frequent stems are taken first, less what others' use of them counts
    against them, and none that continues or begins another one.
    """
    @F.pandas_udf("array<string>")
    def forms(texts: pd.Series) -> pd.Series:
        """Each word of a text, and each stem of two or more followed by the first two of them."""
        found = []
        for text in texts:
            words, first, second = sorted(distinct_words(text)), {}, {}
            for word in words:
                for n in STEMS:
                    if n <= len(word) and first.setdefault(word[:n], word) is not word:
                        second.setdefault(word[:n], word)
            found.append(words + [f"{stem} {first[stem]} {word}" for stem, word in second.items()])
        return pd.Series(found, dtype=object)

    by_form = (labelled_sample(docs, labels, per_label, id_col, text_col).select("label", F.explode(forms("text")).alias("form")).groupBy("form")
               .agg(F.sum((F.col("label") == 1).cast("long")).alias("toxic"), F.sum((F.col("label") == 0).cast("long")).alias("other")))
    sizes = {r[0]: r[1] for r in labels.groupBy("label").count().collect()}
    share = max(min(sizes.get(1, 0), per_label), 1) / max(min(sizes.get(0, 0), per_label), 1)
    twice = F.col("form").contains(" ")
    begins = F.transform(F.filter(F.array(*map(F.lit, STEMS)), lambda n: n <= F.length("form")), lambda n: F.substr("form", F.lit(1), n))
    found = (by_form.select("toxic", "other", twice.alias("twice"), F.explode(F.when(twice, F.array(F.substring_index("form", " ", 1))).otherwise(begins)).alias("stem"))
             .groupBy("stem", "twice")
             .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.sum((F.col("toxic") > 0).cast("int")).alias("forms"))
             .filter((F.col("forms") >= 3) & (F.col("toxic") >= 5) & (F.col("toxic") >= odds * share * (F.col("other") + 0.5)))
             .orderBy(F.desc("twice"), (F.col("toxic") - odds * share * F.col("other")).desc(), F.length("stem"), "stem").limit(20 * most).collect())
    stems: dict[str, int] = {}
    for row in found:
        if len(stems) < most and not any(row["stem"].startswith(s) or s.startswith(row["stem"]) for s in stems):
            stems[row["stem"]] = ONCE + len(stems) % TWICE if row["twice"] else len(stems) % ONCE
    return Voters(stems)


@dataclass
class LabelModel:
    """A generative model of the votes given an unseen label.

    Voters form groups of one or two. The voters of a group depend on each other, groups only on the label.
    ``tables[g][label]`` has the probability of each of the group's 2 or 4 vote combinations.
    """

    groups: list[tuple[int, ...]]
    tables: list[np.ndarray]
    prior: float

    def _cells(self, patterns: np.ndarray) -> list[np.ndarray]:
        return [sum((patterns >> v & 1) << i for i, v in enumerate(g)) for g in self.groups]

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that the label is toxic for each pattern of votes.

        A voter without a vote abstains. Most know one language or one kind of abuse only, so their silence says
        nothing about a text that others vote on. It counts only if all are silent.
        """
        silent = patterns == 0
        log = np.log([[1 - self.prior], [self.prior]]) + sum(
            np.where((c > 0) | silent, np.log(t[:, c]), 0.0) for t, c in zip(self.tables, self._cells(patterns)))
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -35, 35)))

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 60,
            correlated: float = 0.1) -> LabelModel:
        """Expectation maximisation on how often each pattern of votes occurs; ``labels`` are 0, 1 or NaN if unseen.

        It starts from voters that find half of the toxic texts and 2 % of the others. Then pairs of voters
        whose votes still correlate by more than ``correlated`` given the label are joined, strongest first,
        and the fit is repeated.
        """
        n = len(VOTERS)
        model = cls([(v,) for v in range(n)], [np.array([[0.98, 0.02], [0.5, 0.5]])] * n, 0.1)
        model = model._refined(patterns, counts, labels, rounds)
        toxic = model._expected(patterns, labels)
        share = np.stack([1 - toxic, toxic]) * counts
        bits = patterns[:, None] >> np.arange(n) & 1
        left = []
        for a, b in combinations(range(n), 2):
            by_label = []
            for weight in share:
                mean = weight @ bits / max(weight.sum(), 1e-9)
                both = weight @ (bits[:, a] * bits[:, b]) / max(weight.sum(), 1e-9) - mean[a] * mean[b]
                by_label.append(abs(both) / np.sqrt(max(mean[a] * (1 - mean[a]) * mean[b] * (1 - mean[b]), 1e-6)))
            left.append((max(by_label), a, b))
        joined, groups = set(), []
        for strength, a, b in sorted(left, reverse=True):
            if strength > correlated and not {a, b} & joined:
                joined |= {a, b}
                groups.append((a, b))
        groups += [(v,) for v in range(n) if v not in joined]
        start = cls(groups, [None] * len(groups), model.prior)
        return start._maximised(patterns, counts, toxic)._refined(patterns, counts, labels, rounds)

    def _maximised(self, patterns: np.ndarray, counts: np.ndarray, posterior: np.ndarray) -> LabelModel:
        weight = np.stack([1 - posterior, posterior]) * counts
        tables = []
        for group, cell in zip(self.groups, self._cells(patterns)):
            table = np.stack([np.bincount(cell, w, 2 ** len(group)) for w in weight]) + 0.5
            tables.append(table / table.sum(axis=1, keepdims=True))
        return LabelModel(self.groups, tables, float((weight[1].sum() + 0.1) / (weight.sum() + 1)))

    def _expected(self, patterns: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(labels), self.posterior(patterns), labels)

    def _refined(self, patterns: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int) -> LabelModel:
        model = self
        for _ in range(rounds):
            model = model._maximised(patterns, counts, model._expected(patterns, labels))
        return model


@dataclass
class ToxicityModel:
    """Weights of the terms that the classifier knows, and its intercept."""

    voters: Voters
    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        terms = self.weights.keys() & self.voters.terms(distinct_words(text or ""))
        raw = self.intercept + sum(sorted(map(self.weights.__getitem__, terms)))
        return float(1 / (1 + np.exp(-np.clip(raw, -35, 35))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample_rows: int = 12_000, most_terms: int = 1000) -> ToxicityModel:
    """Learns from texts of which few need a label; ``labels`` has the columns id and label (0 or 1).

    The votes on all texts are counted by pattern. From the counts, the label model estimates how often each
    voter is right and which voters repeat each other; known labels are fixed points. Its posteriors are the
    targets of a linear classifier on at most ``sample_rows`` texts, whose features are the ``most_terms``
    words and stems most strongly tied to them. So it also learns words that no voter has. Without texts
    every score is below 0.5.
    """
    voters = learn_stems(docs, labels, id_col, text_col)
    voted = F.pandas_udf(lambda texts: texts.map(voters.votes).astype("int64"), "long")
    counted = (docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), voted(F.col(text_col)).alias("votes"))
               .join(labels.select("id", "label"), "id", "left").groupBy("votes", "label").count().collect())
    if not counted:
        return ToxicityModel(voters, {}, -3.0)
    patterns, counts = np.array([r[0] for r in counted]), np.array([r[2] for r in counted], dtype=float)
    model = LabelModel.fit(patterns, counts, np.array([np.nan if r[1] is None else r[1] for r in counted], dtype=float))

    @F.pandas_udf("p double, terms array<string>")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"p": model.posterior(np.array([voters.votes(t) for t in texts], dtype=np.int64)),
                             "terms": [sorted(voters.terms(distinct_words(t))) for t in texts]})

    # Copies of one text would tie all of its words to its label. Three steps read the sample's votes and terms, so they are kept.
    sample = (hashed_sample(docs, sample_rows, id_col, text_col).dropDuplicates(["text"]).select(labelled("text").alias("r"))
              .select("r.*").persist())
    try:
        size, mean = sample.agg(F.count("*"), F.avg("p")).first()
        if not size:
            return ToxicityModel(voters, {}, -3.0)
        tie = (F.sum("p") - F.count("*") * float(mean)) / F.sqrt(F.count("*") + 5.0)
        terms = (sample.select("p", F.explode("terms").alias("term")).groupBy("term").agg(tie.alias("tie"), F.count("*").alias("n"))
                 .filter("n >= 3").orderBy(F.abs("tie").desc(), "term").limit(most_terms).select("term").collect())
        names = sorted(r["term"] for r in terms)
        known = F.array_intersect("terms", F.array(*map(F.lit, names)).cast("array<string>"))
        rows = sample.select("p", known.alias("terms")).collect()
    finally:
        sample.unpersist()
    at = {w: i for i, w in enumerate(names)}
    x = np.zeros((len(rows), len(names)), np.float32)
    for i, r in enumerate(rows):
        x[i, [at[w] for w in r["terms"]]] = 1
    fitted = fit_logistic(x, np.array([r["p"] for r in rows]), penalty=2e-4)
    return ToxicityModel(voters, dict(zip(names, map(float, fitted))), float(fitted[-1]))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """A column with the probability that a whole text is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64") if len(texts) else pd.Series([], dtype="float64")

    return score(F.col(text_col))
