"""Shingle duplicates, lexical search and hard negatives against brute force, on small rows made up here."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tagpulse.llm import hard_negatives, lexical_search, minhash

SEPARATORS = r"[\x20\x09-\x0D]+"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = ["", None, "  \n", "one", "ONE ", "one two three four five", "x" * 50_000, "ß É é 中文 ½", "word " * 4000, "a-b_c a1b2"]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def docs(spark, texts, ids=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, 3, "k", [1]) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, digest string, keys array<int>")


def edited(rnd, words, edits):
    words = list(words)
    for at in rnd.sample(range(len(words)), edits):
        words[at] = f"new{rnd.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [512, 8])
def test_shingle_groups_equal_all_comparisons(spark, block):
    rnd = random.Random(4)
    texts = list(ODD)
    for size, copies in ((60, 45), (150, 40), (200, 10)):
        base = [f"w{rnd.randrange(900)}" for _ in range(size)]
        texts += [edited(rnd, base, rnd.randrange(max(2, size // 30))) for _ in range(copies)]
    texts += [texts[-1].upper(), texts[-1].replace(" ", "\t\n")]

    sets = []
    for text in texts:
        words = [w for w in re.split(SEPARATORS, lower(text)) if w]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    low = list(range(len(texts)))
    pairs = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    got = sorted(tuple(r) for r in minhash.near_duplicates(docs(spark, texts), block=block).collect())
    assert got == [(i, len(sets[i]), low[i], low[i] == i) for i in range(len(texts))]
    assert 3 < len(set(low[len(ODD):])) < len(low[len(ODD):])


def test_shingle_groups_of_repeated_and_missing_ids(spark):
    text = "some words that are long enough to be several shingles"
    got = sorted(minhash.near_duplicates(docs(spark, [text, text, text, "", text + " and more", "alone"], [5, 5, None, None, 3, None])).collect(), key=str)
    assert Counter((r.doc_id, r.component_id, r.kept) for r in got) == {
        (5, 5, True): 2, (None, 5, False): 1, (None, None, False): 2, (3, 3, True): 1}
    assert minhash.near_duplicates(docs(spark, [])).count() == 0


def ranking(texts, items, k):
    found = {i: Counter(TERM.findall(lower(t))) for i, t in texts.items()}
    found = {i: c for i, c in found.items() if c}
    n, length = len(found), sum(sum(c.values()) for c in found.values())
    holding = Counter(t for c in found.values() for t in c)
    for item, text in items.items():
        scores = []
        for i, c in found.items():
            relative = 100 - 90 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * relative))
                        for t in set(TERM.findall(lower(text))) & set(c))
            scores += [(-score, i)] if score > 0 else []
        yield from ((item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k]))


@pytest.mark.parametrize("batch_items", [2000, 7])
def test_search_equals_scores_of_all_documents(spark, batch_items):
    rnd = random.Random(5)
    texts = dict(enumerate(ODD + [" ".join(f"t{int(rnd.paretovariate(0.7))}" for _ in range(rnd.randrange(1, 90))) for _ in range(400)]))
    texts[500] = texts[20]
    items = {i: " ".join(f"T{int(rnd.paretovariate(0.5))}" for _ in range(12)) for i in range(20)} | {50: None, 51: "nowhere", 52: texts[30], 53: "中文 é!"}
    rows = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = lexical_search.lexical_search(docs(spark, list(texts.values()), list(texts)), rows, batch_items=batch_items)
    assert sorted(tuple(r) for r in got.collect()) == sorted(ranking(texts, items, 10))


def test_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "one"), (1, "two"), (None, "one")], "item_id long, text string")
    assert lexical_search.lexical_search(docs(spark, []), items).count() == 0
    assert lexical_search.lexical_search(docs(spark, ["", None]), items).count() == 0
    assert lexical_search.lexical_search(docs(spark, ["one"]), items.limit(0)).count() == 0
    got = lexical_search.lexical_search(docs(spark, ["one", "two", "three", "one"], [1, 2, 3, None]), items)
    assert [(r.item_id, r["rank"], r.doc_id) for r in got.orderBy("rank").collect()] == [(1, 1, 1), (1, 2, 2)]


@pytest.mark.parametrize("dims, bits", [(2, 3), (3, 2), (8, 1)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    place = hard_negatives.hilbert_place(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_zone_maps_spare_blocks_and_lose_no_score():
    rng = np.random.default_rng(6)
    blocks = [rng.integers(-40, 40, 6) * 20 + rng.integers(-9, 9, (30, 6)) for _ in range(40)]
    anchors = rng.integers(-300, 300, (25, 6))
    low, high = (np.array([f(b, axis=0) for b in blocks]) for f in (np.min, np.max))
    least = rng.integers(0, 200_000, (25, 2))
    reads, _ = hard_negatives.blocks_to_read(anchors, low, high, least, least + 5000)
    scores = np.array([[b @ a for b in blocks] for a in anchors])
    wanted = ((scores[:, None] >= least[:, :, None, None]) & (scores[:, None] <= least[:, :, None, None] + 5000)).any(axis=(1, 3))
    assert not (wanted & ~reads).any() and wanted.any() and reads.mean() < 0.3


def mined(rows, anchors):
    for a in anchors:
        score = {i: int(np.dot(rows[i][1], rows[a][1])) for i in rows if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:5]:
            fitting = [i for i in order if rows[i][0] != rows[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            yield from ((a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(fitting[:3]))


@pytest.mark.parametrize("scale", [1.0, 3e5])
def test_negatives_equal_all_comparisons(spark, scale):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 10))
    x = (centres[rng.integers(0, 12, 500)] + rng.normal(size=(500, 10)) / 3) * scale
    x[40:60] = x[40]
    labels = rng.integers(0, 4, 500)
    rows = {i: (int(labels[i]), np.floor(256 * x[i]).astype(np.int64)) for i in range(500)}
    odd = [(900, None, 1), (901, [math.nan] * 10, 1), (902, [None] * 10, 1), (903, [1.0], 1), (904, x[0].tolist(), None), (None, x[0].tolist(), 1), (905, [], 1)]
    table = spark.createDataFrame([(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(x, labels))] + odd,
                                  "vec_id long, embedding array<double>, label int")
    got = hard_negatives.hard_negatives(table, table.filter("vec_id % 25 = 0"), block_rows=32)
    assert sorted(tuple(r) for r in got.collect()) == sorted(mined(rows, range(0, 500, 25)))
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0


def test_a_task_returns_only_the_best_rows_of_all_its_blocks():
    rng = np.random.default_rng(8)
    x, anchors = rng.integers(-200, 200, (40, 50, 6)), rng.integers(-200, 200, (300, 6))
    x[5:30] = x[5, 0]
    ids = rng.permutation(2000).reshape(40, 50)
    everything = [0, hard_negatives.LOWEST, hard_negatives.HIGHEST]
    asked = pa.table({"vec_id": range(5000, 5300), "label": [1] * 300, "vector": anchors.tolist(), "windows": [everything] * 300})
    blocks = pa.table({"ids": ids.tolist(), "labels": [[1] * 50] * 40, "vectors": x.reshape(40, -1).tolist(),
                       "low": x.min(axis=1).tolist(), "high": x.max(axis=1).tolist()})
    got = hard_negatives._best_rows(3, True)(asked, blocks)
    scores, ids = anchors @ x.reshape(-1, 6).T, ids.ravel()
    want = {(5000 + a, int(ids[i]), int(scores[a, i])) for a in range(300) for i in np.lexsort((ids, -scores[a]))[:3]}
    assert len(got) == 900 and set(zip(*(got[c].to_pylist() for c in ("anchor_id", "vec_id", "score")))) == want
