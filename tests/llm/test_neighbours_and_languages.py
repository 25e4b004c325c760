"""Neighbours of far vectors, and languages of numerals and very long words."""

import math

import numpy as np

from tagpulse.llm import language, nearest


def test_few_or_far_vectors_still_get_all_their_neighbours(spark):
    for n, k in ((12, 11), (60, 20)):
        x = np.random.default_rng(n).normal(size=(n, 64))
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        got = nearest.nearest_neighbours(vectors, vectors.filter("vec_id < 5"), block_rows=50).groupBy("query_id").count().collect()
        assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys(range(5), k)


def test_numerals_are_no_letters():
    assert language.words_of("½ ² ③ Ⅳ 12 _ A½b é 中一") == ["a", "b", "é", "中一"]


def test_long_words_sum_all_segmentations():
    pieces = [" a", "a", "b", "ab", "ba", "aba", "bbbbb"]
    probability = np.random.default_rng(1).random((len(pieces) + 1, 2)) / 4
    probability[-1] = language.UNKNOWN
    model = language.LanguageModel(pieces, ["x", "y"], probability)
    for word in ("abxba" * 30, "b" * 41, "ab" * 2000):
        text, total, scale = " " + word, [np.ones(2)], np.zeros(2)
        for end in range(1, len(text) + 1):
            value = np.zeros(2)
            for length in range(1, min(end, 5) + 1):
                part = text[end - length:end]
                if part in pieces or length == 1:
                    value = value + total[-length] * probability[pieces.index(part) if part in pieces else -1]
            scale = scale + np.log(value)
            total = [t / value for t in total[-5:]] + [np.ones(2)]
        got = model.log_probability(["a", word])[1]
        assert all(math.isclose(g, w, rel_tol=1e-9) for g, w in zip(got, scale))
