"""Bursts of hashtags against all choices of windows, and a burst planted in steady use."""

import itertools
import math
import random
from collections import Counter

import pytest

from helpers import at, naive, posts
from tagpulse.operators.bursts import tag_bursts


def best_runs(counts, tag, windows):
    """(first, last, n, gain) of the best choice among all sets of windows."""
    total, price = sum(counts.values()), math.log(len(windows))
    p = sum(n for (_, t), n in counts.items() if t == tag) / total
    if p >= 1 / 3:
        return []
    gain = {w: counts[w, tag] * math.log(3) + sum(n for (v, t), n in counts.items() if v == w and t != tag) * math.log((1 - 3 * p) / (1 - p))
            for w in windows}
    best = (0, 0, [])
    for size in range(1, len(windows) + 1):
        for chosen in itertools.combinations(windows, size):
            runs = [[w for _, w in g] for _, g in itertools.groupby(enumerate(chosen), lambda e: e[1] - e[0])]
            value = sum(gain[w] for w in chosen) - price * len(runs)
            if value > best[0] + 1e-9:
                best = (value, size, runs)
    return [(r[0], r[-1], sum(counts[w, tag] for w in r), sum(gain[w] for w in r)) for r in best[2]]


@pytest.mark.parametrize("seed", range(3))
def test_bursts_equal_the_best_of_all_choices(spark, seed):
    rnd = random.Random(seed)
    rows, counts = [], Counter()
    for w in range(9):
        if w == 4 and seed:
            continue
        for tag, usual in (("#a", 2), ("#b", 1), ("#c", 12), ("#d", 9)):
            n = usual * (6 if rnd.random() < 0.3 else 1) if tag < "#c" else rnd.randrange(usual)
            counts[w, tag] += n
            rows.append((10 * w + rnd.random() * 9, " ".join([tag] * n)))
    windows = range(min(w for (w, _), n in counts.items() if n), max(w for (w, _), n in counts.items() if n) + 1)
    want = sorted((tag, naive(at(10 * a)), naive(at(10 * b + 10)), n, round(gain, 6))
                  for tag in ("#a", "#b", "#c", "#d") for a, b, n, gain in best_runs(counts, tag, windows))
    got = sorted((r.tag, naive(r.burst_start), naive(r.burst_end), r.n, round(r.gain, 6)) for r in tag_bursts(posts(spark, rows)).collect())
    assert got == want and got


def test_a_planted_burst_is_found_and_steady_tags_have_none(spark):
    rows = [(10 * w, "#steady #other #more #common #common") for w in range(200)] + [(10 * w + 1, "#new " * 4) for w in range(50, 60)]
    [burst] = tag_bursts(posts(spark, rows)).collect()
    assert (burst.tag, naive(burst.burst_start), naive(burst.burst_end), burst.n) == ("#new", naive(at(500)), naive(at(600)), 40)
    assert tag_bursts(posts(spark, [(0, "no tags"), (None, "#a")])).count() == 0
