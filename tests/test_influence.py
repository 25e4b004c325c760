"""Influence of accounts against a dense solution of its equations."""

import numpy as np
import pytest

from helpers import at, posts, table
from tagpulse.operators.influence import author_influence, repost_links


def dense(links):
    """author -> influence from (source, target, n) rows."""
    names = sorted({a for s, t, _ in links for a in (s, t)})
    place = {a: i for i, a in enumerate(names)}
    n = len(names)
    step = np.zeros((n, n))
    for s, t, count in links:
        step[place[t], place[s]] += count
    step[:, step.sum(axis=0) == 0] = 1
    step /= step.sum(axis=0)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("kind", ["random", "loop", "chain"])
def test_influence_solves_its_equations(spark, scratch, kind):
    rng = np.random.default_rng(3)
    n = 60
    rows = posts(spark, [(i, at(i), at(i), i % n, "en", "x") for i in range(600)])
    pairs = {"random": [(i, int(rng.integers(600) ** 2 // 600)) for i in range(600)],
             "loop": [(i, (i + 1) % 3) for i in range(3)] + [(i, 0) for i in range(5, 40)],
             "chain": [(i, i + 1) for i in range(40)]}[kind]
    refs = table(spark, "post_refs", [(a, "repost", b) for a, b in pairs] * 2 + [(1, "reply", 9), (2, "repost", None), (3, "repost", 7000)])
    links = [tuple(r) for r in repost_links(rows, refs).collect()]
    want = dense(links)
    got = {r.author_id: r for r in author_influence(rows, refs, f"{scratch}/run").collect()}
    assert got.keys() == want.keys() and abs(sum(r.influence for r in got.values()) - 1) < 1e-9
    assert all(abs(got[a].influence - w) < 0.0005 * w for a, w in want.items())
    assert all(r.n_reposted == sum(c for _, t, c in links if t == a) and r.n_reposts == sum(c for s, _, c in links if s == a)
               for a, r in got.items())


def test_author_is_that_of_the_earliest_delivery(spark, scratch):
    rows = posts(spark, [(1, at(0), at(9), 50, "en", "x"), (1, at(0), at(3), 51, "en", "x"), (2, None, at(1), 52, None, None)])
    refs = table(spark, "post_refs", [(2, "repost", 1)])
    assert [tuple(r) for r in repost_links(rows, refs).collect()] == [(52, 51, 1)]
    assert author_influence(rows, refs.limit(0), f"{scratch}/run").count() == 0
