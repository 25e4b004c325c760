"""The stored table: one row for each key after every merge, readable whatever a failed merge left behind."""

import pathlib

import pytest
from pyspark.sql import functions as F

from helpers import at, posts
from tagpulse.operators.feed import stored_posts


def rows(spark, ids, received):
    return posts(spark, [(i, at(0), at(received), 7, "en", f"at {received}") for i in ids])


def content(table):
    return {r.post_id: r.text for r in table.read().collect()}


def test_merges_keep_one_row_for_each_key(spark, scratch):
    table = stored_posts(spark, f"{scratch}/posts", buckets=4)
    assert table.read().count() == 0 and table.read().columns == ["post_id", "ts", "received_at", "author_id", "lang", "text"]
    table.merge(rows(spark, range(20), 5).union(rows(spark, range(5), 4)))
    table.merge(rows(spark, range(10, 30), 3))
    table.merge(rows(spark, range(40), 9))
    table.merge(rows(spark, [], 1))
    want = {i: f"at {4 if i < 5 else 5 if i < 10 else 3 if i < 30 else 9}" for i in range(40)}
    assert content(table) == want and table.read().count() == 40
    assert content(stored_posts(spark, f"{scratch}/posts", buckets=4)) == want


@pytest.mark.parametrize("step", ["_publish", "_drop_outdated"])
def test_a_merge_that_dies_leaves_a_readable_table(spark, scratch, monkeypatch, step):
    table = stored_posts(spark, f"{scratch}/posts", buckets=4)
    table.merge(rows(spark, range(20), 5))
    pathlib.Path(scratch, "posts/versions/version=2/_temporary/0").mkdir(parents=True)

    def die(*_):
        raise RuntimeError("lost")
    monkeypatch.setattr(table, step, die)
    with pytest.raises(RuntimeError):
        table.merge(rows(spark, range(10, 30), 3))
    after = stored_posts(spark, f"{scratch}/posts", buckets=4)
    assert len(content(after)) == (20 if step == "_publish" else 30)
    after.merge(rows(spark, range(10, 30), 3))
    assert content(after) == {i: f"at {5 if i < 10 else 3}" for i in range(30)}


def test_many_merges_leave_few_folders(spark, scratch):
    table = stored_posts(spark, f"{scratch}/posts", buckets=2)
    opened = None
    for i in range(8):
        table.merge(rows(spark, [i], 5))
        assert opened is None or opened.agg(F.count("text")).first()[0] == i
        opened = table.read()
    assert len(content(table)) == 8
    assert len(list(pathlib.Path(scratch, "posts/versions").iterdir())) == 2
    assert len(list(pathlib.Path(scratch, "posts/rows").iterdir())) <= 4


def test_a_merge_reduces_rows_once(spark, scratch, monkeypatch):
    table, calls = stored_posts(spark, f"{scratch}/posts", buckets=4), []
    reduce = table.one_per_key
    monkeypatch.setattr(table, "one_per_key", lambda found: calls.append(found) or reduce(found))
    table.merge(rows(spark, [1, 1, 2, None], 5).union(rows(spark, [1, None], 4)))
    table.merge(rows(spark, [2, 3, 3], 4).union(rows(spark, [1], 6)))
    assert len(calls) == 2
    assert content(table) == {1: "at 4", 2: "at 4", 3: "at 4", None: "at 4"} and table.read().count() == 4
