"""Coordinated accounts on small feeds around one viral post."""

import random

from helpers import at, posts, table
from tagpulse.operators.campaigns import coordinated_accounts


def test_pairs_need_two_posts_and_ten_seconds(spark):
    # (author, reposted post, second); post 900 is the viral one.
    reposts = [(1, 900, 0), (2, 900, 10), (1, 901, 50), (2, 901, 45),          # meet on both, once exactly 10 s apart
               (3, 900, 5), (3, 902, 0), (1, 902, 10.001),                      # just too late for the second post
               (4, 903, 7), (5, 903, 8), (4, 904, 7), (5, 904, 8), (5, 905, 9),  # meet on two other posts
               (6, 900, 1), (6, 900, 2), (7, 900, 1)]                           # meet on the viral post only
    rows = posts(spark, [(i, at(s), at(s), author, "en", "x") for i, (author, _, s) in enumerate(reposts)]
                 + [(50, None, at(1), 1, "en", "x"), (51, at(1), at(1), 1, "en", "x")])
    refs = table(spark, "post_refs", [(i, "repost", ref) for i, (_, ref, _) in enumerate(reposts)] * 2
                 + [(50, "repost", 903), (51, "reply", 903), (52, "repost", 904)])
    got = {tuple(r) for r in coordinated_accounts(rows, refs).collect()}
    assert got == {(1, 2, 2, 1.0), (4, 5, 2, 1.0)}
    assert coordinated_accounts(rows, refs.limit(0)).count() == 0


def test_pairs_equal_a_plain_search_with_reposts_kept_in_a_folder(spark, scratch):
    rnd = random.Random(3)
    # Account 1 reposts most often; post 900 is the viral one; some rows repeat, lack a time or refer to nothing.
    reposts = [(rnd.choice([1, 1, 1, *range(2, 12)]), rnd.choice([900, 900, 900, *range(901, 908)]), rnd.choice([rnd.randint(0, 120), 10.0, 20.0])) for _ in range(260)]
    feed = [(i, at(s) if i % 17 else None, at(s), author, "en", "x") for i, (author, _, s) in enumerate(reposts)]
    refs = [(i, "repost", ref if i % 19 else None) for i, (_, ref, _) in enumerate(reposts)]
    rows, links = posts(spark, feed + feed[:40]), table(spark, "post_refs", refs + refs[20:60])

    valid = [r for i, r in enumerate(reposts) if i % 17 and i % 19]
    own, met = {}, {}
    for author, ref, s in valid:
        own.setdefault(author, set()).add(ref)
        for other, also, t in valid:
            if author < other and ref == also and abs(s - t) <= 10:
                met.setdefault((author, other), set()).add(ref)
    want = {(a, b, len(x), len(x) / min(len(own[a]), len(own[b]))) for (a, b), x in met.items() if len(x) > 1}
    found = coordinated_accounts(rows, links, folder=f"{scratch}/found")
    assert {tuple(r) for r in found.collect()} == want == {tuple(r) for r in coordinated_accounts(rows, links).collect()}
    assert found.count() == len(want) > 20
    assert all("/found/reposts/" in file for file in found.inputFiles())
    assert coordinated_accounts(rows, links.limit(0), folder=f"{scratch}/none").count() == 0
