"""Hand-written cases for hashtag splitting, keywords, windows, ranking and the report texts."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tagpulse.operators import keywords, trends
from tagpulse.operators.windows import tag_occurrences
from tagpulse.operators.cascades import post_cascades

from helpers import at, posts, table


def tags_of(spark, text):
    df = posts(spark, [(0, text)])
    return [r.tag for r in tag_occurrences(df).collect()]


def test_hashtag_split_matches_the_live_job(spark):
    assert tags_of(spark, "#a #b #a") == ["#a", "#b", "#a"]
    assert tags_of(spark, "#Spark #spark") == ["#Spark", "#spark"]
    assert tags_of(spark, "#a, (#b) c#d") == ["#a,"]
    assert tags_of(spark, "# ##x #a#b") == ["#", "##x", "#a#b"]
    assert tags_of(spark, "#a\n#b x\t#c") == ["#a\n#b"]
    assert tags_of(spark, "  #é  ") == ["#é"]
    assert tags_of(spark, "") == []
    assert tags_of(spark, None) == []


def test_null_time_gives_no_tags(spark):
    df = posts(spark, [(None, "#a #b")])
    assert tag_occurrences(df).count() == 0


def _terms(spark, terms):
    return table(spark, "track_terms", [(i, t) for i, t in enumerate(terms)])


def test_keyword_filter_whole_words_any_case(spark):
    df = posts(spark, [(0, "I like #Spark!"), (1, "data is BIG"), (2, "sparkling"), (3, "big deal"),
                       (4, None)])
    kept = keywords.keyword_filter(df, _terms(spark, ["spark", "  Big   DATA "]))
    assert sorted(r.text for r in kept.collect()) == ["I like #Spark!", "data is BIG"]
    live = df.where(keywords.matches_any([["spark"], ["big", "data"]]))
    assert sorted(r.text for r in live.collect()) == ["I like #Spark!", "data is BIG"]


def test_keywords_are_cut_before_they_are_lower_cased(spark):
    # The lower-case form of the first letter ends in a combining mark, which is no letter.
    df = posts(spark, [(0, "İstanbul rocks")])
    for term, n in (("stanbul", 0), ("İstanbul", 1)):
        tracked = _terms(spark, [term])
        assert keywords.keyword_filter(df, tracked).count() == n
        assert df.where(keywords.matches_any(keywords.load_terms(tracked)[1])).count() == n


def test_keyword_filter_without_terms_keeps_everything(spark):
    df = posts(spark, [(0, "a"), (1, None), (2, "a")])
    assert keywords.keyword_filter(df, _terms(spark, [])).count() == 3


def test_keyword_filter_term_without_words_matches_nothing(spark):
    df = posts(spark, [(0, "a b"), (1, "!!")])
    assert keywords.keyword_filter(df, _terms(spark, [" !! "])).count() == 0


def test_keyword_filter_keeps_duplicate_rows(spark):
    row = (5, at(0), at(1), 7, "en", "spark it")
    df = table(spark, "posts", [row, row])
    assert keywords.keyword_filter(df, _terms(spark, ["SPARK", "spark"])).count() == 2


WINDOW_POSTS = [(0, "#a #b #a"), (1, "no tags"), (3, "#b #A"), (10, "#c"), (30, "#a")]


def _end(s):
    return at(s).replace(tzinfo=None)


def _by_end(rows, key="window_end"):
    out = {}
    for r in rows:
        out.setdefault(r[key].replace(tzinfo=None), []).append(r)
    return out


def test_window_counts_and_summary(spark):
    df = posts(spark, WINDOW_POSTS)
    summary = {r.window_end.replace(tzinfo=None): r for r in trends.trend_summary(df).collect()}
    assert sorted(summary) == [_end(s) for s in range(2, 41, 2)]
    assert (summary[_end(2)].n_distinct, summary[_end(2)].top_tag, summary[_end(2)].top_n) == (2, "#a", 2)
    for s in (4, 6, 8, 10):
        assert (summary[_end(s)].n_distinct, summary[_end(s)].top_tag) == (3, "#a")
    assert (summary[_end(12)].n_distinct, summary[_end(12)].top_tag) == (3, "#A")
    for s in range(14, 21, 2):
        assert (summary[_end(s)].n_distinct, summary[_end(s)].top_tag) == (1, "#c")
    for s in range(22, 31, 2):
        assert (summary[_end(s)].n_distinct, summary[_end(s)].top_tag, summary[_end(s)].top_n) == (0, None, None)
    for s in range(32, 41, 2):
        assert (summary[_end(s)].n_distinct, summary[_end(s)].top_tag) == (1, "#a")


def test_rank_breaks_ties_by_tag(spark):
    df = posts(spark, WINDOW_POSTS)
    ranked = _by_end(trends.rank_tags(df).collect())
    assert [(r.tag, r.n, r.rnk) for r in sorted(ranked[_end(6)], key=lambda r: r.rnk)] == [
        ("#a", 2, 1), ("#b", 2, 2), ("#A", 1, 3)]
    assert [r.tag for r in sorted(ranked[_end(12)], key=lambda r: r.rnk)] == ["#A", "#b", "#c"]
    top = _by_end(trends.top_tags(df).collect())
    assert _end(24) not in top
    assert all(len(v) == 1 for v in top.values())


def test_announcement_and_report_texts(spark):
    summary = trends.trend_summary(posts(spark, WINDOW_POSTS))
    msgs = {r.window_end.replace(tzinfo=None): r.message for r in trends.announcements(summary).collect()}
    assert msgs[_end(12)] == "3tweets analyzed in 10 seconds window"
    assert msgs[_end(24)] == "0tweets analyzed in 10 seconds window"
    lines = _by_end(trends.report_lines(summary).collect())
    assert [r.line for r in sorted(lines[_end(12)], key=lambda r: r.line_no)] == [
        "Popular topics in last 10 seconds (3 total):", "#A (1 tweets)"]
    assert [r.line for r in lines[_end(24)]] == ["Popular topics in last 10 seconds (0 total):"]


def test_laws_of_window_counts(spark, data_dir):
    import os
    from tagpulse.sources import read_table
    df = read_table(spark, os.path.join(data_dir, "sf0.01"), "posts")
    occurrences = tag_occurrences(df).count()
    counts = trends.window_tag_counts(df)
    assert counts.agg(F.sum("n")).first()[0] == 5 * occurrences
    distinct = trends.window_distinct_tags(df)
    per_window = counts.groupBy("window_end").count()
    mismatch = (distinct.join(per_window, "window_end", "left")
                .where(F.coalesce("count", F.lit(0)) != F.col("n_distinct")))
    assert mismatch.count() == 0
    top = trends.top_tags(df)
    ranked_first = trends.rank_tags(df).where("rnk = 1")
    assert top.exceptAll(ranked_first).count() == 0 and ranked_first.exceptAll(top).count() == 0
    assert trends.tumbling_tag_counts(df).agg(F.sum("n")).first()[0] == occurrences


def test_repartitioning_changes_nothing(spark, data_dir):
    import os
    from tagpulse.sources import read_table
    df = read_table(spark, os.path.join(data_dir, "sf0.01"), "posts")
    a = trends.trend_summary(df)
    b = trends.trend_summary(df.repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_preview_numbers_rows_by_arrival(spark):
    rows = [(i, at(0), at(0.01 * i), 7, "en", f"p{i}") for i in range(12, 0, -1)]
    df = table(spark, "posts", rows + [rows[0]])
    got = trends.batch_preview(df).orderBy("rn").collect()
    assert [r.rn for r in got] == list(range(1, 11))
    assert [r.post_id for r in got] == list(range(1, 11))


def test_streaks_end_at_empty_windows(spark):
    df = posts(spark, [(0, "#a"), (1, "#a"), (30, "#a")])
    streaks = sorted(trends.top_tag_streaks(df).collect(), key=lambda r: r.first_end)
    assert [(r.tag, r.n_windows, r.peak_n) for r in streaks] == [("#a", 5, 2), ("#a", 5, 1)]
    assert streaks[0].first_end.replace(tzinfo=None) == _end(2)
    assert streaks[0].last_end.replace(tzinfo=None) == _end(10)


def test_arrival_windows_count_rows_with_null_time(spark):
    df = table(spark, "posts", [(1, None, at(1), 7, "en", "#x"), (2, at(0), at(50), 7, "en", "#y")])
    rows = {r.window_end.replace(tzinfo=None): r for r in trends.arrival_vs_event_top_tags(df).collect()}
    assert rows[_end(2)].arrival_tag == "#x" and rows[_end(2)].event_tag == "#y"
    assert rows[_end(2)].same is False
    assert rows[_end(52)].event_tag is None and rows[_end(52)].arrival_tag == "#y"


def test_tag_first_seen_and_case_variants(spark):
    df = posts(spark, [(9, 5, "#Go #go"), (3, 5, "#go"), (1, 7, "#GO"), (2, 1, "#x")])
    first = {r.tag: r for r in trends.tag_first_seen(df).collect()}
    assert first["#go"].first_post_id == 3 and first["#go"].n_total == 2 and first["#go"].n_posts == 2
    assert first["#go"].first_window_end.replace(tzinfo=None) == _end(6)
    variants = trends.tag_case_variants(df).collect()
    assert [(v.folded_tag, v.variants, v.n_total) for v in variants] == [("#go", ["#GO", "#Go", "#go"], 4)]


def test_timestamps_are_utc_independent(spark):
    df = posts(spark, WINDOW_POSTS)
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        ends = [r.window_end for r in trends.window_distinct_tags(df).orderBy("window_end").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ends[0].astimezone(timezone.utc).replace(tzinfo=None) == _end(2)
    assert isinstance(ends[0], datetime)


def test_ingest_merge_is_idempotent_and_rejects_foreign_files(spark, data_dir, scratch):
    import os
    import pytest
    from tagpulse.plans import trends as jobs
    root = os.path.join(data_dir, "sf0.001")
    table_dir = os.path.join(scratch, "posts_table")
    first = jobs.ingest_posts(spark, root, table=table_dir, quarantine=os.path.join(scratch, "q")).collect()
    again = jobs.ingest_posts(spark, root, table=table_dir).collect()
    assert len(first) == len(again) == len({r.post_id for r in first})
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert spark.read.parquet(os.path.join(scratch, "q")).count() > 0
    foreign = os.path.join(scratch, "foreign")
    spark.range(3).withColumnRenamed("id", "post_id").write.parquet(os.path.join(foreign, "posts.parquet"))
    with pytest.raises(ValueError):
        jobs.ingest_posts(spark, foreign)


def test_report_is_written_in_window_order(spark, data_dir, scratch):
    import os
    from tagpulse.plans import trends as jobs
    out = os.path.join(scratch, "report")
    lines = jobs.trend_report(spark, os.path.join(data_dir, "sf0.001"), out=out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    expected = "".join(("\n" if r.line_no == 1 else "") + r.line + "\n"
                       for r in lines.orderBy("window_end", "line_no").collect())
    assert text == expected


def test_rising_tags_against_previous_window(spark):
    df = posts(spark, [(0, "#a"), (2, "#a #b"), (4, "#b #b"), (12, "#a")])
    got = trends.rising_tags(df).collect()
    rows = {(naive_end(r.window_end), r.tag): (r.n, r.prev_n, r.delta, r.rnk) for r in got}
    assert rows[(_end(2), "#a")] == (1, 0, 1, 1)
    assert rows[(_end(4), "#b")] == (1, 0, 1, 2) and rows[(_end(4), "#a")] == (2, 1, 1, 1)
    assert rows[(_end(6), "#b")] == (3, 1, 2, 1)
    assert (_end(14), "#a") not in rows  # 1 occurrence after 1 is no growth
    assert all(r.delta > 0 for r in got)


def naive_end(ts):
    return ts.replace(tzinfo=None)


def test_posts_from_json_lines_with_arrival_stamp(spark, scratch):
    import json
    import os
    from tagpulse.sources import read_posts
    path = os.path.join(scratch, "posts.json")
    with open(path, "w") as fh:
        fh.write(json.dumps({"post_id": 1, "ts": "2026-03-02T00:00:01Z", "text": "#a #b"}) + "\n")
        fh.write(json.dumps({"post_id": 2, "ts": "2026-03-02T00:00:03Z", "received_at": "2026-03-02T00:00:04Z",
                             "text": "#a"}) + "\n")
    df = read_posts(spark, path, fmt="json", stamp_arrival=True)
    rows = {r.post_id: r for r in df.collect()}
    assert rows[1].received_at is not None and naive_end(rows[2].received_at) == _end(4)
    counts = {(naive_end(r.window_end), r.tag): r.n for r in trends.window_tag_counts(df).collect()}
    assert counts[(_end(4), "#a")] == 2


def test_window_length_and_slide_are_parameters(spark):
    import pytest
    from tagpulse.operators.windows import Sliding
    df = posts(spark, WINDOW_POSTS)
    tumbling = trends.window_tag_counts(df, spec=Sliding(2_000_000, 2_000_000))
    assert sorted((naive_end(r.window_end), r.tag, r.n) for r in tumbling.collect()) == sorted(
        (naive_end(r.window_end), r.tag, r.n) for r in trends.tumbling_tag_counts(df).collect())
    minute = trends.trend_summary(df, spec=Sliding(60_000_000, 30_000_000)).collect()
    assert [(naive_end(r.window_end), r.n_distinct, r.top_tag) for r in minute] == [
        (_end(30), 4, "#a"), (_end(60), 4, "#a"), (_end(90), 1, "#a")]
    with pytest.raises(ValueError):
        Sliding(10_000_000, 3_000_000)


def test_tag_lifetime_counts_runs_among_leaders(spark):
    df = posts(spark, [(0, "#a"), (30, "#a"), (31, "#a")])
    got = {r.tag: r for r in trends.tag_lifetime(df).collect()}
    a = got["#a"]
    assert (a.n_windows, a.longest_run) == (10, 5)
    assert naive_end(a.first_end) == _end(2) and naive_end(a.last_end) == _end(40)
    assert naive_end(a.longest_run_end) == _end(10)


def _land(spark, folder, ids):
    rows = [(i, at(i % 50), at(i % 50), 7, "en", "#a") for i in ids]
    table(spark, "posts", rows).coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
    return folder


def test_a_load_touches_only_its_buckets_and_an_unreadable_table_is_left_alone(spark, scratch):
    import pathlib
    import pytest
    from tagpulse.plans import trends as jobs
    stored = pathlib.Path(scratch, "stored")
    assert jobs.ingest_posts(spark, _land(spark, f"{scratch}/a", range(100)), table=str(stored)).count() == 100
    before = {p: p.stat().st_mtime_ns for p in stored.glob("rows/**/*.parquet")}
    assert jobs.ingest_posts(spark, _land(spark, f"{scratch}/b", [100, 356]), table=str(stored)).count() == 102
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    [broken] = {p for p in stored.glob("rows/**/*.parquet") if spark.read.parquet(str(p)).where("post_id = 356").count()}
    broken.write_bytes(b"not a table")  # deliberately damaged for this test
    files = set(stored.rglob("*"))
    with pytest.raises(Exception):
        jobs.ingest_posts(spark, _land(spark, f"{scratch}/c", [356]), table=str(stored))
    assert {p for p in stored.rglob("*.parquet")} <= files


def test_every_landed_file_is_checked_whatever_its_name(spark, scratch):
    import pytest
    from tagpulse.sources import check_landed_schema
    for i, first in enumerate((True, False)):
        folder = f"{scratch}/{i}"
        if first:
            _land(spark, folder, [1])
        spark.range(3).withColumnRenamed("id", "post_id").coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
        if not first:
            _land(spark, folder, [1])
        with pytest.raises(ValueError):
            check_landed_schema(spark, folder, "posts")


def test_cascades_follow_long_chains_and_drop_loops(spark, scratch):
    chain = [(i + 1, "reply", i) for i in range(100, 140)]
    refs = chain + [(2, "repost", 1), (2, "repost", 1), (3, "reply", 2), (4, "repost", 1),
                    (10, "reply", 11), (11, "reply", 10), (12, "repost", 10), (13, "reply", 13), (14, "repost", None)]
    got = post_cascades(posts(spark, [(2, 0, "a"), (3, 0, "b")]), table(spark, "post_refs", refs), f"{scratch}/steps").collect()
    assert {tuple(r) for r in got} == {(1, 3, 2, 2, 1), (100, 40, 0, 40, 0)}


def test_ranks_run_on_across_the_ranges_of_a_large_window(spark):
    tags = [f"#{i:04d}" for i in range(3000)]
    df = posts(spark, [(0, " ".join(tags + tags[5:900:7])), (1, " ".join(reversed(tags))), (40, "#b #a #a")])
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = trends.rank_tags(df).where(F.col("window_end") == F.lit(at(2))).orderBy("rnk").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert [(r.tag, r.n) for r in got] == [(t, 3) for t in tags[5:900:7]] + [(t, 2) for t in tags if t not in tags[5:900:7]]
    assert [r.rnk for r in got] == list(range(1, 3001))
