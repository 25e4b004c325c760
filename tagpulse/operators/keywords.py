"""Keyword tracking: keep posts that mention any tracked term as whole words, ignoring case.

A post matches a term when every word of the term is among the post's words. Batch jobs join words;
the live job looks them up in an index of the terms that it loads at start-up. Both work the same way
for lists of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.tags import words


def term_words(track_terms: DataFrame) -> DataFrame:
    """``(words)``: distinct non-empty word sets of the tracked terms (sorted arrays)."""
    return (track_terms.select(F.array_sort(words("term")).alias("words"))
            .where(F.size("words") > 0).distinct())


def load_terms(track_terms: DataFrame) -> tuple[int, list[list[str]]]:
    """1 if any term is tracked, else 0, and the word sets of all terms, for the live job's start."""
    return track_terms.limit(1).count(), [list(r["words"]) for r in term_words(track_terms).collect()]


def matches_any(word_sets: list[list[str]], text: Column | str = "text") -> Column:
    """Filter expression: an inverted index (word -> term numbers) compiled
    as a map literal. A post's distinct words look up the terms they belong to; a term matches
    when all of its words were hit. No join and no state, so it also serves streams."""
    if not word_sets:
        return F.lit(False)
    index: dict[str, list[int]] = {}
    for i, ws in enumerate(word_sets):
        for w in ws:
            index.setdefault(w, []).append(i)
    lookup = F.create_map(*[c for w, ids in index.items()
                            for c in (F.lit(w), F.array(*[F.lit(i) for i in ids]))])
    sizes = F.array(*[F.lit(len(ws)) for ws in word_sets])
    none = F.array().cast("array<int>")
    hits = F.flatten(F.transform(words(text), lambda w: F.coalesce(F.element_at(lookup, w), none)))
    matched = F.exists(F.array_distinct(hits), lambda t: F.size(F.filter(hits, lambda x: x == t))
                       == F.element_at(sizes, t + 1))
    return F.coalesce(matched, F.lit(False))


def keyword_filter(posts: DataFrame, track_terms: DataFrame) -> DataFrame:
    """Posts rows (duplicates kept) that match at least one tracked term; all rows if none is tracked.

    Each post's distinct words meet each term's words; a post matches a term when all of the
    term's words were met. Rows equal in ``(post_id, received_at)`` are copies, so that pair
    identifies a row for the final semi-join and every copy is kept.
    """
    if track_terms.isEmpty():
        return posts
    terms = term_words(track_terms).withColumn("term_key", F.xxhash64("words"))
    term_word = terms.select("term_key", F.size("words").alias("k"), F.explode("words").alias("word"))
    post_word = (posts.where(F.col("text").isNotNull())
                 .select("post_id", "received_at", F.explode(words("text")).alias("word")))
    # Words meet the terms first: copies of a post are then told apart over the few that match.
    hits = (post_word.join(term_word, "word").distinct()
            .groupBy("post_id", "received_at", "term_key", "k")
            .agg(F.count(F.lit(1)).alias("met"))
            .where(F.col("met") == F.col("k"))
            .select("post_id", "received_at").distinct())
    return posts.join(hits, ["post_id", "received_at"], "left_semi").select(posts.columns)


def blank_unmatched(posts: DataFrame, word_sets: list[list[str]] | None) -> DataFrame:
    """Posts with the text of non-matching rows set to null (rows are kept, so they still move
    event time forward in a stream and still span the window spine)."""
    if word_sets is None:
        return posts
    return posts.withColumn("text", F.when(matches_any(word_sets), F.col("text")))

