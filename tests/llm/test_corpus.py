"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

import hashlib
import math
import os
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline
from tagpulse.llm import exact_dedup, graph, language, nearest, packing, pieces, private_data, quality, simhash, toxicity
from tagpulse.llm.byte_bpe import ByteBpe
from tagpulse.llm import language_model
from tagpulse.llm.logistic import fit_logistic
from tagpulse.llm.language_model import language_model_scores, tokens_of

ODD = ["", None, " ", "a", "a", "A  b\tc", "A b c", "x" * 70_000, "😀 ▁ naïve\n\n  q", "1 2 3", "word " * 3000]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def docs(spark, texts, ids=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, 2.0) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, content string, n long, score double")


def test_exact_duplicates_equal_a_plain_grouping(spark):
    texts = ODD + ["hot copy"] * 300 + ["hot  copy"] * 100 + [f"own {i}" for i in range(50)]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {(i, g[0], len(g), i == g[0], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs(spark, texts)).collect()} == want
    assert exact_dedup.exact_duplicates(docs(spark, [])).count() == 0
    repeated = exact_dedup.exact_duplicates(docs(spark, ["t", "t", "t"], [None, 4, 4])).collect()
    assert sum(r.kept for r in repeated) == 1 and {r.keep_id for r in repeated} == {4}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 400), (7, None)]
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {400: 400, 500: 400}


@pytest.mark.parametrize("list_limit", [256, 3])
def test_fingerprint_links_equal_all_comparisons(spark, list_limit):
    rnd = random.Random(3)
    bits = [rnd.getrandbits(64) for _ in range(30)]
    bits += [b ^ sum(1 << i for i in rnd.sample(range(64), rnd.randint(1, 6))) for b in bits[:4] for _ in range(15)]
    bits = sorted(set(bits))
    nodes = spark.createDataFrame([(simhash._signed(b), i) for i, b in enumerate(bits)], "bits long, node long")
    got = {r.node: r.component for r in graph.connected_components(simhash.links_within(nodes, 4, list_limit)).collect()}
    low = list(range(len(bits)))
    for _ in bits:
        for a, b in combinations(range(len(bits)), 2):
            if (bits[a] ^ bits[b]).bit_count() <= 4:
                low[a] = low[b] = min(low[a], low[b])
    assert [got.get(i, i) for i in range(len(bits))] == low


def test_near_duplicates_of_odd_texts(spark):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, ODD)).collect()}
    assert got[0].fingerprint == got[1].fingerprint == "0" * 16 and got[2].component_id == 0
    assert got[4].component_id == 3 and got[5].fingerprint == got[6].fingerprint
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 24)).astype("f4")
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 24), (902, [math.nan] * 24), (903, [None] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=5, block_rows=150).collect()
    hits = 0
    for q in range(0, 400, 20):
        score = x.astype("f8") @ x[q].astype("f8")
        score[q] = -np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        assert all(abs(score[v] - s) < 1e-9 for _, v, s in mine)
        hits += len({m[1] for m in mine} & set(np.argsort(-score, kind="stable")[:5].tolist()))
    assert hits >= 90 and {r.query_id for r in got} == set(range(0, 400, 20))
    assert nearest.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_pieces_give_texts_back_and_score_best(spark, tokenizers):
    model = pieces.PieceModel.from_file(os.path.join(tokenizers, "piece_bpe_32k.model"), ranked=True)
    encode, decode, encode_and_check = pieces.piece_columns(spark, model)
    got = docs(spark, ODD).select("text", encode(F.col("text")).alias("ids")).select("text", decode("ids").alias("back")).collect()
    assert [r.back for r in got] == [r.text or "" for r in got]
    checked = docs(spark, ODD).select(encode_and_check("text").alias("r")).select("r.*").collect()
    assert all(r.restored for r in checked) and [model.decode(r.ids) for r in checked] == [t or "" for t in ODD]
    chunks = [(" " + t).encode().replace(b" ", pieces.SPACE) for t in ("things", "日本語の文字と漢字" * 9, "é😀x", "a" * 99)]
    assert model.best(chunks) == [model.best_of_long(c) for c in chunks]

    def best(chunk):
        return max([model.log_scores[model.searchable[chunk]] if chunk in model.searchable else -math.inf]
                   + [best(chunk[:i]) + best(chunk[i:]) for i in range(1, len(chunk))])
    for word in ("thing", "spark", "cat"):
        ids = model.encode([word])[0]
        assert math.isclose(sum(model.log_scores[i] for i in ids), best(pieces.SPACE + word.encode()))


def test_packing_loses_no_token_and_pads_nothing(spark, tokenizers):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = ODD + ["one<|endoftext|> two <|endoftext|><|endoftext|>\n", "<|endoftext|", "<|endoftext|>"]
    rows = packing.pack(docs(spark, texts), ByteBpe.from_file(path), 1, capacity=256, group_tokens=5000).collect()
    for i, text in enumerate(texts):
        mine = sorted((r.start, r.length, bytes(r.tokens)) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(m[2] for m in mine), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert [m[0] for m in mine] == np.cumsum([0] + [m[1] for m in mine])[:-1].tolist()
    for s in {r.sequence_id for r in rows}:
        mine = sorted((r.offset, r.length) for r in rows if r.sequence_id == s)
        assert [m[0] for m in mine] == np.cumsum([0] + [m[1] for m in mine])[:-1].tolist()
        assert sum(m[1] for m in mine).bit_count() == 1 and sum(m[1] for m in mine) <= 256


SYLLABLES = {"aa": ["ka", "to", "mi", "ren"], "bb": ["sch", "ung", "ver", "lich"]}


def prose(lang, rnd, n=60):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_texts(spark, tokenizers):
    rnd = random.Random(5)
    rows = [(i, prose(k, rnd), k) for i, k in enumerate(["aa", "bb"] * 30)] + [(90, "no label", None)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                     language.read_pieces(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")))
    new = docs(spark, [prose("aa", rnd), prose("bb", rnd), "12 !", "", None, "katomi" * 9000])
    got = {r.doc_id: r.r for r in new.select("doc_id", language.detect_language(new, model).alias("r")).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["aa", "bb", "und", "und", "und", "aa"]

    def total(word, k):
        return 1.0 if not word else sum(
            model.probability[model.pieces.index(word[:i]), k] * total(word[i:], k) for i in range(1, len(word) + 1) if word[:i] in model.pieces)
    assert np.allclose(model.log_probability(["tomi"])[0], [math.log(total(" tomi", k)) for k in range(2)])


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    texts = [f"call +1 (555) 555-{1000 + i} or mail jo.{i}@mail.example.com from 10.0.{i}.7 now, version 2.{i}" for i in range(60)]
    texts += ["card 4111 1111 1111 1111 ok", "bad 999.1.1.1", None, ""]
    table = docs(spark, texts)
    model = private_data.learn_spans(table)
    got = {r.doc_id: r.r for r in table.select("doc_id", private_data.private_spans(table, model).alias("r")).collect()}
    assert [s.split(":")[0] for s in got[0].fixed.split(",")] == ["email", "ip", "phone"]
    assert set(got[5].fixed.split(",")) <= set(got[5].spans.split(",")) and got[62].spans == got[63].spans == ""
    masked = {r.doc_id: r.t for r in table.select("doc_id", private_data.masked_text(table, model).alias("t")).collect()}
    assert masked[0] == "call [phone] or mail [email] from [ip] now, version 2.0" and masked[60] == "card [card] ok" and masked[62] is None


def test_quality_and_toxicity_of_held_out_texts(spark):
    rnd = random.Random(9)
    good = [prose("aa", rnd, rnd.randint(30, 90)) + "." for _ in range(80)]
    bad = [" ".join([prose("aa", rnd, 2) + "###"] * 30) for _ in range(40)]
    rude = [prose("aa", rnd, 30) + rnd.choice([" idiot", " moron loser", " worthless scum"]) for _ in range(60)]
    texts = good + bad + rude + ["", None]
    table = docs(spark, texts)
    train = [i for i in range(180) if i % 3]
    labels = spark.createDataFrame([(i, int(not 80 <= i < 120)) for i in train], "id long, label int")
    model = quality.learn_quality(table, labels)
    score = {r[0]: r[1] for r in table.select("doc_id", quality.quality_score(table, model)).collect()}
    assert np.mean([(score[i] >= 0.5) != (80 <= i < 120) for i in range(0, 180, 3)]) > 0.9 and 0 <= score[181] <= 1
    model = toxicity.learn_toxicity(table, spark.createDataFrame([(i, int(i >= 120)) for i in train], "id long, label int"))
    score = {r[0]: r[1] for r in table.select("doc_id", toxicity.toxicity_score(table, model)).collect()}
    assert np.mean([(score[i] >= 0.7) == (i >= 120) for i in range(0, 180, 3)]) > 0.9 and score[181] < 0.5


def test_two_words_of_one_stem_tell_toxic_texts(spark):
    # Made-up insults: toxic texts hold two forms of one stem, others at most one.
    rnd = random.Random(4)
    form = lambda: "zorgu" + "".join(rnd.choices("bcdfg", k=4))
    texts = [prose("aa", rnd, 40) + f" {form()} and {form()}" for _ in range(90)]
    texts += [prose("aa", rnd, 40) + (f" {form()}" if i % 3 == 0 else "") for i in range(210)]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 90)) for i in range(300) if i % 3 != 1], "id long, label int")
    model = toxicity.learn_toxicity(table, labels)
    assert any(s.startswith("zor") and voter >= toxicity.ONCE for s, voter in model.voters.stems.items())
    assert np.mean([(model.score(t) >= 0.7) == (i < 90) for i, t in enumerate(texts) if i % 3 == 1]) > 0.95


def test_words_and_learned_stems_of_odd_texts():
    # Made-up insults and text with characters of many kinds.
    for text in [*filter(None, ODD), "Don't, x_y a1b ½²c İß 中文、text\x1cend\u2028of.", "...", "ǅ\u0301a-B"]:
        assert toxicity.distinct_words(text) == set(re.findall(r"[^\W\d_]+", text.lower()))
    voters = toxicity.Voters({"zor": 0, "mulg": toxicity.ONCE, "idi": 1})
    for _ in range(2):
        assert voters.terms({"zora", "mulga", "mulgo", "idiot", "moron", "fine"}) == {
            "zor-", "mulg-", "mulg+", "idi-", "moron", "fine", "1 listed", "2 listed"}
        found = [{toxicity.VOTERS[i] for i in range(len(toxicity.VOTERS)) if voters.votes(t) >> i & 1}
                 for t in ("Zora mulga", "mulga, MULGO", "idiot", "go to hell, moron", "", None)]
        assert found == [{"learned 0"}, {"learned twice 0"}, {"learned 1"}, {"intelligence", "dismissal"}, set(), set()]


def test_toxicity_takes_votes_and_terms_of_its_sample_once(spark, monkeypatch):
    # Made-up insults; copies, rows without an id and empty rows among them.
    texts = [f"you idiot {w}" for w in ("one", "two", "three", "four")] + ["copied words"] * 4 + ["", None]
    table = docs(spark, texts + ["nameless one", "nameless two", "nameless three", "you idiot one"], [*range(10), None, None, None, 0])
    plans, collect = [], type(table).collect
    monkeypatch.setattr(type(table), "collect", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or collect(df))
    model = toxicity.learn_toxicity(table, spark.createDataFrame([(0, 1), (4, 0), (None, 1)], "id long, label int"))
    assert set(model.weights) == {"you", "idiot", "1 listed"}
    kept = [p.partition("InMemoryRelation") for p in plans if "labelled(" in p]
    assert kept and all("labelled(" not in own for own, _, _ in kept)


def test_language_model_counts_exactly_and_beats_single_words(spark):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choice(["the red fox", "A blue whale"]) for _ in range(40)) for _ in range(60)] + ["", None, "unseen"]
    table = docs(spark, texts)
    train = table.filter("doc_id < 40")
    got = {r.doc_id: r for r in language_model_scores(table, train, rounds=4).collect()}
    counts = {}
    for t in texts[:40]:
        for token in tokens_of(t.encode()):
            counts[token] = counts.get(token, 0) + 1
    n = sum(counts.values())
    for i, t in enumerate(texts):
        tokens = tokens_of((t or "").encode())
        want = sum(math.log10((counts.get(x, 0) + 0.5) / (n + 0.5 * (len(counts) + 1))) for x in tokens)
        assert math.isclose(got[i].base_score, want) and got[i].train_tokens == n
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(x in counts for x in tokens))
    assert sum(got[i].score for i in range(40, 60)) > sum(got[i].base_score for i in range(40, 60))


def test_language_model_learns_pairs_from_every_text(spark):
    # The pair stands only in the texts that come last by the hash of their ids, after many others.
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    table = spark.range(4300).withColumnRenamed("id", "doc_id").withColumn("last", F.row_number().over(order) > 4000)
    text = F.when(F.col("last"), F.repeat(F.lit("zig zag "), 20)).otherwise(F.repeat(F.lit("red fox blue whale "), 5))
    got = language_model_scores(docs(spark, ["zig zag " * 20]), table.withColumn("text", text)).first()
    assert got.score > got.base_score + 5


def test_contexts_travel_in_few_rows_with_exact_counts(spark):
    rnd = random.Random(5)
    texts = [" ".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(0, 60))) for _ in range(200)] + [None, ""]
    places = {t: i for i, t in enumerate([b"", *(c.encode() for c in "abcdefg")])}  # "h" is not among the frequent tokens
    contexts, seen = {}, np.zeros((3, language_model.CLASS_ROWS, language_model.CLASSES + 1), int)
    for text in texts:
        ids = np.array([places.get(t, -1) for t in tokens_of((text or "").encode())])
        rows = language_model.class_rows(ids, np.arange(len(ids)) == 0)
        for token, near in zip(ids, rows.T.tolist()):
            contexts[tuple(near)] = contexts.get(tuple(near), 0) + 1
            seen[range(3), near, token if token >= 0 else language_model.CLASSES] += 1
    shared = spark.sparkContext.broadcast(places)
    got = language_model.context_counts(docs(spark, texts).repartition(3), shared, "text", 4).collect()
    assert len(got) <= 4 * 4 and len({(r.kind, r.part) for r in got}) == len(got)
    of_kind = lambda kind, column: np.concatenate([np.frombuffer(r[column], "i8") for r in sorted(got) if r.kind == kind])
    keys, n = (of_kind(language_model.CLASS_CONTEXT, c) for c in ("keys", "n"))
    assert {tuple(k): c for k, c in zip(language_model._unpacked(keys).T.tolist(), n.tolist())} == contexts
    assert (of_kind(0, "n") == seen.reshape(-1)).all()


def test_contexts_of_a_class_stand_in_few_parts(spark):
    rnd = random.Random(7)
    words = [f"w{i}" for i in range(2 * language_model.CLASSES)]
    texts = [" ".join(rnd.choices(words, k=200)) for _ in range(100)]
    shared = spark.sparkContext.broadcast({w.encode(): i for i, w in enumerate(words)})
    got = language_model.context_counts(docs(spark, texts), shared, "text", language_model.CLASSES // 2).collect()
    classes = [set((language_model._unpacked(np.frombuffer(r["keys"], "i8"))[0] % language_model.CLASSES).tolist())
               for r in got if r.kind == language_model.WORD_CONTEXT]
    assert len(set.union(*classes)) == language_model.CLASSES and max(map(len, classes)) <= 3


def test_integers_are_restored_from_their_bytes():
    for values in ([], [0, 0], [1, 255, 256, 0], [2 ** 42 - 1, 5, 2 ** 33], [2 ** 62]):
        planes = language_model._planes(np.array(values, dtype=np.int64))
        assert language_model._integers(pa.py_buffer(planes), len(values)).tolist() == values
    assert len(language_model._planes(np.array([3, 4]))) == 2


def test_expected_counts_and_scores_equal_a_plain_softmax():
    rng = np.random.default_rng(6)
    model = language_model.MaxentModel.start(rng.random(language_model.PREDICTED) * 100, 50.0)
    model.class_weights += rng.normal(size=model.class_weights.shape) * 5
    model.word_weights += rng.normal(size=model.word_weights.shape) * 5
    kinds = np.arange(language_model.WORD_ROWS * language_model.CLASSES) % language_model.CLASSES
    for factors, weights, bias in zip(model.factors(), (model.class_weights, model.word_weights), (model.class_bias, model.word_bias[kinds])):
        weights = weights.reshape(factors.shape).astype(float)
        rows = rng.integers(0, 40, (3, 9000)) * language_model.CLASSES + 7
        n = rng.integers(1, 9, 9000)
        scores = sum(weights[i, r] for i, r in enumerate(rows)) + (bias[rows[0]] if bias.ndim == 2 else bias)
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        want = np.zeros(factors.shape)
        for i, r in enumerate(rows):
            np.add.at(want[i], r, shares * n[:, None])
        assert np.allclose(language_model.expected_counts(factors, rows.astype("u2"), n), want, rtol=1e-3, atol=1e-3)
        outcomes = rng.integers(0, factors.shape[2], 9000)
        assert np.allclose(language_model.log_shares(factors, rows, outcomes), np.log(shares[np.arange(9000), outcomes]), atol=1e-3)


def test_documents_stay_if_none_has_a_language(spark, tokenizers):
    table = docs(spark, ["some words", "ñ", "12 !", "", None]).withColumn("lang", F.lit(None).cast("string"))
    got = corpus_pipeline.identify_languages(spark, table, "")
    assert got.columns == table.columns and {(r.doc_id, r.lang) for r in got.collect()} == {(0, None), (1, None)}


def test_frequent_tokens_have_feature_rows_of_their_own():
    rows = language_model.class_rows(np.arange(5000), np.zeros(5000, bool))
    for found, own in ((rows[0], 2040), (language_model.word_rows(rows)[0], 120)):
        assert len(set(found[1:own])) == own - 1 and not set(found[1:own]) & set(found[3000:])


def test_logistic_regression_ends_at_the_least_loss():
    rng = np.random.default_rng(4)
    x = (rng.random((900, 300)) < 0.3).astype("f4")
    target = (x[:, :3].sum(axis=1) >= 2).astype(float)
    weights = fit_logistic(x, target, penalty=2e-4)
    p = 1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1])))
    assert np.abs(x.T @ (p - target) / len(x) + 4e-4 * weights[:-1]).max() < 1e-4


def test_quality_learns_from_every_labelled_text(spark):
    texts = [f"{'plain words of text' if i % 4 else '@@ ## %% && **'} {i}" for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "id long, label int")
    rows = spark.createDataFrame([(i, int(i % 4 > 0), quality.describe(t)) for i, t in enumerate(texts)], "id long, label int, x array<double>")
    groups = quality._groups(rows, {1: 300, 0: 100}).collect()
    assert {tuple(x) for g in groups for x in g.good + g.bad} == {tuple(quality.describe(t)) for t in texts}
    assert all(g.good and g.bad for g in groups)
    model = quality.learn_quality(docs(spark, texts), labels)
    assert ((model.score(texts) >= 0.5) == [i % 4 > 0 for i in range(400)]).all()
    scores = spark.createDataFrame([(float(i * i),) for i in range(3000)], "score double")
    assert all((k - 1) ** 2 < quality._threshold(scores, k) < k * k for k in (1, 2, 700, 2999))


def test_texts_are_measured_before_labels_are_joined(spark):
    """So the shuffle of the join holds a few numbers for each text, whatever its length."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labels = spark.createDataFrame([(i, i % 2) for i in range(len(ODD))], "id long, label int")
        rows = quality.labelled_measures(docs(spark, ODD), labels)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert 0 <= plan.index("SortMergeJoin") < plan.index("ArrowEvalPython"), plan
        assert {r.id: r.x for r in rows.collect()} == {i: quality.describe(t) for i, t in enumerate(ODD) if t is not None}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_memory_of_piece_search_and_columns_of_texts(tokenizers):
    model = pieces.PieceModel.from_file(os.path.join(tokenizers, "piece_bpe_32k.model"), ranked=True)
    chunks = [pieces.SPACE + f"{i:05d}".encode() * 9 for i in range(8192)]
    tracemalloc.start()
    try:
        model.best(chunks)
        assert tracemalloc.get_traced_memory()[1] < 14e6
    finally:
        tracemalloc.stop()
    texts = (ODD[:-1] * 40)[:300]
    ids, restored = pieces.encoded_column(model, pa.array(texts))
    assert [i.tolist() for i in model.encode(texts)] == ids.to_pylist() and all(restored.to_pylist())
    assert len(pieces.encoded_column(model, pa.array([], pa.string()))[0]) == 0
