"""Spark results against plain-Python versions of the same rules on generated inputs."""

import random

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tagpulse.operators import commands, keywords, sessions, telemetry
from tagpulse.operators.windows import tag_occurrences

from helpers import at, naive, posts, table

# Token material: tags, words, punctuation, blanks other than U+0020, other scripts, emoji.
PIECES = ["#a", "#A", "#", "##x", "#a#b", "(#b)", "#é", "#東京", "word", "Spark", "data", "big",
          "\t", "\n", "  ", " ", "#tag,", "x#y", "🙂", "#🙂", "_", "café", "BIG"]


def texts(seed, n=200):
    rnd = random.Random(seed)
    return [None if rnd.random() < 0.05 else "".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 12)))
            for _ in range(n)]


@settings(max_examples=5, deadline=None)
@given(st.integers(0, 10_000))
def test_hashtags_match_a_plain_split(spark, seed):
    sample = texts(seed)
    df = posts(spark, [(i, 0, t) for i, t in enumerate(sample)])
    got = sorted((r.post_id, r.tag) for r in tag_occurrences(df, keep=("post_id",)).collect())
    want = sorted((i, tok) for i, t in enumerate(sample) if t is not None
                  for tok in t.split(" ") if tok.startswith("#"))
    assert got == want


WORD = regex.compile(r"[^\p{L}\p{N}_]+")


def plain_words(text):
    return {w.lower() for w in WORD.split(text) if w}


@settings(max_examples=5, deadline=None)
@given(st.integers(0, 10_000))
def test_keyword_filter_matches_plain_word_sets(spark, seed):
    sample = texts(seed)
    terms = ["spark", "big data", "CAFÉ", " 東京 ", "#a"]
    df = posts(spark, [(i, 0, t) for i, t in enumerate(sample)])
    tracked = table(spark, "track_terms", [(i, t) for i, t in enumerate(terms)])
    got = sorted(r.post_id for r in keywords.keyword_filter(df, tracked).collect())
    live = sorted(r.post_id for r in df.where(keywords.matches_any(keywords.load_terms(tracked)[1])).collect())
    term_sets = [plain_words(t) for t in terms if plain_words(t)]
    want = sorted(i for i, t in enumerate(sample)
                  if t is not None and any(ts <= plain_words(t) for ts in term_sets))
    assert got == want == live


BUTTONS = ["forward", "backward", "right", "left", "head_up", "head_down", "stop", "speech",
           "l1", "l2", "l3", "r1", "r2", "r3"]
NIBBLE = {0x8: "sensor", 0x9: "mood", 0xA: "voltage", 0xB: "direction_level", 0xC: "led",
          0xD: "general", 0xE: "handshake", 0xF: "ir"}


def plain_decode(code):
    if code is None or code < 0 or code > 255:
        return "unknown", "unknown", None
    if code <= 5:
        return "battery", "battery", [100, 80, 60, 40, 20, 10][code]
    if 0x10 <= code <= 0x2B:
        return "button", BUTTONS[(code - 16) // 2], 1 if code % 2 == 0 else 0
    if code == 0x2C:
        return "flinch", "flinch", None
    if code == 0x2D:
        return "connected", "connected", None
    if code >= 0x80:
        fam = NIBBLE[code >> 4]
        v = code & 15
        return fam, fam, 3 * v + 1 if fam == "handshake" else v
    return "unknown", "unknown", None


def test_every_code_decodes_like_the_plain_table(spark):
    codes = list(range(-3, 300)) + [None, 511, -1]
    df = table(spark, "telemetry", [(i, at(i), 1, c) for i, c in enumerate(codes)])
    got = {r.event_id: (r.family, r.name, r.value) for r in telemetry.decode_telemetry(df).collect()}
    assert got == {i: plain_decode(c) for i, c in enumerate(codes)}


def plain_sessions(times, gap=25):
    out = []
    for t in sorted(times):
        if out and t - out[-1][1] <= gap:
            out[-1][1] = t
            out[-1][2] += 1
        else:
            out.append([t, t, 1])
    return [(a, b + gap, n) for a, b, n in out]


def plain_alerts(times, warn=15, gap=25):
    ts = sorted(set(times))
    out = []
    for i, t in enumerate(ts):
        silence = ts[i + 1] - t if i + 1 < len(ts) else float("inf")
        if silence > warn:
            out.append((t + warn, "warn"))
        if silence > gap:
            out.append((t + gap, "timeout"))
    return sorted(out)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 400), min_size=1, max_size=60), st.lists(st.integers(0, 400), max_size=20))
def test_sessions_and_alerts_match_plain_scans(spark, socket_times, button_times):
    rows = ([(i, at(t), 7, "socket", b"x") for i, t in enumerate(socket_times)]
            + [(1000 + i, at(t), 7, "button", b"left") for i, t in enumerate(button_times)])
    df = table(spark, "messages", rows)
    base = naive(at(0))
    got = sorted(((naive(r.session_start) - base).total_seconds(), (naive(r.session_end) - base).total_seconds(),
                  r.n_messages) for r in sessions.idle_sessions(df).collect())
    assert got == [(float(a), float(b), n) for a, b, n in plain_sessions(socket_times)]
    got_alerts = sorted(((naive(r.alert_ts) - base).total_seconds(), r.kind)
                        for r in sessions.idle_alerts(df).collect())
    assert got_alerts == [(float(t), k) for t, k in plain_alerts(socket_times)]


def test_routing_matches_plain_lookup(spark):
    table_words = {"socket": {"LEFT": 27, "RIGHT": 30, "FORWARD": 4, "BACKWARD": 9, "STOP": 0},
                   "button": {"FORWARD": 4, "BACKWARD": 9, "LEFT": 19, "RIGHT": 14, "HEAD_UP": 25,
                              "HEAD_DOWN": 24}}
    # Payload variants made up for the test, including invalid bytes.
    payloads = [b"left", b"LEFT", b"Left ", b"stop", b"Stop", b"head_up", b"HEAD_DOWN", b"backward",
                b"\xef\xbd\x8c\xef\xbd\x85\xef\xbd\x86\xef\xbd\x94", b"\xff", b"", None, b"r\xc4\xb1ght",
                b"forward\r\n", b"smile"]
    rows = [(i * 2 + j, at(i), 1, ch, p) for i, p in enumerate(payloads)
            for j, ch in enumerate(["socket", "button"])]
    got = {r.msg_id: r.opcode for r in commands.route_commands(table(spark, "messages", rows)).collect()}

    def plain(ch, p):
        if p is None:
            return None
        try:
            text = p.decode("utf-8")
        except UnicodeDecodeError:
            return None
        return table_words[ch].get(text.upper())
    assert got == {mid: plain(ch, p) for mid, _, _, ch, p in rows}


def test_indexed_term_matching_equals_the_join_for_long_lists(spark):
    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(300)] + ["spark", "data", "big", "café"]
    terms = [" ".join(rnd.sample(vocab, rnd.randint(1, 3))) for _ in range(1500)] + ["spark", "big data"]
    sample = [" ".join(rnd.sample(vocab, rnd.randint(0, 8))) for _ in range(300)] + texts(3, 50)
    df = posts(spark, [(i, 0, t) for i, t in enumerate(sample)])
    tracked = table(spark, "track_terms", [(i, t) for i, t in enumerate(terms)])
    n_terms, sets = keywords.load_terms(tracked)
    indexed = sorted(r.post_id for r in df.where(keywords.matches_any(sets)).collect())
    joined = sorted(r.post_id for r in keywords.keyword_filter(df, tracked).collect())
    term_sets = [plain_words(t) for t in terms]
    want = sorted(i for i, t in enumerate(sample)
                  if t is not None and any(ts and ts <= plain_words(t) for ts in term_sets))
    assert indexed == joined == want
