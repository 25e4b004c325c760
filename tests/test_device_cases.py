"""Hand-written cases for command routing, telemetry decoding and the ordered device scans."""

import pytest

from tagpulse.functions.timebins import SECOND_US
from tagpulse.operators import commands, connections, links, sessions, telemetry

from helpers import at, naive, table

DEV = 42


def msgs(spark, rows):
    """Messages from ``(seconds, channel, payload)``."""
    return table(spark, "messages", [(i + 1, at(s), DEV, ch, p) for i, (s, ch, p) in enumerate(rows)])


def test_route_commands_per_channel(spark):
    socket = [b"left", b"Right", b"FORWARD", b"backward", b"stop"]
    button = [b"left", b"right", b"head_up", b"head_down"]
    # Unroutable payloads, made up for the test: a word the robot lacks, an untrimmed word,
    # merged words, an invalid byte, an announcement, and nothing at all.
    other = [b"smile", b"left\n", b"leftstop", b"\xff", b"3tweets analyzed in 10 seconds window", None]
    rows = ([(i, "socket", p) for i, p in enumerate(socket)] + [(10 + i, "button", p) for i, p in enumerate(button)]
            + [(20 + i, "socket", p) for i, p in enumerate(other)])
    got = commands.route_commands(msgs(spark, rows)).orderBy("msg_id").collect()
    assert [r.opcode for r in got] == [27, 30, 4, 9, 0, 19, 14, 25, 24] + [None] * 6
    assert got[0].command == "turn_left_90" and got[5].command == "turn_left_fastest"
    assert got[12].text is None and got[14].text is None
    assert len(got) == len(rows)


def test_invalid_messages_and_announcements(spark):
    rows = [(0, "socket", b"\xc3"), (1, "socket", None), (2, "socket", b""),
            (3, "socket", b"42tweets analyzed in 10 seconds window"),
            (4, "button", b"7tweets analyzed in 10 seconds window\n"),
            (5, "socket", b"99999999999999999999tweets analyzed in 10 seconds window")]
    df = msgs(spark, rows)
    bad = {r.msg_id: (r.reason, r.n_bytes) for r in commands.invalid_messages(df).collect()}
    assert bad == {1: ("invalid_utf8", 1), 2: ("null_payload", None)}
    ann = [(r.msg_id, r.n_distinct) for r in commands.received_announcements(df).collect()]
    assert ann == [(4, 42)]


def tel(spark, codes, start=0):
    return table(spark, "telemetry", [(i + 1, at(start + i), DEV, c) for i, c in enumerate(codes)])


def test_decode_telemetry_examples(spark):
    codes = [0x00, 0x05, 0x10, 0x2B, 0x93, 0xE2, 0x2C, 0x06, 0x2E, 0x7F, -1, 256, None]
    got = telemetry.decode_telemetry(tel(spark, codes)).orderBy("event_id").collect()
    assert [(r.family, r.name, r.value) for r in got] == [
        ("battery", "battery", 100), ("battery", "battery", 10), ("button", "forward", 1),
        ("button", "r3", 0), ("mood", "mood", 3), ("handshake", "handshake", 7),
        ("flinch", "flinch", None)] + [("unknown", "unknown", None)] * 6


def test_every_byte_decodes(spark):
    got = telemetry.decode_telemetry(tel(spark, list(range(256)))).collect()
    fam = {r.code: r.family for r in got}
    assert sum(1 for f in fam.values() if f == "unknown") == 256 - 6 - 30 - 128
    assert all(r.value is None or 0 <= r.value <= 100 for r in got)


def test_duplicate_telemetry_rows_are_one_event(spark):
    row = (7, at(0), DEV, 0x81)
    df = table(spark, "telemetry", [row, row, row])
    assert telemetry.decode_telemetry(df).count() == 1
    assert telemetry.status_flags(df).count() == 4


def test_status_flags_layout(spark):
    got = {r.flag: r.is_on for r in telemetry.status_flags(tel(spark, [0x85])).collect()}
    assert got == {"edge": True, "chest_100cm": False, "chest_50cm": True, "chest_20cm": False}
    assert telemetry.status_flags(tel(spark, [0xC7])).count() == 3


def test_latest_sensor_state_ignores_other_codes(spark):
    got = telemetry.latest_sensor_state(tel(spark, [0x8F, 0x80, 0x00])).collect()
    assert len(got) == 1 and not any([got[0].edge, got[0].chest_20cm, got[0].chest_50cm, got[0].chest_100cm])
    assert got[0].event_id == 2


def test_sensor_state_changes_keeps_first_and_changes(spark):
    got = telemetry.sensor_state_changes(tel(spark, [0x81, 0x81, 0x00, 0x83, 0x83, 0x81])).collect()
    assert sorted(r.event_id for r in got) == [1, 4, 6]


def ev(spark, rows):
    """Device events from ``(seconds, kind, volume)``."""
    return table(spark, "device_events", [(i + 1, at(s), DEV, k, v) for i, (s, k, v) in enumerate(rows)])


def test_low_volume_alerts_only_while_connected(spark):
    rows = [(0, "volume", 0.1), (1, "connected", None), (2, "volume", 0.74), (3, "volume", 0.75),
            (4, "disconnected", None), (5, "volume", 0.2)]
    got = links.low_volume_alerts(ev(spark, rows)).collect()
    assert [(r.event_id, r.volume) for r in got] == [(3, 0.74)]


def test_incidents_are_low_phases_that_end_with_a_lost_link(spark):
    kinds = ["connected", 0.5, 0.8, 0.6, 0.7, None, "connected", "disconnected", 0.2, "connected", "disconnected", "connected", 0.1]
    rows = [(i, k if isinstance(k, str) else "volume", None if isinstance(k, str) else k) for i, k in enumerate(kinds)]
    [got] = links.device_incidents(ev(spark, rows)).collect()
    assert (got.alert_event_id, naive(got.alert_ts), got.n_alerts) == (4, naive(at(3)), 2)
    assert (naive(got.lost_ts), naive(got.restored_ts)) == (naive(at(7)), naive(at(9)))


def test_link_spans_ignore_repeats(spark):
    rows = [(0, "disconnected", None), (1, "connected", None), (2, "connected", None), (3, "volume", 0.5),
            (4, "disconnected", None), (5, "disconnected", None), (7, "connected", None)]
    got = sorted(links.robot_link_spans(ev(spark, rows)).collect(), key=lambda r: r.link_start)
    assert [(r.start_event_id, naive(r.link_end)) for r in got] == [(2, naive(at(4))), (7, None)]


def test_status_snapshot(spark):
    t = tel(spark, [0x02, 0x85, 0x00, 0x90])
    e = ev(spark, [(0, "connected", None), (1, "volume", 0.3), (2, "volume", None)])
    got = links.device_status_snapshot(t, e).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.connected, r.volume, r.battery_pct, r.edge, r.chest_50cm) == (True, 0.3, 100, True, True)


def test_timeline_orders_by_time_source_and_id(spark):
    t = table(spark, "telemetry", [(5, at(1), DEV, 0x00), (5, at(1), DEV, 0x00)])
    e = ev(spark, [(1, "connected", None), (1, "volume", 0.5)])
    got = links.device_timeline(t, e).orderBy("seq").collect()
    assert [(r.seq, r.source, r.detail) for r in got] == [
        (1, "alert", "low_volume"), (2, "link", "connected"), (3, "telemetry", "battery"),
        (4, "telemetry", "battery")]


def test_active_connections_order_at_equal_times(spark):
    rows = [(1, DEV, at(0), at(10)), (2, DEV, at(5), None), (3, DEV, at(10), at(12))]
    df = table(spark, "connections", rows)
    got = connections.active_connections(df).collect()
    assert sorted((r.conn_id, r.delta, r.active) for r in got) == [
        (1, -1, 1), (1, 1, 1), (2, 1, 2), (3, -1, 1), (3, 1, 2)]
    peak = connections.peak_connections(df).collect()[0]
    assert (peak.peak, peak.n_connections) == (2, 3)
    assert naive(peak.peak_ts) == naive(at(5))


def test_zero_length_and_backwards_connections(spark):
    rows = [(1, DEV, at(0), at(0)), (2, DEV, at(0), None), (3, DEV, at(9), at(1))]
    got = connections.active_connections(table(spark, "connections", rows)).collect()
    assert sorted((r.conn_id, r.delta, r.active) for r in got) == [(1, -1, 1), (1, 1, 1), (2, 1, 2), (3, 1, 2)]


SOCKET_TIMES = [0, 15, 40, 66]


def test_idle_sessions_example(spark):
    df = msgs(spark, [(s, "socket", b"x") for s in SOCKET_TIMES] + [(100, "button", b"left")])
    got = sorted(sessions.idle_sessions(df).collect(), key=lambda r: r.session_start)
    assert [(naive(r.session_start), naive(r.session_end), r.n_messages) for r in got] == [
        (naive(at(0)), naive(at(65)), 3), (naive(at(66)), naive(at(91)), 1)]


def test_gap_of_exactly_25_seconds_continues(spark):
    df = msgs(spark, [(0, "socket", b"x"), (25, "socket", b"x"), (25, "socket", b"y"), (50.000001, "socket", b"z")])
    got = sessions.idle_sessions(df).collect()
    assert sorted(r.n_messages for r in got) == [1, 3]


def test_idle_alerts_example(spark):
    df = msgs(spark, [(s, "socket", b"x") for s in SOCKET_TIMES])
    got = sorted((naive(r.alert_ts), r.kind) for r in sessions.idle_alerts(df).collect())
    want = sorted([(at(30), "warn"), (at(55), "warn"), (at(81), "warn"), (at(65), "timeout"),
                   (at(91), "timeout")])
    assert got == [(naive(t), k) for t, k in want]


@pytest.mark.parametrize("bucket_seconds", [1, 7, 3600])
def test_ordered_scans_do_not_depend_on_bucket_width(spark, data_dir, bucket_seconds, monkeypatch):
    import os
    from tagpulse.operators import ordered
    from tagpulse.sources import read_table
    root = os.path.join(data_dir, "sf0.01")
    m = read_table(spark, root, "messages")
    base = sessions.idle_sessions(m).collect()
    monkeypatch.setattr(ordered, "BUCKET_US", bucket_seconds * SECOND_US)
    monkeypatch.setattr(ordered.with_bucket, "__defaults__", (bucket_seconds * SECOND_US,))
    assert sorted(map(tuple, sessions.idle_sessions(m).collect())) == sorted(map(tuple, base))


def test_code_renderings_and_parsing(spark):
    from tagpulse.functions.codes import code_bits, code_hex, parse_hex_code
    df = spark.createDataFrame([(0x2B, "0x2B"), (0x05, " 5 "), (0x85, "85"), (256, "zz"), (None, None)],
                               "code int, txt string")
    got = df.select(code_hex("code").alias("h"), code_bits("code").alias("b"),
                    parse_hex_code("txt").alias("p")).collect()
    assert [(r.h, r.b, r.p) for r in got] == [
        ("2B", "00101011", 0x2B), ("05", "00000101", 5), ("85", "10000101", 0x85),
        (None, None, None), (None, None, None)]


def test_sessions_are_exact_when_thousands_of_messages_share_an_instant(spark):
    from pyspark.sql import functions as F
    instants = F.array(*[F.lit(at(s)).cast("timestamp") for s in (0, 100)])
    m = spark.range(8000).select(F.col("id").alias("msg_id"), F.element_at(instants, (F.col("id") % 2 + 1).cast("int")).alias("ts"),
                                 F.lit(1).cast("long").alias("device_id"), F.lit("socket").alias("channel"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert [r.n_messages for r in sessions.idle_sessions(m).collect()] == [4000, 4000]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_command_latency_with_ties_shared_commands_and_none(spark):
    told = b"37tweets analyzed in 10 seconds window"
    rows = [(1, at(0), 5, "socket", told), (2, at(0), 5, "socket", b"left"), (3, at(1), 5, "button", told),
            (4, at(2), 5, "socket", told), (5, at(40.5), 5, "button", b"HEAD_UP"), (6, at(41), 5, "socket", told),
            (7, at(42), 6, "socket", b"stop"), (8, at(43), 5, "socket", b"HEAD_UP")]
    got = commands.command_latency(table(spark, "messages", rows)).collect()
    assert {r.msg_id: (r.command_msg_id, r.latency_seconds) for r in got} == {
        1: (2, 0.0), 3: (5, 39.5), 4: (5, 38.5), 6: (None, None)}


def test_connection_timeouts_at_and_beyond_the_limit(spark):
    heard = [(1, at(10), 5, "socket", None), (2, at(35), 5, "socket", b"x"), (3, at(36), 5, "button", b"LEFT")]
    opened = [(1, 5, at(0), at(60)), (2, 5, at(0), at(61)), (3, 5, at(36), None), (4, 6, at(0), at(25)), (5, 5, at(10), at(10))]
    got = connections.connection_timeout_audit(table(spark, "connections", opened), table(spark, "messages", heard)).collect()
    assert {r.conn_id: (r.n_messages, naive(r.timeout_ts)) for r in got} == {
        1: (2, None), 2: (2, naive(at(60))), 3: (0, naive(at(61))), 4: (0, None), 5: (1, None)}
