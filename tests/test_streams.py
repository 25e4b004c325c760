"""Streaming jobs: replays equal their batch counterparts, restarts neither lose nor repeat
output, deliveries are ordered and at most once, and late or repeated rows are handled."""

import os

from pyspark.sql import functions as F

from tagpulse.operators import telemetry, trends
from tagpulse.operators.feed import stored_posts
from tagpulse.sources import read_landed_stream
from tagpulse.streaming import devices as sd
from tagpulse.streaming import ingest as si
from tagpulse.streaming import replay
from tagpulse.streaming import trends as st
from tagpulse.streaming.sinks import RecordingSender

from helpers import at, naive, table


def land(spark, folder, name, rows):
    """Append one file of ``rows`` to the landed table ``name`` under ``folder``."""
    (table(spark, name, rows).coalesce(1).write.mode("append")
     .parquet(os.path.join(folder, f"{name}.parquet")))


def post(pid, ts_s, recv_s, text):
    return (pid, at(ts_s) if ts_s is not None else None, at(recv_s), 7, "en", text)


FILE_A = [post(1, 0, 0.5, "#a #b #a"), post(2, 1, 1.2, "no tags"), post(3, 3, 3.1, "#b #A"),
          post(4, 2, 4.0, None)]
FILE_B = [post(5, 10, 10.2, "#c"), post(6, 30, 30.5, "#a"), post(1, 0, 31.0, "#a #b #a"),
          post(7, 45, 47.0, "#z #z  #y")]


def _replay(spark, land_dir, run, sender=None, printer=None):
    """Replays the live job over what has landed, one file in each micro-batch."""
    posts = read_landed_stream(spark, land_dir, "posts", files_per_trigger=1)
    st.replay_trend_announcer(posts, f"{run}/summary", f"{run}/checkpoint", f"{run}/deliveries", sender, printer)


def _assert_equals_batch(spark, run, rows):
    summary = spark.read.parquet(f"{run}/summary").select(*st.SUMMARY_COLUMNS)
    batch = trends.trend_summary(table(spark, "posts", rows), "received_at").withColumn("message", trends.announcement())
    assert sorted(summary.collect()) == sorted(batch.collect())
    return summary


def test_announcer_with_restart_equals_batch(spark, scratch):
    land_dir, run = f"{scratch}/landing", f"{scratch}/run"
    sender, lines = RecordingSender(), []
    land(spark, land_dir, "posts", FILE_A)
    # The first run stops without closing its windows, as a live job does.
    replay.run_to_end(lambda trigger: st.start_trend_announcer(
        read_landed_stream(spark, land_dir, "posts", 1), f"{run}/summary", f"{run}/checkpoint",
        f"{run}/deliveries", sender, lines.append, trigger=trigger))
    land(spark, land_dir, "posts", FILE_B)
    _replay(spark, land_dir, run, sender, lines.append)
    summary = _assert_equals_batch(spark, run, FILE_A + FILE_B)
    ends = [naive(w) for w, _ in sender.received]
    assert ends == sorted(ends) and len(ends) == len(set(ends)) == summary.count()
    log = spark.read.parquet(f"{run}/deliveries").orderBy("window_end").collect()
    assert [r.seq for r in log] == list(range(1, len(log) + 1))
    assert lines.count("") == summary.count()


def test_posts_landing_out_of_order_all_count(spark, scratch):
    land_dir, run = f"{scratch}/landing", f"{scratch}/run"
    files = [[post(1, 0, 100, "#a")], [post(2, 0, 101, "#b")], [post(3, 0, 50, "#c")]]
    for rows in files:
        land(spark, land_dir, "posts", rows)
    _replay(spark, land_dir, run)
    _assert_equals_batch(spark, run, sum(files, []))


def test_posts_after_a_closed_replay_count_or_are_listed_as_late(spark, scratch):
    land_dir, run = f"{scratch}/landing", f"{scratch}/run"
    sender = RecordingSender()
    land(spark, land_dir, "posts", [post(1, 0, 10, "#a")])
    _replay(spark, land_dir, run, sender)
    _replay(spark, land_dir, run, sender)  # nothing new
    before = len(sender.received)
    assert before == 5
    land(spark, land_dir, "posts", [post(2, 0, 13, "#b"), post(3, 0, 40, "#c")])
    _replay(spark, land_dir, run, sender)
    found = {naive(r.window_end): r.top_tag for r in spark.read.parquet(f"{run}/summary").collect()}
    assert len(found) == len(sender.received) == 5 + 15
    assert found[naive(at(20))] == "#a" and found[naive(at(22))] == "#b" and found[naive(at(42))] == "#c"
    assert [r.post_id for r in spark.read.parquet(f"{run}/summary-late").collect()] == [2]


def test_the_clock_closes_windows(spark, scratch):
    run = f"{scratch}/run"
    writer = st.ArrivalTrendWriter(f"{run}/summary", deliveries_path=f"{run}/deliveries", send=RecordingSender())

    def batch(posts, clock):
        ticks = spark.createDataFrame([(at(clock), None)], "received_at timestamp, text string")
        return (table(spark, "posts", posts).withColumn("tick", F.lit(False))
                .unionByName(ticks.withColumn("tick", F.lit(True)), allowMissingColumns=True))
    first, second = batch([post(1, 0, 1, "#a"), post(2, 0, 5, "#b #c")], 4), batch([post(3, 0, 3, "#a")], 9)
    writer(first, 0)
    assert [naive(e) for e, _ in writer.send.received] == [naive(at(2)), naive(at(4))]
    writer(second, 1)
    # A job that starts again repeats its last micro-batch: nothing changes and nothing is sent again.
    again = st.ArrivalTrendWriter(f"{run}/summary", deliveries_path=f"{run}/deliveries", send=RecordingSender())
    again(second, 1)
    assert again.send.received == []
    got = spark.read.parquet(f"{run}/summary").orderBy("window_end").collect()
    assert [(naive(r.window_end), r.n_distinct, r.top_n) for r in got] == [
        (naive(at(2)), 1, 1), (naive(at(4)), 1, 1), (naive(at(6)), 3, 2), (naive(at(8)), 3, 2)]


def test_failed_delivery_is_logged_and_skipped(spark, scratch):
    land_dir, run = f"{scratch}/landing", f"{scratch}/run"
    land(spark, land_dir, "posts", FILE_A)
    got = []

    def flaky(window_end, message):
        if naive(window_end) == naive(at(6)):
            raise OSError("phone unreachable")  # a made-up network failure
        got.append(naive(window_end))
    _replay(spark, land_dir, run, flaky)
    assert naive(at(6)) not in got
    assert got == [naive(at(s)) for s in range(2, 15, 2) if s != 6]


def test_replaying_the_same_batch_does_not_resend(spark, scratch):
    from tagpulse.streaming.sinks import deliver
    run = f"{scratch}/run"
    rows = spark.createDataFrame([(at(2), "1x"), (at(4), "2x")], "window_end timestamp, message string")
    sender = RecordingSender()
    deliver(rows, sender, f"{run}/deliveries", 0)
    deliver(rows, sender, f"{run}/deliveries", 0)
    deliver(rows, sender, f"{run}/deliveries", 1)
    assert len(sender.received) == 2
    assert [r.seq for r in spark.read.parquet(f"{run}/deliveries").orderBy("window_end").collect()] == [1, 2]


def test_command_log_stream_is_exactly_once_across_restarts(spark, scratch):
    land_dir, run = f"{scratch}/landing", f"{scratch}/run"
    rows_a = [(1, at(0), 9, "socket", b"left"), (2, at(1), 9, "button", b"\xff")]
    rows_b = [(3, at(2), 9, "socket", b"STOP")]
    land(spark, land_dir, "messages", rows_a)

    def start(trigger):
        log = sd.command_log(read_landed_stream(spark, land_dir, "messages", 1))
        return (log.writeStream.format("parquet").option("checkpointLocation", f"{run}/ckpt")
                .option("path", f"{run}/log").trigger(**trigger).start())
    replay.run_to_end(start)
    replay.run_to_end(start)
    land(spark, land_dir, "messages", rows_b)
    replay.run_to_end(start)
    got = spark.read.parquet(f"{run}/log").orderBy("msg_id").collect()
    assert [(r.msg_id, r.opcode) for r in got] == [(1, 27), (2, None), (3, 0)]


def test_decoded_telemetry_stream_drops_redeliveries(spark, scratch):
    land_dir, run = f"{scratch}/landing", f"{scratch}/run"
    first = [(1, at(0), 9, 0x00), (2, at(1), 9, 0x85)]
    again = [(1, at(0), 9, 0x00), (3, at(36000), 9, 0x10), (2, at(1), 9, 0x85)]
    very_late = [(4, at(2), 9, 0x2C), (3, at(36000), 9, 0x10)]  # ten hours behind, first delivery
    land(spark, land_dir, "telemetry", first)
    land(spark, land_dir, "telemetry", again)
    land(spark, land_dir, "telemetry", very_late)

    def start(trigger):
        dec = sd.decoded_events(read_landed_stream(spark, land_dir, "telemetry", 1))
        return (dec.writeStream.format("parquet").option("checkpointLocation", f"{run}/ckpt")
                .option("path", f"{run}/out").trigger(**trigger).start())
    replay.run_to_end(start)
    got = spark.read.parquet(f"{run}/out")
    want = telemetry.decode_telemetry(table(spark, "telemetry", first + again + very_late))
    assert want.count() == 4
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sensor_state_upsert_keeps_newest_report(spark, scratch):
    land_dir, run = f"{scratch}/landing", f"{scratch}/run"
    land(spark, land_dir, "telemetry", [(1, at(10), 9, 0x81), (2, at(5), 8, 0x8F)])
    land(spark, land_dir, "telemetry", [(3, at(2), 9, 0x80), (4, at(20), 8, 0x80)])

    reports = read_landed_stream(spark, land_dir, "telemetry", 1)
    replay.run_to_end(lambda trigger: sd.start_sensor_state(reports, f"{run}/reports", f"{run}/ckpt", trigger))
    stored = sd.stored_sensor_reports(spark, f"{run}/reports").read()
    assert sorted((r.device_id, r.event_id) for r in stored.collect()) == [(8, 4), (9, 1)]


def test_ingest_stream_keeps_earliest_delivery(spark, scratch):
    land_dir, run = f"{scratch}/landing", f"{scratch}/run"
    land(spark, land_dir, "posts", [post(1, 0, 50, "late copy"), post(2, None, 1, "x")])
    land(spark, land_dir, "posts", [post(1, 0, 10, "first copy"), post(3, 1, 2, None)])
    posts = read_landed_stream(spark, land_dir, "posts", 1)
    for _ in range(2):
        replay.run_to_end(lambda trigger: si.start_ingest(posts, f"{run}/posts", f"{run}/quarantine", f"{run}/ckpt", trigger))
    got = stored_posts(spark, f"{run}/posts", buckets=64).read().collect()
    assert [(r.post_id, r.text) for r in got] == [(1, "first copy")]
    quarantine = sorted((r.post_id, r.reason) for r in spark.read.parquet(f"{run}/quarantine").collect())
    assert quarantine == [(2, "null_ts"), (3, "null_text")]


def test_event_time_stream_drops_rows_behind_the_watermark(spark, scratch):
    land_dir, run = f"{scratch}/landing", f"{scratch}/run"
    land(spark, land_dir, "posts", [post(1, 0, 0, "#a"), post(2, 100, 100, "#b")])
    land(spark, land_dir, "posts", [post(3, 101, 101, "#b")])
    land(spark, land_dir, "posts", [post(4, 1, 102, "#late")])
    posts = read_landed_stream(spark, land_dir, "posts", 1)
    ticks = replay.clock_stream(spark, f"{run}/clock", "ts")

    def start(trigger):
        return st.start_event_trends(posts, f"{run}/summary", f"{run}/ckpt", ticks, watermark="5 seconds",
                                     trigger=trigger)
    replay.replay(spark, start, f"{run}/clock", "ts", 5_000_000, 12_000_000)
    summary = spark.read.parquet(f"{run}/summary")
    assert summary.where(F.col("top_tag") == "#late").count() == 0
    assert summary.where(F.col("top_tag") == "#a").count() == 5
    assert summary.where(F.col("top_tag") == "#b").count() == 5


def test_idle_alert_stream_equals_batch(spark, scratch, data_dir):
    from tagpulse.operators import sessions
    from tagpulse.sources import read_table
    root = os.path.join(data_dir, "sf0.01")
    run = f"{scratch}/run"
    messages = read_landed_stream(spark, root, "messages").unionByName(
        sd.message_ticks(replay.clock_stream(spark, f"{run}/clock", "ts")))
    alerts = sd.idle_alert_stream(messages, "1 minute")

    def start(trigger):
        return (alerts.writeStream.format("parquet").option("checkpointLocation", f"{run}/ckpt")
                .option("path", f"{run}/out").trigger(**trigger).start())
    replay.replay(spark, start, f"{run}/clock", "ts", 60_000_000, 27_000_000)
    got = spark.read.parquet(f"{run}/out")
    want = sessions.idle_alerts(read_table(spark, root, "messages"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_idle_timer_state_stays_small_and_exact():
    from tagpulse.streaming.devices import _advance, _intervals
    s = 1_000_000
    # A device talking every second for an hour buffers one interval, not 3600 times.
    def pts(times):
        return [[t, t] for t in times]
    assert _intervals(pts([i * s for i in range(3600)])) == [[0, 3599 * s]]
    # A stored interval longer than the limit stays whole when merged again.
    assert _intervals([[0, 100 * s]] + pts([110 * s])) == [[0, 110 * s]]
    full = _advance(1, None, False, _intervals(pts([0, 15 * s, 40 * s, 66 * s])), 200 * s)[0]
    assert sorted((t // s, k) for _, t, k in full) == [
        (30, "warn"), (55, "warn"), (65, "timeout"), (81, "warn"), (91, "timeout")]
    # The same messages arriving in three steps of the watermark give the same alerts.
    got, last, warned, pending = [], None, False, []
    for new, wm in (([0, 15 * s], 20 * s), ([40 * s, 66 * s], 50 * s), ([], 100 * s)):
        out, last, warned, pending, done = _advance(1, last, warned, _intervals(pts(new) + pending), wm)
        got += out
    assert sorted((t // s, k) for _, t, k in got) == sorted((t // s, k) for _, t, k in full)
    assert done


def test_stream_preview_prints_first_rows_of_each_batch(spark, scratch):
    land_dir, run = f"{scratch}/landing", f"{scratch}/run"
    land(spark, land_dir, "posts", [post(i, 0, 20 - i, f"p{i}") for i in range(1, 13)])
    land(spark, land_dir, "posts", [post(40, 0, 30, None)])
    lines = []
    posts = read_landed_stream(spark, land_dir, "posts", 1)
    replay.run_to_end(lambda trigger: st.start_batch_preview(posts, f"{run}/ckpt", 10, lines.append, trigger))
    assert lines[0] == "Batch 0" and len(lines) == 1 + 10 + 1 + 1
    assert [ln.split()[2] for ln in lines[1:11]] == [str(i) for i in range(12, 2, -1)]
    assert lines[11] == "Batch 1" and lines[12].endswith("40 None")


def test_live_clock_trails_the_wall_clock(spark, scratch):
    import time
    from datetime import datetime, timezone
    query = (st.clock_ticks(spark, lag_seconds=5).writeStream.format("memory").queryName("clock_probe")
             .option("checkpointLocation", f"{scratch}/ckpt").start())
    try:
        time.sleep(2)
        query.processAllAvailable()
    finally:
        query.stop()
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    ticks = [naive(r.received_at) for r in spark.sql("SELECT * FROM clock_probe").collect()]
    assert ticks and all((now - t).total_seconds() >= 5 for t in ticks)
