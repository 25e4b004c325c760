"""Robot link and volume callbacks: link state over time, low-volume alerts, status and timelines.

Per device, callbacks are ordered by ``(ts, event_id)``. A device starts disconnected; a
``connected`` callback connects it and a ``disconnected`` one disconnects it, whatever the state
before. Link state at an event is carried across time buckets (see ``ordered``), so a device with
most of the callbacks does not serialise the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.codes import battery_percent, event_name, is_battery, is_sensor, sensor_flags
from tagpulse.operators.ordered import carry_last, carry_next, running_sum, scan, with_bucket

LINK_KINDS = ("connected", "disconnected")
# Volume below this fraction blocks the robot's commands.
LOW_VOLUME = 0.75
ORDER = ["ts", "event_id"]


def _link_kind() -> F.Column:
    return F.when(F.col("kind").isin(*LINK_KINDS), F.col("kind"))


def with_link_state(events: DataFrame) -> DataFrame:
    """Callbacks with ``link_before``: the link state just before each one (start: disconnected)."""
    scanned = carry_last(with_bucket(events, "ts"), ["device_id"], ORDER, _link_kind(), "_last_link")
    return scanned.withColumn("link_before", F.coalesce(F.col("_last_link"), F.lit("disconnected")))


def low_volume_alerts(device_events: DataFrame, threshold: float = LOW_VOLUME) -> DataFrame:
    """``(event_id, ts, device_id, volume)``: volume changes strictly below ``threshold`` made
    while connected. Connecting with the volume already low raises nothing."""
    state = with_link_state(device_events.select("event_id", "ts", "device_id", "kind", "volume"))
    return (state.where((F.col("kind") == "volume") & (F.col("link_before") == "connected")
                        & (F.col("volume") < threshold))
            .select("event_id", "ts", "device_id", "volume"))


def device_incidents(device_events: DataFrame, threshold: float = LOW_VOLUME) -> DataFrame:
    """``(alert_event_id, device_id, alert_ts, n_alerts, lost_ts, restored_ts)``: lost links after low volume.

    A low phase begins with a volume below ``threshold`` while connected, and ends with the next
    volume that is high enough or the next disconnect, whichever comes first. Phases that a disconnect ends
    are incidents. So the alerts of a phase share the event that ends it, and are counted by that event, which
    itself knows the recovery; no device's log is scanned as a whole.
    """
    events = with_bucket(device_events.select("event_id", "ts", "device_id", "kind", "volume"), "ts")
    volume, lost = (F.col("kind") == "volume") & F.col("volume").isNotNull(), F.col("kind") == "disconnected"
    this = F.struct(lost.alias("lost"), "event_id", "ts")
    state = scan(events, ["device_id"], ORDER, link=("last", _link_kind()),
                 end=("next", F.when(lost | (volume & (F.col("volume") >= threshold)), this)),
                 restored_ts=("next", F.when(F.col("kind") == "connected", F.col("ts"))))
    alert = volume & (F.col("volume") < threshold) & (F.col("link") == "connected") & F.col("end.lost")
    return (state.where(lost | alert).groupBy("device_id", F.when(lost, this).otherwise(F.col("end")).alias("end"))
            .agg(F.min(F.when(~lost, F.struct("ts", "event_id"))).alias("first"), F.count(F.when(~lost, 1)).alias("n_alerts"),
                 F.max(F.when(lost, F.col("restored_ts"))).alias("restored_ts"))
            .where("n_alerts > 0")
            .select(F.col("first.event_id").alias("alert_event_id"), "device_id", F.col("first.ts").alias("alert_ts"),
                    "n_alerts", F.col("end.ts").alias("lost_ts"), "restored_ts"))


def robot_link_spans(device_events: DataFrame) -> DataFrame:
    """``(start_event_id, device_id, link_start, link_end)``: connected intervals.

    A link callback changes the state only when it differs from the last one (repeats change
    nothing); each opening change is paired with the next change, which closes it.
    """
    links = device_events.where(F.col("kind").isin(*LINK_KINDS)).select("event_id", "ts", "device_id", "kind")
    state = with_link_state(links)
    changes = state.where(F.col("kind") != F.col("link_before")).drop("_bucket", "_last_link")
    paired = carry_next(with_bucket(changes, "ts"), ["device_id"], ORDER, F.col("ts"), "next_change")
    return (paired.where(F.col("kind") == "connected")
            .select(F.col("event_id").alias("start_event_id"), "device_id",
                    F.col("ts").alias("link_start"), F.col("next_change").alias("link_end")))


def device_status_snapshot(telemetry: DataFrame, device_events: DataFrame) -> DataFrame:
    """The phone's status screen per device as of the end of the logs.

    Both logs are reduced to "latest" structs per device in one aggregation over their union
    (combined map-side), so the result needs a single shuffle and no join.
    """
    none = F.lit(None)
    t = telemetry.select(
        "device_id",
        F.when(is_battery(), F.struct("ts", "event_id", "code")).alias("bat"),
        F.when(is_sensor(), F.struct("ts", "event_id", "code")).alias("sen"),
        none.cast("struct<ts:timestamp,event_id:bigint,kind:string>").alias("link"),
        none.cast("struct<ts:timestamp,event_id:bigint,volume:double>").alias("vol"))
    e = device_events.select(
        "device_id",
        none.cast("struct<ts:timestamp,event_id:bigint,code:int>").alias("bat"),
        none.cast("struct<ts:timestamp,event_id:bigint,code:int>").alias("sen"),
        F.when(F.col("kind").isin(*LINK_KINDS), F.struct("ts", "event_id", "kind")).alias("link"),
        F.when((F.col("kind") == "volume") & F.col("volume").isNotNull(),
               F.struct("ts", "event_id", "volume")).alias("vol"))
    latest = t.unionByName(e).groupBy("device_id").agg(
        *[F.max(c).alias(c) for c in ("bat", "sen", "link", "vol")])
    return latest.select(
        "device_id",
        F.coalesce(F.col("link.kind") == "connected", F.lit(False)).alias("connected"),
        F.col("vol.volume").alias("volume"),
        battery_percent(F.col("bat.code")).cast("int").alias("battery_pct"),
        *sensor_flags(F.col("sen.code"))).select(
        "device_id", "connected", "volume", "battery_pct", "edge", "chest_20cm", "chest_50cm",
        "chest_100cm")


def device_timeline(telemetry: DataFrame, device_events: DataFrame) -> DataFrame:
    """``(device_id, seq, ts, source, event_id, detail)``: one ordered log per device.

    Telemetry (duplicates kept), link changes and low-volume alerts are merged; ``seq`` numbers a
    device's rows by ``(ts, source, event_id)`` with a bucketed running count.
    """
    tel = telemetry.select("device_id", "ts", F.lit("telemetry").alias("source"), "event_id",
                           event_name().alias("detail"))
    link = (device_events.where(F.col("kind").isin(*LINK_KINDS))
            .select("device_id", "ts", F.lit("link").alias("source"), "event_id",
                    F.col("kind").alias("detail")))
    alerts = (low_volume_alerts(device_events)
              .select("device_id", "ts", F.lit("alert").alias("source"), "event_id",
                      F.lit("low_volume").alias("detail")))
    rows = with_bucket(tel.unionByName(link).unionByName(alerts), "ts")
    numbered = running_sum(rows, ["device_id"], ["ts", "source", "event_id"], F.lit(1).cast("long"), "seq")
    return numbered.select("device_id", "seq", "ts", "source", "event_id", "detail")


def device_fleet_overview(messages: DataFrame, telemetry: DataFrame, device_events: DataFrame,
                          connections: DataFrame) -> DataFrame:
    """One row per device seen in any log: activity counts and first and last sighting.

    The four logs are projected to a common shape and reduced in one aggregation (combined
    map-side) instead of being joined; telemetry copies are collapsed by event id first.
    """
    zero = F.lit(0).cast("long")

    def shape(df, n_msg, n_tel, n_link, n_conn, first, last):
        return df.select("device_id", n_msg.alias("n_messages"), n_tel.alias("n_telemetry"),
                         n_link.alias("n_link_events"), n_conn.alias("n_connections"),
                         first.alias("first_seen"), last.alias("last_seen"))

    one = F.lit(1).cast("long")
    tel_events = (telemetry.groupBy("device_id", "event_id")
                  .agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")))
    parts = [
        shape(messages, one, zero, zero, zero, F.col("ts"), F.col("ts")),
        shape(tel_events, zero, one, zero, zero, F.col("lo"), F.col("hi")),
        shape(device_events, zero, zero, one, zero, F.col("ts"), F.col("ts")),
        shape(connections, zero, zero, zero, one, F.least("opened_at", "closed_at"),
              F.greatest("opened_at", "closed_at")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("device_id").agg(
        *[F.sum(c).alias(c) for c in ("n_messages", "n_telemetry", "n_link_events", "n_connections")],
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
