"""Telemetry logs: decoding, status flags, latest readings and per-device event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.codes import (
    FLAG_LAYOUT, battery_percent, button_name, event_name, event_value,
    family, flag_on, is_battery, is_button, is_sensor, known, sensor_flags)
from tagpulse.operators.ordered import carry_last, with_bucket

DECODED_COLUMNS = ["event_id", "ts", "device_id", "code", "family", "name", "value"]


def distinct_events(telemetry: DataFrame) -> DataFrame:
    """One row per ``event_id``; rows sharing an event id are copies of one delivery.

    Written as a hash aggregate on ``event_id`` (combined map-side); copies are equal in every
    column, so the per-column minimum is that row and the result is deterministic.
    """
    return telemetry.groupBy("event_id").agg(
        F.min("ts").alias("ts"), F.min("device_id").alias("device_id"), F.min("code").alias("code"))


def decode(telemetry: DataFrame) -> DataFrame:
    """Telemetry rows with ``family``, ``name`` and ``value`` (no deduplication)."""
    return telemetry.select("event_id", "ts", "device_id", "code", family().alias("family"),
                            event_name().alias("name"), event_value().alias("value"))


def decode_telemetry(telemetry: DataFrame) -> DataFrame:
    """The decoded log: one row per distinct event."""
    return decode(distinct_events(telemetry))


def status_flags(telemetry: DataFrame) -> DataFrame:
    """``(event_id, ts, device_id, family, flag, is_on)``: one row per flag of every status report."""
    code = F.col("code")
    layouts = []
    for fam, flags in FLAG_LAYOUT.items():
        entries = F.array(*[F.struct(F.lit(fl).alias("flag"), flag_on(code, b).alias("is_on"))
                            for b, fl in enumerate(flags)])
        layouts.append((fam, entries))
    fam = family()
    flags_col = None
    for name, entries in layouts:
        flags_col = (F.when(fam == name, entries) if flags_col is None
                     else flags_col.when(fam == name, entries))
    events = distinct_events(telemetry).where(fam.isin(list(FLAG_LAYOUT)))
    return (events.select("event_id", "ts", "device_id", fam.alias("family"),
                          F.explode(flags_col).alias("f"))
            .select("event_id", "ts", "device_id", "family", "f.flag", "f.is_on"))


def latest_sensor_state(telemetry: DataFrame) -> DataFrame:
    """Per device, the flags of its latest sensor report (latest ``ts``, then larger event id).

    A plain aggregate (maximum of ``(ts, event_id, code)``), combined map-side, so a device
    with most of the rows costs no more than any other.
    """
    latest = (telemetry.where(is_sensor())
              .groupBy("device_id").agg(F.max(F.struct("ts", "event_id", "code")).alias("l")))
    return latest.select("device_id", F.col("l.ts").alias("ts"), F.col("l.event_id").alias("event_id"),
                         *[c for c in sensor_flags(F.col("l.code"))]).select(
        "device_id", "ts", "event_id", "edge", "chest_20cm", "chest_50cm", "chest_100cm")


def latest_battery_level(telemetry: DataFrame) -> DataFrame:
    """Per device, its latest battery report and the percentage it means."""
    latest = (telemetry.where(is_battery())
              .groupBy("device_id").agg(F.max(F.struct("ts", "event_id", "code")).alias("l")))
    return latest.select("device_id", F.col("l.ts").alias("ts"), F.col("l.event_id").alias("event_id"),
                         battery_percent(F.col("l.code")).cast("int").alias("battery_pct"))


def telemetry_family_counts(telemetry: DataFrame) -> DataFrame:
    """``(device_id, family, n_events, first_ts, last_ts)`` over distinct events."""
    return (distinct_events(telemetry).groupBy("device_id", family().alias("family"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def button_presses(telemetry: DataFrame) -> DataFrame:
    """``(device_id, button, n_pressed, n_released)`` over distinct button events."""
    pressed = F.pmod(F.col("code"), F.lit(2)) == 0
    return (distinct_events(telemetry).where(is_button())
            .groupBy("device_id", button_name().alias("button"))
            .agg(F.count(F.when(pressed, 1)).alias("n_pressed"),
                 F.count(F.when(~pressed, 1)).alias("n_released")))


def unknown_telemetry_codes(telemetry: DataFrame) -> DataFrame:
    """``(device_id, code, n_events, first_ts, last_ts)`` for codes that decode to nothing."""
    return (distinct_events(telemetry).where(~F.coalesce(known(), F.lit(False)))
            .groupBy("device_id", "code")
            .agg(F.count(F.lit(1)).alias("n_events"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def sensor_state_changes(telemetry: DataFrame) -> DataFrame:
    """Sensor reports whose four flags differ from the device's previous report (and each
    device's first report), in ``(ts, event_id)`` order.

    The previous report is found with a bucketed ordered scan, so one busy device is spread
    over many tasks.
    """
    reports = with_bucket(distinct_events(telemetry).where(is_sensor())
                          .select("event_id", "device_id", "ts", "code"), "ts")
    nib = F.col("code").bitwiseAND(15)
    scanned = carry_last(reports, ["device_id"], ["ts", "event_id"], nib, "prev_v")
    changed = scanned.where(F.col("prev_v").isNull() | (F.col("prev_v") != nib))
    return changed.select("event_id", "device_id", "ts", *sensor_flags("code")).select(
        "event_id", "device_id", "ts", "edge", "chest_20cm", "chest_50cm", "chest_100cm")

