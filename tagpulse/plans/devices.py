"""Robot device-log jobs over messages, telemetry, device_events and connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import commands, connections, links, sessions, telemetry
from tagpulse.plans.output import write_table
from tagpulse.sources import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def route_commands(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The command log; written to ``out`` (Parquet) when given."""
    log = commands.route_commands(_t(spark, root, "messages"))
    return write_table(log, out) if out else log


def unrouted_messages(spark: SparkSession, root: str) -> DataFrame:
    return commands.unrouted_messages(_t(spark, root, "messages"))


def device_command_counts(spark: SparkSession, root: str) -> DataFrame:
    return commands.device_command_counts(_t(spark, root, "messages"))


def invalid_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The quarantine of unreadable messages; written to ``out`` (Parquet) when given."""
    bad = commands.invalid_messages(_t(spark, root, "messages"))
    return write_table(bad, out) if out else bad


def received_announcements(spark: SparkSession, root: str) -> DataFrame:
    return commands.received_announcements(_t(spark, root, "messages"))


def decode_telemetry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The decoded telemetry log, one row per event; written to ``out`` (Parquet) when given."""
    decoded = telemetry.decode_telemetry(_t(spark, root, "telemetry"))
    return write_table(decoded, out) if out else decoded


def status_flags(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.status_flags(_t(spark, root, "telemetry"))


def latest_sensor_state(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.latest_sensor_state(_t(spark, root, "telemetry"))


def latest_battery_level(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.latest_battery_level(_t(spark, root, "telemetry"))


def telemetry_family_counts(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.telemetry_family_counts(_t(spark, root, "telemetry"))


def button_presses(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.button_presses(_t(spark, root, "telemetry"))


def unknown_telemetry_codes(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.unknown_telemetry_codes(_t(spark, root, "telemetry"))


def sensor_state_changes(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.sensor_state_changes(_t(spark, root, "telemetry"))


def low_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    return links.low_volume_alerts(_t(spark, root, "device_events"))


def robot_link_spans(spark: SparkSession, root: str) -> DataFrame:
    return links.robot_link_spans(_t(spark, root, "device_events"))


def device_status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return links.device_status_snapshot(_t(spark, root, "telemetry"), _t(spark, root, "device_events"))


def device_timeline(spark: SparkSession, root: str) -> DataFrame:
    return links.device_timeline(_t(spark, root, "telemetry"), _t(spark, root, "device_events"))


def device_fleet_overview(spark: SparkSession, root: str) -> DataFrame:
    return links.device_fleet_overview(_t(spark, root, "messages"), _t(spark, root, "telemetry"),
                                       _t(spark, root, "device_events"), _t(spark, root, "connections"))


def idle_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.idle_sessions(_t(spark, root, "messages"))


def idle_alerts(spark: SparkSession, root: str) -> DataFrame:
    return sessions.idle_alerts(_t(spark, root, "messages"))


def device_session_summary(spark: SparkSession, root: str) -> DataFrame:
    return sessions.device_session_summary(_t(spark, root, "messages"))


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sessions.approx_session_length_quantiles(_t(spark, root, "messages"))


def active_connections(spark: SparkSession, root: str) -> DataFrame:
    return connections.active_connections(_t(spark, root, "connections"))


def peak_connections(spark: SparkSession, root: str) -> DataFrame:
    return connections.peak_connections(_t(spark, root, "connections"))


def command_latency(spark: SparkSession, root: str) -> DataFrame:
    return commands.command_latency(_t(spark, root, "messages"))


def command_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    return commands.command_delivery_audit(_t(spark, root, "messages"), _t(spark, root, "device_events"))


def connection_timeout_audit(spark: SparkSession, root: str) -> DataFrame:
    return connections.connection_timeout_audit(_t(spark, root, "connections"), _t(spark, root, "messages"))


def device_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Links lost after the volume fell too low, with start, loss and recovery."""
    return links.device_incidents(_t(spark, root, "device_events"))
