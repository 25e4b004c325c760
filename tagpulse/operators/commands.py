"""Message logs: command routing, quarantine of unreadable payloads, announcements received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.commands import ANNOUNCEMENT_PATTERN, decoded_text, route
from tagpulse.functions.timebins import duration_seconds
from tagpulse.operators.links import LINK_KINDS, LOW_VOLUME
from tagpulse.operators.ordered import BUCKET, carry_last, carry_next, with_bucket

COMMAND_LOG_COLUMNS = ["msg_id", "ts", "device_id", "channel", "text", "command", "opcode"]


def route_commands(messages: DataFrame) -> DataFrame:
    """One row per message with its decoded text and the command it triggers (null if none).

    A pure projection: no shuffle, no join, invalid bytes never fail the job.
    """
    with_text = messages.select("msg_id", "ts", "device_id", "channel",
                                decoded_text("payload").alias("text"))
    return with_text.select("*", route().alias("r")).select(
        *COMMAND_LOG_COLUMNS[:5], F.col("r.command").alias("command"),
        F.col("r.opcode").alias("opcode"))


def unrouted_messages(messages: DataFrame) -> DataFrame:
    """``(channel, text, n_messages, n_devices)`` over messages that moved no robot."""
    unrouted = route_commands(messages).where(F.col("command").isNull())
    per_device = unrouted.groupBy("channel", "text", "device_id").agg(F.count(F.lit(1)).alias("k"))
    return (per_device.groupBy("channel", "text")
            .agg(F.sum("k").cast("long").alias("n_messages"), F.count(F.lit(1)).alias("n_devices")))


def device_command_counts(messages: DataFrame) -> DataFrame:
    """``(device_id, channel, command, opcode, n_messages, first_ts, last_ts)`` of routed messages."""
    routed = route_commands(messages).where(F.col("command").isNotNull())
    return (routed.groupBy("device_id", "channel", "command", "opcode")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def invalid_messages(messages: DataFrame) -> DataFrame:
    """``(msg_id, ts, device_id, channel, reason, n_bytes)``: payloads that cannot be read as text."""
    reason = (F.when(F.col("payload").isNull(), "null_payload")
              .when(decoded_text("payload").isNull(), "invalid_utf8"))
    return (messages.select("msg_id", "ts", "device_id", "channel", reason.alias("reason"),
                            F.octet_length("payload").cast("int").alias("n_bytes"))
            .where(F.col("reason").isNotNull()))


def _announced_number(text: Column) -> Column:
    """The number of a trend announcement; null for other texts and numbers that do not fit a bigint."""
    return F.when(text.rlike(ANNOUNCEMENT_PATTERN), F.regexp_extract(text, ANNOUNCEMENT_PATTERN, 1).try_cast("long"))


def received_announcements(messages: DataFrame) -> DataFrame:
    """``(msg_id, ts, device_id, n_distinct)``: trend announcements among received messages.

    The whole text must be ASCII digits directly followed by the announcement sentence; numbers
    that do not fit a bigint are left out.
    """
    return (messages.select("msg_id", "ts", "device_id", _announced_number(decoded_text("payload")).alias("n_distinct"))
            .where(F.col("n_distinct").isNotNull()))


def command_latency(messages: DataFrame) -> DataFrame:
    """``(msg_id, ts, device_id, command_msg_id, latency_seconds)``: for every trend announcement
    received, the next command on the device and the time until it; null if none follows."""
    text = messages.select("msg_id", "ts", "device_id", "channel", decoded_text("payload").alias("text"))
    is_command = F.when(route().isNotNull(), True).when(_announced_number(F.col("text")).isNotNull(), False)
    log = text.select("msg_id", "ts", "device_id", is_command.alias("is_command")).where("is_command is not null")
    # Dealt out here, so that the texts are decoded and shuffled once for both levels of the scan.
    log = with_bucket(log, "ts").repartition("device_id", BUCKET)
    command = F.when(F.col("is_command"), F.struct("msg_id", "ts"))
    return (carry_next(log, ["device_id"], ["ts", "msg_id"], command, "next").where("not is_command")
            .select("msg_id", "ts", "device_id", F.col("next.msg_id").alias("command_msg_id"),
                    duration_seconds(F.col("next.ts"), "ts").alias("latency_seconds")))


def command_delivery_audit(messages: DataFrame, device_events: DataFrame) -> DataFrame:
    """``(msg_id, ts, device_id, channel, command, connected, volume, blocked_by)``: whether every
    command could reach its robot.

    Commands and callbacks form one log per device, callbacks first at equal times, and each command
    takes the last link state and the last known volume before it. A device starts disconnected; an
    unknown volume blocks nothing.
    """
    sent = (route_commands(messages).where(F.col("command").isNotNull())
            .select("device_id", "ts", F.lit(1).alias("side"), F.col("msg_id").alias("id"), "channel", "command"))
    state = device_events.select("device_id", "ts", F.lit(0).alias("side"), F.col("event_id").alias("id"), "kind", "volume")
    log = with_bucket(sent.unionByName(state, allowMissingColumns=True), "ts")
    order = ["ts", "side", "id"]
    log = carry_last(log, ["device_id"], order, F.when(F.col("kind").isin(*LINK_KINDS), F.col("kind")), "link")
    log = carry_last(log, ["device_id"], order, F.when(F.col("kind") == "volume", F.col("volume")), "last_volume")
    connected = F.coalesce(F.col("link") == "connected", F.lit(False))
    blocked = F.when(~connected, "disconnected").when(F.col("last_volume") < LOW_VOLUME, "low_volume")
    return (log.where("side = 1")
            .select(F.col("id").alias("msg_id"), "ts", "device_id", "channel", "command", connected.alias("connected"),
                    F.col("last_volume").alias("volume"), blocked.alias("blocked_by")))
