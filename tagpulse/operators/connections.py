"""Open socket connections per device over time, from the accept/close interval log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.timebins import SECOND_US, micros, to_ts
from tagpulse.operators.ordered import next_within, running_sum, scan, with_bucket

# Silence after which a connection is cut: 15 seconds and one extension of 10.
IDLE_TIMEOUT_SECONDS = 25
# Order at equal times, so that messages at the accept and at the close count.
_ACCEPT, _MESSAGE, _CLOSE = 0, 1, 2

# Order of events at equal times: closes of connections opened earlier, then opens, then closes
# of connections opened at that same time (zero-length connections).
_CLOSE_EARLIER, _OPEN, _CLOSE_SAME = 0, 1, 2


def connection_events(connections: DataFrame) -> DataFrame:
    """``(device_id, ts, cls, conn_id, delta)``: +1 at each accept, -1 at each close that is not
    before its accept."""
    opened = connections.select("device_id", F.col("opened_at").alias("ts"),
                                F.lit(_OPEN).alias("cls"), "conn_id", F.lit(1).alias("delta"))
    closed = (connections.where(F.col("closed_at").isNotNull()
                                & (F.col("closed_at") >= F.col("opened_at")))
              .select("device_id", F.col("closed_at").alias("ts"),
                      F.when(F.col("closed_at") == F.col("opened_at"), F.lit(_CLOSE_SAME))
                      .otherwise(F.lit(_CLOSE_EARLIER)).alias("cls"),
                      "conn_id", F.lit(-1).alias("delta")))
    return opened.unionByName(closed)


def _active(connections: DataFrame) -> DataFrame:
    events = with_bucket(connection_events(connections), "ts")
    return running_sum(events, ["device_id"], ["ts", "cls", "conn_id"],
                       F.col("delta").cast("long"), "active")


def active_connections(connections: DataFrame) -> DataFrame:
    """``(device_id, ts, conn_id, delta, active)``: open connections after every event, a
    bucketed running sum per device."""
    return _active(connections).select("device_id", "ts", "conn_id", F.col("delta").cast("int"),
                                       "active")


def peak_connections(connections: DataFrame) -> DataFrame:
    """``(device_id, peak, peak_ts, n_connections)``: most connections open at once and the first
    event that reached it."""
    act = _active(connections)
    first_peak = F.min(F.struct((-F.col("active")).alias("neg"), "ts", "cls", "conn_id"))
    # Every connection has exactly one accept event, so counting accepts counts connections.
    return (act.groupBy("device_id")
            .agg(first_peak.alias("p"), F.count(F.when(F.col("delta") == 1, 1)).alias("n_connections"))
            .select("device_id", (-F.col("p.neg")).alias("peak"), F.col("p.ts").alias("peak_ts"),
                    "n_connections"))


def connection_timeout_audit(connections: DataFrame, messages: DataFrame) -> DataFrame:
    """``(conn_id, device_id, opened_at, closed_at, n_messages, timeout_ts)``: when the idle limit
    should have cut each connection, and the socket messages of its device while it was open.

    No message is paired with the connections around it. The message count is the difference of two
    running counts. The first silence that is too long starts at the accept or at the first message
    after it that no other one follows in time; later messages cannot start an earlier one.
    """
    limit_us = IDLE_TIMEOUT_SECONDS * SECOND_US
    limit = F.lit(limit_us)
    closed = F.when(F.col("closed_at") >= F.col("opened_at"), F.col("closed_at"))
    heard = messages.where("channel = 'socket'").select("device_id", "ts", F.col("msg_id").alias("id"))
    heard = next_within(heard, ["device_id"], "ts", limit_us, "next_ts")
    heard = heard.select("device_id", "ts", "id", F.lit(_MESSAGE).alias("side"),
                         F.when(F.col("next_ts").isNull(), F.col("ts")).alias("silent_from"))
    ends = connections.select("device_id", F.col("conn_id").alias("id"), "opened_at", "closed_at", closed.alias("end"))
    opens = ends.withColumn("ts", F.col("opened_at")).withColumn("side", F.lit(_ACCEPT))
    closes = ends.where("end is not null").select("device_id", "id", F.col("end").alias("ts"), F.lit(_CLOSE).alias("side"))
    log = with_bucket(heard.unionByName(opens, allowMissingColumns=True).unionByName(closes, allowMissingColumns=True), "ts")
    is_message = F.col("side") == _MESSAGE
    log = scan(log, ["device_id"], ["ts", "side", "id"], seen=("sum", is_message.cast("long")),
               first_ts=("next", F.when(is_message, F.col("ts"))), silence_ts=("next", F.col("silent_from")))
    at_accept = F.max(F.when(F.col("side") == _ACCEPT, F.struct("opened_at", "closed_at", "end", "seen", "first_ts", "silence_ts")))
    per_connection = (log.where(~is_message).groupBy("device_id", F.col("id").alias("conn_id"))
                      .agg(at_accept.alias("a"), F.max(F.when(F.col("side") == _CLOSE, F.col("seen"))).alias("seen_at_close"))
                      .select("device_id", "conn_id", "a.*", "seen_at_close"))
    totals = heard.groupBy("device_id").agg(F.count(F.lit(1)).alias("total"))
    too_long = lambda start, until: F.coalesce(micros(until) - micros(start) > limit, F.lit(True))
    start = (F.when(too_long("opened_at", F.least("first_ts", "end")), F.col("opened_at"))
             .when(F.col("silence_ts").isNotNull() & too_long("silence_ts", "end"), F.col("silence_ts")))
    last = F.coalesce("seen_at_close", "total", F.lit(0))
    return (per_connection.join(totals, "device_id", "left")
            .select("conn_id", "device_id", "opened_at", "closed_at", (last - F.col("seen")).alias("n_messages"),
                    to_ts(micros(start) + limit).alias("timeout_ts")))
