"""Cross-check SQL (DuckDB dialect) for the device-log jobs, over tables registered as views under
their names. Plain windowed SQL over whole devices: an independent statement of what each job
returns, without the bucketed scans the Spark jobs use. Timestamps come back as UTC
``TIMESTAMP`` values.
"""

# Decoded text and command of every message.
_ROUTED = """routed AS (
  SELECT msg_id, ts, device_id, channel, txt AS text, r.command, r.opcode
  FROM (SELECT *, try(decode(payload)) AS txt FROM messages) m
  LEFT JOIN (VALUES
    ('socket', 'LEFT', 'turn_left_90', 27), ('socket', 'RIGHT', 'turn_right_90', 30),
    ('socket', 'FORWARD', 'forward_fastest', 4), ('socket', 'BACKWARD', 'backward_fastest', 9),
    ('socket', 'STOP', 'stop', 0),
    ('button', 'FORWARD', 'forward_fastest', 4), ('button', 'BACKWARD', 'backward_fastest', 9),
    ('button', 'LEFT', 'turn_left_fastest', 19), ('button', 'RIGHT', 'turn_right_fastest', 14),
    ('button', 'HEAD_UP', 'head_all_up', 25), ('button', 'HEAD_DOWN', 'head_all_down', 24)
  ) AS r(ch, word, command, opcode) ON r.ch = m.channel AND r.word = upper(m.txt))"""

ROUTE_COMMANDS_SQL = "WITH " + _ROUTED + """
SELECT msg_id, ts::TIMESTAMP AS ts, device_id, channel, text, command, opcode::INTEGER AS opcode FROM routed"""

UNROUTED_MESSAGES_SQL = "WITH " + _ROUTED + """
SELECT channel, text, count(*) AS n_messages, count(DISTINCT device_id) AS n_devices
FROM routed WHERE command IS NULL GROUP BY channel, text"""

DEVICE_COMMAND_COUNTS_SQL = "WITH " + _ROUTED + """
SELECT device_id, channel, command, opcode::INTEGER AS opcode, count(*) AS n_messages,
       min(ts)::TIMESTAMP AS first_ts, max(ts)::TIMESTAMP AS last_ts
FROM routed WHERE command IS NOT NULL GROUP BY ALL"""

INVALID_MESSAGES_SQL = """
SELECT msg_id, ts::TIMESTAMP AS ts, device_id, channel,
       CASE WHEN payload IS NULL THEN 'null_payload' ELSE 'invalid_utf8' END AS reason,
       octet_length(payload)::INTEGER AS n_bytes
FROM messages WHERE payload IS NULL OR try(decode(payload)) IS NULL"""

RECEIVED_ANNOUNCEMENTS_SQL = """
SELECT msg_id, ts::TIMESTAMP AS ts, device_id, n_distinct FROM (
  SELECT *, try_cast(regexp_extract(txt, '^([0-9]+)tweets analyzed in 10 seconds window$', 1) AS BIGINT) AS n_distinct
  FROM (SELECT *, try(decode(payload)) AS txt FROM messages)
  WHERE regexp_full_match(txt, '[0-9]+tweets analyzed in 10 seconds window'))
WHERE n_distinct IS NOT NULL"""

# Family, display name and value of a telemetry code.
_DECODED = """ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
dec AS (
  SELECT event_id, ts, device_id, code,
    CASE WHEN code BETWEEN 0 AND 5 THEN 'battery' WHEN code BETWEEN 16 AND 43 THEN 'button'
         WHEN code = 44 THEN 'flinch' WHEN code = 45 THEN 'connected'
         WHEN code BETWEEN 128 AND 143 THEN 'sensor' WHEN code BETWEEN 144 AND 159 THEN 'mood'
         WHEN code BETWEEN 160 AND 175 THEN 'voltage' WHEN code BETWEEN 176 AND 191 THEN 'direction_level'
         WHEN code BETWEEN 192 AND 207 THEN 'led' WHEN code BETWEEN 208 AND 223 THEN 'general'
         WHEN code BETWEEN 224 AND 239 THEN 'handshake' WHEN code BETWEEN 240 AND 255 THEN 'ir'
         ELSE 'unknown' END AS family,
    CASE WHEN code BETWEEN 16 AND 43 THEN ['forward', 'backward', 'right', 'left', 'head_up',
         'head_down', 'stop', 'speech', 'l1', 'l2', 'l3', 'r1', 'r2', 'r3'][(code - 16) // 2 + 1] END AS button,
    CASE WHEN code BETWEEN 0 AND 5 THEN [100, 80, 60, 40, 20, 10][code + 1]
         WHEN code BETWEEN 16 AND 43 THEN CASE WHEN code % 2 = 0 THEN 1 ELSE 0 END
         WHEN code BETWEEN 224 AND 239 THEN 3 * (code & 15) + 1
         WHEN code BETWEEN 128 AND 255 THEN code & 15 END AS value
  FROM ev)"""

DECODE_TELEMETRY_SQL = "WITH " + _DECODED + """
SELECT event_id, ts::TIMESTAMP AS ts, device_id, code, family, coalesce(button, family) AS name,
       value::INTEGER AS value FROM dec"""

STATUS_FLAGS_SQL = "WITH " + _DECODED + """,
layout AS (SELECT * FROM (VALUES
  ('sensor', 'edge', 0), ('sensor', 'chest_100cm', 1), ('sensor', 'chest_50cm', 2), ('sensor', 'chest_20cm', 3),
  ('led', 'red', 0), ('led', 'green', 1), ('led', 'blue', 2),
  ('general', 'show_mood', 0), ('general', 'remote_movement', 1), ('general', 'app_mode', 2),
  ('general', 'heart_beat', 3),
  ('ir', 'remote_control', 0), ('ir', 'edge_detection', 1), ('ir', 'chest_detection', 2)) AS l(family, flag, bit))
SELECT event_id, ts::TIMESTAMP AS ts, device_id, family, flag, ((code & 15) >> bit) & 1 = 1 AS is_on
FROM dec JOIN layout USING (family)"""

_SENSOR_COLS = """(code & 1) = 1 AS edge, (code & 8) = 8 AS chest_20cm, (code & 4) = 4 AS chest_50cm,
       (code & 2) = 2 AS chest_100cm"""

LATEST_SENSOR_STATE_SQL = """
SELECT device_id, ts::TIMESTAMP AS ts, event_id, """ + _SENSOR_COLS + """
FROM telemetry WHERE code BETWEEN 128 AND 143
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, event_id DESC) = 1"""

LATEST_BATTERY_LEVEL_SQL = """
SELECT device_id, ts::TIMESTAMP AS ts, event_id, [100, 80, 60, 40, 20, 10][code + 1]::INTEGER AS battery_pct
FROM telemetry WHERE code BETWEEN 0 AND 5
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, event_id DESC) = 1"""

TELEMETRY_FAMILY_COUNTS_SQL = "WITH " + _DECODED + """
SELECT device_id, family, count(*) AS n_events, min(ts)::TIMESTAMP AS first_ts, max(ts)::TIMESTAMP AS last_ts
FROM dec GROUP BY ALL"""

BUTTON_PRESSES_SQL = "WITH " + _DECODED + """
SELECT device_id, button, count(*) FILTER (WHERE code % 2 = 0) AS n_pressed,
       count(*) FILTER (WHERE code % 2 = 1) AS n_released
FROM dec WHERE family = 'button' GROUP BY ALL"""

UNKNOWN_TELEMETRY_CODES_SQL = "WITH " + _DECODED + """
SELECT device_id, code, count(*) AS n_events, min(ts)::TIMESTAMP AS first_ts, max(ts)::TIMESTAMP AS last_ts
FROM dec WHERE family = 'unknown' GROUP BY ALL"""

SENSOR_STATE_CHANGES_SQL = """
WITH ev AS (SELECT * FROM telemetry WHERE code BETWEEN 128 AND 143
            QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
p AS (SELECT *, lag(code & 15) OVER (PARTITION BY device_id ORDER BY ts, event_id) AS prev FROM ev)
SELECT event_id, device_id, ts::TIMESTAMP AS ts, """ + _SENSOR_COLS + """
FROM p WHERE prev IS NULL OR prev <> (code & 15)"""

# Link state just before every callback; a device starts disconnected.
_LINK_STATE = """st AS (
  SELECT *, coalesce(last_value(CASE WHEN kind IN ('connected', 'disconnected') THEN kind END IGNORE NULLS)
           OVER (PARTITION BY device_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           'disconnected') AS before
  FROM device_events),
alerts AS (SELECT * FROM st WHERE kind = 'volume' AND before = 'connected' AND volume < 0.75)"""

LOW_VOLUME_ALERTS_SQL = "WITH " + _LINK_STATE + """
SELECT event_id, ts::TIMESTAMP AS ts, device_id, volume FROM alerts"""

ROBOT_LINK_SPANS_SQL = """
WITH l AS (SELECT * FROM device_events WHERE kind IN ('connected', 'disconnected')),
s AS (SELECT *, coalesce(lag(kind) OVER (PARTITION BY device_id ORDER BY ts, event_id), 'disconnected') AS before FROM l),
c AS (SELECT *, lead(ts) OVER (PARTITION BY device_id ORDER BY ts, event_id) AS next_ts FROM s WHERE kind <> before)
SELECT event_id AS start_event_id, device_id, ts::TIMESTAMP AS link_start, next_ts::TIMESTAMP AS link_end
FROM c WHERE kind = 'connected'"""

DEVICE_STATUS_SNAPSHOT_SQL = """
WITH devs AS (SELECT device_id FROM telemetry UNION SELECT device_id FROM device_events),
link AS (SELECT device_id, kind FROM device_events WHERE kind IN ('connected', 'disconnected')
         QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, event_id DESC) = 1),
vol AS (SELECT device_id, volume FROM device_events WHERE kind = 'volume' AND volume IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, event_id DESC) = 1),
bat AS (SELECT device_id, code FROM telemetry WHERE code BETWEEN 0 AND 5
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, event_id DESC) = 1),
sen AS (SELECT device_id, code FROM telemetry WHERE code BETWEEN 128 AND 143
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, event_id DESC) = 1)
SELECT d.device_id, coalesce(link.kind = 'connected', false) AS connected, vol.volume,
       [100, 80, 60, 40, 20, 10][bat.code + 1]::INTEGER AS battery_pct,
       (sen.code & 1) = 1 AS edge, (sen.code & 8) = 8 AS chest_20cm, (sen.code & 4) = 4 AS chest_50cm,
       (sen.code & 2) = 2 AS chest_100cm
FROM devs d LEFT JOIN link USING (device_id) LEFT JOIN vol USING (device_id)
LEFT JOIN bat USING (device_id) LEFT JOIN sen USING (device_id)"""

DEVICE_TIMELINE_SQL = "WITH " + _LINK_STATE + """,
dec AS (
  SELECT device_id, ts, 'telemetry' AS source, event_id,
    CASE WHEN code BETWEEN 0 AND 5 THEN 'battery'
         WHEN code BETWEEN 16 AND 43 THEN ['forward', 'backward', 'right', 'left', 'head_up',
           'head_down', 'stop', 'speech', 'l1', 'l2', 'l3', 'r1', 'r2', 'r3'][(code - 16) // 2 + 1]
         WHEN code = 44 THEN 'flinch' WHEN code = 45 THEN 'connected'
         WHEN code BETWEEN 128 AND 143 THEN 'sensor' WHEN code BETWEEN 144 AND 159 THEN 'mood'
         WHEN code BETWEEN 160 AND 175 THEN 'voltage' WHEN code BETWEEN 176 AND 191 THEN 'direction_level'
         WHEN code BETWEEN 192 AND 207 THEN 'led' WHEN code BETWEEN 208 AND 223 THEN 'general'
         WHEN code BETWEEN 224 AND 239 THEN 'handshake' WHEN code BETWEEN 240 AND 255 THEN 'ir'
         ELSE 'unknown' END AS detail
  FROM telemetry),
allrows AS (
  SELECT * FROM dec
  UNION ALL SELECT device_id, ts, 'link', event_id, kind FROM device_events WHERE kind IN ('connected', 'disconnected')
  UNION ALL SELECT device_id, ts, 'alert', event_id, 'low_volume' FROM alerts)
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY ts, source, event_id) AS seq,
       ts::TIMESTAMP AS ts, source, event_id, detail FROM allrows"""

DEVICE_FLEET_OVERVIEW_SQL = """
WITH m AS (SELECT device_id, count(*) AS n, min(ts) AS lo, max(ts) AS hi FROM messages GROUP BY 1),
t AS (SELECT device_id, count(DISTINCT event_id) AS n, min(ts) AS lo, max(ts) AS hi FROM telemetry GROUP BY 1),
e AS (SELECT device_id, count(*) AS n, min(ts) AS lo, max(ts) AS hi FROM device_events GROUP BY 1),
c AS (SELECT device_id, count(*) AS n, least(min(opened_at), min(closed_at)) AS lo,
             greatest(max(opened_at), max(closed_at)) AS hi FROM connections GROUP BY 1),
d AS (SELECT device_id FROM m UNION SELECT device_id FROM t UNION SELECT device_id FROM e
      UNION SELECT device_id FROM c)
SELECT d.device_id, coalesce(m.n, 0) AS n_messages, coalesce(t.n, 0) AS n_telemetry,
       coalesce(e.n, 0) AS n_link_events, coalesce(c.n, 0) AS n_connections,
       least(m.lo, t.lo, e.lo, c.lo)::TIMESTAMP AS first_seen,
       greatest(m.hi, t.hi, e.hi, c.hi)::TIMESTAMP AS last_seen
FROM d LEFT JOIN m USING (device_id) LEFT JOIN t USING (device_id) LEFT JOIN e USING (device_id)
LEFT JOIN c USING (device_id)"""

# Socket sessions: a gap over 25 s starts a new session.
_SESSIONS = """s AS (
  SELECT device_id, ts,
         CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 25000000
              THEN 1 ELSE 0 END AS is_start
  FROM messages WHERE channel = 'socket' WINDOW w AS (PARTITION BY device_id ORDER BY ts)),
g AS (SELECT *, sum(is_start) OVER (PARTITION BY device_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM s),
sessions AS (
  SELECT device_id, min(ts) AS session_start, max(ts) + INTERVAL 25 SECOND AS session_end, count(*) AS n_messages
  FROM g GROUP BY device_id, sid)"""

IDLE_SESSIONS_SQL = "WITH " + _SESSIONS + """
SELECT device_id, session_start::TIMESTAMP AS session_start, session_end::TIMESTAMP AS session_end, n_messages
FROM sessions"""

DEVICE_SESSION_SUMMARY_SQL = "WITH " + _SESSIONS + """
SELECT device_id, count(*) AS n_sessions, sum(n_messages)::BIGINT AS n_messages,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_session_seconds,
       max(n_messages) AS max_messages
FROM sessions GROUP BY device_id"""

IDLE_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT device_id, ts FROM messages WHERE channel = 'socket'),
n AS (SELECT *, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS nxt FROM t)
SELECT device_id, (ts + INTERVAL 15 SECOND)::TIMESTAMP AS alert_ts, 'warn' AS kind FROM n
WHERE nxt IS NULL OR epoch_us(nxt) - epoch_us(ts) > 15000000
UNION ALL
SELECT device_id, (ts + INTERVAL 25 SECOND)::TIMESTAMP, 'timeout' FROM n
WHERE nxt IS NULL OR epoch_us(nxt) - epoch_us(ts) > 25000000"""

# Accept (+1) and close (-1) events; at equal times: closes of earlier connections, opens,
# then closes of connections opened at that time; then conn_id.
_ACTIVE = """ev AS (
  SELECT device_id, opened_at AS ts, 1 AS cls, conn_id, 1 AS delta FROM connections
  UNION ALL
  SELECT device_id, closed_at, CASE WHEN closed_at = opened_at THEN 2 ELSE 0 END, conn_id, -1
  FROM connections WHERE closed_at IS NOT NULL AND closed_at >= opened_at),
act AS (SELECT *, sum(delta) OVER (PARTITION BY device_id ORDER BY ts, cls, conn_id
                                   ROWS UNBOUNDED PRECEDING) AS active FROM ev)"""

ACTIVE_CONNECTIONS_SQL = "WITH " + _ACTIVE + """
SELECT device_id, ts::TIMESTAMP AS ts, conn_id, delta::INTEGER AS delta, active::BIGINT AS active FROM act"""

PEAK_CONNECTIONS_SQL = "WITH " + _ACTIVE + """,
pk AS (SELECT device_id, active AS peak, ts AS peak_ts FROM act
       QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY active DESC, ts, cls, conn_id) = 1)
SELECT device_id, peak::BIGINT AS peak, peak_ts::TIMESTAMP AS peak_ts, n_connections
FROM pk JOIN (SELECT device_id, count(*) AS n_connections FROM connections GROUP BY 1) USING (device_id)"""


COMMAND_LATENCY_SQL = "WITH " + _ROUTED + """,
announced AS (
  SELECT * FROM routed
  WHERE try_cast(regexp_extract(text, '^([0-9]+)tweets analyzed in 10 seconds window$', 1) AS BIGINT) IS NOT NULL)
SELECT a.msg_id, any_value(a.ts)::TIMESTAMP AS ts, any_value(a.device_id) AS device_id,
       arg_min(c.msg_id, (c.ts, c.msg_id)) AS command_msg_id,
       (epoch_us(min(c.ts)) - epoch_us(any_value(a.ts))) / 1e6 AS latency_seconds
FROM announced a LEFT JOIN (SELECT * FROM routed WHERE command IS NOT NULL) c
  ON c.device_id = a.device_id AND (c.ts, c.msg_id) > (a.ts, a.msg_id)
GROUP BY a.msg_id"""

COMMAND_DELIVERY_AUDIT_SQL = "WITH " + _ROUTED + """,
links AS (SELECT * FROM device_events WHERE kind IN ('connected', 'disconnected')),
volumes AS (SELECT * FROM device_events WHERE kind = 'volume' AND volume IS NOT NULL),
sent AS (
  SELECT *, coalesce((SELECT arg_max(l.kind, (l.ts, l.event_id)) FROM links l
                      WHERE l.device_id = r.device_id AND l.ts <= r.ts) = 'connected', false) AS connected,
         (SELECT arg_max(v.volume, (v.ts, v.event_id)) FROM volumes v
          WHERE v.device_id = r.device_id AND v.ts <= r.ts) AS volume
  FROM routed r WHERE command IS NOT NULL)
SELECT msg_id, ts::TIMESTAMP AS ts, device_id, channel, command, connected, volume,
       CASE WHEN NOT connected THEN 'disconnected' WHEN volume < 0.75 THEN 'low_volume' END AS blocked_by
FROM sent"""

# Every silence of every connection: from its accept or a message to the next message or its end.
CONNECTION_TIMEOUT_AUDIT_SQL = """
WITH spans AS (
  SELECT *, CASE WHEN closed_at >= opened_at THEN closed_at END AS until FROM connections),
starts AS (
  SELECT conn_id, opened_at AS ts, until, 0 AS heard, -1 AS msg_id FROM spans
  UNION ALL
  SELECT conn_id, m.ts, until, 1, m.msg_id FROM spans s JOIN messages m
    ON m.channel = 'socket' AND m.device_id = s.device_id AND m.ts >= opened_at AND (until IS NULL OR m.ts <= until)),
silences AS (
  SELECT *, coalesce(lead(ts) OVER (PARTITION BY conn_id ORDER BY ts, heard, msg_id), until) AS ends FROM starts),
found AS (
  SELECT conn_id, sum(heard)::BIGINT AS n_messages,
         min(ts) FILTER (ends IS NULL OR epoch_us(ends) - epoch_us(ts) > 25000000) AS start
  FROM silences GROUP BY conn_id)
SELECT conn_id, device_id, opened_at::TIMESTAMP AS opened_at, closed_at::TIMESTAMP AS closed_at, n_messages,
       make_timestamp(epoch_us(start) + 25000000) AS timeout_ts
FROM spans JOIN found USING (conn_id)"""

DEVICE_INCIDENTS_SQL = """
WITH e AS (
  SELECT *, kind = 'disconnected' AS lost, kind = 'disconnected' OR coalesce(kind = 'volume' AND volume >= 0.75, false) AS ends,
    last_value(CASE WHEN kind <> 'volume' THEN kind END IGNORE NULLS) OVER before AS link
  FROM device_events
  WINDOW before AS (PARTITION BY device_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
p AS (
  SELECT *, coalesce(sum(ends::int) OVER (PARTITION BY device_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS phase,
    min(CASE WHEN kind = 'connected' THEN ts END) OVER (PARTITION BY device_id ORDER BY ts, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS back
  FROM e),
a AS (
  SELECT device_id, phase, first(event_id ORDER BY ts, event_id) AS alert_event_id, min(ts) AS alert_ts, count(*) AS n_alerts
  FROM p WHERE kind = 'volume' AND volume < 0.75 AND link = 'connected' GROUP BY ALL)
SELECT alert_event_id, device_id, alert_ts, n_alerts, p.ts AS lost_ts, p.back AS restored_ts
FROM a JOIN p USING (device_id, phase) WHERE p.lost
"""
