"""Check SQL (DuckDB dialect) for the motor command jobs."""

# Registry of motors: a command is accepted when the motor's previous command
# was of the other kind (for a start, also when there is none).
MOTOR_REGISTRY_SQL = """
WITH c AS (
  SELECT command_offset, issued_at, trim(motor_id) AS motor_id, cmd, csv_file, start_line, end_line,
         lag(cmd) OVER (PARTITION BY trim(motor_id) ORDER BY command_offset) AS prev
  FROM motor_commands
), acc AS (
  SELECT * FROM c
  WHERE (cmd = 'start' AND (prev IS NULL OR prev <> 'start')) OR (cmd = 'stop' AND prev = 'start')
), agg AS (
  SELECT motor_id,
         arg_max({'off': command_offset, 'f': csv_file, 's': start_line, 'e': end_line, 'at': issued_at},
                 command_offset) FILTER (WHERE cmd = 'start') AS st,
         arg_max({'off': command_offset, 'at': issued_at}, command_offset) FILTER (WHERE cmd = 'stop') AS sp,
         count(*) FILTER (WHERE cmd = 'start') AS starts
  FROM acc GROUP BY motor_id
)
SELECT motor_id,
       NOT COALESCE(sp.off > st.off, false) AS running,
       st.f AS csv_file, st.s AS start_line, st.e AS end_line, st.at AS started_at,
       CASE WHEN sp.off > st.off THEN sp.at END AS stopped_at,
       starts
FROM agg WHERE starts > 0
"""


def _sensor_value(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE WHEN json_type(s, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract(s, {path}) AS DOUBLE) "
        f"WHEN json_extract_string(s, {path}) = '__nan_token__' THEN 'NaN'::DOUBLE END AS {name}"
    )


def _decoded_readings() -> str:
    """Reading payloads decoded with DuckDB's JSON functions.

    Standard JSON has no NaN; the payloads use a bare NaN token, which is
    swapped for a marker string before parsing and read back as NaN.
    """
    from fleet_health.schema import SENSORS

    sensors = ",\n         ".join(_sensor_value(s) for s in SENSORS)
    return f"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp" AS arrival_ts, key,
         regexp_replace(decode(value), ':\\s*NaN(\\s*[,}}])', ': "__nan_token__"\\1', 'g') AS t
  FROM reading_messages
), parsed AS (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS v FROM raw
), obj AS (
  SELECT "partition", "offset", arrival_ts, key,
         COALESCE(json_type(v) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(v) = 'OBJECT' THEN v END AS s
  FROM parsed
), decoded AS (
  SELECT "partition", "offset", arrival_ts, key, is_object,
         json_extract_string(s, '$.MID') AS MID,
         CASE WHEN json_type(s, '$.seq_id') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(s, '$.seq_id') AS BIGINT) END AS seq_id,
         json_extract_string(s, '$.timestamp') AS timestamp,
         {sensors}
  FROM obj
)
"""


def _columns(expr_for) -> str:
    from fleet_health.schema import SENSORS

    return ", ".join(expr_for(s) for s in SENSORS)


DECODE_READINGS_SQL = _decoded_readings() + f"""
SELECT "partition", "offset", MID, seq_id, timestamp, {_columns(lambda s: s)} FROM decoded
"""

FILL_MISSING_SQL = _decoded_readings() + f"""
SELECT "partition", "offset", MID,
       {_columns(lambda s: f"CASE WHEN {s} IS NULL OR isnan({s}) THEN 0.0 ELSE {s} END AS {s}")}
FROM decoded
"""

NORMALIZE_KEYS_SQL = _decoded_readings() + """
SELECT "partition", "offset", trim(MID, ' ') AS MID, trim(timestamp, ' ') AS timestamp FROM decoded
"""

PARSE_EVENT_TIME_SQL = _decoded_readings() + """
SELECT "partition", "offset", timestamp,
       CASE WHEN regexp_full_match(trim(timestamp, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(trim(timestamp, ' '), '%Y-%m-%d %H:%M:%S') END AS timestamp_ts
FROM decoded
"""

AUDIT_MESSAGES_SQL = _decoded_readings() + """
SELECT "partition", "offset", arrival_ts, decode(key) AS key, MID, seq_id,
       (NOT is_object OR MID IS NULL OR seq_id IS NULL) AS bad
FROM decoded
"""

READING_SEQUENCE_GAPS_SQL = _decoded_readings() + """
, pairs AS (
  SELECT DISTINCT trim(MID, ' ') AS MID, seq_id FROM decoded WHERE MID IS NOT NULL AND seq_id IS NOT NULL
), nexts AS (
  SELECT MID, seq_id AS a, lead(seq_id) OVER (PARTITION BY MID ORDER BY seq_id) AS b FROM pairs
)
SELECT MID, a + 1 AS from_seq, b - 1 AS to_seq, b - a - 1 AS missing FROM nexts WHERE b > a + 1
"""


def _backfill_sql() -> str:
    from fleet_health.schema import SENSORS

    cols = ",\n       ".join(f"TRY_CAST(trim(h.{s}) AS DOUBLE) AS {s}" for s in SENSORS)
    return f"""
WITH lines AS (
  SELECT *, row_number() OVER (PARTITION BY source
                               ORDER BY timestamp ASC NULLS FIRST, TRY_CAST(_c0 AS BIGINT)) AS line
  FROM sensor_history
), requests AS (
  SELECT DISTINCT trim(motor_id, ' ') AS MID, csv_file, start_line, end_line
  FROM motor_commands WHERE cmd = 'start'
)
SELECT r.MID, h.line AS seq_id, h.timestamp,
       {cols}
FROM requests r JOIN lines h ON h.source = r.csv_file AND h.line BETWEEN r.start_line AND r.end_line
"""


# Every requested history slice as reading rows: one row per existing line in range.
BACKFILL_READINGS_SQL = _backfill_sql()

MOTOR_MESSAGE_RATES_SQL = _decoded_readings() + """
SELECT trim(MID, ' ') AS MID,
       to_timestamp(floor(epoch(arrival_ts) / 60) * 60) AS window_start,
       count(*) AS messages,
       count(DISTINCT seq_id) AS distinct_seq
FROM decoded WHERE MID IS NOT NULL
GROUP BY ALL
"""


def _reconcile_sql() -> str:
    from fleet_health.plans.fleet_sql import VALID_PREDICTIONS_SQL

    return f"""
WITH r AS (
  SELECT MID, timestamp, count(*) AS r FROM ({NORMALIZE_KEYS_SQL}) WHERE MID IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), p AS (
  SELECT trim(MID, ' ') AS MID, trim(timestamp, ' ') AS timestamp, count(*) AS p FROM ({VALID_PREDICTIONS_SQL}) GROUP BY ALL
), both_sides AS (
  SELECT COALESCE(r.MID, p.MID) AS MID, COALESCE(r, 0) AS r, COALESCE(p, 0) AS p
  FROM r FULL JOIN p ON r.MID = p.MID AND r.timestamp = p.timestamp
)
SELECT MID, sum(r) AS readings, sum(p) AS predictions, sum(greatest(r - p, 0)) AS missing, sum(greatest(p - r, 0)) AS surplus
FROM both_sides GROUP BY MID
"""


# Readings and predictions counted by key on each side, then joined on the key.
RECONCILE_PREDICTIONS_SQL = _reconcile_sql()

# Every reading compared with all sessions of its motor that had started by then.
REPLAY_SESSION_REPORT_SQL = _decoded_readings() + """
, c AS (
  SELECT command_offset, issued_at, trim(motor_id, ' ') AS motor_id, cmd, start_line, end_line,
         lag(cmd) OVER (PARTITION BY trim(motor_id, ' ') ORDER BY command_offset) AS prev
  FROM motor_commands
), sessions AS (
  SELECT * FROM c WHERE cmd = 'start' AND prev IS DISTINCT FROM 'start'
), sent AS (
  SELECT d."partition", d."offset", d.seq_id,
         arg_max(s.command_offset, {'t': s.issued_at, 'o': s.command_offset}) AS command_offset
  FROM decoded d JOIN sessions s ON s.motor_id = trim(d.MID, ' ') AND s.issued_at <= d.arrival_ts
  GROUP BY d."partition", d."offset", d.seq_id
), judged AS (
  SELECT s.command_offset, m.seq_id, m."offset" IS NOT NULL AS message,
         COALESCE(m.seq_id BETWEEN s.start_line AND s.end_line, false) AS wanted
  FROM sessions s LEFT JOIN sent m USING (command_offset)
), counted AS (
  SELECT command_offset, count(*) FILTER (WHERE message) AS messages,
         count(DISTINCT seq_id) FILTER (WHERE wanted) AS lines_sent, count(*) FILTER (WHERE wanted) AS inside
  FROM judged GROUP BY command_offset
)
SELECT command_offset, motor_id, issued_at AS started_at, COALESCE(greatest(end_line - start_line + 1, 0), 0) AS requested_lines,
       messages, lines_sent, inside - lines_sent AS resends, messages - inside AS outside
FROM sessions JOIN counted USING (command_offset)
"""


def _live_error_sql() -> str:
    from fleet_health.plans.fleet_sql import VALID_PREDICTIONS_SQL

    return f"""
WITH c AS (
  SELECT command_offset, issued_at, trim(motor_id, ' ') AS motor_id, cmd, csv_file,
         lag(cmd) OVER (PARTITION BY trim(motor_id, ' ') ORDER BY command_offset) AS prev
  FROM motor_commands
), p AS (
  SELECT row_number() OVER () AS id, trim(MID, ' ') AS MID, trim(timestamp, ' ') AS timestamp, arrival_ts, rul_pred
  FROM ({VALID_PREDICTIONS_SQL})
), placed AS (
  SELECT p.id, p.MID, p.timestamp, p.rul_pred, arg_max(c.csv_file, {{'t': c.issued_at, 'o': c.command_offset}}) AS csv_file
  FROM p LEFT JOIN c ON c.motor_id = p.MID AND c.issued_at <= p.arrival_ts AND c.cmd = 'start' AND c.prev IS DISTINCT FROM 'start'
  GROUP BY ALL
), hours AS (
  SELECT source, trim(timestamp, ' ') AS timestamp, min(TRY_CAST(trim(rul, ' ') AS DOUBLE)) AS hours
  FROM sensor_history WHERE NOT isnan(TRY_CAST(trim(rul, ' ') AS DOUBLE)) GROUP BY ALL
), known AS (
  SELECT MID, rul_pred, CASE WHEN NOT isnan(rul_pred) THEN hours END AS hours
  FROM placed LEFT JOIN hours ON source = csv_file AND hours.timestamp = placed.timestamp
)
SELECT MID, count(*) AS predictions, count(hours) AS checked, avg(rul_pred - hours) AS mean_error, avg(abs(rul_pred - hours)) AS mean_abs_error,
       count(*) FILTER (WHERE hours < 50 AND rul_pred >= 50) AS missed, count(*) FILTER (WHERE hours >= 50 AND rul_pred < 50) AS false_alarms
FROM known GROUP BY MID
"""


# Every prediction placed in its session by comparing all of its machine's sessions.
LIVE_FORECAST_ERROR_SQL = _live_error_sql()
