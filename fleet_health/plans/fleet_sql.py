"""Check SQL (DuckDB dialect) for the fleet monitor jobs.

Views are named after the tables.  The prediction envelope's ``value`` is
decoded with DuckDB's JSON functions, independently of Spark's
``from_json``.
"""

# Decoded prediction messages with validity, in DuckDB's JSON functions.
_DECODED = """
WITH raw AS (
  SELECT "partition", "offset", "timestamp" AS arrival_ts,
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS s
  FROM prediction_messages
), checked AS (
  SELECT *, COALESCE(json_type(s) = 'OBJECT', false) AS is_object FROM raw
), obj AS (
  SELECT "partition", "offset", arrival_ts, is_object, CASE WHEN is_object THEN s END AS s FROM checked
), decoded AS (
  SELECT "partition", "offset", arrival_ts, is_object,
         CASE WHEN is_object THEN json_extract_string(s, '$.MID') END AS MID,
         CASE WHEN is_object THEN json_extract_string(s, '$.timestamp') END AS timestamp,
         CASE WHEN is_object THEN COALESCE(json_extract_string(s, '$.status_label'), 'normal') END
           AS status_label,
         CASE WHEN NOT is_object THEN NULL
              WHEN json_type(s, '$.rul_pred') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(s, '$.rul_pred') AS DOUBLE)
              WHEN json_type(s, '$.rul_pred') = 'VARCHAR'
                   AND regexp_matches(trim(json_extract_string(s, '$.rul_pred')),
                                      '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(trim(json_extract_string(s, '$.rul_pred')) AS DOUBLE)
         END AS rul_pred
  FROM obj
), valid AS (
  SELECT *,
         CASE WHEN rul_pred < 50 THEN 'critical' WHEN rul_pred < 100 THEN 'warning' ELSE 'normal' END
           AS status
  FROM decoded
  WHERE is_object AND MID IS NOT NULL AND MID <> '' AND rul_pred IS NOT NULL
), state AS (
  SELECT MID,
         arg_max(rul_pred, ("arrival_ts", "partition", "offset")) AS rul,
         arg_max(status_label, ("arrival_ts", "partition", "offset")) AS original_status,
         arg_max(timestamp, ("arrival_ts", "partition", "offset")) AS timestamp,
         count(*) AS messages,
         max(arrival_ts) AS last_arrival
  FROM valid GROUP BY MID
), banded AS (
  SELECT MID, rul,
         CASE WHEN rul < 50 THEN 'critical' WHEN rul < 100 THEN 'warning' ELSE 'normal' END AS status,
         original_status, timestamp, messages, last_arrival
  FROM state
)
"""

DECODE_PREDICTIONS_SQL = _DECODED + """
SELECT "partition", "offset", arrival_ts, MID, timestamp, status_label, rul_pred FROM decoded
"""

VALID_PREDICTIONS_SQL = _DECODED + """
SELECT "partition", "offset", arrival_ts, MID, timestamp, status_label, rul_pred, status FROM valid
"""

QUARANTINE_PREDICTIONS_SQL = _DECODED + """
SELECT "partition", "offset",
       CASE WHEN NOT is_object THEN 'not_json'
            WHEN MID IS NULL OR MID = '' THEN 'no_mid'
            ELSE 'bad_rul' END AS reason
FROM decoded
WHERE NOT (is_object AND MID IS NOT NULL AND MID <> '' AND rul_pred IS NOT NULL)
"""

LATEST_STATE_SQL = _DECODED + """
SELECT MID, rul, status, original_status, timestamp, messages, last_arrival FROM banded
"""

HEALTH_DISTRIBUTION_SQL = _DECODED + """
SELECT status,
       CAST(CASE status WHEN 'critical' THEN 1 WHEN 'warning' THEN 2 ELSE 3 END AS INTEGER) AS severity,
       count(*) AS machines,
       count(*) / sum(count(*)) OVER () AS share,
       bool_and(status = 'normal') OVER () AS all_normal
FROM banded GROUP BY status
"""

URGENCY_TABLE_SQL = _DECODED + """
, shown AS (
  SELECT MID, 'Machine ' || MID AS display_name, round_even(rul, 2) AS rul_display, status,
         CASE WHEN timestamp IS NULL OR timestamp = '' THEN 'Unknown' ELSE timestamp END AS timestamp
  FROM banded
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY rul_display, MID) AS rank FROM shown
)
SELECT CAST(rank AS INTEGER) AS rank, CAST((rank - 1) // 25 + 1 AS INTEGER) AS page,
       MID, display_name, rul_display, status, timestamp
FROM ranked
"""

RECENT_PREDICTIONS_SQL = _DECODED + """
SELECT CAST(row_number() OVER (ORDER BY arrival_ts DESC, "partition" DESC, "offset" DESC) AS INTEGER)
         AS position,
       "partition", "offset", arrival_ts, MID, rul_pred AS rul
FROM valid
ORDER BY arrival_ts DESC, "partition" DESC, "offset" DESC
LIMIT 100
"""

PICK_TREND_MACHINES_SQL = _DECODED + """
, recent AS (
  SELECT * FROM valid ORDER BY arrival_ts DESC, "partition" DESC, "offset" DESC LIMIT 100
), firsts AS (
  SELECT MID, min(("arrival_ts", "partition", "offset")) AS f, min(arrival_ts) AS first_arrival
  FROM recent GROUP BY MID
)
SELECT CAST(row_number() OVER (ORDER BY f) AS INTEGER) AS position, MID, first_arrival
FROM firsts
WHERE (SELECT count(*) FROM recent) >= 5
ORDER BY f
LIMIT 10
"""

OUT_OF_ORDER_PREDICTIONS_SQL = _DECODED + """
, prior AS (
  SELECT MID, timestamp,
         max(timestamp) OVER (PARTITION BY MID ORDER BY arrival_ts, "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM valid
)
SELECT MID, count(*) AS messages,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND prior_max IS NOT NULL AND timestamp < prior_max)
         AS late
FROM prior GROUP BY MID
"""

FLEET_COUNTERS_SQL = _DECODED + """
SELECT count(*) AS messages, max(arrival_ts) AS last_arrival FROM valid
"""

JOIN_PREDICTIONS_SQL = _DECODED + """
SELECT a.MID, a.timestamp, a.status_label, b.rul_pred
FROM (SELECT trim(MID) AS MID, trim(timestamp) AS timestamp, status_label FROM valid) a
JOIN (SELECT trim(MID) AS MID, trim(timestamp) AS timestamp, rul_pred FROM valid) b
  ON a.MID = b.MID AND a.timestamp = b.timestamp
"""

RECENT_HISTORY_SQL = _DECODED + """
SELECT "partition", "offset", arrival_ts, MID, rul_pred AS rul
FROM valid
ORDER BY arrival_ts DESC, "partition" DESC, "offset" DESC
LIMIT 1000
"""

FLEET_SUMMARY_SQL = _DECODED + """
SELECT count(*) AS machines,
       count(*) FILTER (WHERE status = 'critical') AS critical,
       count(*) FILTER (WHERE status = 'warning') AS warning,
       count(*) FILTER (WHERE status = 'normal') AS normal,
       COALESCE(sum(messages), 0) AS messages,
       max(last_arrival) AS last_arrival,
       COALESCE(strftime(max(last_arrival) AT TIME ZONE 'UTC', '%H:%M:%S'), 'Never') AS last_update
FROM banded
"""

HEALTH_EPISODES_SQL = _DECODED + """
, flagged AS (
  SELECT *, status IS DISTINCT FROM lag(status) OVER arrived AS starts
  FROM valid WINDOW arrived AS (PARTITION BY MID ORDER BY arrival_ts, "partition", "offset")
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY MID ORDER BY arrival_ts, "partition", "offset") AS episode FROM flagged
)
SELECT MID, episode, status, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       count(*) AS messages, min(rul_pred) FILTER (WHERE NOT isnan(rul_pred)) AS min_rul
FROM numbered GROUP BY MID, episode, status
"""
