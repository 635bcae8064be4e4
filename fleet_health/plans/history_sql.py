"""Check SQL (DuckDB dialect) for the history jobs whose results SQL states exactly.

The SQL reads the fleet tables as views named after them and serves as an
independent check of the Spark plans, which compute the same results with
bucketed scans instead of whole-file windows.
"""

# Cleaned numbers and series position of every history row, as a common prefix.
_SERIES = """
WITH series AS (
  SELECT source, _c0, timestamp,
         TRY_CAST(trim(rul) AS DOUBLE) AS rul,
         row_number() OVER (PARTITION BY source
                            ORDER BY timestamp ASC NULLS FIRST, TRY_CAST(_c0 AS BIGINT)) AS row_num
  FROM sensor_history
), flagged AS (
  SELECT *,
         lag(rul) OVER (PARTITION BY source ORDER BY row_num) AS prev_rul
  FROM series
), segmented AS (
  SELECT *,
         CASE WHEN rul - prev_rul > 1 AND NOT isnan(rul - prev_rul) THEN 1 ELSE 0 END AS increase_flag
  FROM flagged
), runs AS (
  SELECT *,
         1 + sum(increase_flag) OVER (PARTITION BY source ORDER BY row_num
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS machine_group
  FROM segmented
)
"""

NUMBER_ROWS_SQL = _SERIES + "SELECT source, _c0, timestamp, row_num FROM runs"

PREVIOUS_RUL_SQL = _SERIES + "SELECT source, row_num, rul, prev_rul FROM runs"

FLAG_RESETS_SQL = _SERIES + "SELECT source, row_num, CAST(increase_flag AS INTEGER) AS increase_flag FROM runs"

SEGMENT_RUNS_SQL = _SERIES + """
SELECT source, _c0, row_num, rul, prev_rul, CAST(increase_flag AS INTEGER) AS increase_flag,
       CAST(machine_group AS BIGINT) AS machine_group, 'M' || CAST(machine_group AS VARCHAR) AS machine_id
FROM runs
"""

RUN_BOUNDARIES_SQL = _SERIES + """
SELECT source, row_num, rul, prev_rul, CAST(machine_group AS BIGINT) AS machine_group,
       'M' || CAST(machine_group AS VARCHAR) AS machine_id
FROM runs WHERE increase_flag = 1
"""

COUNT_RESETS_SQL = _SERIES + """
SELECT source, CAST(sum(increase_flag) AS BIGINT) AS flag_count FROM runs GROUP BY source
"""

RUN_PROFILE_SQL = _SERIES + """
SELECT source, 'M' || CAST(machine_group AS VARCHAR) AS machine_id,
       count(*) AS rows,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       max(CASE WHEN NOT isnan(rul) THEN rul END) AS max_rul,
       min(CASE WHEN NOT isnan(rul) THEN rul END) AS min_rul,
       count(*) FILTER (WHERE rul < 24 AND NOT isnan(rul)) AS failure_rows
FROM runs GROUP BY source, machine_group
"""

LABEL_FAILURE_SQL = """
SELECT source, _c0, TRY_CAST(trim(rul) AS DOUBLE) AS hours_remaining_healthy,
       CAST(CASE WHEN TRY_CAST(trim(rul) AS DOUBLE) < 24
                  AND NOT isnan(TRY_CAST(trim(rul) AS DOUBLE)) THEN 1 ELSE 0 END AS INTEGER)
         AS machine_failure_in_24hrs
FROM sensor_history
"""

# Complete prepared rows, keyed, with the seeded hash used by the cap and the split.
_COMPLETE = """
WITH prepared AS (
  SELECT source, _c0,
         {sensor_list},
         round(TRY_CAST(trim(rul) AS DOUBLE), 3) AS hours_remaining_healthy,
         CASE WHEN TRY_CAST(trim(rul) AS DOUBLE) < 24 AND NOT isnan(TRY_CAST(trim(rul) AS DOUBLE))
              THEN 1.0 ELSE 0.0 END AS machine_failure_in_24hrs
  FROM sensor_history
), complete AS (
  SELECT *, source || '#' || _c0 AS k,
         CAST(('0x' || substr(md5('74:' || source || '#' || _c0), 1, 8)) AS UBIGINT) AS h
  FROM prepared
  WHERE {complete_condition}
)
"""


def _complete_prefix() -> str:
    from fleet_health.schema import SENSORS

    sensor_list = ",\n         ".join(f"round(TRY_CAST(trim({s}) AS DOUBLE), 3) AS {s}" for s in SENSORS)
    cols = [*SENSORS, "hours_remaining_healthy", "machine_failure_in_24hrs"]
    cond = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in cols)
    return _COMPLETE.format(sensor_list=sensor_list, complete_condition=cond)


SPLIT_ROWS_SQL = _complete_prefix() + """
SELECT source, _c0, CASE WHEN h % 100 < 80 THEN 'train' ELSE 'test' END AS split FROM complete
"""

CAP_ROWS_SQL = _complete_prefix() + """
, ranked AS (
  SELECT k, h, row_number() OVER (ORDER BY h, k) AS r FROM (SELECT DISTINCT k, h FROM complete)
)
SELECT c.source, c._c0, CAST(c.h AS BIGINT) AS h
FROM complete c JOIN ranked USING (k)
WHERE ranked.r <= 100000
"""


def _split_by_run_sql() -> str:
    from fleet_health.schema import SENSORS

    values = [f"TRY_CAST(trim({s}) AS DOUBLE)" for s in [*SENSORS, "rul"]]
    ok = " AND ".join(f"{v} IS NOT NULL AND NOT isnan({v})" for v in values)
    return (
        _SERIES.replace(
            "TRY_CAST(trim(rul) AS DOUBLE) AS rul,",
            f"TRY_CAST(trim(rul) AS DOUBLE) AS rul, ({ok}) AS complete,",
        )
        + """
SELECT source, 'M' || CAST(machine_group AS VARCHAR) AS machine_id,
       CASE WHEN CAST(('0x' || substr(md5('74:' || source || '#M' || CAST(machine_group AS VARCHAR)), 1, 8))
                      AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS split,
       count(*) AS rows
FROM runs WHERE complete GROUP BY source, machine_group
"""
    )


# Complete rows per run, each run on the side its seeded run-key hash picks.
SPLIT_BY_RUN_SQL = _split_by_run_sql()


def _num3(col: str) -> str:
    """Text cell to a number rounded half-up to 3 places, exactly as decimal text rounds."""
    return (
        f"CASE WHEN lower(trim({col})) = 'nan' THEN 'NaN'::DOUBLE "
        f"ELSE CAST(round(TRY_CAST(trim({col}) AS DECIMAL(38, 12)), 3) AS DOUBLE) END"
    )


def _label() -> str:
    return (
        "CASE WHEN TRY_CAST(trim(rul) AS DOUBLE) < 24 AND NOT isnan(TRY_CAST(trim(rul) AS DOUBLE)) "
        "THEN 1.0 ELSE 0.0 END"
    )


def _prepared_select() -> str:
    from fleet_health.schema import SENSORS

    cols = ",\n       ".join(f"{_num3(s)} AS {s}" for s in SENSORS)
    return (
        f"SELECT source, _c0, timestamp,\n       {cols},\n       {_num3('rul')} AS hours_remaining_healthy,\n"
        f"       {_label()} AS machine_failure_in_24hrs\nFROM sensor_history"
    )


def _complete_where() -> str:
    from fleet_health.schema import SENSORS

    cols = [*SENSORS, "hours_remaining_healthy", "machine_failure_in_24hrs"]
    return " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in cols)


def _clean_numeric_sql() -> str:
    from fleet_health.schema import SENSORS

    cols = ",\n       ".join(f"{_num3(s)} AS {s}" for s in [*SENSORS, "rul"])
    return f"SELECT source, _c0, timestamp,\n       {cols}\nFROM sensor_history"


def _training_view_sql(complete_only: bool) -> str:
    from fleet_health.schema import SENSORS

    cols = ", ".join([*SENSORS, "hours_remaining_healthy", "machine_failure_in_24hrs"])
    where = f" WHERE {_complete_where()}" if complete_only else ""
    return f"WITH prepared AS (\n{_prepared_select()}\n)\nSELECT {cols} FROM prepared{where}"


def _long_sensors() -> str:
    from fleet_health.schema import SENSORS

    cols = ", ".join(SENSORS)
    return (
        f"WITH prepared AS (\n{_prepared_select()}\n), flagged AS (\n"
        f"  SELECT *, ({_complete_where()}) AS complete FROM prepared\n"
        f"), long AS (\n"
        f"  UNPIVOT flagged ON {cols} INTO NAME sensor VALUE x\n"
        f")\n"
    )


def _skew_sql() -> str:
    return _long_sensors() + """
, finite AS (
  SELECT sensor, x, avg(x) OVER (PARTITION BY sensor) AS mu FROM long WHERE NOT isnan(x)
), moments AS (
  SELECT sensor, count(*) AS n, avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3,
         min(x) = max(x) AS flat
  FROM finite GROUP BY sensor
)
"""


SKEW_PROFILE_SQL = _skew_sql() + """
SELECT sensor, n, CASE WHEN flat THEN NULL ELSE m3 / pow(m2, 1.5) END AS skewness,
       COALESCE(CASE WHEN flat THEN NULL ELSE m3 / pow(m2, 1.5) END > 1, false) AS skewed
FROM moments
"""

_CORRELATION = """
, pairs AS (
  SELECT sensor, x, hours_remaining_healthy AS y FROM long WHERE complete
), corr AS (
  SELECT sensor,
         CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
              ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
  FROM pairs GROUP BY sensor
)
"""

TARGET_CORRELATIONS_SQL = _long_sensors() + _CORRELATION + """
SELECT s.sensor, c.correlation
FROM (SELECT DISTINCT sensor FROM long) s LEFT JOIN corr c USING (sensor)
"""

PROFILE_PREPARED_HISTORY_SQL = _skew_sql() + _CORRELATION + """
SELECT m.sensor, CASE WHEN flat THEN NULL ELSE m3 / pow(m2, 1.5) END AS skewness,
       COALESCE(CASE WHEN flat THEN NULL ELSE m3 / pow(m2, 1.5) END > 1, false) AS skewed,
       c.correlation
FROM moments m LEFT JOIN corr c USING (sensor)
"""

CLEAN_NUMERIC_SQL = _clean_numeric_sql()
TRAINING_VIEW_SQL = _training_view_sql(False)
DROP_INCOMPLETE_SQL = _training_view_sql(True)

RUL_CURVE_SQL = _SERIES.replace(
    "TRY_CAST(trim(rul) AS DOUBLE) AS rul,",
    "TRY_CAST(trim(rul) AS DOUBLE) AS rul, "
    "CASE WHEN lower(trim(rul)) = 'nan' THEN 'NaN'::DOUBLE "
    "ELSE CAST(round_even(TRY_CAST(trim(rul) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS hours,",
) + """
SELECT source, row_num AS position, 'M' || CAST(machine_group AS VARCHAR) AS machine_id, hours FROM runs
"""

PREVIEW_SQL = _SERIES.replace(
    "TRY_CAST(trim(rul) AS DOUBLE) AS rul,",
    f"TRY_CAST(trim(rul) AS DOUBLE) AS rul, {_num3('rul')} AS hours_remaining_healthy,",
) + """
SELECT CAST(row_number() OVER (ORDER BY source, row_num) AS INTEGER) AS rank,
       source, _c0, timestamp, hours_remaining_healthy, 'M' || CAST(machine_group AS VARCHAR) AS machine_id
FROM runs
ORDER BY source, row_num
LIMIT 5
"""

ROW_COUNTS_SQL = _complete_prefix() + """
, ranked AS (
  SELECT k, row_number() OVER (ORDER BY h, k) AS r FROM (SELECT DISTINCT k, h FROM complete)
), capped AS (
  SELECT c.* FROM complete c JOIN ranked USING (k) WHERE ranked.r <= 100000
)
SELECT 'input' AS stage, count(*) AS rows FROM sensor_history
UNION ALL SELECT 'prepared', count(*) FROM sensor_history
UNION ALL SELECT 'complete', count(*) FROM complete
UNION ALL SELECT 'capped', count(*) FROM capped
UNION ALL SELECT 'train', count(*) FILTER (WHERE h % 100 < 80) FROM capped
UNION ALL SELECT 'test', count(*) FILTER (WHERE h % 100 >= 80) FROM capped
"""


def _prepared_with_runs_sql() -> str:
    from fleet_health.schema import SENSORS

    cols = ",\n       ".join(f"{_num3(s)} AS {s}" for s in SENSORS)
    return f"""
WITH series AS (
  SELECT *, TRY_CAST(trim(rul) AS DOUBLE) AS rul_value,
         row_number() OVER (PARTITION BY source
                            ORDER BY timestamp ASC NULLS FIRST, TRY_CAST(_c0 AS BIGINT)) AS row_num
  FROM sensor_history
), flagged AS (
  SELECT *, lag(rul_value) OVER (PARTITION BY source ORDER BY row_num) AS prev_value FROM series
), runs AS (
  SELECT *,
         1 + sum(CASE WHEN rul_value - prev_value > 1 AND NOT isnan(rul_value - prev_value) THEN 1 ELSE 0 END)
               OVER (PARTITION BY source ORDER BY row_num
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS machine_group
  FROM flagged
)
SELECT source, _c0, timestamp,
       {cols},
       {_num3('rul')} AS hours_remaining_healthy,
       'M' || CAST(machine_group AS VARCHAR) AS machine_id,
       {_label()} AS machine_failure_in_24hrs
FROM runs
"""


PREPARE_TRAINING_TABLE_SQL = _prepared_with_runs_sql()


def _validate_sql() -> str:
    from fleet_health.schema import SENSORS

    cols = ", ".join(["source", "_c0", "timestamp", *SENSORS, "rul"])
    return f"""
WITH grouped AS (
  SELECT {cols}, count(*) AS copies FROM sensor_history GROUP BY {cols}
), checked AS (
  SELECT source, _c0, copies,
         timestamp IS NULL
           OR NOT regexp_full_match(timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           OR try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NULL AS bad_ts,
         rul IS NULL OR NOT regexp_full_match(trim(rul, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AS bad_rul
  FROM grouped
)
SELECT source, _c0, 'timestamp' AS reason FROM checked, range(copies) WHERE bad_ts
UNION ALL
SELECT source, _c0, 'rul' AS reason FROM checked, range(copies) WHERE bad_rul
UNION ALL
SELECT source, _c0, 'repeat' AS reason FROM checked, range(copies - 1)
"""


VALIDATE_HISTORY_SQL = _validate_sql()


def _vector_sql(scaled: bool) -> str:
    from fleet_health.schema import SENSORS

    if not scaled:
        items = ", ".join(SENSORS)
        return f"WITH prepared AS (\n{_prepared_select()}\n)\nSELECT source, _c0, [{items}] AS features FROM prepared WHERE {_complete_where()}"
    items = ", ".join(
        f"CASE WHEN min({s}) OVER () = max({s}) OVER () THEN 0.0 ELSE {s} / stddev_samp({s}) OVER () END"
        for s in SENSORS
    )
    return (
        f"WITH prepared AS (\n{_prepared_select()}\n), complete AS (SELECT * FROM prepared WHERE {_complete_where()})\n"
        f"SELECT source, _c0, [{items}] AS scaled FROM complete"
    )


ASSEMBLE_FEATURES_SQL = _vector_sql(False)
SCALE_FEATURES_SQL = _vector_sql(True)


def _quality_sql() -> str:
    from fleet_health.schema import SENSORS

    cols = ", ".join(SENSORS)
    pattern = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""
WITH base AS (
  SELECT {cols} FROM sensor_history
), cells AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS (cell FOR sensor IN ({cols}))
), kinds AS (
  SELECT sensor,
         CASE WHEN cell IS NULL OR cell = '' THEN 'blank'
              WHEN lower(trim(cell, ' ')) = 'nan' THEN 'nan'
              WHEN regexp_full_match(cell, '{pattern}') THEN 'numeric'
              WHEN regexp_full_match(trim(cell, ' '), '{pattern}') THEN 'padded'
              ELSE 'non_numeric' END AS kind
  FROM cells
)
SELECT sensor, count(*) AS rows,
       count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind = 'nan') AS nan,
       count(*) FILTER (WHERE kind = 'non_numeric') AS non_numeric,
       count(*) FILTER (WHERE kind = 'padded') AS padded,
       count(*) FILTER (WHERE kind = 'numeric') AS numeric
FROM kinds GROUP BY sensor
"""


# Blank, NaN, non-numeric, padded and clean cells per sensor.
SENSOR_QUALITY_REPORT_SQL = _quality_sql()


def _ingest_sql() -> str:
    from fleet_health.schema import SENSORS

    return f"SELECT source, _c0, timestamp, {', '.join(SENSORS)}, rul FROM sensor_history"


# Staged history read back: the input rows, unchanged.
INGEST_HISTORY_SQL = _ingest_sql()

# Model features in table order: every sensor column of the history.
FEATURE_COLUMNS_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS name
FROM (DESCRIBE sensor_history)
WHERE column_name LIKE 'sensor\\_%' ESCAPE '\\'
"""
