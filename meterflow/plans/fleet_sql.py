"""DuckDB reference SQL for the final state of each live fleet view."""

from meterflow.plans.common_sql import IS_DEAD, LOAD_KW, LOADING_PERCENT, window_start
from meterflow.schemas import VOLTAGES

# Within a micro-batch, deduplication keeps the row with the lowest reading_id.
STREAM_DEDUPE = f"""
SELECT gateway_serial, ts, reading_id, {', '.join(VOLTAGES)}
FROM lake_readings WHERE gateway_serial IS NOT NULL AND ts IS NOT NULL
QUALIFY reading_id = min(reading_id) OVER (PARTITION BY gateway_serial, ts)
"""

STREAM_LATEST_STATE = f"""
SELECT gateway_serial, ts, reading_id, {LOAD_KW} AS load_kw, {IS_DEAD} AS is_dead
FROM lake_readings WHERE gateway_serial IS NOT NULL AND ts <= timestamp_extracted
QUALIFY row_number() OVER (PARTITION BY gateway_serial ORDER BY ts DESC, reading_id DESC) = 1
"""

STREAM_OUTAGE_SESSIONS = f"""
WITH dead AS (
    SELECT DISTINCT gateway_serial, ts FROM lake_readings
    WHERE gateway_serial IS NOT NULL AND ts IS NOT NULL AND {IS_DEAD}),
marked AS (
    SELECT *, if(ts <= lag(ts) OVER (PARTITION BY gateway_serial ORDER BY ts) + INTERVAL 15 MINUTE, 0, 1) AS opens
    FROM dead),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY gateway_serial ORDER BY ts) AS session_no FROM marked)
SELECT gateway_serial, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings
FROM numbered GROUP BY gateway_serial, session_no
"""

STREAM_PEAK_LOADING = f"""
WITH spread AS (
    SELECT gateway_serial, {LOADING_PERCENT} AS loading,
           {window_start('ts', 900)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM lake_readings JOIN gateways USING (gateway_serial) WHERE ts IS NOT NULL)
SELECT gateway_serial, window_start, max(loading) AS peak_loading_pct, round(max(loading), 6) > 100 AS overloaded
FROM spread WHERE loading IS NOT NULL GROUP BY ALL
"""
