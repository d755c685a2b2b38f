"""DuckDB reference SQL for the monitoring queries."""

from meterflow.plans.common_sql import (
    HAS_FINITE_VOLTAGES,
    TWO_SIDED_UNBALANCE,
    render_each,
    local,
    window_start,
)
from meterflow.plans.ingestion_sql import FRAME_ROWS_CTE, ROUTED_CTE
from meterflow.plans.loggers_sql import LOGGER_FILE_SYNC, LOGGER_LINES_CTE
from meterflow.plans.sites_sql import SITE_TIER_HISTORY
from meterflow.schemas import VOLTAGES

_POINT_COLUMNS = f"""
    unnest(['VoltagePhase_A', 'VoltagePhase_B', 'VoltagePhase_C', 'VoltageUnbalanceCalculated']) AS metric_name,
    gateway_serial, ts, unnest([{', '.join(VOLTAGES)}, {TWO_SIDED_UNBALANCE}]) AS metric_value,
    unnest(['None', 'None', 'None', 'Percent']) AS metric_unit"""

_EVALUATIONS_CTE = f"""evaluations AS (
    SELECT alarm_name, s.gateway_serial, {window_start('ts', 300)} AS window_start, s.metric_name, threshold,
           count(*) AS samples, avg(metric_value) AS mean_value,
           if(round(avg(metric_value), 6) > threshold, 'ALARM', 'OK') AS alarm_state
    FROM metric_samples s JOIN alarm_rules r
      ON r.metric_name = s.metric_name AND coalesce(r.gateway_serial, s.gateway_serial) = s.gateway_serial
    WHERE isfinite(metric_value) GROUP BY 1, 2, 3, 4, 5)"""

METRIC_PUBLISH = f"""
SELECT reading_id, {_POINT_COLUMNS}
FROM (SELECT * REPLACE (coalesce(ts, timestamp_extracted) AS ts) FROM lake_readings)
WHERE gateway_serial IS NOT NULL AND {HAS_FINITE_VOLTAGES}
"""

_ZERO_FILLED_VOLTAGES = ", ".join(
    f"if(list_contains(header, 'V{phase_no}'), {name}, 0) AS {name}"
    for phase_no, name in enumerate(VOLTAGES, 1)
)

LOGGER_METRIC_PUBLISH = f"""
WITH {LOGGER_LINES_CTE}
SELECT file_path, row_no, {_POINT_COLUMNS}
FROM (SELECT * REPLACE ({_ZERO_FILLED_VOLTAGES}) FROM logger_lines) JOIN sites USING (gateway_serial)
WHERE tier = 'NON_CRITICAL' AND coalesce(enabled, true) AND {HAS_FINITE_VOLTAGES}
"""

THRESHOLD_ALARMS = (
    f"WITH {_EVALUATIONS_CTE} SELECT * EXCLUDE (threshold) FROM evaluations"
)

STREAM_ALARMS = f"""
WITH {_EVALUATIONS_CTE}
SELECT alarm_name, gateway_serial, window_start, samples, mean_value, threshold
FROM evaluations WHERE alarm_state = 'ALARM'
"""

TIERED_ALERTS = f"""
WITH {_EVALUATIONS_CTE},
firing AS (
    SELECT *, CAST({local('window_start')} AS DATE) AS local_date
    FROM evaluations LEFT JOIN sites USING (gateway_serial) WHERE alarm_state = 'ALARM')
SELECT alarm_name, gateway_serial, min(window_start) AS first_window, 'daily' AS delivery, local_date,
       max(window_start) AS last_window, count(*) AS firing_windows, max(mean_value) AS peak_value
FROM firing WHERE tier = 'NON_CRITICAL' GROUP BY ALL
UNION ALL
SELECT alarm_name, gateway_serial, window_start, 'immediate', local_date, window_start, 1, mean_value
FROM firing WHERE tier IS DISTINCT FROM 'NON_CRITICAL'
"""

# Daily alarm summaries for files that have already landed or would be copied by syncing both tiers.
LANDED_FILE_SUMMARIES = f"""
WITH landed AS (
    SELECT file_path FROM logger_files WHERE starts_with(file_path, 'landed/')
    UNION SELECT 'remote/' || file_name FROM ({LOGGER_FILE_SYNC}) WHERE action = 'copied'),
metric_samples AS (FROM ({LOGGER_METRIC_PUBLISH}) SEMI JOIN landed USING (file_path)),
{_EVALUATIONS_CTE}
SELECT alarm_name, gateway_serial, CAST({local('window_start')} AS DATE) AS local_date, count(*) AS firing_windows,
       CAST(sum(samples) AS BIGINT) AS samples, min(window_start) AS first_window, max(window_start) AS last_window,
       max(mean_value) AS peak_value
FROM evaluations WHERE alarm_state = 'ALARM' GROUP BY 1, 2, 3
"""

_SITE_AS_OF_JOIN = """LEFT JOIN periods p ON p.gateway_serial = device
    AND coalesce(valid_from <= @, true) AND coalesce(@ < valid_to, true)"""

LIVE_SITE_SWITCH = f"""
WITH {ROUTED_CTE}, {_EVALUATIONS_CTE}, periods AS ({SITE_TIER_HISTORY}),
events AS (
    SELECT device, if(if(period_no IS NULL, seq IN (SELECT seq FROM routed), tier = 'CRITICAL' AND enabled),
                      'passed_messages', 'blocked_messages') AS kind
    FROM (SELECT *, topic[8:] AS device FROM device_messages WHERE starts_with(topic, 'meters/'))
    {render_each(_SITE_AS_OF_JOIN, ['arrived_at'])}
    UNION ALL
    SELECT device, if(tier = 'NON_CRITICAL', 'daily_windows', 'immediate_windows')
    FROM (SELECT gateway_serial AS device, window_start FROM evaluations WHERE alarm_state = 'ALARM')
    {render_each(_SITE_AS_OF_JOIN, ['window_start'])})
SELECT device AS gateway_serial, {render_each("count(*) FILTER (kind = '@') AS @",
       ['passed_messages', 'blocked_messages', 'immediate_windows', 'daily_windows'])}
FROM events GROUP BY device
"""

ALARM_STATE_CHANGES = f"""
WITH {_EVALUATIONS_CTE},
earlier AS (
    SELECT alarm_name, gateway_serial, window_start + INTERVAL 300 SECOND AS window_start, alarm_state AS previous_state
    FROM evaluations)
SELECT alarm_name, gateway_serial, window_start, coalesce(previous_state, 'INSUFFICIENT_DATA') AS previous_state,
       coalesce(alarm_state, 'INSUFFICIENT_DATA') AS alarm_state
FROM evaluations FULL JOIN earlier USING (alarm_name, gateway_serial, window_start)
WHERE earlier.previous_state IS DISTINCT FROM evaluations.alarm_state
"""

ALARM_RULE_AUDIT = f"""
WITH {_EVALUATIONS_CTE},
counts AS (
    SELECT alarm_name, r.metric_name, count(DISTINCT e.gateway_serial) AS gateway_count,
           count(window_start) AS evaluated_windows, count(*) FILTER (alarm_state = 'ALARM') AS firing_windows
    FROM alarm_rules r LEFT JOIN evaluations e USING (alarm_name) GROUP BY ALL)
SELECT * EXCLUDE (metric_name),
       CASE WHEN metric_name NOT IN (SELECT metric_name FROM metric_samples) THEN 'unknown_metric'
            WHEN evaluated_windows = 0 THEN 'no_data' WHEN firing_windows = 0 THEN 'never'
            WHEN firing_windows = evaluated_windows THEN 'always' ELSE 'sometimes' END AS verdict
FROM counts
"""

STREAM_READING_ALARMS = f"""
WITH {FRAME_ROWS_CTE},
counted AS (
    SELECT gateway_serial, ts, {TWO_SIDED_UNBALANCE} AS unbalance
    FROM frame_rows LEFT JOIN sites USING (gateway_serial)
    WHERE ts IS NOT NULL AND gateway_serial IS NOT NULL AND {HAS_FINITE_VOLTAGES}
      AND tier IS DISTINCT FROM 'NON_CRITICAL' AND coalesce(enabled, true)
    QUALIFY row_number() OVER (PARTITION BY gateway_serial, ts ORDER BY seq DESC, row_no DESC) = 1)
SELECT gateway_serial, {window_start('ts', 300)} AS window_start, count(*) AS readings, avg(unbalance) AS mean_unbalance
FROM counted GROUP BY ALL HAVING round(avg(unbalance), 6) > 3
"""

LOG_ERROR_ALARM = f"""
SELECT job_name, {window_start('logged_at', 60)} AS window_start, count(*) AS entries,
       count(*) FILTER (contains(message, '[ERROR]')) AS errors, if(errors > 0, 'ALARM', 'OK') AS alarm_state
FROM job_logs GROUP BY 1, 2
"""

JOB_RUN_HEALTH = f"""
WITH runs AS (
    SELECT job_name, min(logged_at) AS began, (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS seconds,
           bool_or(contains(message, '[ERROR]')) AS failed, coalesce(bool_or(message = 'END'), false) AS finished
    FROM job_logs WHERE run_id IS NOT NULL GROUP BY job_name, run_id)
SELECT job_name, {window_start('began', 3600)} AS hour_start, count(*) AS runs, count(*) FILTER (failed) AS failed_runs,
       count(*) FILTER (NOT finished) AS unfinished_runs,
       avg(seconds) FILTER (finished) AS mean_seconds, max(seconds) FILTER (finished) AS max_seconds
FROM runs GROUP BY ALL
"""
