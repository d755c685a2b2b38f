"""DuckDB reference SQL for the scoring queries."""

from meterflow.plans.common_sql import LOAD_KW, render_each, local, magnitude
from meterflow.plans.ingestion_sql import FRAME_ROWS_CTE
from meterflow.schemas import CURRENTS, POWER_FACTORS, VOLTAGES

STREAM_ANOMALY_SCORES = f"""
WITH {FRAME_ROWS_CTE},
baselines AS (
    SELECT gateway_serial AS serial, hour(local_ts) AS local_hour, avg({LOAD_KW}) AS expected_kw,
           stddev_samp({LOAD_KW}) AS deviation
    FROM serving_readings WHERE {LOAD_KW} > 0 GROUP BY ALL HAVING count(*) >= 4 AND deviation > 0.001)
SELECT seq, row_no, gateway_serial, ts, {LOAD_KW} AS load_kw, expected_kw,
       round((load_kw - expected_kw) / deviation, 6) AS score, abs(score) > 3 AS is_anomaly
FROM frame_rows LEFT JOIN baselines ON serial = gateway_serial AND local_hour = hour({local('ts')})
WHERE ts IS NOT NULL AND gateway_serial IS NOT NULL
"""

_IMPLIED_WATTS = " + ".join(
    render_each(magnitude("@"), phase, " * ")
    for phase in zip(VOLTAGES, CURRENTS, POWER_FACTORS)
)

STREAM_MODEL_SCORING = f"""
WITH {FRAME_ROWS_CTE}
SELECT seq, row_no, gateway_serial, ts, {LOAD_KW} AS load_kw, ({_IMPLIED_WATTS}) / 1000 AS predicted_kw,
       coalesce(abs(load_kw - predicted_kw) / nullif(greatest(load_kw, predicted_kw), 0) * 100, 0) AS mismatch_pct,
       mismatch_pct > 10 AS is_suspect
FROM frame_rows WHERE ts IS NOT NULL AND gateway_serial IS NOT NULL
"""
