"""DuckDB reference SQL for the lake queries."""

from meterflow.plans.common_sql import render_each
from meterflow.schemas import BACKFILL_MEASURES, CORE_MEASURES

# Casting a double to VARCHAR gives its shortest decimal representation, which is then rounded half away from zero.
_ROUND_3DP_TEMPLATE = "TRY_CAST(round(TRY_CAST(CAST(@ AS VARCHAR) AS DECIMAL(38, 25)), 3) AS DECIMAL(10, 3))"

CONTENT_HASH = f"""md5(concat(reading_date, timezone('UTC', ts),
    gateway_name, gateway_model, gateway_serial, device_name, device_serial,
    {render_each(_ROUND_3DP_TEMPLATE, BACKFILL_MEASURES)}))"""

LAKE_SQL = "SELECT * FROM lake_readings WHERE reading_date = DATE '2025-03-09'"

BACKFILL_SNAPSHOT = """
SELECT * FROM lake_readings
WHERE ts BETWEEN TIMESTAMPTZ '2025-03-09 11:00:00+00' AND TIMESTAMPTZ '2025-03-11 06:00:00+00'
"""

ROW_HASH = f"SELECT reading_id, {CONTENT_HASH} AS hash_id FROM lake_readings"

UNIQUE_KEY_CHECK = f"""
SELECT gateway_serial, ts, count(*) AS copies, count(DISTINCT [{', '.join(CORE_MEASURES)}]) AS versions,
       min(reading_id) AS first_id, max(reading_id) AS last_id
FROM lake_readings WHERE gateway_serial IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

REKEY_MIGRATION = """
SELECT * FROM lake_readings WHERE reading_id IN (SELECT min(reading_id) FROM lake_readings GROUP BY gateway_serial, ts)
"""

LAKE_COMPACTION = """
SELECT *, count(*) OVER (PARTITION BY gateway_serial, ts) AS copies
FROM lake_readings WHERE gateway_serial IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gateway_serial, ts ORDER BY timestamp_extracted DESC, reading_id DESC) = 1
UNION ALL
SELECT *, 1 FROM lake_readings WHERE gateway_serial IS NULL OR ts IS NULL
"""
