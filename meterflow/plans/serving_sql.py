"""Expected results of the serving table queries, in DuckDB SQL. Each writer is a CTE producing the next table state."""

from meterflow.operators.logger_csv import MEASURE_HEADERS
from meterflow.plans.common_sql import (
    IS_DEAD,
    LOAD_KW,
    render_each,
    finite,
    local,
    magnitude,
    magnitude_sum,
    window_start,
)
from meterflow.plans.ingestion_sql import FRAME_ROWS_CTE, ROUTED_CTE, typed_rows_cte
from meterflow.plans.loggers_sql import LOGGER_LINES_CTE
from meterflow.schemas import (
    ACTIVE_POWERS,
    BACKFILL_MEASURES,
    CALENDAR_COLUMNS,
    CORE_MEASURES,
    CURRENTS,
    DERIVED_METRICS,
    LOGGER_MEASURES,
    NAME_COLUMNS,
    PHASE_VALUES,
    POWER_FACTORS,
    REACTIVE_POWERS,
    ENERGY_REGISTER,
    VOLTAGES,
)
from meterflow.streaming.live_path import END_STATES


def _upper_unbalance(columns: tuple[str, ...]) -> str:
    mean = f"({magnitude_sum(columns)} / 3)"
    return f"(greatest({render_each(magnitude('@'), columns)}) - {mean}) / {mean} * 100"


_REJECT_REASON = f"""CASE WHEN ts IS NULL OR gateway_serial IS NULL THEN 'no_key'
    WHEN {magnitude_sum(VOLTAGES)} = 0 THEN 'zero_voltage'
    WHEN {magnitude_sum(CURRENTS)} = 0 THEN 'zero_current'
    WHEN {magnitude_sum(POWER_FACTORS)} = 0 THEN 'zero_power_factor'
    WHEN {magnitude('transformer_capacity')} = 0 THEN 'zero_capacity' END"""

_DERIVED_EXPRESSIONS = f"""{local('ts')} AS local_ts, CAST(local_ts AS DATE) AS local_date,
    CAST(month(local_ts) AS INTEGER) AS local_month, CAST(year(local_ts) AS INTEGER) AS local_year,
    {LOAD_KW} AS load_kw, {magnitude_sum(REACTIVE_POWERS)} AS reactive_power_overall,
    {magnitude_sum(POWER_FACTORS)} / 3 AS power_factor_overall,
    load_kw * 0.166667e0 AS energy, load_kw / 60 AS distributed_electricity,
    {_upper_unbalance(VOLTAGES)} AS voltage_unbalance_factor, {_upper_unbalance(CURRENTS)} AS current_unbalance_factor,
    load_kw / power_factor_overall / transformer_capacity * 100 AS transformer_load_percentage"""

_DERIVED_COLUMNS = ", ".join(CALENDAR_COLUMNS + DERIVED_METRICS)
_ALL_MEASURES = ", ".join(CORE_MEASURES + LOGGER_MEASURES)

_VALIDATED_CTE = f"""{FRAME_ROWS_CTE},
assessed AS (
    SELECT seq, parsed_messages.arrived_at, coalesce(row_no, -1) AS row_no, gateway_serial, ts,
           if(row_no IS NULL, 'bad_message', {_REJECT_REASON}) AS reject_reason
    FROM parsed_messages LEFT JOIN frame_rows USING (seq) LEFT JOIN gateways USING (gateway_serial))"""

_RESUME_POINT_CTE = """resume_point AS (
    SELECT min(local_ts) AS resume_local_ts,
           CAST(floor(epoch(timezone('Africa/Lagos', min(local_ts)))) AS BIGINT) AS resume_epoch_s
    FROM (SELECT DISTINCT local_ts FROM serving_readings ORDER BY local_ts DESC LIMIT 100))"""

_STORED_CTE = "stored_rows AS (SELECT *, 'stored' AS origin FROM serving_readings)"

_STORED_DEDUPED_CTE = """stored_rows AS (
    SELECT *, 'stored' AS origin FROM serving_readings
    QUALIFY row_id = min(row_id) OVER (PARTITION BY gateway_serial, local_ts))"""


def _backfill_cte(table: str) -> str:
    return f"""{_RESUME_POINT_CTE},
backfill_rows AS (
    SELECT gateway_serial, {local('ts')} AS local_ts, CAST(local_ts AS DATE) AS local_date, reading_id,
           {', '.join(NAME_COLUMNS + BACKFILL_MEASURES)}, 'backfill' AS origin
    FROM lake_readings
    WHERE gateway_serial IS NOT NULL AND ts <= TIMESTAMPTZ '2025-03-11 06:00:00+00'
      AND coalesce(epoch(ts) >= (SELECT resume_epoch_s FROM resume_point), true)
    QUALIFY row_number() OVER (PARTITION BY gateway_serial, ts ORDER BY reading_id) = 1),
backfilled AS (
    FROM {table} UNION ALL BY NAME FROM backfill_rows ANTI JOIN {table} USING (gateway_serial, local_ts))"""


def _enrichment_cte(table: str) -> str:
    zero_filled_columns = [
        "line_current_overall_neutral",
        "apparent_power_overall_total",
        "frequency",
    ]
    return f"""stream_rows AS (
    SELECT * REPLACE ({render_each(magnitude('@') + ' AS @', PHASE_VALUES)},
                      {render_each(f"coalesce({finite('@')}, 0) AS @", zero_filled_columns)}),
           {_DERIVED_EXPRESSIONS}, 'stream' AS origin
    FROM frame_rows JOIN (SELECT * EXCLUDE (company_id) FROM gateways) USING (gateway_serial)
    WHERE {_REJECT_REASON} IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY gateway_serial, ts ORDER BY {window_start('arrived_at', 60)}, seq DESC, row_no DESC) = 1),
enriched AS (FROM {table} UNION ALL BY NAME FROM stream_rows ANTI JOIN {table} USING (gateway_serial, local_ts))"""


def _logger_load_cte(table: str) -> str:
    """Build a recursive CTE that upserts one logger line per step while the row is missing or matches ``IS_DEAD``."""
    update_exprs = ", ".join(
        f"if(list_contains(line.header, '{header}'), line.{name}, prior.{name})"
        for header, name in MEASURE_HEADERS.items()
    )
    return f"""{LOGGER_LINES_CTE},
ordered_lines AS (
    SELECT *, row_number() OVER (PARTITION BY gateway_serial, local_ts ORDER BY modified_at, file_path, row_no) AS step
    FROM logger_lines),
applied AS (
    SELECT gateway_serial, local_ts, CAST(0 AS BIGINT) AS step, origin, {_ALL_MEASURES}
    FROM {table} FULL JOIN (SELECT DISTINCT gateway_serial, local_ts FROM logger_lines) USING (gateway_serial, local_ts)
    UNION ALL
    SELECT line.gateway_serial, line.local_ts, line.step, coalesce(prior.origin, 'logger'), {update_exprs}
    FROM (SELECT * FROM applied WHERE origin IS NULL OR {IS_DEAD}) prior
    JOIN ordered_lines line
      ON line.gateway_serial = prior.gateway_serial AND line.local_ts = prior.local_ts AND line.step = prior.step + 1),
loaded AS (
    SELECT *, step > 0 AND origin <> 'logger' AS repaired FROM applied
    QUALIFY step = max(step) OVER (PARTITION BY gateway_serial, local_ts))"""


TRANSFORMER_METRICS = f"""
SELECT gateway_serial, local_ts, reading_id, asset_name, {_DERIVED_COLUMNS}
FROM (SELECT *, {_DERIVED_EXPRESSIONS} FROM lake_readings JOIN gateways USING (gateway_serial) WHERE {_REJECT_REASON} IS NULL)
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY gateway_serial, ts)
"""

METRIC_REJECTS = f"""
WITH {_VALIDATED_CTE} SELECT seq, row_no, reject_reason, gateway_serial, ts FROM assessed WHERE reject_reason IS NOT NULL
"""

ENRICH_RUN_SUMMARY = f"""
WITH {_VALIDATED_CTE}
SELECT {window_start('arrived_at', 60)} AS batch_start, count(DISTINCT seq) AS messages,
       count(*) FILTER (reject_reason = 'bad_message') AS bad_messages,
       count(*) FILTER (reject_reason <> 'bad_message') AS rejected_rows,
       count(DISTINCT (seq, gateway_serial, ts)) FILTER (reject_reason IS NULL) AS processed,
       count(DISTINCT (gateway_serial, ts)) FILTER (reject_reason IS NULL) AS distinct_keys
FROM assessed GROUP BY ALL
"""

READING_COUNT = "SELECT count(*) AS number_of_readings FROM serving_readings"

STREAM_ENRICH = f"""
WITH {_STORED_CTE}, {FRAME_ROWS_CTE}, {_enrichment_cte('stored_rows')}
SELECT gateway_serial, local_ts, if(origin = 'stored', origin, 'inserted') AS origin, {_DERIVED_COLUMNS},
       {', '.join(CORE_MEASURES)}
FROM enriched
"""

_ROUTED_READINGS = """SELECT seq, format_name FROM detected SEMI JOIN routed USING (seq)
    WHERE reject_reason IS NULL AND target_table = 'meter_readings'"""

_LIVE_PATH_CTE = f"""{_STORED_CTE}, {ROUTED_CTE}, {typed_rows_cte(_ROUTED_READINGS)},
frame_rows AS (SELECT typed.*, 0 AS row_no, arrived_at FROM typed JOIN device_messages USING (seq)),
{_enrichment_cte('stored_rows')}"""

DEVICE_TO_SERVING = f"""
WITH {_LIVE_PATH_CTE} SELECT gateway_serial, local_ts, seq, asset_name, {_DERIVED_COLUMNS} FROM enriched WHERE origin = 'stream'
"""

MESSAGE_END_STATES = f"""
WITH {_LIVE_PATH_CTE},
refused AS (SELECT seq FROM frame_rows LEFT JOIN gateways USING (gateway_serial) WHERE {_REJECT_REASON} IS NOT NULL),
ended AS (
    SELECT seq, CASE WHEN seq NOT IN (SELECT seq FROM routed) THEN 'unrouted'
                     WHEN reject_reason IS NOT NULL THEN 'dead_letter'
                     WHEN target_table <> 'meter_readings' THEN 'other_table'
                     WHEN seq IN (FROM refused) THEN 'rejected'
                     WHEN seq IN (SELECT seq FROM enriched WHERE origin = 'stream') THEN 'inserted'
                     ELSE 'duplicate' END AS end_state
    FROM detected)
SELECT end_state, count(seq) AS messages
FROM (SELECT unnest({list(END_STATES)}) AS end_state) LEFT JOIN ended USING (end_state) GROUP BY end_state
"""

PAUSE_RESUME_POINT = f"WITH {_RESUME_POINT_CTE} SELECT * FROM resume_point"

RESUME_BACKFILL = f"""
WITH {_STORED_CTE}, {_backfill_cte('stored_rows')}
SELECT gateway_serial, local_ts, if(origin = 'stored', origin, 'inserted') AS origin, reading_id, local_date,
       {', '.join(NAME_COLUMNS + BACKFILL_MEASURES + CURRENTS)}, frequency
FROM backfilled
"""

# Backfill and enrichment can race to insert the same new key, so this lists every row the table could contain.
POSSIBLE_ROWS_AFTER_RESUME = f"""
WITH {_STORED_DEDUPED_CTE}, {_backfill_cte('stored_rows')}, {FRAME_ROWS_CTE}, {_enrichment_cte('stored_rows')}
SELECT gateway_serial, local_ts, if(made_by = 'stored', made_by, 'inserted') AS origin,
       CAST(local_ts AS DATE) AS local_date, nullif(made_by, 'stored') AS writer,
       {', '.join(VOLTAGES + ACTIVE_POWERS)}, {ENERGY_REGISTER}, frequency, load_kw, transformer_load_percentage
FROM (SELECT * RENAME (origin AS made_by)
      FROM (FROM backfilled UNION ALL BY NAME FROM enriched WHERE origin = 'stream'))
"""

# Rows inserted by enrichment, including which message was kept for each key after deduplication.
STREAM_INSERTS = f"WITH {_STORED_CTE}, {FRAME_ROWS_CTE}, {_enrichment_cte('stored_rows')} FROM enriched WHERE origin = 'stream'"

LOGGER_FILE_LOAD = f"""
WITH RECURSIVE {_STORED_CTE}, {_logger_load_cte('stored_rows')}
SELECT gateway_serial, local_ts,
       CASE WHEN origin = 'logger' THEN 'inserted' WHEN repaired THEN 'repaired' ELSE 'stored' END AS origin,
       if(step > 0, gateways.company_id, serving_readings.company_id) AS company_id,
       {render_each('loaded.@', CORE_MEASURES + LOGGER_MEASURES)}
FROM loaded LEFT JOIN serving_readings USING (gateway_serial, local_ts) LEFT JOIN gateways USING (gateway_serial)
"""

SERVING_APPEND = f"""
WITH {LOGGER_LINES_CTE}
SELECT gateway_serial, local_ts, 'stored' AS origin, {_ALL_MEASURES} FROM serving_readings
UNION ALL
SELECT gateway_serial, local_ts, 'appended', {_ALL_MEASURES} FROM logger_lines
"""

SERVING_ALL_WRITERS = f"""
WITH RECURSIVE {_STORED_CTE}, {_backfill_cte('stored_rows')}, {FRAME_ROWS_CTE}, {_enrichment_cte('backfilled')}, {_logger_load_cte('enriched')}
SELECT gateway_serial, local_ts, loaded.origin, repaired, {render_each('loaded.@', [*VOLTAGES, *ACTIVE_POWERS, 'frequency'])},
       load_kw, transformer_load_percentage
FROM loaded LEFT JOIN enriched USING (gateway_serial, local_ts)
"""

WHOLE_TABLE_AFTER_ALL_WRITERS = f"""
WITH RECURSIVE {_STORED_DEDUPED_CTE}, {_backfill_cte('stored_rows')}, {FRAME_ROWS_CTE}, {_enrichment_cte('backfilled')},
{_logger_load_cte('enriched')}
SELECT gateway_serial, local_ts, CAST(local_ts AS DATE) AS local_date, loaded.origin, repaired,
       if(step > 0, gateways.company_id, enriched.company_id) AS company_id,
       {render_each("if(loaded.origin = 'stream', NULL, @) AS @", NAME_COLUMNS)},
       {render_each('loaded.@', CORE_MEASURES + LOGGER_MEASURES)}, load_kw, reactive_power_overall, energy,
       distributed_electricity, enriched.transformer_capacity, transformer_load_percentage
FROM loaded LEFT JOIN enriched USING (gateway_serial, local_ts) LEFT JOIN gateways USING (gateway_serial)
"""
