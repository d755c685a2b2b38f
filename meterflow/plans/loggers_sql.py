"""DuckDB reference SQL for the logger file queries."""

from meterflow.operators.logger_csv import MEASURE_HEADERS, TIME_HEADERS
from meterflow.plans.common_sql import decimal_number, render_each, local

_SPLIT_CELLS_TEMPLATE = """list_transform(regexp_extract_all(',' || @, ',("(?:[^"]|"")*"?|[^,]*)', 1), lambda cell: trim(cell, '"'))"""

_MEASURE_COLUMNS = ", ".join(
    decimal_number(f"cells[list_position(header, '{header}')]") + f" AS {name}"
    for header, name in MEASURE_HEADERS.items()
)

# New York is UTC-4 or UTC-5. A local time is valid if exactly one offset round-trips, ruling out DST gaps and overlaps.
LOGGER_LINES_CTE = rf"""logger_texts AS (
    SELECT file_path, modified_at,
           nullif(regexp_extract(split_part(file_path, '/', -1), '^[A-Z]{{2}}[0-9]+'), '') AS gateway_serial,
           list_filter(regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n|\r$'), lambda line: line <> '') AS lines
    FROM logger_files),
logger_headers AS (SELECT *, {render_each(_SPLIT_CELLS_TEMPLATE, ['lines[1]'])} AS header FROM logger_texts),
logger_outcomes AS (
    SELECT *, coalesce({render_each("list_position(header, '@')", TIME_HEADERS)}) AS time_cell,
           CASE WHEN NOT ends_with(file_path, '.csv') THEN 'not_csv' WHEN gateway_serial IS NULL THEN 'no_serial'
                WHEN header IS NULL THEN 'unreadable' WHEN time_cell IS NULL THEN 'no_time_header'
                ELSE 'ok' END AS outcome
    FROM logger_headers),
logger_cells AS (
    SELECT *, {render_each(_SPLIT_CELLS_TEMPLATE, ['line'])} AS cells
    FROM (SELECT * EXCLUDE (lines), unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS row_no
          FROM logger_outcomes WHERE outcome = 'ok')),
logger_clocks AS (
    SELECT *, cells[time_cell] AS written,
           CASE WHEN length(written) = 19 THEN try_strptime(written, '%Y-%m-%d %H:%M:%S')
                WHEN length(written) = 16 THEN try_strptime(written, '%m/%d/%Y %H:%M') END AS clock,
           CASE WHEN length(written) = 24 THEN try_strptime(written, '%Y-%m-%dT%H:%M:%S%z') END AS with_offset
    FROM logger_cells),
logger_times AS (
    SELECT *, if(with_offset IS NOT NULL, [with_offset], list_filter(
               [timezone('UTC', clock + INTERVAL 4 HOUR), timezone('UTC', clock + INTERVAL 5 HOUR)],
               lambda instant: timezone('America/New_York', instant) = clock)) AS instants
    FROM logger_clocks),
logger_lines AS (
    SELECT file_path, CAST(row_no AS INTEGER) AS row_no, gateway_serial, {local('instants[1]')} AS local_ts,
           instants[1] AS ts, modified_at, header, {_MEASURE_COLUMNS}
    FROM logger_times WHERE len(instants) = 1)"""

LOGGER_CSV_SCAN = f"WITH {LOGGER_LINES_CTE} SELECT * EXCLUDE (ts, modified_at, header) FROM logger_lines"

LOGGER_FILE_AUDIT = f"""
WITH {LOGGER_LINES_CTE},
counts AS (
    SELECT file_path, count(*) AS data_lines, count_if(clock IS NULL AND with_offset IS NULL) AS bad_times,
           count_if(clock IS NOT NULL AND len(instants) <> 1) AS clock_change_times,
           count_if(len(instants) = 1) AS accepted_lines
    FROM logger_times GROUP BY file_path),
headed AS (SELECT *, len(list_intersect(header, {list(MEASURE_HEADERS)})) AS measure_headers FROM logger_outcomes)
SELECT file_path, outcome,
       {render_each("if(outcome = 'ok', CAST(coalesce(@, 0) AS INTEGER), NULL) AS @",
             ['measure_headers', 'data_lines', 'bad_times', 'clock_change_times', 'accepted_lines'])}
FROM headed LEFT JOIN counts USING (file_path)
"""

LOGGER_QUARANTINE = f"""
WITH {LOGGER_LINES_CTE}
SELECT file_path, -1 AS row_no, outcome AS reject_reason, gateway_serial, CAST(NULL AS VARCHAR) AS line_text
FROM logger_outcomes WHERE outcome NOT IN ('ok', 'not_csv')
UNION ALL
SELECT file_path, CAST(row_no AS INTEGER), if(clock IS NULL, 'bad_time', 'clock_change_time'), gateway_serial, line
FROM logger_times WHERE len(instants) <> 1
"""

FILE_TIER_TAGGING = """
WITH named AS (
    SELECT file_path,
           split_part(list_filter(split(file_path, '/'), lambda s: s LIKE 'AN%' OR s LIKE 'ehm%')[1], '_', 1) AS serial
    FROM logger_files)
SELECT file_path, serial AS gateway_serial, site_order IS NOT NULL AS listed, coalesce(tier, 'CRITICAL') AS site_tier
FROM named LEFT JOIN sites ON sites.gateway_serial = serial WHERE serial <> ''
"""

LOGGER_FILE_SYNC = """
WITH matched AS (
    SELECT tier AS site_tier, file_path[8:] AS file_name, arg_min(gateway_serial, site_order) AS gateway_serial,
           'landed/' || file_path[8:] AS landed_path, body IS NULL AS unreadable
    FROM logger_files JOIN sites ON contains(file_path[8:], gateway_serial)
    WHERE starts_with(file_path, 'remote/') AND tier IN ('CRITICAL', 'NON_CRITICAL') AND coalesce(enabled, true)
    GROUP BY ALL),
judged AS (
    SELECT * EXCLUDE (unreadable),
           CASE WHEN landed_path IN (SELECT file_path FROM logger_files) THEN 'skipped'
                WHEN unreadable THEN 'failed' ELSE 'copied' END AS action
    FROM matched)
SELECT * FROM judged
WHERE site_tier = 'CRITICAL'
   OR file_name NOT IN (SELECT file_name FROM judged WHERE site_tier = 'CRITICAL' AND action = 'copied')
"""
