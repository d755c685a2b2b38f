"""DuckDB reference SQL for the ingestion queries."""

from meterflow.operators.routes import RULE_PREFIX
from meterflow.plans.common_sql import decimal_number, decoded, render_each, from_millis
from meterflow.plans.sites_sql import RULES_CTE
from meterflow.schemas import CORE_MEASURES, CURRENT_DISTORTIONS, NAME_COLUMNS

# One row per leaf of each JSON object message, with its key path and its position in the document.
_LEAVES_CTE = f"""{decoded('device_messages')},
nodes AS (
    WITH RECURSIVE tree AS (
        SELECT seq, CAST([] AS VARCHAR[]) AS names, CAST([] AS BIGINT[]) AS place, CAST(doc AS JSON) AS node
        FROM device_messages_decoded WHERE json_type(doc) = 'OBJECT'
        UNION ALL
        SELECT seq, list_append(names, coalesce(name, CAST(n AS VARCHAR))), list_append(place, n), child
        FROM (SELECT seq, names, place, unnest(members) AS name, unnest(range(len(children))) AS n,
                     unnest(children) AS child
              FROM (SELECT seq, names, place, json_keys(node) AS members,
                           json_extract(node, '$.*') || json_extract(node, '$[*]') AS children
                    FROM tree WHERE json_type(node) IN ('ARRAY', 'OBJECT'))))
    FROM tree),
leaves AS (
    SELECT seq, place, names,
           CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'ARRAY' THEN 'empty_array' WHEN 'OBJECT' THEN 'empty_object' ELSE 'number' END AS kind,
           if(kind LIKE 'empty%', NULL, node ->> '$') AS spelt
    FROM nodes WHERE len(names) > 0 AND (json_type(node) NOT IN ('ARRAY', 'OBJECT') OR length(node) = 2))"""

_DETECTED_CTE = f"""{_LEAVES_CTE},
flat AS (
    SELECT seq, replace(array_to_string(names, '_'), '_0', '') AS flat_key, kind, spelt FROM leaves
    QUALIFY row_number() OVER (PARTITION BY seq, flat_key ORDER BY place DESC) = 1),
objects AS (
    SELECT seq, coalesce(list(flat_key) FILTER (flat_key IS NOT NULL), []) AS flat_keys
    FROM device_messages_decoded LEFT JOIN flat USING (seq) WHERE json_type(doc) = 'OBJECT' GROUP BY seq),
matches AS (
    SELECT seq, arg_min(format_name, format_order) AS format_name
    FROM objects JOIN message_formats
      ON coalesce(num_columns = len(flat_keys), true) AND coalesce(list_has_all(flat_keys, has_columns), true)
    GROUP BY seq),
fields AS (SELECT format_name, unnest(field_map, recursive := true) FROM message_formats),
detected AS (
    SELECT seq, topic, arrived_at, payload, CAST(len(flat_keys) AS INTEGER) AS key_count, format_name, target_table,
           CASE WHEN NOT is_base64 THEN 'bad_base64' WHEN text IS NULL THEN 'bad_utf8' WHEN doc IS NULL THEN 'bad_json'
                WHEN flat_keys IS NULL THEN 'not_object' WHEN format_name IS NULL THEN 'no_format'
                ELSE 'matched' END AS outcome,
           CASE WHEN outcome <> 'matched' THEN outcome
                WHEN NOT list_contains(flat_keys, source_key) THEN 'no_time' END AS reject_reason
    FROM device_messages_decoded LEFT JOIN objects USING (seq) LEFT JOIN matches USING (seq)
    LEFT JOIN message_formats USING (format_name)
    LEFT JOIN (SELECT * FROM fields WHERE target_column = 'ts') USING (format_name))"""


def typed_rows_cte(accepted_sql: str) -> str:
    """Return CTEs ending in ``typed``, the mapped columns of messages for which ``accepted_sql`` selects a format."""
    return f"""{_DETECTED_CTE},
accepted_messages AS ({accepted_sql}),
cells AS (
    SELECT a.seq, target_column,
           if(flat.seq IS NULL, default_value, spelt) AS given,
           if(flat.seq IS NULL OR kind = 'string', given, NULL) AS as_text,
           {decimal_number('given')} AS as_number,
           TRY_CAST(CAST(as_number AS VARCHAR) AS DECIMAL(30, 9))
               * if(if(kind = 'number', as_number > 1e12, time_unit = 'ms'), 1, 1000) AS millis
    FROM accepted_messages a JOIN fields USING (format_name)
    LEFT JOIN flat ON flat.seq = a.seq AND flat_key = source_key),
typed AS (
    SELECT seq, max({from_millis('millis')}) FILTER (target_column = 'ts') AS ts,
           {render_each("max(as_text) FILTER (target_column = '@') AS @", ['gateway_serial', *NAME_COLUMNS])},
           {render_each("max(as_number) FILTER (target_column = '@') AS @", CORE_MEASURES + CURRENT_DISTORTIONS)},
           max(as_text) FILTER (target_column = 'firmware') AS firmware,
           {render_each("max(TRY_CAST(as_number AS INTEGER)) FILTER (target_column = '@' AND as_number % 1 = 0) AS @",
                 ['uptime_seconds', 'signal_dbm'])}
    FROM cells GROUP BY seq)"""


ROUTED_CTE = f"""{RULES_CTE},
routed AS (
    SELECT seq, topic[8:] AS stream_key, arrived_at, payload FROM device_messages
    WHERE starts_with(topic, 'meters/') AND '{RULE_PREFIX}' || topic[8:] IN (SELECT rule_name FROM rules))"""

_CELL_PATH = """'$.@."' || row_key || '"'"""
_CELL_TEXT = f"json_extract_string(doc, {_CELL_PATH})"

FRAME_ROWS_CTE = f"""{decoded('parsed_messages')},
frame_columns AS (
    SELECT seq, member.type AS member_type, json_keys(member.value) AS row_keys
    FROM parsed_messages_decoded, json_each(CASE WHEN json_type(doc) = 'OBJECT' THEN doc END) member),
frame_keys AS (
    SELECT seq, unnest(list_distinct(flatten(list(row_keys)))) AS row_key
    FROM frame_columns GROUP BY seq HAVING bool_and(member_type = 'OBJECT')),
frame_cells AS (
    SELECT seq, arrived_at, CAST(row_key AS INTEGER) AS row_no,
           {render_each(f"if(json_type(doc, {_CELL_PATH}) LIKE '%BIGINT', TRY_CAST({_CELL_TEXT} AS BIGINT), NULL)", ['timestamp'])}
               AS millis,
           {render_each(f"if(json_type(doc, {_CELL_PATH}) = 'VARCHAR', {_CELL_TEXT}, NULL) AS @",
                 ['gateway_serial', 'gateway_model'])},
           {render_each(f"{_CELL_TEXT} AS @", CORE_MEASURES)}
    FROM frame_keys JOIN parsed_messages_decoded USING (seq)),
frame_rows AS (
    SELECT seq, row_no, arrived_at, {from_millis('millis')} AS ts, gateway_serial, gateway_model,
           {render_each(decimal_number('@') + ' AS @', CORE_MEASURES)}
    FROM frame_cells)"""

TOPIC_ROUTE = f"WITH {ROUTED_CTE} SELECT * FROM routed"

STREAM_INGEST = f"""
WITH {typed_rows_cte('SELECT seq, format_name FROM detected WHERE reject_reason IS NULL')}
SELECT arrived_at AS timestamp_extracted, strftime(timezone('UTC', arrived_at), '%Y%m%d') AS date_extracted,
       CAST(timezone('UTC', ts) AS DATE) AS reading_date, seq, target_table, format_name, typed.* EXCLUDE (seq)
FROM typed JOIN detected USING (seq)
"""

FORMAT_DETECT = f"WITH {_DETECTED_CTE} SELECT seq, outcome, key_count, format_name, target_table FROM detected"

DEAD_LETTERS = f"""
WITH {_DETECTED_CTE}
SELECT seq, reject_reason, topic, arrived_at, payload, key_count FROM detected WHERE reject_reason IS NOT NULL
"""

PAYLOAD_KEY_PROFILE = f"""
WITH {_DETECTED_CTE}
SELECT coalesce(detected.format_name, '(none)') AS format_name, flat_key, count(*) AS messages,
       {render_each("count(*) FILTER (kind = '@') AS @_values", ['null', 'number', 'string'])},
       {render_each("@(TRY_CAST(spelt AS DOUBLE)) FILTER (kind = 'number') AS @_number", ['min', 'max'])}, target_column
FROM flat JOIN detected USING (seq)
LEFT JOIN fields ON fields.format_name = detected.format_name AND source_key = flat_key
GROUP BY ALL
"""

JSON_FLATTEN = f"""
WITH {_LEAVES_CTE}
SELECT seq, array_to_string(list_transform(names, lambda s: replace(s, '_', '-')), '_') AS flat_key, kind AS leaf_kind,
       if(kind = 'number', NULL, spelt) AS text_value,
       if(kind = 'number', TRY_CAST(spelt AS DOUBLE), NULL) AS number_value
FROM leaves WHERE names[1] <> 'fw'
QUALIFY row_number() OVER (PARTITION BY seq, flat_key ORDER BY place DESC) = 1
"""

_PHASE_STRUCT_TEMPLATE = "phase: {a: @_phase_a, b: @_phase_b, c: @_phase_c}"
_POWER_STRUCT_TEMPLATE = (
    "{power: {overall: {" + _PHASE_STRUCT_TEMPLATE + ", total: @_total}}}"
)

NEST_COLUMNS = f"""
SELECT reading_id,
       {render_each(_POWER_STRUCT_TEMPLATE, ['active_power_overall'])} AS active,
       {{power: {{overall: {{total: apparent_power_overall_total}}}}}} AS apparent,
       {{name: device_name, serial: device_serial}} AS device,
       frequency,
       {{model: gateway_model, name: gateway_name, serial: gateway_serial}} AS gateway,
       {{active: {{energy: {{overall: {{total: import_active_energy_overall_total}}}}}}}} AS "import",
       {{current: {{overall: {{neutral: line_current_overall_neutral, {render_each(_PHASE_STRUCT_TEMPLATE, ['line_current_overall'])}}}}},
         "to": {{neutral: {{voltage: {{{render_each(_PHASE_STRUCT_TEMPLATE, ['line_to_neutral_voltage'])}}}}}}}}} AS line,
       {{factor: {{overall: {{{render_each(_PHASE_STRUCT_TEMPLATE, ['power_factor_overall'])}}}}}}} AS power,
       {render_each(_POWER_STRUCT_TEMPLATE, ['reactive_power_overall'])} AS reactive
FROM lake_readings
"""

PARSED_DECODE = f"WITH {FRAME_ROWS_CTE} SELECT * EXCLUDE (arrived_at) FROM frame_rows"
