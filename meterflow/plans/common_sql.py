"""DuckDB SQL fragments shared by the reference queries.

The reference queries favour readability over scalability: one window per gateway, nested loops, recursion. That
makes them an independent check of the Spark plans.
"""

from collections.abc import Iterable

from meterflow.schemas import ACTIVE_POWERS, POWER_FACTORS, VOLTAGES


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def finite(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def magnitude(expr: str) -> str:
    return f"coalesce(abs({finite(expr)}), 0)"


def magnitude_sum(columns: Iterable[str]) -> str:
    return f"({render_each(magnitude('@'), columns, ' + ')})"


def decimal_number(text: str) -> str:
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"(CASE WHEN regexp_full_match({text}, {pattern}) THEN {finite(f'TRY_CAST({text} AS DOUBLE)')} END)"


def from_millis(millis: str) -> str:
    in_range = f"{millis} >= epoch_ms(TIMESTAMP '1678-01-01') AND {millis} < epoch_ms(TIMESTAMP '2262-01-01')"
    return f"(CASE WHEN {in_range} THEN make_timestamptz(CAST(floor({millis}) AS BIGINT) * 1000) END)"


def local(timestamp: str) -> str:
    return f"timezone('Africa/Lagos', {timestamp})"


def window_start(timestamp: str, seconds: int) -> str:
    return f"timezone('UTC', time_bucket(INTERVAL {seconds} SECOND, timezone('UTC', {timestamp})))"


def minutes_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 60e6)"


def decoded(table: str) -> str:
    """Return a ``<table>_decoded`` CTE adding ``is_base64``, the UTF-8 ``text`` and the JSON ``doc`` to each message."""
    return f"""{table}_decoded AS (
    SELECT *,
           regexp_full_match(payload, '[A-Za-z0-9+/]*={{0,2}}') AND length(payload) % 4 = 0 AS is_base64,
           CASE WHEN is_base64 THEN try(decode(from_base64(payload))) END AS text,
           CASE WHEN json_valid(text) THEN text END AS doc
    FROM {table})"""


LOAD_KW = magnitude_sum(ACTIVE_POWERS)
IS_DEAD = f"coalesce({render_each('@ = 0', VOLTAGES, ' AND ')}, false)"
HAS_FINITE_VOLTAGES = render_each("isfinite(@)", VOLTAGES, " AND ")
MEAN_VOLTAGE = f"(({' + '.join(VOLTAGES)}) / 3)"

TWO_SIDED_UNBALANCE = f"""(CASE WHEN {MEAN_VOLTAGE} > 0
    THEN greatest({render_each(f'abs(@ - {MEAN_VOLTAGE})', VOLTAGES)}) / {MEAN_VOLTAGE} * 100 ELSE 0 END)"""

LOADING_PERCENT = f"""(CASE WHEN isfinite(transformer_capacity) AND transformer_capacity > 0
    THEN {LOAD_KW} / nullif({magnitude_sum(POWER_FACTORS)} / 3, 0) / transformer_capacity * 100 END)"""

SERIES_WINDOW = "(PARTITION BY gateway_serial ORDER BY local_ts)"
DURATION_MINUTES = f"least(coalesce({minutes_between('local_ts', f'lead(local_ts) OVER {SERIES_WINDOW}')}, 0), 15)"
