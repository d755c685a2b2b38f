"""DuckDB reference SQL for the load, energy and overload queries."""

from meterflow.plans.common_sql import (
    IS_DEAD,
    LOAD_KW,
    LOADING_PERCENT,
    DURATION_MINUTES,
    SERIES_WINDOW,
    finite,
    minutes_between,
)
from meterflow.schemas import ENERGY_REGISTER

_LOADS_CTE = f"""loads AS (
    SELECT gateway_serial, local_ts, CAST(local_ts AS DATE) AS local_date, {LOAD_KW} AS kw, {IS_DEAD} AS dead,
           {LOADING_PERCENT} AS loading, {finite(ENERGY_REGISTER)} AS register, asset_name, transformer_capacity, gateways.company_id
    FROM serving_readings LEFT JOIN gateways USING (gateway_serial))"""

_REGISTER_STEPS_CTE = f"""{_LOADS_CTE},
steps AS (
    SELECT *, register - lag(register) OVER {SERIES_WINDOW} AS step FROM loads WHERE register IS NOT NULL
    QUALIFY step IS NOT NULL)"""

DAILY_LOAD_SUMMARY = f"""
WITH {_LOADS_CTE}
SELECT gateway_serial, local_date, asset_name, count(*) AS readings, min(kw) AS min_load_kw, max(kw) AS max_load_kw,
       avg(kw) AS mean_load_kw, first(local_ts ORDER BY round(kw, 6) DESC, local_ts) AS peak_ts
FROM loads WHERE NOT dead GROUP BY ALL
"""

WEEK_OF_MONTH_LOAD = f"""
WITH {_LOADS_CTE}
SELECT gateway_serial, CAST(year(local_ts) AS INTEGER) AS local_year, CAST(month(local_ts) AS INTEGER) AS local_month,
       CAST(week(local_ts) - week(date_trunc('month', local_ts)) + 1 AS INTEGER) AS week_of_month,
       count(*) AS readings, avg(kw) AS mean_load_kw, max(kw) AS max_load_kw
FROM loads GROUP BY ALL
"""

HOURLY_LOAD_PROFILE = f"""
WITH {_LOADS_CTE},
hours AS (
    SELECT gateway_serial, CAST(hour(local_ts) AS INTEGER) AS local_hour, count(*) AS readings,
           avg(kw) AS mean_load_kw, median(kw) AS median_load_kw
    FROM loads WHERE NOT dead GROUP BY ALL)
SELECT *, mean_load_kw / nullif(max(mean_load_kw) OVER (PARTITION BY gateway_serial), 0) AS share_of_peak FROM hours
"""

MAXIMUM_DEMAND = f"""
WITH {_LOADS_CTE},
demands AS (
    SELECT gateway_serial, local_date, avg(kw) OVER span AS demand_kw, local_ts AS demand_ts,
           count(*) OVER span AS readings
    FROM loads
    WINDOW span AS (PARTITION BY gateway_serial ORDER BY epoch_us(local_ts) RANGE 1799999999 PRECEDING))
SELECT * FROM demands
QUALIFY row_number() OVER (PARTITION BY gateway_serial, local_date ORDER BY round(demand_kw, 6) DESC, demand_ts) = 1
"""

COMPANY_COINCIDENT_PEAK = f"""
WITH {_LOADS_CTE},
slots AS (
    SELECT company_id, local_date, gateway_serial, time_bucket(INTERVAL 15 MINUTE, local_ts) AS slot, avg(kw) AS kw
    FROM loads WHERE company_id IS NOT NULL GROUP BY ALL),
together AS (SELECT company_id, local_date, slot AS peak_slot, sum(kw) AS peak_kw FROM slots GROUP BY ALL),
apart AS (
    SELECT company_id, local_date, count(*) AS gateway_count, sum(kw) AS own_peaks_kw
    FROM (SELECT company_id, local_date, gateway_serial, max(kw) AS kw FROM slots GROUP BY ALL) GROUP BY ALL)
SELECT * FROM together JOIN apart USING (company_id, local_date)
QUALIFY row_number() OVER (PARTITION BY company_id, local_date ORDER BY round(peak_kw, 6) DESC, peak_slot) = 1
"""

REGULAR_LOAD_SERIES = f"""
WITH {_LOADS_CTE},
pairs AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, local_ts) AS slot,
           lead(local_ts) OVER {SERIES_WINDOW} AS next_ts, lead(kw) OVER {SERIES_WINDOW} AS next_kw
    FROM loads)
SELECT gateway_serial, local_ts AS grid_ts, kw AS load_kw, false AS interpolated FROM pairs WHERE local_ts = slot
UNION ALL
SELECT gateway_serial, grid_ts,
       kw + (next_kw - kw) * {minutes_between('local_ts', 'grid_ts')} / {minutes_between('local_ts', 'next_ts')}, true
FROM (SELECT *, slot + to_minutes(unnest([10, 20, 30])) AS grid_ts FROM pairs)
WHERE next_ts <= local_ts + INTERVAL 30 MINUTE AND grid_ts < next_ts
"""

DAILY_REGISTER_ENERGY = f"""
WITH {_REGISTER_STEPS_CTE}
SELECT gateway_serial, local_date, count(*) AS register_steps, count(*) FILTER (step < 0) AS resets,
       sum(greatest(step, 0)) AS energy_kwh
FROM steps GROUP BY ALL
"""

ENERGY_CROSS_CHECK = f"""
WITH {_LOADS_CTE},
paired AS (
    SELECT *, register - lag(register) OVER {SERIES_WINDOW} AS step, lag(kw) OVER {SERIES_WINDOW} AS previous_kw,
           {minutes_between(f'lag(local_ts) OVER {SERIES_WINDOW}', 'local_ts')} AS span
    FROM loads)
SELECT gateway_serial, local_date, count(*) AS pairs, sum(step) AS register_kwh,
       sum((kw + previous_kw) / 2 * span / 60) AS integrated_kwh, sum(kw * 0.166667e0) AS ten_minute_kwh,
       sum(kw / 60) AS one_minute_kwh, integrated_kwh / nullif(register_kwh, 0) AS integrated_ratio
FROM paired WHERE span <= 15 AND step >= 0 GROUP BY 1, 2
"""

COMPANY_ENERGY_ROLLUP = f"""
WITH {_REGISTER_STEPS_CTE},
levels AS (SELECT *, unnest(['asset', 'company', 'fleet']) AS rollup_level FROM steps)
SELECT CAST(date_trunc('month', local_date) AS DATE) AS month_start, rollup_level,
       if(rollup_level = 'fleet', '(all)', coalesce(company_id, '(none)')) AS company_id,
       if(rollup_level = 'asset', coalesce(asset_name, '(none)'), '(all)') AS asset_name,
       count(DISTINCT gateway_serial) AS gateway_count, sum(greatest(step, 0)) AS energy_kwh
FROM levels GROUP BY 1, 2, 3, 4
"""

TOP_LOADED_TRANSFORMERS = f"""
WITH {_LOADS_CTE},
peaks AS (
    SELECT local_date, gateway_serial, asset_name, transformer_capacity, max(loading) AS peak_loading_pct
    FROM loads WHERE loading IS NOT NULL GROUP BY ALL)
SELECT local_date, CAST(row_number() OVER ranking AS INTEGER) AS place, * EXCLUDE (local_date)
FROM peaks WINDOW ranking AS (PARTITION BY local_date ORDER BY round(peak_loading_pct, 6) DESC, gateway_serial)
QUALIFY place <= 10
"""

OVERLOAD_EPISODES = f"""
WITH {_LOADS_CTE},
marked AS (
    SELECT *, if(round(lag(loading) OVER {SERIES_WINDOW}, 6) > 100
                 AND local_ts <= lag(local_ts) OVER {SERIES_WINDOW} + INTERVAL 15 MINUTE, 0, 1) AS opens
    FROM loads),
numbered AS (SELECT *, sum(opens) OVER {SERIES_WINDOW} AS episode FROM marked WHERE round(loading, 6) > 100)
SELECT gateway_serial, min(local_ts) AS start_ts, max(local_ts) AS end_ts, count(*) AS readings,
       max(loading) AS peak_loading_pct, avg(loading) AS mean_loading_pct
FROM numbered GROUP BY gateway_serial, episode
"""

CUMULATIVE_OVERLOAD = f"""
WITH {_LOADS_CTE},
days AS (
    SELECT gateway_serial, local_date, sum(if(round(loading, 6) > 100, lasted, 0)) AS overload_minutes
    FROM (SELECT *, {DURATION_MINUTES} AS lasted FROM loads) WHERE loading IS NOT NULL GROUP BY ALL)
SELECT *, sum(overload_minutes) OVER (PARTITION BY gateway_serial ORDER BY local_date) AS cumulative_minutes FROM days
"""
