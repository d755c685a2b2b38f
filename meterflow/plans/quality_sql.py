"""DuckDB reference SQL for the power quality and data quality queries."""

from meterflow.plans.common_sql import (
    IS_DEAD,
    HAS_FINITE_VOLTAGES,
    MEAN_VOLTAGE,
    DURATION_MINUTES,
    SERIES_WINDOW,
    TWO_SIDED_UNBALANCE,
    render_each,
    finite,
    local,
    magnitude,
    minutes_between,
)
from meterflow.schemas import ACTIVE_POWERS, CURRENT_DISTORTIONS, CURRENTS, VOLTAGES

_VOLTAGE_COLUMNS = ", ".join(VOLTAGES)

_OUTAGES_CTE = f"""numbered AS (
    SELECT gateway_serial, local_ts, {IS_DEAD} AS dead, lead(local_ts) OVER {SERIES_WINDOW} AS next_ts,
           sum(if({IS_DEAD}, 0, 1)) OVER {SERIES_WINDOW} AS live_so_far
    FROM serving_readings),
outages AS (
    SELECT gateway_serial, min(local_ts) AS start_ts, max(local_ts) AS end_ts, count(*) AS readings,
           last(next_ts ORDER BY local_ts) AS restored_ts
    FROM numbered WHERE dead GROUP BY gateway_serial, live_so_far)"""

OUTAGE_EPISODES = f"""
WITH {_OUTAGES_CTE} SELECT *, {minutes_between('start_ts', 'restored_ts')} AS outage_minutes FROM outages
"""

TRANSFORMER_UPTIME = f"""
SELECT gateway_serial, CAST(local_ts AS DATE) AS local_date, sum(lasted) AS observed_minutes,
       sum(if({IS_DEAD}, 0, lasted)) AS live_minutes, live_minutes / nullif(observed_minutes, 0) * 100 AS uptime_pct
FROM (SELECT *, {DURATION_MINUTES} AS lasted FROM serving_readings) GROUP BY 1, 2
"""

SHARED_OUTAGE_GROUPS = f"""
WITH RECURSIVE {_OUTAGES_CTE},
slots AS (
    SELECT DISTINCT gateway_serial, company_id, time_bucket(INTERVAL 15 MINUTE, start_ts) AS slot
    FROM outages JOIN gateways USING (gateway_serial) WHERE readings >= 2),
linked AS (
    SELECT a.gateway_serial, b.gateway_serial AS other FROM slots a JOIN slots b USING (company_id, slot)
    WHERE a.gateway_serial <> b.gateway_serial GROUP BY ALL HAVING count(*) >= 2),
reached AS (
    SELECT DISTINCT gateway_serial, gateway_serial AS other FROM serving_readings
    UNION
    SELECT reached.gateway_serial, linked.other FROM reached JOIN linked ON linked.gateway_serial = reached.other)
SELECT gateway_serial, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.gateway_serial = reached.gateway_serial) AS links
FROM reached GROUP BY gateway_serial
"""

POWER_QUALITY_DAILY = f"""
WITH live AS (
    SELECT gateway_serial, CAST(local_ts AS DATE) AS local_date, {render_each(f"abs({finite('@')}) AS @", VOLTAGES)},
           {finite('frequency')} AS hertz, [{render_each(finite('@'), CURRENT_DISTORTIONS)}] AS thd
    FROM serving_readings WHERE NOT {IS_DEAD})
SELECT gateway_serial, local_date, count(*) AS readings,
       count(*) FILTER ({render_each('@ = 0', VOLTAGES, ' OR ')}) AS phase_lost,
       count(*) FILTER ({render_each('@ > 0 AND @ < 216', VOLTAGES, ' OR ')}) AS under_voltage,
       count(*) FILTER ({render_each('@ > 244', VOLTAGES, ' OR ')}) AS over_voltage,
       count(*) FILTER (hertz < 49.5 OR hertz > 50.5) AS off_frequency,
       list_avg(flatten(list(thd))) AS mean_thd, list_max(flatten(list(thd))) AS max_thd
FROM live GROUP BY ALL
"""

UNBALANCE_COMPARISON = f"""
WITH measured AS (
    SELECT gateway_serial, CAST(local_ts AS DATE) AS local_date, {TWO_SIDED_UNBALANCE} AS two_sided,
           (greatest({_VOLTAGE_COLUMNS}) - {MEAN_VOLTAGE}) / {MEAN_VOLTAGE} * 100 AS upper
    FROM serving_readings WHERE {HAS_FINITE_VOLTAGES} AND least({_VOLTAGE_COLUMNS}) >= 0 AND NOT {IS_DEAD})
SELECT gateway_serial, local_date, count(*) AS readings, {render_each('avg(@) AS mean_@', ['upper', 'two_sided'])},
       {render_each('count(*) FILTER (round(@, 6) > 3) AS @_breaches', ['upper', 'two_sided'])}
FROM measured GROUP BY ALL
"""

VOLTAGE_DROP_MODEL = f"""
WITH phases AS (
    SELECT gateway_serial, unnest(['a', 'b', 'c']) AS phase, unnest([{_VOLTAGE_COLUMNS}]) AS volts,
           unnest([{', '.join(CURRENTS)}]) AS amps
    FROM serving_readings)
SELECT gateway_serial, phase, count(*) AS readings, regr_intercept(volts, amps) AS no_load_volts,
       regr_slope(volts, amps) AS volts_per_amp, if(count(DISTINCT volts) > 1, regr_r2(volts, amps), NULL) AS r_squared
FROM phases WHERE volts BETWEEN 100 AND 300 AND isfinite(amps) AND amps > 0
GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT amps) > 1
"""

READING_GAPS = f"""
WITH gaps AS (
    SELECT gateway_serial, lag(local_ts) OVER {SERIES_WINDOW} AS gap_start, local_ts AS gap_end FROM serving_readings
    QUALIFY gap_end > gap_start + INTERVAL 15 MINUTE),
offered AS (SELECT DISTINCT gateway_serial AS serial, {local('ts')} AS local_ts FROM lake_readings)
SELECT gaps.*, {minutes_between('gap_start', 'gap_end')} AS gap_minutes, count(local_ts) AS recoverable
FROM gaps LEFT JOIN offered ON serial = gateway_serial AND local_ts > gap_start AND local_ts < gap_end
GROUP BY ALL
"""

STUCK_METER_RUNS = f"""
WITH marked AS (
    SELECT *, if({render_each(f'@ = lag(@) OVER {SERIES_WINDOW}', VOLTAGES, ' AND ')}, 0, 1) AS opens FROM serving_readings),
numbered AS (SELECT *, sum(opens) OVER {SERIES_WINDOW} AS run FROM marked)
SELECT gateway_serial, min(local_ts) AS start_ts, max(local_ts) AS end_ts, count(*) AS readings, {_VOLTAGE_COLUMNS}
FROM numbered WHERE {HAS_FINITE_VOLTAGES} AND NOT {IS_DEAD} GROUP BY gateway_serial, run, {_VOLTAGE_COLUMNS} HAVING count(*) >= 4
"""

LAKE_SERVING_RECONCILIATION = f"""
WITH first_copies AS (
    SELECT gateway_serial, {local('ts')} AS local_ts, [{render_each(magnitude('@'), VOLTAGES)}] AS in_lake
    FROM lake_readings WHERE gateway_serial IS NOT NULL AND ts IS NOT NULL
    QUALIFY reading_id = min(reading_id) OVER (PARTITION BY gateway_serial, ts)),
stored_rows AS (
    SELECT gateway_serial, local_ts, [{render_each(magnitude('@'), VOLTAGES)}] AS in_serving FROM serving_readings)
SELECT gateway_serial, CAST(local_ts AS DATE) AS local_date,
       count(*) FILTER (in_lake = in_serving) AS same_voltages,
       count(*) FILTER (in_lake <> in_serving) AS other_voltages,
       count(*) FILTER (in_serving IS NULL) AS lake_only, count(*) FILTER (in_lake IS NULL) AS serving_only
FROM first_copies FULL JOIN stored_rows USING (gateway_serial, local_ts) GROUP BY ALL
"""

_NONZERO_VOLTAGES = render_each(f"nullif({magnitude('@')}, 0)", VOLTAGES)

VOLTAGE_EXCURSIONS = f"""
WITH judged AS (
    SELECT gateway_serial, local_ts, least({_NONZERO_VOLTAGES}) AS lowest, greatest({_NONZERO_VOLTAGES}) AS highest,
           CASE WHEN lowest < 216 THEN 'under' WHEN highest > 244 THEN 'over' END AS kind
    FROM serving_readings),
marked AS (
    SELECT *, if(kind = lag(kind) OVER {SERIES_WINDOW}
                 AND local_ts <= lag(local_ts) OVER {SERIES_WINDOW} + INTERVAL 15 MINUTE, 0, 1) AS opens
    FROM judged),
numbered AS (SELECT *, sum(opens) OVER {SERIES_WINDOW} AS run FROM marked WHERE kind IS NOT NULL)
SELECT gateway_serial, min(local_ts) AS start_ts, max(local_ts) AS end_ts, kind, count(*) AS readings,
       min(lowest) AS lowest_volts, max(highest) AS highest_volts
FROM numbered GROUP BY gateway_serial, run, kind
"""

SILENT_SITES = f"""
WITH heard AS (SELECT gateway_serial, max(timestamp_extracted) AS last_heard FROM lake_readings GROUP BY ALL)
SELECT gateway_serial, tier, last_heard,
       {minutes_between('last_heard', '(SELECT max(last_heard) FROM heard)')} AS silent_minutes
FROM sites LEFT JOIN heard USING (gateway_serial) WHERE coalesce(enabled, true) AND coalesce(silent_minutes > 60, true)
"""

REVERSED_SENSORS = f"""
SELECT gateway_serial, reading_date, phase, count(*) AS readings, count(*) FILTER (kw < 0) AS negative_readings
FROM (SELECT gateway_serial, CAST(timezone('UTC', ts) AS DATE) AS reading_date, unnest(['a', 'b', 'c']) AS phase,
             unnest([{', '.join(ACTIVE_POWERS)}]) AS kw
      FROM lake_readings WHERE gateway_serial IS NOT NULL AND ts IS NOT NULL)
WHERE isfinite(kw) AND kw <> 0 GROUP BY ALL HAVING negative_readings > readings / 2
"""

REPORTING_INTERVALS = f"""
WITH counted AS (
    SELECT gateway_serial, avg(step) AS seconds, count(*) AS n
    FROM (SELECT gateway_serial, epoch(local_ts - lag(local_ts) OVER {SERIES_WINDOW}) AS step FROM serving_readings)
    WHERE step IS NOT NULL GROUP BY gateway_serial, round(step))
SELECT gateway_serial, first(seconds ORDER BY n DESC, seconds) AS interval_seconds,
       CAST(sum(n) AS BIGINT) AS steps, max(n) AS regular_steps, interval_seconds / 600 AS energy_factor
FROM counted GROUP BY gateway_serial
"""
