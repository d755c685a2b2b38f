"""Edge-case tests for the reports, using datasets small enough to verify by hand."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from meterflow.analytics import (
    data_health,
    energy,
    load,
    models,
    outages,
    overload,
    supply_quality,
)
from meterflow.operators import alarms, job_logs
from meterflow.operators.messages import profile_keys
from meterflow.schemas import (
    ACTIVE_POWERS,
    CURRENT_DISTORTIONS,
    CURRENTS,
    POWER_FACTORS,
    ENERGY_REGISTER,
    VOLTAGES,
    columns_ddl,
)
from meterflow.sources.inputs import read_table
from tests.builders import (
    ZERO_VOLTAGES,
    NAN,
    SAMPLE_READING,
    REGISTRY,
    at,
    lake_row,
    local,
    make_message_rows,
    serving_row,
    table,
)
from tests.comparison import assert_rows_equal

DAY, NEXT_DAY = date(2025, 3, 5), date(2025, 3, 6)
MIDNIGHT = 660


@pytest.fixture
def serving(spark):
    return lambda rows: table(spark, "serving_readings", list(rows))


def drawing(minutes: float, kw: float) -> dict:
    """Build a serving row with a load of `kw` and a power factor of 1."""
    return serving_row(
        minutes,
        **dict(zip(ACTIVE_POWERS, [-kw, None, NAN])),
        **dict.fromkeys(POWER_FACTORS, 1.0),
    )


def volts(minutes: float, *phases: float | None, **values) -> dict:
    return serving_row(minutes, **dict(zip(VOLTAGES, phases)), **values)


def with_gateway_serial(serial: str, row: dict) -> dict:
    return {**row, "gateway_serial": serial}


def test_daily_energy_handles_gaps_register_resets_and_midnight(serving):
    registers = [(0, 100.0), (10, NAN), (300, 130.0), (310, 2.0), (MIDNIGHT, 9.0)]
    daily_df = energy.daily_energy(
        serving(
            serving_row(minutes, **{ENERGY_REGISTER: kwh}) for minutes, kwh in registers
        )
    )
    assert_rows_equal(
        daily_df, [("AN1", DAY, 2, 1, 30.0), ("AN1", NEXT_DAY, 1, 0, 7.0)]
    )


def test_demand_window_excludes_reading_exactly_30_minutes_earlier(serving):
    rows = [
        drawing(MIDNIGHT - 30, 90.0),
        drawing(MIDNIGHT - 29, 30.0),
        drawing(MIDNIGHT, 10.0),
    ]
    expected = [
        ("AN1", DAY, 90.0, local(MIDNIGHT - 30), 1),
        ("AN1", NEXT_DAY, 20.0, local(MIDNIGHT), 2),
    ]
    assert_rows_equal(load.daily_maximum_demand(serving(rows)), expected)


def test_resampling_interpolates_only_gaps_up_to_30_minutes(serving):
    resampled_df = load.resample_load(
        serving(
            [drawing(45, 0.0), drawing(75, 30.0), drawing(110, 7.0), drawing(111, 9.0)]
        )
    )
    expected = [(50, 5.0, True), (60, 15.0, True), (70, 25.0, True), (110, 7.0, False)]
    assert_rows_equal(
        resampled_df,
        [
            ("AN1", local(minutes), kw, interpolated)
            for minutes, kw, interpolated in expected
        ],
    )


def test_overload_is_strictly_above_rating_and_ends_at_missed_reading(spark, serving):
    gateways_df = table(spark, "gateways", [("AN1", "T1", 100.0)])
    readings_df = serving(
        drawing(*row) for row in [(40, 100.0), (50, 110.0), (65, 130.0), (81, 150.0)]
    )
    expected = [
        ("AN1", local(50), local(65), 2, 130.0, 120.0),
        ("AN1", local(81), local(81), 1, 150.0, 150.0),
    ]
    assert_rows_equal(overload.find_overloads(readings_df, gateways_df), expected)
    assert_rows_equal(
        overload.compute_overload_minutes(readings_df, gateways_df),
        [("AN1", DAY, 30.0, 30.0)],
    )


def test_outage_spans_gaps_until_voltages_are_not_all_zero(serving):
    voltages_with_null = {**ZERO_VOLTAGES, VOLTAGES[0]: None}
    readings_df = serving(
        [
            *(serving_row(minutes, **ZERO_VOLTAGES) for minutes in (0, 200, 210)),
            serving_row(200.5, **voltages_with_null),
        ]
    )
    expected = [
        (local(0), local(200), 2, local(200.5), 200.5),
        (local(210), local(210), 1, None, None),
    ]
    assert_rows_equal(
        outages.find_outages(readings_df).drop("gateway_serial"), expected
    )
    assert_rows_equal(
        outages.daily_uptime(readings_df), [("AN1", DAY, 25.0, 9.5, 38.0)]
    )


def test_feeder_groups_are_transitive_within_a_company(spark, serving):
    outage_hours = {
        "A": [1, 2],
        "B": [1, 2, 3, 4],
        "C": [3, 4],
        "D": [1, 5],
        "E": [1, 2],
    }
    rows = [
        serving_row(
            60 * hour + minute,
            gateway_serial=serial,
            **(ZERO_VOLTAGES if minute < 2 else {}),
        )
        for serial in outage_hours
        for hour in outage_hours[serial]
        for minute in range(3)
    ]
    gateways_df = table(
        spark,
        "gateways",
        [
            (serial, "T", 1.0, "other" if serial == "E" else "one")
            for serial in outage_hours
        ],
    )
    expected = [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
        ("D", "D", 1, 0),
        ("E", "E", 1, 0),
    ]
    assert_rows_equal(outages.infer_feeder_groups(serving(rows), gateways_df), expected)


def test_only_distinct_timestamps_strictly_inside_a_gap_are_recoverable(spark, serving):
    lake_df = table(
        spark,
        "lake_readings",
        [*map(lake_row, range(9), [-5, 5, 15, 16, 16, 130, 200, 201, None])],
    )
    gaps_df = data_health.find_gaps(serving(map(serving_row, [0, 15, 200])), lake_df)
    assert_rows_equal(gaps_df, [("AN1", local(15), local(200), 185.0, 2)])


def test_alarm_state_changes_around_an_empty_window(spark):
    values = [(0, 2.9), (4.99, 3.1), (5, 4.0), (10, 4.0), (15, NAN), (20, 4.0)]
    samples_df = table(
        spark,
        "metric_samples",
        [("m", "AN1", at(minutes), value) for minutes, value in values],
    )
    changes_df = alarms.find_state_changes(
        alarms.evaluate_alarms(
            samples_df, table(spark, "alarm_rules", [("rule", "m", "AN1", 3.0)])
        )
    )
    expected = [
        (0, alarms.OK),
        (5, alarms.ALARM),
        (15, alarms.NO_DATA),
        (20, alarms.ALARM),
        (25, alarms.NO_DATA),
    ]
    assert_rows_equal(
        changes_df.select("window_start", "alarm_state"),
        [(at(minutes), state) for minutes, state in expected],
    )


def test_only_exact_non_critical_tier_gets_daily_alerts_by_local_day(spark):
    means = [(0, 4.0), (5, 3.0000004), (10, 6.0), (MIDNIGHT, 5.0)]
    rows = [("m", "A", at(minutes), mean) for minutes, mean in means] + [
        ("m", serial, at(1), 7.0) for serial in "BC"
    ]
    evaluated_df = alarms.evaluate_alarms(
        table(spark, "metric_samples", rows),
        table(spark, "alarm_rules", [("r", "m", None, 3.0)]),
    )
    sites_df = table(
        spark,
        "sites",
        [("A", 1, None, "NON_CRITICAL", False), ("B", 2, None, "non_critical", True)],
    )
    assert_rows_equal(
        alarms.build_alerts_by_tier(evaluated_df, sites_df),
        [
            ("r", "A", "daily", DAY, at(0), at(10), 2, 6.0),
            ("r", "A", "daily", NEXT_DAY, at(MIDNIGHT), at(MIDNIGHT), 1, 5.0),
            *(("r", serial, "immediate", DAY, at(0), at(0), 1, 7.0) for serial in "BC"),
        ],
    )


def test_rule_audit_assigns_first_matching_verdict(spark):
    samples_df = table(
        spark,
        "metric_samples",
        [("m", "A", at(0), 3.0), ("m", "B", at(0), 4.0), ("n", None, at(0), 9.0)],
    )
    rules = [
        ("misspelt", "M", None, 0.0),
        ("idle", "n", None, 0.0),
        ("level", "m", "A", 3.0),
        ("low", "m", None, 2.0),
    ]
    assert_rows_equal(
        alarms.audit_rules(
            samples_df, table(spark, "alarm_rules", [*rules, ("fleet", "m", None, 3.0)])
        ),
        [
            ("misspelt", 0, 0, 0, "unknown_metric"),
            ("idle", 0, 0, 0, "no_data"),
            ("level", 1, 1, 0, "never"),
            ("low", 2, 2, 2, "always"),
            ("fleet", 2, 2, 1, "sometimes"),
        ],
    )


def test_log_entry_with_exact_error_tag_counts_as_one_error(spark):
    entries = [
        (0, "a [ERROR] b [ERROR]"),
        (0, "a [ERROR] b [ERROR]"),
        (0.99, None),
        (1, "[error]"),
        (3, "ERROR"),
    ]
    error_counts_df = job_logs.count_errors_per_minute(
        table(
            spark,
            "job_logs",
            [("j", at(minutes), None, text) for minutes, text in entries],
        )
    )
    assert_rows_equal(
        error_counts_df,
        [
            ("j", at(0), 3, 2, "ALARM"),
            ("j", at(1), 1, 0, "OK"),
            ("j", at(3), 1, 0, "OK"),
        ],
    )


def test_runs_are_grouped_by_start_hour_and_only_completed_runs_have_durations(spark):
    entries = [
        (59, "a", "START"),
        (61, "a", "END"),
        (0, "b", "END"),
        (0.5, "b", "[ERROR]"),
        (5, None, "[ERROR]"),
    ]
    entries += [(60, "c", None), (70, "c", "END ")]
    hourly_df = job_logs.summarise_run_health(
        table(
            spark, "job_logs", [("j", at(minutes), *rest) for minutes, *rest in entries]
        )
    )
    assert_rows_equal(
        hourly_df,
        [("j", at(0), 2, 1, 0, 75.0, 120.0), ("j", at(60), 1, 0, 1, None, None)],
    )


def test_key_profile_min_and_max_use_only_json_numbers(spark):
    documents = [
        *(
            {**SAMPLE_READING, "hz": value}
            for value in (49, 49, 51.5, "99", None, True)
        ),
        {"hz": "x"},
        [1],
    ]
    profile_df = profile_keys(
        table(spark, "device_messages", make_message_rows(documents)), REGISTRY
    ).filter("flat_key = 'hz'")
    expected = [
        ("meter", "hz", 6, 1, 3, 1, 49.0, 51.5, "frequency"),
        ("(none)", "hz", 1, 0, 0, 1, None, None, None),
    ]
    assert_rows_equal(profile_df, expected)


def test_daily_load_picks_earliest_near_equal_peak_and_excludes_zero_voltage_rows(
    spark, serving
):
    readings_df = serving(
        [
            drawing(0, 30.0),
            drawing(10, 30.0000003),
            drawing(20, 0.0),
            {**drawing(30, 99.0), **ZERO_VOLTAGES},
        ]
    )
    expected = [("AN1", DAY, None, 3, 0.0, 30.0000003, 20.0000001, local(0))]
    assert_rows_equal(
        load.daily_load(readings_df, table(spark, "gateways", [])), expected
    )


def test_coincident_peak_breaks_ties_by_earliest_slot(spark, serving):
    loads = [
        ("A", 0, 10.0),
        ("A", 14, 30.0),
        ("A", 15, 5.0),
        ("B", 1, 5.0),
        ("B", 15, 20.0),
        ("C", 15, 99.0),
    ]
    gateways_df = table(
        spark,
        "gateways",
        [("A", "T", 1.0, "co"), ("B", "T", 1.0, "co"), ("C", "T", 1.0, None)],
    )
    peaks_df = load.find_coincident_peaks(
        serving(with_gateway_serial(serial, drawing(*row)) for serial, *row in loads),
        gateways_df,
    )
    assert_rows_equal(peaks_df, [("co", DAY, local(0), 25.0, 2, 40.0)])


def test_rollup_totals_match_at_every_level(spark, serving):
    registers = [
        ("A", 0, 1.0),
        ("A", 10, 4.0),
        ("B", 0, 9.0),
        ("B", 10, 2.0),
        ("C", 0, 0.0),
        ("C", 9, 5.0),
    ]
    readings_df = serving(
        with_gateway_serial(serial, serving_row(minutes, **{ENERGY_REGISTER: kwh}))
        for serial, minutes, kwh in registers
    )
    gateways_df = table(
        spark, "gateways", [("A", "T", 1.0, "co"), ("B", "T", 1.0, "co")]
    )
    expected = [
        ("asset", "co", "T", 2, 3.0),
        ("asset", "(none)", "(none)", 1, 5.0),
        ("fleet", "(all)", "(all)", 3, 8.0),
    ]
    expected += [
        ("company", "co", "(all)", 2, 3.0),
        ("company", "(none)", "(all)", 1, 5.0),
    ]
    assert_rows_equal(
        energy.monthly_energy_rollup(readings_df, gateways_df),
        [(date(2025, 3, 1), *row) for row in expected],
    )


def test_energy_cross_check_uses_only_short_intervals_with_non_decreasing_registers(
    serving,
):
    readings = [
        (0, 20.0, 0.0),
        (15, 60.0, 8.0),
        (31, 1.0, 9.0),
        (32, 1.0, None),
        (33, 1.0, 11.0),
        (34, 1.0, 2.0),
    ]
    readings += [(MIDNIGHT - 1, 0.0, 5.0), (MIDNIGHT, 0.0, 5.0)]
    daily_df = energy.cross_check_energy(
        serving(
            {**drawing(minutes, kw), ENERGY_REGISTER: kwh}
            for minutes, kw, kwh in readings
        )
    )
    assert_rows_equal(
        daily_df,
        [
            ("AN1", DAY, 1, 8.0, 10.0, 10.00002, 1.0, 1.25),
            ("AN1", NEXT_DAY, 1, *[0.0] * 4, None),
        ],
    )


def test_peak_loading_rank_breaks_ties_by_serial(spark, serving):
    loads = {"A": 50.0, "B": 50.0000001, "C": 60.0, "D": 99.0}
    gateways_df = table(
        spark,
        "gateways",
        [(serial, "T", 0.0 if serial == "D" else 100.0) for serial in loads],
    )
    ranked_df = overload.rank_by_peak_loading(
        serving(
            with_gateway_serial(serial, drawing(0, kw)) for serial, kw in loads.items()
        ),
        gateways_df,
        places=2,
    )
    assert_rows_equal(
        ranked_df, [(DAY, 1, "C", "T", 100.0, 60.0), (DAY, 2, "A", "T", 100.0, 50.0)]
    )


def test_supply_quality_bounds_are_inclusive(serving):
    distortions = dict(zip(CURRENT_DISTORTIONS, [1.0, NAN, 2.0]))
    rows = [
        volts(0, 216.0, -244.0, NAN, frequency=49.5, **distortions),
        volts(2, 0.0, 0.0, 0.0, frequency=0.0),
    ]
    rows.append(
        volts(1, 0.0, 215.9, 244.1, frequency=50.6, **{CURRENT_DISTORTIONS[0]: 6.0})
    )
    assert_rows_equal(
        supply_quality.daily_quality(serving(rows)),
        [("AN1", DAY, 2, 1, 1, 1, 1, 3.0, 6.0)],
    )


def test_single_phase_sag_breaches_only_two_sided_unbalance_limit(serving):
    phases = [
        (103.0, 103.0, 94.0),
        (100.0, 100.0, 100.0),
        (0.0, 0.0, 0.0),
        (-1.0, 9.0, 9.0),
        (None, 9.0, 1.0),
    ]
    daily_df = supply_quality.compare_unbalance(
        serving(volts(minutes, *row) for minutes, row in enumerate(phases))
    )
    assert_rows_equal(daily_df, [("AN1", DAY, 2, 1.5, 3.0, 0, 1)])


def test_voltage_drop_fit_requires_ten_rows_with_varying_current(serving):
    rows = [
        volts(n, 302.0 - 2 * n, 100.0, 230.0, **dict(zip(CURRENTS, [n, n, 5.0])))
        for n in map(float, range(11))
    ]
    expected = [("AN1", "a", 10, 302.0, -2.0, 1.0), ("AN1", "b", 10, 100.0, 0.0, None)]
    assert_rows_equal(
        supply_quality.fit_voltage_drop(
            serving([*rows, *(with_gateway_serial("few", row) for row in rows[:10])])
        ),
        expected,
    )


def test_meter_is_stuck_after_four_identical_nonzero_readings_regardless_of_gaps(
    serving,
):
    phase_a_voltages = [1.0] * 4 + [None] * 4 + [1.0] * 3 + [0.0] * 4
    stuck_df = data_health.find_stuck_meters(
        serving(
            volts(100 * n, voltage, 0.0, 0.0)
            for n, voltage in enumerate(phase_a_voltages)
        )
    )
    assert_rows_equal(stuck_df, [("AN1", local(0), local(300), 4, 1.0, 0.0, 0.0)])


def test_reconciliation_keeps_first_duplicate_and_compares_absolute_values(
    spark, serving
):
    lake_rows = [
        lake_row(1, 0, **ZERO_VOLTAGES),
        lake_row(2, 0),
        lake_row(3, 1),
        lake_row(4, 2),
        lake_row(5, 3),
        lake_row(6, None),
    ]
    serving_rows = [
        volts(0, None, NAN, 0.0),
        volts(1, -220.0),
        volts(2, 221.0),
        serving_row(MIDNIGHT),
    ]
    daily_df = data_health.reconcile_readings(
        table(spark, "lake_readings", lake_rows), serving(serving_rows)
    )
    assert_rows_equal(
        daily_df, [("AN1", DAY, 2, 1, 1, 0), ("AN1", NEXT_DAY, 0, 0, 0, 1)]
    )


def test_score_of_exactly_three_deviations_is_not_an_anomaly(spark, serving):
    history = [
        *map(drawing, range(5), [9.0, 9.0, 9.0, 13.0, 0.0]),
        *map(drawing, range(60, 63), [1.0, 2.0, 3.0]),
    ]
    loads = [(0, 16.0), (0, 3.0), (60, 2.0)]
    rows = [(seq, 0, "AN1", at(minutes), kw) for seq, (minutes, kw) in enumerate(loads)]
    schema = f"seq bigint, row_no int, gateway_serial string, ts timestamp, {columns_ddl(ACTIVE_POWERS, 'double')}"
    scores_df = models.score_anomalies(
        table(spark, schema, rows), models.train_baselines(serving(history))
    )
    expected = [(0, 10.0, 3.0, False), (1, 10.0, -3.5, True), (2, None, None, None)]
    assert_rows_equal(
        scores_df.select("seq", "expected_kw", "score", "is_anomaly"), expected
    )


def test_voltage_excursion_ignores_lost_phases_and_ends_when_type_changes(serving):
    rows = [
        volts(0, 216.0, 0.0, 244.0),
        volts(5, 200.0, 250.0, None),
        volts(20, 210.0),
        volts(25, 245.0),
    ]
    excursions_df = supply_quality.find_voltage_excursions(
        serving([*rows, volts(41, 245.0)])
    ).drop("gateway_serial")
    expected_overvoltages = [
        (local(minutes), local(minutes), "over", 1, 230.0, 245.0)
        for minutes in (25, 41)
    ]
    assert_rows_equal(
        excursions_df,
        [(local(5), local(20), "under", 2, 200.0, 250.0), *expected_overvoltages],
    )


def test_site_is_silent_after_more_than_an_hour_without_readings(spark):
    last_seen_minutes = {"A": 61, "B": 1, "C": 0, "off": 0}
    lake_rows = [
        with_gateway_serial(serial, lake_row(0, 0, timestamp_extracted=at(minutes)))
        for serial, minutes in last_seen_minutes.items()
    ]
    site_rows = [
        (serial, 0, None, None, False if serial == "off" else None)
        for serial in [*last_seen_minutes, "new"]
    ]
    silent_df = data_health.find_silent_sites(
        table(spark, "lake_readings", lake_rows), table(spark, "sites", site_rows)
    )
    assert_rows_equal(silent_df, [("C", None, at(0), 61.0), ("new", None, None, None)])


def test_sensor_is_reversed_if_majority_of_nonzero_readings_are_negative(spark):
    powers = [(-1.0, -1.0, -1.0), (1.0, 0.0, 1.0), (None, NAN, 1.0)]
    lake_df = table(
        spark,
        "lake_readings",
        [lake_row(0, 0, **dict(zip(ACTIVE_POWERS, row))) for row in powers],
    )
    assert_rows_equal(
        data_health.find_reversed_sensors(lake_df), [("AN1", DAY, "b", 1, 1)]
    )


def test_reporting_intervals_keep_fractional_seconds_and_break_ties_by_shortest(
    serving,
):
    seconds_by_serial = {
        "fast": [0, 0.4, 0.8, 60],
        "brisk": [0, 1.4, 2.8],
        "tied": [0, 600, 660],
        "once": [0],
    }
    readings_df = serving(
        with_gateway_serial(serial, serving_row(second / 60))
        for serial in seconds_by_serial
        for second in seconds_by_serial[serial]
    )
    expected = [("fast", 0.4, 3, 2), ("brisk", 1.4, 2, 2), ("tied", 60.0, 2, 1)]
    assert_rows_equal(
        data_health.infer_reporting_intervals(readings_df),
        [(*row, row[1] / 600) for row in expected],
    )


def test_reports_are_independent_of_time_slice_size(spark, data_root):
    table_names = {
        "serving": "serving_readings",
        "lake": "lake_readings",
        "gateways": "gateways",
    }
    input_dfs = {
        name: read_table(spark, str(data_root / "sf0.001"), table_name)
        for name, table_name in table_names.items()
    }
    reports = [
        data_health.find_gaps,
        energy.daily_energy,
        outages.daily_uptime,
        overload.find_overloads,
    ]

    def assert_slice_size_invariant(report) -> None:
        inputs = [
            input_dfs[name]
            for name in inspect.signature(report).parameters
            if name in input_dfs
        ]
        assert_rows_equal(report(*inputs, slice_seconds=420), report(*inputs))

    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_slice_size_invariant, reports))
