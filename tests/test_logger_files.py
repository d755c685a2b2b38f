"""Tests for parsing, syncing and loading logger files. The malformed files are synthetic."""

import itertools
import os
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterflow.jobs import file_sync
from meterflow.jobs.file_path import run_file_pipeline
from meterflow.jobs.file_sync import sync_file_contents, sync_folders
from meterflow.jobs.publishing import metric_table, publish_logger_metrics
from meterflow.operators.logger_csv import (
    LoggerDialect,
    audit_files,
    parse_lines,
    scan_readings,
)
from meterflow.operators.repair import compute_repair_changes
from meterflow.operators.sites import match_file_names
from meterflow.schemas import VOLTAGES, columns_ddl
from meterflow.sources.folders import read_folder
from meterflow.sources.inputs import Pace
from meterflow.sources.serving import ServingTable
from meterflow.streaming.logger_load import QuarantineTable, start_logger_load
from tests.builders import ZERO_VOLTAGES, at, local, serving_row, table
from tests.comparison import assert_rows_equal


def files(spark, contents: dict):
    return table(
        spark, "logger_files", [(path, at(0), body) for path, body in contents.items()]
    )


def test_each_file_is_parsed_with_its_own_header(spark):
    contents = {
        "AN1.csv": "\ufeffDate,V2,Time,V1,V1\r\n\r\nx,2,2025-01-15 08:00:00,1,9,more\r\nx,2\r\nx,ERR,03/20/2025 08:00",
        "x/KD2_b.csv": '\n"Note","time","V1","v2"\n"a, ""b"", c","2025-03-09T02:30:00-0500"," 7 ","8"\n',
    }
    assert_rows_equal(
        scan_readings(files(spark, contents)).select(
            "gateway_serial", "row_no", "local_ts", *VOLTAGES
        ),
        [
            ("AN1", 1, datetime(2025, 1, 15, 14), 1.0, 2.0, None),
            ("AN1", 3, datetime(2025, 3, 20, 13), None, None, None),
            ("KD2", 1, datetime(2025, 3, 9, 8, 30), 7.0, None, None),
        ],
    )


def test_rejects_nonexistent_and_ambiguous_dst_times(spark):
    cases = {
        "2025-03-09 01:59:59": None,
        "2025-03-09 02:00:00": "clock_change_time",
        "2025-03-09 03:00:00": None,
        "2025-11-02 00:59:59": None,
        "11/02/2025 01:00": "clock_change_time",
        "2025-11-02 01:59:59": "clock_change_time",
        "2025-11-02 02:00:00": None,
        "2025-11-02T01:30:00-0400": None,
        "2025-02-30 00:00:00": "bad_time",
        "2025-2-3 00:00:00": "bad_time",
        "2025-02-03": "bad_time",
    }
    lines_df = parse_lines(files(spark, {"AN1.csv": "\n".join(["Time", *cases])}))
    assert_rows_equal(
        lines_df.select("row_no", "reject_reason"), list(enumerate(cases.values(), 1))
    )


def test_audit_reports_every_file(spark):
    contents = {
        "AN1.CSV": "Time",
        "an1.csv": "Time",
        "AN2.csv": None,
        "AN3.csv": "\ufeff\r\n",
        "AN4.csv": "Logged,V1\n1,2",
        "AN5.csv": "Time,V1,V1,I1",
        "AN6.csv": "Time\nTime\n2025-03-09 02:30:00\n2025-03-09 04:30:00\n",
    }
    reject_reasons = [
        "not_csv",
        "no_serial",
        "unreadable",
        "unreadable",
        "no_time_header",
    ]
    expected = [
        (path, outcome, *[None] * 5) for path, outcome in zip(contents, reject_reasons)
    ]
    expected += [("AN5.csv", "ok", 2, 0, 0, 0, 0), ("AN6.csv", "ok", 0, 3, 1, 1, 1)]
    assert_rows_equal(audit_files(files(spark, contents)), expected)


def test_reads_folder_with_custom_dialect(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "AN1 é.csv").write_text("When,Ua\n2025-06-01 12:00:00,231\n")
    dialect = LoggerDialect(
        {"V1": "volts", "Ua": "volts"}, ["When"], "Europe/Paris", "UTC"
    )
    readings_df = scan_readings(read_folder(spark, str(tmp_path)), dialect)
    assert_rows_equal(
        readings_df, [("a b/AN1 é.csv", 1, "AN1", datetime(2025, 6, 1, 10), 231.0)]
    )


def test_repair_matches_applying_lines_sequentially(spark):
    measures = [*VOLTAGES, "frequency"]
    absent = object()
    no_voltage_patterns = [
        (0, 0, 0, 1),
        (0, 0, 0, absent),
        (0, 0, absent, 1),
        (absent, absent, absent, 1),
    ]
    patterns = [*no_voltage_patterns, (1, 1, 1, absent), (0, None, 0, None)]
    initial_rows = [
        None,
        (0.0, 0.0, 0.0, 9.0),
        (9.0, 9.0, 9.0, 9.0),
        (0.0, None, 0.0, 9.0),
    ]
    sequences = [
        sequence
        for length in (1, 2, 3)
        for sequence in itertools.product(patterns, repeat=length)
    ]
    stored_rows, lines, expected = [], [], []
    for case_no, (row, sequence) in enumerate(
        itertools.product(initial_rows, sequences)
    ):
        key = ("AN1", local(case_no))
        change_type = "update" if row else "insert"
        changed = False
        if row:
            stored_rows.append((*key, *row))
        for line_no, pattern in enumerate(sequence, 1):
            values = [
                None if cell in (None, absent) else float(cell * line_no)
                for cell in pattern
            ]
            lines.append(
                (*key, line_no, values, [cell is not absent for cell in pattern])
            )
            if row is None or row[:3] == (0, 0, 0):
                row = tuple(
                    old if cell is absent else new
                    for cell, new, old in zip(pattern, values, row or [None] * 4)
                )
                changed = True
        if changed:
            expected.append((*key, *row, change_type))
    random.Random(1).shuffle(lines)
    key_schema = "gateway_serial string, local_ts timestamp_ntz"
    changes_df = compute_repair_changes(
        table(spark, f"{key_schema}, {columns_ddl(measures, 'double')}", stored_rows),
        table(
            spark,
            f"{key_schema}, n int, values array<double>, supplied array<boolean>",
            lines,
        ),
        measures,
        ["n"],
    )
    assert_rows_equal(changes_df, expected)


def test_streaming_load_resumes_across_restarts(spark, tmp_path):
    serving = ServingTable(spark, str(tmp_path / "serving"))
    serving.adopt(
        table(
            spark,
            "serving_readings",
            [serving_row(0, **ZERO_VOLTAGES, frequency=49.0), serving_row(1)],
        )
    )
    gateways_df = table(spark, "gateways", [("AN1", "T1", 100.0, "co")])
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_load(name, body):
        (landing_dir / name).write_text(body)
        os.utime(landing_dir / name, (1e9 + len(os.listdir(landing_dir)),) * 2)
        paths = (
            str(landing_dir),
            serving.path,
            str(tmp_path / "quarantine"),
            str(tmp_path / "checkpoint"),
        )
        start_logger_load(spark, gateways_df, *paths).awaitTermination()

    lines = [
        "Time,V1,V2,V3",
        "03/05/2025 07:00,0,0,0",
        "03/05/2025 07:01,1,1,1",
        "03/05/2025 07:02,0,0,0",
    ]
    write_and_load("AN1-a.csv", "\n".join([*lines, "soon,1,1,1"]))
    write_and_load("AN1-b.csv", "Time,V1\n03/05/2025 07:00,2\n03/05/2025 07:02,2")
    write_and_load("notes.csv", "Time,V1\n03/05/2025 07:00,3")
    assert_rows_equal(
        serving.read().select(
            "local_ts",
            "origin",
            "repaired",
            "company_id",
            VOLTAGES[0],
            "frequency",
            "local_year",
        ),
        [
            (local(0), "stored", True, "co", 2.0, 49.0, 2025),
            (local(1), "stored", False, None, 220.0, None, None),
            (local(2), "logger", False, "co", 2.0, None, 2025),
        ],
    )
    quarantine_df = QuarantineTable(spark, str(tmp_path / "quarantine")).read()
    expected = [
        ("AN1-a.csv", 4, "bad_time", "AN1", "soon,1,1,1"),
        ("notes.csv", -1, "no_serial", None, None),
    ]
    assert_rows_equal(quarantine_df, expected)


def write_files(
    folder: Path, contents: dict[str, str], mtime_offsets: list[int] | None = None
) -> None:
    for (name, body), mtime_offset in zip(
        contents.items(), mtime_offsets or itertools.repeat(0)
    ):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(body)
        os.utime(folder / name, (1e9 + mtime_offset,) * 2)


def run_logger_load(
    spark, landing_dir: Path, work_dir: Path, trigger: Pace = Pace()
) -> tuple:
    paths = [str(work_dir / name) for name in ("serving", "quarantine", "checkpoint")]
    start_logger_load(
        spark, table(spark, "gateways", []), str(landing_dir), *paths, trigger
    ).awaitTermination()
    return ServingTable(spark, paths[0]).read(), QuarantineTable(spark, paths[1]).read()


def test_empty_and_hidden_files_are_synced_then_loaded_or_quarantined(spark, tmp_path):
    names = ["AN1-ok.csv", "_old/AN1-y.csv", "_AN1-x.csv", ".AN1-z.csv"]
    contents = {
        name: f"Time,V1\n03/05/2025 07:0{minute},1" for minute, name in enumerate(names)
    } | {"AN1-empty.csv": ""}
    write_files(tmp_path / "remote", contents)
    sites_df = table(spark, "sites", [("AN1", 1, None, "CRITICAL", True)])
    assert sync_folders(
        sites_df, "CRITICAL", f"{tmp_path}/remote", f"{tmp_path}/landing"
    ).actions == {"copied": 5}
    serving_df, quarantine_df = run_logger_load(spark, tmp_path / "landing", tmp_path)
    assert_rows_equal(serving_df.select("local_ts"), [(local(0),), (local(1),)])
    expected_rejects = [
        ("_AN1-x.csv", "no_serial"),
        (".AN1-z.csv", "no_serial"),
        ("AN1-empty.csv", "unreadable"),
    ]
    assert_rows_equal(
        quarantine_df.select("file_path", "reject_reason"), expected_rejects
    )


@pytest.mark.parametrize(
    "pace, steps", [(Pace(), 1), (Pace(max_files=1), 3), (Pace(max_bytes=60), 2)]
)
def test_duplicate_key_resolution_is_independent_of_batch_size(
    spark, tmp_path, monkeypatch, pace, steps
):
    lines = {
        "AN1-b.csv": "07:00,2\n03/05/2025 07:01,2",
        "AN1-a.csv": "07:00,1",
        "AN1-c.csv": "07:01,3",
    }
    write_files(
        tmp_path / "remote",
        {name: f"Time,V1\n03/05/2025 {line}" for name, line in lines.items()},
        [5, 5, 4],
    )
    sync_folders(
        table(spark, "sites", []), None, f"{tmp_path}/remote", f"{tmp_path}/landing"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ServingTable, "append", lambda *_: 1 / 0)
        run_logger_load(spark, tmp_path / "landing", tmp_path, pace)
    serving_df, _ = run_logger_load(spark, tmp_path / "landing", tmp_path, pace)
    assert_rows_equal(
        serving_df.select("local_ts", VOLTAGES[0]), [(local(0), 1.0), (local(1), 3.0)]
    )
    assert ServingTable(spark, f"{tmp_path}/serving").batch_count() == steps


def test_late_arriving_file_updates_daily_summary(spark, tmp_path):
    dimensions = {"sites": ("AN1", 1, None, "NON_CRITICAL"), "gateways": ("AN1", "T1")}
    dimensions["alarm_rules"] = ("high", "VoltagePhase_A", None, 240.0)
    dimension_dfs = [table(spark, name, [row]) for name, row in dimensions.items()]
    locations = (
        f"{tmp_path}/remote",
        f"{tmp_path}/landing",
        ServingTable(spark, f"{tmp_path}/serving"),
        str(tmp_path),
    )
    runs = [
        ("07:00,250\n03/05/2025 07:05,260", (2, 2, at(0), at(5), 260.0)),
        ("07:06,220", (1, 1, at(0), at(0), 250.0)),
    ]
    for run_no, (lines, expected_stats) in enumerate(runs):
        write_files(
            tmp_path / "remote", {f"AN1-{run_no}.csv": f"Time,V1\n03/05/2025 {lines}"}
        )
        assert_rows_equal(
            run_file_pipeline(*dimension_dfs, *locations),
            [("high", "AN1", at(0).date(), *expected_stats)],
        )


def test_different_file_of_same_size_is_not_reported_as_copied(
    spark, tmp_path, monkeypatch
):
    original_copy = file_sync._copy
    monkeypatch.setattr(
        file_sync,
        "_copy",
        lambda *args: write_files(tmp_path, {"AN1.csv": "abc"}) or original_copy(*args),
    )
    pending_df = table(spark, "file_name string, body string", [("AN1.csv", "xyz")])
    assert sync_file_contents(
        pending_df, table(spark, "sites", []), None, str(tmp_path)
    ).actions == {"skipped": 1}


def test_match_file_names_agrees_with_brute_force(spark):
    rng = random.Random(3)

    def random_strings(count, max_length):
        return sorted(
            {
                "".join(rng.choices("Aa1é🔌", k=rng.randint(2, max_length)))
                for _ in range(count)
            }
        )

    serials = rng.sample(random_strings(60, 5), 25)
    names = ["", *random_strings(300, 9)]
    sites_df = table(
        spark, "sites", [(serial, order) for order, serial in enumerate(serials)]
    )
    expected = [
        (name, matched)
        for name in names
        if (matched := next((s for s in serials if s in name), None))
    ]
    assert_rows_equal(
        match_file_names(
            table(spark, "file_name string", [(name,) for name in names]), sites_df
        ),
        expected,
    )


def test_sync_preserves_bytes_and_copies_each_file_once(spark, tmp_path):
    remote_dir = tmp_path / "re mote"
    landing_dir = tmp_path / "land ing"
    (remote_dir / "sub").mkdir(parents=True)
    landing_dir.mkdir()
    contents = {
        "sub/relevé 100% AN1.csv": b"\xff\r\n",
        "AN1.csv.gz": b"plain",
        "AN1-old.csv": b"new",
        "AN2.csv": b"x",
    }
    for name, content in contents.items():
        (remote_dir / name).write_bytes(content)
    (landing_dir / "AN1-old.csv").write_bytes(b"old")
    sites_df = table(
        spark,
        "sites",
        [("AN1", 1, None, "CRITICAL", None), ("AN2", 2, None, "CRITICAL", False)],
    )

    first_sync = sync_folders(sites_df, "CRITICAL", str(remote_dir), str(landing_dir))
    assert (first_sync.site_count, first_sync.actions) == (
        1,
        {"copied": 2, "skipped": 1},
    )
    assert [(landing_dir / name).read_bytes() for name in list(contents)[:3]] == [
        b"\xff\r\n",
        b"plain",
        b"old",
    ]
    assert sync_folders(
        sites_df, "CRITICAL", str(remote_dir), str(landing_dir)
    ).actions == {"skipped": 1}
    assert (
        sync_folders(
            sites_df, "NON_CRITICAL", str(remote_dir), str(landing_dir)
        ).actions
        == {}
    )
    assert sync_folders(sites_df, None, str(remote_dir), str(landing_dir)).actions == {
        "copied": 1,
        "skipped": 1,
    }
    assert all(
        (remote_dir / name).read_bytes() == content
        for name, content in contents.items()
    )


def test_failed_copy_is_retried_on_next_sync(spark, tmp_path):
    sites_df = table(spark, "sites", [("AN1", 1, None, "CRITICAL", True)])
    landing_dir = str(tmp_path / "landing")

    def sync(body):
        pending_df = table(
            spark,
            "file_name string, body string",
            [("AN1.csv", body), ("../AN1.csv", "x")],
        )
        return sync_file_contents(pending_df, sites_df, "CRITICAL", landing_dir).actions

    assert [sync(None), sync(""), sync("")] == [
        {"failed": 2},
        {"copied": 1, "failed": 1},
        {"failed": 1},
    ]
    assert not (tmp_path / "AN1.csv").exists()


def test_no_file_is_published_twice(spark, tmp_path):
    sites_df = table(spark, "sites", [("AN1", 1, None, "NON_CRITICAL")])
    metrics = metric_table(spark, str(tmp_path))
    contents = {"AN1-a.csv": "Time,V1,V2\n03/05/2025 07:00,3,3\n03/05/2025 07:01,3,"}
    publish_logger_metrics(files(spark, contents), sites_df, metrics)
    publish_logger_metrics(
        files(spark, {**contents, "AN1-b.csv": "Time\n03/05/2025 07:00"}),
        sites_df,
        metrics,
    )
    points_df = (
        metrics.read()
        .groupBy("file_path", "ts")
        .agg(F.sort_array(F.collect_list("metric_value")))
    )
    assert_rows_equal(
        points_df,
        [("AN1-a.csv", at(0), [0.0, 3.0, 3.0, 100.0]), ("AN1-b.csv", at(0), [0.0] * 4)],
    )
