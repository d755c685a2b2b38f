"""End-to-end CLI tests checking that each command's output is valid input for the next."""

import pytest

from meterflow.cli import main
from meterflow.sources.serving import ServingTable
from tests.comparison import assert_rows_equal


def run_cli(command: str, **options) -> None:
    main([command, *(f"--{name}={value}" for name, value in options.items())])


def test_queries_are_listed_and_run_by_name(spark, data_root, tmp_path, capsys):
    run_cli("list")
    assert "transformer_metrics" in capsys.readouterr().out
    run_cli(
        "query",
        name="reading_count",
        data=data_root / "sf0.001",
        output=tmp_path / "count",
    )
    assert spark.read.parquet(str(tmp_path / "count")).first()["number_of_readings"] > 0
    with pytest.raises(SystemExit):
        run_cli("query", name="unknown", data=data_root)


def test_pipeline_commands_run_end_to_end(spark, data_root, tmp_path):
    def input_path(name):
        return data_root / "sf0.001" / f"{name}.parquet"

    serving_dir, ingested_dir, state_dir, remote_dir = (
        tmp_path / name for name in ("serving", "ingested", "state", "remote")
    )
    remote_dir.mkdir()
    (remote_dir / "AN700000000-logger1.csv").write_text(
        "Time,V1\n2025-04-01 08:00:00,230\n"
    )
    writer_options = {"gateways": input_path("gateways"), "serving": serving_dir}

    run_cli("adopt", readings=input_path("serving_readings"), serving=serving_dir)
    run_cli("pause", serving=serving_dir, state=state_dir)
    ingest_options = {"formats": input_path("message_formats"), "output": ingested_dir}
    run_cli(
        "ingest",
        **ingest_options,
        source=input_path("device_messages"),
        checkpoint=tmp_path / "c1",
    )
    run_cli("recover", **ingest_options)
    run_cli(
        "enrich",
        **writer_options,
        source=ingested_dir / "parsed",
        audit=tmp_path / "audit",
        checkpoint=tmp_path / "c2",
    )
    run_cli(
        "resume",
        serving=serving_dir,
        lake=ingested_dir / "lake/meter_readings",
        state=state_dir,
        snapshots=tmp_path / "snapshots",
    )
    landing_dir = tmp_path / "landing"
    run_cli(
        "sync-files", sites=input_path("sites"), remote=remote_dir, landing=landing_dir
    )
    run_cli(
        "load-files",
        **writer_options,
        landing=landing_dir,
        quarantine=tmp_path / "quarantine",
        checkpoint=tmp_path / "c3",
    )
    run_cli("replay", **writer_options, audit=tmp_path / "audit")
    uncompacted_df = ServingTable(spark, str(serving_dir)).read()
    run_cli("compact-serving", serving=serving_dir)

    compacted_df = ServingTable(spark, str(serving_dir)).read()
    assert_rows_equal(
        compacted_df.select("origin").distinct(),
        [("stored",), ("stream",), ("backfill",), ("logger",)],
    )
    assert_rows_equal(compacted_df, uncompacted_df)
    assert all("part=folded" in path for path in compacted_df.inputFiles())


def test_follow_sites_reads_registry_written_by_update_sites(
    spark, data_root, tmp_path
):
    input_paths = {path.stem: path for path in (data_root / "sf0.001").iterdir()}
    run_cli(
        "update-sites",
        registry=tmp_path / "registry",
        requests=input_paths["config_documents"],
        first=input_paths["sites"],
    )
    sources = {
        "messages": input_paths["device_messages"],
        "samples": input_paths["metric_samples"],
        "rules": input_paths["alarm_rules"],
    }
    run_cli(
        "follow-sites",
        registry=tmp_path / "registry",
        routes=input_paths["config_documents"],
        output=tmp_path,
        **sources,
    )
    assert spark.read.parquet(str(tmp_path / "raw")).count() > 0
