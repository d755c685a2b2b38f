"""Streaming jobs produce the same final state regardless of micro-batch boundaries and crashes."""

import itertools
import json
import random
import uuid
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from meterflow.jobs.site_registry import RegistryVersions, update_registry
from meterflow.operators.formats import FieldMapping, Registry
from meterflow.operators.routes import RULE_PREFIX
from meterflow.plans import fleet_sql, ingestion_sql, monitoring_sql, serving_sql
from meterflow.plans.ingestion import read_registry
from meterflow.plans.serving import backfill_beside_stream
from meterflow.schemas import SERVING_KEY, VOLTAGES
from meterflow.sources.inputs import Pace, read_path, read_table, get_table_path
from meterflow.sources.lake import SchemaChangeError, build_data_dictionary
from meterflow.sources.serving import ServingTable
from meterflow.sources.tables import BatchTable
from meterflow.streaming import alarms, enrich, fleet, routing
from meterflow.streaming.ingest import IngestOutput, start_ingest
from meterflow.streaming.live_path import LivePipeline
from meterflow.streaming.scoring import StreamScorer
from meterflow.streaming.site_switch import SiteStreamRouter
from tests.builders import (
    ZERO_VOLTAGES,
    METER_FORMAT,
    SAMPLE_READING,
    REGISTRY,
    make_arrow_table,
    at,
    write_stream_file,
    frame,
    lake_row,
    local,
    make_message_rows,
    payload,
    serving_row,
    table,
)
from tests.comparison import assert_rows_equal, run_sql

ONE_FILE_PER_TRIGGER = Pace(max_files=1)


class StreamHarness:
    """Test harness that manages the source, output and checkpoint directories of a streaming query."""

    def __init__(self, folder: Path, data_dir: str, monkeypatch):
        self.folder = folder
        self.data_dir = data_dir
        self.monkeypatch = monkeypatch
        self.source, self.output, self.checkpoint = (
            str(folder / name) for name in ("source", "output", "checkpoint")
        )
        self.arguments = (
            self.source,
            self.output,
            self.checkpoint,
            ONE_FILE_PER_TRIGGER,
        )

    def send(self, schema: str, rows: list) -> None:
        write_stream_file(Path(self.source), make_arrow_table(schema, rows))

    def send_shuffled(self, table_name: str, num_files: int = 3) -> None:
        rows = pq.read_table(get_table_path(self.data_dir, table_name))
        shuffled_indices = random.Random(9).sample(range(len(rows)), len(rows))
        for file_index in range(num_files):
            write_stream_file(
                Path(self.source), rows.take(shuffled_indices[file_index::num_files])
            )

    def run_with_crashes(self, start_query, crash_after_writes=(2, 4)) -> None:
        """Inject a crash after each given table write, before Spark commits the micro-batch, and restart the query."""
        original_append = BatchTable.append
        write_counter = itertools.count(1)

        def crashing_append(*args, **kwargs):
            batch_number = original_append(*args, **kwargs)
            if next(write_counter) in crash_after_writes:
                raise OSError("planned crash")
            return batch_number

        with self.monkeypatch.context() as patch:
            patch.setattr(BatchTable, "append", crashing_append)
            for _ in crash_after_writes:
                with pytest.raises(StreamingQueryException, match="planned crash"):
                    start_query().awaitTermination()
        start_query().awaitTermination()

    def assert_matches(self, actual_df, reference_sql: str) -> None:
        expected = run_sql(reference_sql, self.data_dir)
        assert len(expected)
        assert_rows_equal(actual_df.select(*expected.schema.names), expected)


@pytest.fixture
def harness(spark, tmp_path, data_root, monkeypatch):
    return StreamHarness(tmp_path, str(data_root / "sf0.01"), monkeypatch)


def test_ingest(spark, harness):
    registry = read_registry(spark, harness.data_dir)
    harness.send_shuffled("device_messages", 2)
    harness.run_with_crashes(
        lambda: start_ingest(spark, registry, *harness.arguments), (2, 6)
    )
    output = IngestOutput(spark, harness.output, registry)
    harness.assert_matches(
        output.lake.read().withColumnRenamed("reading_id", "seq"),
        ingestion_sql.STREAM_INGEST,
    )
    harness.assert_matches(output.dead_letters.read(), ingestion_sql.DEAD_LETTERS)
    assert_rows_equal(
        output.parsed.read().select("seq"),
        output.lake.read().selectExpr("reading_id as seq"),
    )
    schema = spark.read.parquet(output.lake.tables["meter_readings"].path).schema
    assert (
        schema.names[0] == "timestamp_extracted"
        and schema["frequency"].metadata["comment"] == "Unit: Hz"
    )


def test_ingest_falls_back_to_csv_when_lake_write_fails(spark, harness):
    harness.send("device_messages", make_message_rows(["only junk"]))
    start_ingest(spark, REGISTRY, *harness.arguments).awaitTermination()
    harness.send("device_messages", make_message_rows([SAMPLE_READING], 1))
    blocking_file = Path(harness.output, "lake", "readings", "date_extracted=20250305")
    blocking_file.write_text("a file where the partition should be")
    with pytest.raises(StreamingQueryException, match="LakeWriteError"):
        start_ingest(spark, REGISTRY, *harness.arguments).awaitTermination()
    output = IngestOutput(spark, harness.output, REGISTRY)
    assert output.parsed.read().isEmpty() and list(
        Path(harness.output).glob("lake/readings_fallback/*/*/*/*.csv")
    )
    blocking_file.unlink()
    output.lake.tables["readings"].recover()
    start_ingest(spark, REGISTRY, *harness.arguments).awaitTermination()
    assert [
        sink.read().count()
        for sink in (output.lake, output.parsed, output.dead_letters)
    ] == [1, 1, 1]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, harness):
    extended_registry = Registry(
        [
            replace(
                METER_FORMAT,
                field_map=(
                    *METER_FORMAT.field_map,
                    FieldMapping("temp", "celsius", "float"),
                ),
            )
        ]
    )
    for seq, registry in enumerate([REGISTRY, extended_registry]):
        harness.send(
            "device_messages", make_message_rows([{**SAMPLE_READING, "temp": 40}], seq)
        )
        start_ingest(spark, registry, *harness.arguments).awaitTermination()
    lake = IngestOutput(spark, harness.output, extended_registry).lake
    assert_rows_equal(
        lake.read().select("reading_id", "celsius"), [(0, None), (1, 40.0)]
    )
    incompatible_registry = Registry(
        [replace(METER_FORMAT, field_map=(FieldMapping("temp", "celsius", "string"),))]
    )
    with pytest.raises(SchemaChangeError):
        start_ingest(spark, incompatible_registry, *harness.arguments)

    status_path = str(harness.folder / "status")
    checkpoint = str(harness.folder / "status_checkpoint")
    fleet.start_status_tracking(
        spark, lake.tables["readings"].path, status_path, checkpoint
    ).awaitTermination()
    assert_rows_equal(
        fleet.status_table(spark, status_path)
        .read()
        .select("gateway_serial", "reading_id"),
        [("AN1", 1)],
    )


def test_ingest_registers_catalog_table_and_replay_is_idempotent(spark, harness):
    database = f"lake_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    celsius_field = FieldMapping(
        "temp", "celsius", "float", column_comment="Oil temperature"
    )
    for seq, message_format in enumerate(
        [
            METER_FORMAT,
            replace(METER_FORMAT, field_map=(*METER_FORMAT.field_map, celsius_field)),
        ]
    ):
        registry = Registry([message_format])
        harness.send(
            "device_messages",
            [
                (
                    seq,
                    "meters/AN1",
                    at(1440 * seq),
                    payload({**SAMPLE_READING, "temp": 40}),
                )
            ],
        )
        harness.run_with_crashes(
            partial(
                start_ingest, spark, registry, *harness.arguments, database=database
            ),
            (2,),
        )
    assert_rows_equal(
        spark.sql(f"SELECT reading_id, celsius FROM {database}.readings"),
        [(0, None), (1, 40.0)],
    )
    assert (
        "readings",
        "celsius",
        "double",
        "Oil temperature",
        2,
        1,
    ) in build_data_dictionary(spark, database).collect()


def test_enrichment(spark, harness):
    gateways_df = read_table(spark, harness.data_dir, "gateways")
    serving = ServingTable(spark, str(harness.folder / "serving"))
    serving.adopt(read_table(spark, harness.data_dir, "serving_readings"))
    harness.send_shuffled("parsed_messages")
    stream_args = (harness.source, serving.path, *harness.arguments[1:])
    harness.run_with_crashes(
        lambda: enrich.start_enrichment(spark, gateways_df, *stream_args), (3, 8)
    )
    harness.assert_matches(
        serving.read().replace("stream", "inserted", "origin"),
        serving_sql.STREAM_ENRICH,
    )
    rejects_df = enrich.reject_table(spark, harness.output).read()
    harness.assert_matches(rejects_df, serving_sql.METRIC_REJECTS)
    reports_df = enrich.batch_report_table(spark, harness.output).read()
    totals_df = reports_df.agg(F.count("*"), F.sum("messages"), F.sum("failed"))
    assert_rows_equal(
        totals_df,
        [
            (
                3,
                read_table(spark, harness.data_dir, "parsed_messages").count(),
                rejects_df.count(),
            )
        ],
    )


def test_last_delivery_wins_when_arrival_minute_spans_batches(spark, harness):
    serving = ServingTable(spark, str(harness.folder / "serving"))
    serving.adopt(table(spark, "serving_readings", [serving_row(1)]))
    for seq, arrival_minute in [(1, 5.1), (2, 5.9), (3, 6.0)]:
        readings = frame(
            {"timestamp": at(0)}, {"timestamp": at(0)}, {"timestamp": at(1)}
        )
        harness.send(
            "parsed_messages", [(seq, "AN1", at(arrival_minute), payload(readings))]
        )
    gateways_df = table(spark, "gateways", [("AN1", "T1", 100.0)])
    for checkpoint in ("first", "replayed_from_the_start"):
        paths = (
            harness.source,
            serving.path,
            harness.output,
            str(harness.folder / checkpoint),
        )
        enrich.start_enrichment(
            spark, gateways_df, *paths, ONE_FILE_PER_TRIGGER
        ).awaitTermination()
        assert_rows_equal(
            serving.read().select("local_ts", "seq", "row_no"),
            [(local(0), 2, 1), (local(1), None, None)],
        )


def test_ingest_writes_to_lake_while_enrichment_is_stopped(spark, harness):
    serving = ServingTable(spark, str(harness.folder / "serving"))
    serving.adopt(read_table(spark, harness.data_dir, "serving_readings"))
    routes = routing.routes_from_control_documents(
        spark, get_table_path(harness.data_dir, "config_documents")
    )
    registry = read_registry(spark, harness.data_dir)
    gateways_df = read_table(spark, harness.data_dir, "gateways")
    pipeline = LivePipeline(
        spark,
        registry,
        routes,
        gateways_df,
        harness.source,
        serving.path,
        harness.output,
    )
    harness.send_shuffled("device_messages", 2)
    pipeline.start_ingest(ONE_FILE_PER_TRIGGER).awaitTermination()
    assert serving.batch_count() == 1 and not pipeline.ingested.lake.read().isEmpty()
    for query in pipeline.start():
        query.awaitTermination()
    harness.assert_matches(
        serving.read().filter("origin = 'stream'"), serving_sql.DEVICE_TO_SERVING
    )
    state_counts = pipeline.end_states()
    assert (
        all(state_counts.values())
        and sum(state_counts.values()) == spark.read.parquet(harness.source).count()
    )


def test_routing_picks_up_route_changes_without_restart(spark, harness):
    def add_route(document_id, device):
        rules_json = json.dumps({"rules": [{"ruleName": RULE_PREFIX + device}]})
        write_stream_file(
            harness.folder / "documents",
            make_arrow_table(
                "config_documents", [(document_id, "routes", at(0), rules_json)]
            ),
        )

    add_route(1, "A")
    harness.send(
        "device_messages", [(1, "meters/A", at(0), "?"), (2, "meters/B", at(0), "?")]
    )
    routes = routing.routes_from_control_documents(
        spark, str(harness.folder / "documents")
    )
    query = routing.start_routing(
        spark, routes, *harness.arguments[:3], Pace(every="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        add_route(2, "B")
        harness.send("device_messages", [(3, "meters/B", at(0), "?")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        routing.raw_message_table(spark, harness.output)
        .read()
        .select("seq", "stream_key"),
        [(1, "A"), (3, "B")],
    )


def test_enrichment_picks_up_new_gateways_and_replay_recovers_their_rejects(
    spark, harness
):
    serving = ServingTable(spark, str(harness.folder / "serving"))
    gateways_dir = harness.folder / "gateways"
    load_gateways = partial(read_path, spark, str(gateways_dir), "gateways")
    write_stream_file(gateways_dir, make_arrow_table("gateways", [("AN2", "T2", 0.0)]))
    readings = frame(
        {"timestamp": at(0)}, {"timestamp": at(0), "gateway_serial": "AN2"}
    )
    harness.send("parsed_messages", make_message_rows([readings]))
    paths = (harness.source, serving.path, harness.output, harness.checkpoint)
    query = enrich.start_enrichment(
        spark, load_gateways, *paths, Pace(every="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        write_stream_file(
            gateways_dir, make_arrow_table("gateways", [("AN1", "T1", 100.0)])
        )
        harness.send(
            "parsed_messages",
            [
                (
                    1,
                    "AN1",
                    at(5),
                    payload(frame({"timestamp": at(0)}, {"timestamp": at(1)})),
                )
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        enrich.replay_rejects(load_gateways(), serving, harness.output).count()
        for _ in range(2)
    ] == [1, 0]
    assert_rows_equal(
        serving.read().select("local_ts", "seq"), [(local(0), 0), (local(1), 1)]
    )
    assert_rows_equal(
        enrich.reject_table(spark, harness.output).read().select("gateway_serial"),
        [("AN2",)],
    )


def test_streams_pick_up_site_tier_change_and_new_rule_without_restart(spark, harness):
    source_dirs = {
        name: harness.folder / name
        for name in ("device_messages", "metric_samples", "alarm_rules")
    }

    def write_inputs(minute: int) -> None:
        rows = [
            (minute, "meters/A", at(minute), "?"),
            ("m", "A", at(minute), 9.0),
            (f"from {minute}", "m", None, 3.0),
        ]
        for (name, folder), row in reversed(list(zip(source_dirs.items(), rows))):
            write_stream_file(folder, make_arrow_table(name, [row]))

    registry = RegistryVersions(spark, str(harness.folder / "registry"))
    registry.initialise(table(spark, "sites", [("A", 1, None, "CRITICAL", True)]))
    load_rules = partial(
        read_path, spark, str(source_dirs["alarm_rules"]), "alarm_rules"
    )
    router = SiteStreamRouter(
        registry,
        lambda: table(spark, "rule_name string", []),
        load_rules,
        harness.output,
    )
    write_inputs(0)
    queries = router.start(
        *map(str, list(source_dirs.values())[:2]), Pace(every="100 milliseconds")
    )
    try:
        for query in queries:
            query.processAllAvailable()
        assert_rows_equal(router.synced_routes.read_latest(), [(f"{RULE_PREFIX}A",)])
        request = json.dumps(
            {"action": "update_sites", "updates": {"A": {"tier": "NON_CRITICAL"}}}
        )
        update_registry(
            table(spark, "config_documents", [(1, "request", at(10), request)]),
            registry.folder,
        )
        write_inputs(10)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows_equal(router.tallies(), [("A", 1, 1, 1, 2)])
    assert router.synced_routes.read_latest().isEmpty()


def test_concurrent_backfill_and_stream_write_one_consistent_row_per_key(
    spark, data_dir
):
    result_df = backfill_beside_stream(spark, data_dir)
    candidates_df = spark.createDataFrame(
        run_sql(serving_sql.POSSIBLE_ROWS_AFTER_RESUME, data_dir), result_df.schema
    )
    result_df = result_df.fillna("", ["writer"])
    candidates_df = candidates_df.fillna("", ["writer"])
    assert_rows_equal(
        result_df.select(*SERVING_KEY), candidates_df.select(*SERVING_KEY).distinct()
    )
    assert_rows_equal(
        result_df,
        candidates_df.join(result_df, [*SERVING_KEY, "writer"], "left_semi").select(
            *result_df.columns
        ),
    )


def test_metric_alarms(spark, harness):
    rules_df = read_table(spark, harness.data_dir, "alarm_rules")
    harness.send_shuffled("metric_samples")
    harness.run_with_crashes(
        lambda: alarms.start_metric_alarms(spark, rules_df, *harness.arguments), (3, 5)
    )
    harness.assert_matches(
        alarms.alarm_event_table(spark, harness.output).read(),
        monitoring_sql.STREAM_ALARMS,
    )


def test_late_samples_retract_and_retrigger_alarm(spark, harness):
    rules_df = table(spark, "alarm_rules", [("high", "m", None, 3.0)])
    for value, expected in [(5.0, [(1, 5.0)]), (1.0, []), (6.0, [(3, 4.0)])]:
        harness.send(
            "metric_samples", [("m", "AN1", at(0), value), ("m", "AN1", at(9000), 0.0)]
        )
        alarms.start_metric_alarms(
            spark, rules_df, *harness.arguments
        ).awaitTermination()
        assert_rows_equal(
            alarms.alarm_event_table(spark, harness.output)
            .read()
            .select("samples", "mean_value"),
            expected,
        )


def test_unbalance_alarms(spark, harness):
    sites_df = read_table(spark, harness.data_dir, "sites")
    harness.send_shuffled("parsed_messages")
    harness.run_with_crashes(
        lambda: alarms.start_unbalance_alarms(spark, sites_df, *harness.arguments),
        (3, 5),
    )
    alarms_df = alarms.unbalance_alarm_table(spark, harness.output).read()
    harness.assert_matches(alarms_df, monitoring_sql.STREAM_READING_ALARMS)


def test_corrected_reading_retracts_unbalance_alarm(spark, harness):
    for seq, volts, alarm_count in [(1, 100, 1), (3, 230, 0), (2, 100, 0)]:
        reading = {"timestamp": at(0), **dict(zip(VOLTAGES, [volts, 230, 230]))}
        harness.send("parsed_messages", make_message_rows([frame(reading)], seq))
        alarms.start_unbalance_alarms(
            spark, table(spark, "sites", []), *harness.arguments
        ).awaitTermination()
        assert (
            alarms.unbalance_alarm_table(spark, harness.output).read().count()
            == alarm_count
        )


def test_log_alarms(spark, harness):
    harness.send_shuffled("job_logs")
    harness.run_with_crashes(lambda: alarms.start_log_alarms(spark, *harness.arguments))
    harness.assert_matches(
        alarms.log_alarm_table(spark, harness.output).read(),
        monitoring_sql.LOG_ERROR_ALARM,
    )


def test_deduplication(spark, harness):
    harness.send_shuffled("lake_readings")
    harness.run_with_crashes(
        lambda: fleet.start_deduplication(spark, *harness.arguments), (2, 3)
    )
    deduplicated_df = fleet.unique_reading_table(spark, harness.output).read()
    harness.assert_matches(
        deduplicated_df, f"SELECT gateway_serial, ts FROM ({fleet_sql.STREAM_DEDUPE})"
    )
    assert deduplicated_df.exceptAll(
        read_table(spark, harness.data_dir, "lake_readings")
    ).isEmpty()


def test_status_tracking(spark, harness):
    harness.send_shuffled("lake_readings")
    harness.run_with_crashes(
        lambda: fleet.start_status_tracking(spark, *harness.arguments)
    )
    harness.assert_matches(
        fleet.status_table(spark, harness.output).read(), fleet_sql.STREAM_LATEST_STATE
    )
    harness.send("lake_readings", [lake_row(0, 0)])
    fleet.start_status_tracking(spark, *harness.arguments).awaitTermination()
    assert fleet.status_table(spark, harness.output).read_latest().count() == 1


def test_outage_sessions(spark, harness):
    harness.send_shuffled("lake_readings", 4)
    harness.run_with_crashes(
        lambda: fleet.start_outage_sessions(spark, *harness.arguments), (3, 5)
    )
    harness.assert_matches(
        fleet.outage_session_table(spark, harness.output).read(),
        fleet_sql.STREAM_OUTAGE_SESSIONS,
    )


def test_late_reading_merges_two_outage_sessions(spark, harness):
    steps = [
        ([0, 30], [(0, 0, 1), (30, 30, 1)]),
        ([15, 15, 30], [(0, 30, 3)]),
        ([-15], [(-15, 30, 4)]),
    ]
    for minutes, expected in steps:
        harness.send(
            "lake_readings",
            [lake_row(0, minute, **ZERO_VOLTAGES) for minute in minutes],
        )
        fleet.start_outage_sessions(spark, *harness.arguments).awaitTermination()
        sessions_df = fleet.outage_session_table(spark, harness.output).read()
        assert_rows_equal(
            sessions_df,
            [("AN1", at(start), at(end), count) for start, end, count in expected],
        )


def test_peak_loading(spark, harness):
    gateways_df = read_table(spark, harness.data_dir, "gateways")
    harness.send_shuffled("lake_readings")
    harness.run_with_crashes(
        lambda: fleet.start_peak_loading(spark, gateways_df, *harness.arguments)
    )
    harness.assert_matches(
        fleet.read_peak_loading(spark, harness.output), fleet_sql.STREAM_PEAK_LOADING
    )


def test_scoring_with_spark_ml_pipeline(spark, harness):
    stages = [
        VectorAssembler(inputCols=["frequency"], outputCol="features"),
        LinearRegression(),
    ]
    training_df = table(
        spark, "frequency double, label double", [(1.0, 3.0), (2.0, 5.0), (4.0, 9.0)]
    )
    model = Pipeline(stages=stages).fit(training_df)
    scorer = StreamScorer(spark, model, harness.output, ["frequency"])
    for seq in range(3):
        readings = frame({"timestamp": at(seq), "frequency": seq}, {"timestamp": None})
        harness.send("parsed_messages", make_message_rows([readings], seq))
    harness.run_with_crashes(
        lambda: scorer.start(harness.source, harness.checkpoint, ONE_FILE_PER_TRIGGER)
    )
    assert_rows_equal(
        scorer.scores.read().select("seq", "prediction"), [(0, 1.0), (1, 3.0), (2, 5.0)]
    )
