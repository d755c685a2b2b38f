"""Batch tables, lake tables and CSV archives never lose or duplicate rows, even when a write is interrupted."""

import random
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterflow import session
from meterflow.schemas import INPUT_SCHEMAS
from meterflow.sources import tables
from meterflow.sources.csv_archive import read_csv, write_csv
from meterflow.sources.files import FileSystem
from meterflow.sources.lake import (
    LakeTable,
    LakeWriteError,
    SchemaChangeError,
    append_to_catalog,
    query_lake,
)
from meterflow.sources.reports import write_rejected_rows, split_and_write_rejects
from meterflow.sources.tables import BatchTable, KeyedTable
from tests.builders import INF, NAN, lake_row, table, utc_datetime
from tests.comparison import assert_rows_equal, to_sorted_rows

SCHEMA = "k int, d string, v int"


def test_append_is_idempotent_per_label_and_readable_as_plain_parquet(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA, "d")
    rows = [(1, "007", 1), (2, None, 2), (3, "008", 3)]
    assert batch_table.read().isEmpty() and batch_table.read_latest().isEmpty()
    batches = [(rows, "a"), ([], "b"), (rows, "a")]
    batch_numbers = [
        batch_table.append(table(spark, SCHEMA, batch), label)
        for batch, label in batches
    ]
    assert batch_numbers == [0, 1, 0]
    assert_rows_equal(batch_table.read(), rows)
    assert_rows_equal(batch_table.read(["007", None, "009"]), rows[:2])
    assert spark.read.parquet(str(tmp_path)).count() == 3


@pytest.mark.parametrize("step", ["make_folder", "move"])
@pytest.mark.parametrize("done", [0, 1, 2])
def test_append_is_atomic(spark, tmp_path, monkeypatch, step, done):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA, "d")
    rows = [(1, "x", 1), (2, "y", 2)]
    original_method = getattr(FileSystem, step)
    allowed_calls = iter(range(done))

    def crashing_method(*args):
        if next(allowed_calls, None) is None:
            raise OSError("crash")
        original_method(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, step, crashing_method)
        batch_table.append(table(spark, SCHEMA, rows), "a")
    assert batch_table.read().isEmpty()
    batch_table.append(table(spark, SCHEMA, rows), "a")
    assert_rows_equal(batch_table.read(), rows)
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_concurrent_writers_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def write_batch(writer_id):
        df = table(
            spark,
            SCHEMA,
            [
                (key, f"d{key % 3}", writer_id)
                for key in range(writer_id, writer_id + 10)
            ],
        )
        return BatchTable(spark, str(tmp_path), SCHEMA, "d").append_new(df, ["k"])

    with ThreadPoolExecutor(4) as pool:
        assert sorted(pool.map(write_batch, range(4))) == [0, 1, 2, 3]
    assert_rows_equal(
        BatchTable(spark, str(tmp_path), SCHEMA, "d").read().select("k"),
        [(key,) for key in range(13)],
    )


def make_keyed_table(spark, path) -> KeyedTable:
    """Return a KeyedTable whose key `k` is a time in minutes, partitioned by day."""
    return KeyedTable(
        spark,
        str(path),
        "k int, v int",
        ["k"],
        F.expr("k div 1440"),
        F.expr("k * 60000000L"),
    )


def make_range_df(spark, keys: range, value: int):
    return spark.range(keys.start, keys.stop, keys.step, 1).selectExpr(
        "int(id) as k", f"{value} as v"
    )


def test_append_recomputes_only_on_key_conflict_and_retries_until_committed(
    spark, tmp_path
):
    keyed_table = make_keyed_table(spark, tmp_path)
    concurrent_keys = iter([0, 1, 2, 3, 4, 5, 99])

    def build_batch_with_concurrent_write():
        new_rows_df = make_range_df(spark, range(10), 1).join(
            keyed_table.read(), "k", "left_anti"
        )
        make_keyed_table(spark, tmp_path).append(
            table(spark, "k int, v int", [(next(concurrent_keys), 2)])
        )
        return new_rows_df

    keyed_table.append(build_batch_with_concurrent_write)
    assert_rows_equal(
        keyed_table.read(),
        [(key, 2) for key in (0, 1, 2, 3, 4, 5, 99)]
        + [(key, 1) for key in range(6, 10)],
    )


def test_large_insert_is_staged_once_despite_concurrent_commits(
    spark, tmp_path, monkeypatch
):
    keyed_table = make_keyed_table(spark, tmp_path)
    concurrent_writer = make_keyed_table(spark, tmp_path)
    staged_counts = []
    original_stage = keyed_table._stage

    def stage_with_concurrent_writes(df, *args):
        staging = original_stage(df, *args)
        for key in range(0, 10_000, 1000) if not staged_counts else ():
            concurrent_writer.append(table(spark, "k int, v int", [(key, 2)]))
        staged_counts.append(df.count())
        return staging

    monkeypatch.setattr(keyed_table, "_stage", stage_with_concurrent_writes)
    assert keyed_table.insert_new(make_range_df(spark, range(4000), 1)) == 10
    assert staged_counts == [4000, 4]
    expected = list(
        (
            dict.fromkeys(range(4000), 1) | dict.fromkeys(range(0, 10_000, 1000), 2)
        ).items()
    )
    assert_rows_equal(keyed_table.read(), expected)
    keyed_table.fold()
    assert_rows_equal(keyed_table.read(), expected)


def test_rows_scanned_by_range_read_do_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_DAY_FOLDERS", 16)
    keyed_table = make_keyed_table(spark, tmp_path)
    scanned_counts = []
    for batch in range(50):
        keyed_table.append(
            make_range_df(spark, range(20 * batch, 20 * batch + 20), batch)
        )
        if batch in (9, 49):
            result_df = keyed_table.read(
                *keyed_table.span_of(
                    make_range_df(spark, range(20 * batch + 15, 20 * batch + 25), 0)
                )
            )
            assert len(result_df.collect()) == 5 and len(result_df.inputFiles()) <= 17
            scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            assert "GreaterThanOrEqual(key_time" in scan.metadata().apply(
                "PushedFilters"
            )
            scanned_counts.append(scan.metrics().apply("numOutputRows").value())
    assert scanned_counts == [20, 20] and keyed_table.read().count() == 1000


def test_compaction_is_transparent_to_readers_and_writers(spark, tmp_path, monkeypatch):
    keyed_table = make_keyed_table(spark, tmp_path)
    keyed_table.merge(make_range_df(spark, range(0, 3000, 10), 1), "first")
    keyed_table.merge(
        make_range_df(spark, range(0, 3000, 20), 2), "second", keep=F.col("k") > 0
    )
    snapshot = dict(keyed_table.read().collect())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tables, "require_unique", lambda *_: 1 / 0)
        keyed_table.fold()
    assert not (tmp_path / "part=folded").exists()

    with monkeypatch.context() as patch:
        patch.setattr(
            tables,
            "require_unique",
            lambda *_: keyed_table.merge(make_range_df(spark, range(10, 12), 3)),
        )
        keyed_table.fold()
    keyed_table.merge(make_range_df(spark, range(0, 3000, 10), 1), "first")
    assert dict(keyed_table.read().collect()) == snapshot | {10: 3, 11: 3}
    keyed_table.fold()
    files = keyed_table.read().inputFiles()
    assert len(files) == 3 and dict(
        spark.read.parquet(*files).select("k", "v").collect()
    ) == snapshot | {10: 3, 11: 3}


def test_merge_upserts_and_deletes_like_a_dict(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "k int, v int", ["k"], F.col("k") % 3
    )
    expected, rng = {}, random.Random(8)
    for _ in range(6):
        keys = rng.sample(range(20), 14)
        batch = {
            key: rng.choice([None, rng.randrange(99), rng.randrange(99)])
            for key in keys
        }
        keyed_table.merge(
            table(spark, "k int, v int", list(batch.items())),
            keep=F.col("v").isNotNull(),
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert_rows_equal(keyed_table.read(), list(expected.items()))


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(6)
    texts = [
        None,
        "",
        " ",
        '""',
        "\\N",
        "NaN",
        "null",
        "#x",
        "\ufeffx",
        "\r",
        "\r\n",
        "é🔌" * 300,
    ]
    texts += [
        "".join(rng.choices("a ,\"\\\r\n\t'", k=rng.randint(1, 6))) for _ in range(2000)
    ]
    numbers = [None, NAN, INF, -INF, 5e-324, 0.1 + 0.2, 1e23]
    timestamps = [
        None,
        utc_datetime(1678, 1, 1),
        utc_datetime(2025, 11, 2, 9, 30, 0, 1),
    ]
    timestamp_ntz = datetime(2025, 3, 9, 2, 30, 0, 7)
    rows = [
        (
            text,
            n,
            rng.choice(numbers),
            rng.choice(timestamps),
            timestamp_ntz,
            date(1970, 1, 1),
            text,
        )
        for n, text in enumerate(texts)
    ]
    df = table(
        spark,
        "a string, n int, x double, t timestamp, c timestamp_ntz, d date, z string",
        rows,
    )
    write_csv(df, str(tmp_path / "csv"))
    assert repr(
        to_sorted_rows(read_csv(spark, str(tmp_path / "csv"), df.schema))
    ) == repr(to_sorted_rows(df))


def test_failed_lake_write_is_recovered_from_fallback_exactly_once(spark, tmp_path):
    lake = LakeTable(spark, str(tmp_path / "readings"), INPUT_SCHEMAS["lake_readings"])
    readings_df = table(
        spark,
        "lake_readings",
        [lake_row(1, 0, gateway_name=""), lake_row(2, None, frequency=NAN)],
    )
    blocking_file = tmp_path / "readings"
    blocking_file.write_text("a file where the table should be")
    with pytest.raises(LakeWriteError, match="readings_fallback"):
        lake.append_or_save(readings_df, "first")
    blocking_file.unlink()
    assert lake.read().isEmpty()
    evolved_lake = LakeTable(
        spark, lake.path, f"{INPUT_SCHEMAS['lake_readings']}, added_since double"
    )
    assert [evolved_lake.recover(), lake.recover()] == [["first"], []]
    lake.append_or_save(readings_df, "first")
    assert_rows_equal(lake.read(), readings_df)


@pytest.mark.parametrize("narrow_first", [True, False])
def test_catalog_table_adds_columns_without_rewriting_files(
    spark, tmp_path, narrow_first
):
    table_name = f"readings_{uuid.uuid4().hex}"
    narrow_df = table(spark, "date_extracted string, a int", [("0301", 1)])
    wide_df = table(spark, "b double, a int, date_extracted string", [(2.5, 2, "0302")])
    first_df, second_df = (narrow_df, wide_df) if narrow_first else (wide_df, narrow_df)
    append_to_catalog(first_df, table_name, str(tmp_path), {"b": "the meter's own"})
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.snappy.parquet")
    }
    append_to_catalog(second_df, table_name, str(tmp_path), {"b": "the meter's own"})
    with pytest.raises(SchemaChangeError):
        append_to_catalog(
            wide_df.withColumn("a", F.lit("text")), table_name, str(tmp_path)
        )
    assert_rows_equal(
        spark.table(table_name).select("date_extracted", "a", "b"),
        [("0301", 1, None), ("0302", 2, 2.5)],
    )
    assert original_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    assert {
        column.name: column.description
        for column in spark.catalog.listColumns(table_name)
    }["b"] == "the meter's own"


def test_rejects_type_change_for_column_missing_from_latest_partition(spark, tmp_path):
    for schema, row in [
        ("date_extracted string, a int", ("0301", 1)),
        ("date_extracted string, b int", ("0302", 1)),
    ]:
        LakeTable(spark, str(tmp_path), schema).append(table(spark, schema, [row]))
    with pytest.raises(SchemaChangeError):
        LakeTable(spark, str(tmp_path), "date_extracted string, a string").declare()


def test_query_lake_executes_statement_once(spark):
    statement = "SELECT java_method('java.util.UUID', 'randomUUID') FROM lake_readings"
    result_df, count = query_lake(
        table(spark, "lake_readings", [lake_row(1, 0)]), statement
    )
    assert count == 1 and result_df.select("*").collect() == result_df.collect()


def test_query_parameters_prevent_sql_injection(spark):
    lake_df = table(spark, "lake_readings", [lake_row(1, 0)])
    statement = "SELECT * FROM lake_readings WHERE gateway_serial = :serial"
    assert [
        query_lake(lake_df, statement, {"serial": serial})[1]
        for serial in ("AN1", "' OR ''='")
    ] == [1, 0]


def test_materialized_data_uses_checkpoint_dir_and_scratch_dir_is_removed(spark):
    with session.scratch_folder(spark, "test") as scratch_dir:
        materialized_df = session.stored(
            session.stored(spark.range(5).repartition(2), scratch_dir).filter("id > 2")
        )
    assert not FileSystem(spark, scratch_dir).exists(scratch_dir)
    checkpoint_dir = session.get_checkpoint_dir(spark).removeprefix("file:")
    assert materialized_df.count() == 2 and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )


def test_configured_session_writes_int64_timestamps_for_data_skipping(spark, tmp_path):
    session.configure_session(spark.newSession()).sql(
        "SELECT now() AS ts"
    ).write.parquet(str(tmp_path / "times"))
    [parquet_file] = (tmp_path / "times").glob("*.parquet")
    assert (
        pq.read_metadata(parquet_file).row_group(0).column(0).physical_type == "INT64"
    )


def test_append_splits_files_by_rows_per_file(spark, tmp_path):
    BatchTable(spark, str(tmp_path), "id bigint").append(
        spark.range(25, numPartitions=1), rows_per_file=10
    )
    assert sorted(
        pq.read_metadata(path).num_rows for path in tmp_path.glob("batch=0/*.parquet")
    ) == [5, 10, 10]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(2, "bad")], [(1, None), (2, "bad")]]
)
def test_rejected_rows_are_counted_and_quarantined(spark, tmp_path, rows):
    validated_df = table(spark, "n int, reject_reason string", rows)
    assert_rows_equal(
        split_and_write_rejects(validated_df, str(tmp_path / "sifted"), "rows"),
        [row for row in rows if row[1] is None],
    )
    rejected_df = validated_df.filter("reject_reason is not null")
    assert write_rejected_rows(
        rejected_df, str(tmp_path / "report"), "rows"
    ) == rows.count((2, "bad"))
