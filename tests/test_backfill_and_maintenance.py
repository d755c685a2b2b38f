"""Tests for pause and resume, table rewrites, dead letter replay and the database writer."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from meterflow.jobs import lake_maintenance
from meterflow.jobs.dead_letters import (
    dead_letter_table,
    write_dead_letters,
    replay_dead_letters,
)
from meterflow.operators.dedupe import DuplicateKeyError
from meterflow.operators.formats import Registry
from meterflow.sources.lake import Lake
from meterflow.sources.serving import ServingTable
from tests.builders import (
    ZERO_VOLTAGES,
    METER_FORMAT,
    SAMPLE_READING,
    at,
    lake_row,
    make_message_rows,
    table,
)
from tests.comparison import assert_rows_equal


def test_hash_backfill_keeps_corrections_and_is_idempotent(spark, tmp_path):
    rows = [
        lake_row(2, 0),
        lake_row(1, 0, frequency=1.0),
        lake_row(3, 0, **ZERO_VOLTAGES),
        lake_row(4, None),
    ]
    lake_df = table(spark, "lake_readings", rows)
    inserted_dfs = [
        lake_maintenance.backfill_by_hash(lake_df, str(tmp_path)).select(
            "reading_id", "copies"
        )
        for _ in range(2)
    ]
    assert_rows_equal(inserted_dfs[0], [(1, 2), (3, 1), (4, 1)])
    assert inserted_dfs[1].isEmpty()


def test_migration_replaces_view_and_is_idempotent(spark, tmp_path):
    rows = [lake_row(2, 0), lake_row(1, 0), lake_row(3, None), lake_row(4, None)]
    legacy_df = table(spark, "lake_readings", rows).withColumn("hash_id", F.lit("x"))
    view_name = f"readings_{uuid.uuid4().hex}"
    migration = lake_maintenance.migrate_to_natural_key(
        legacy_df, str(tmp_path / "first"), view_name
    )
    assert migration.removed == 2
    assert_rows_equal(spark.table(view_name), table(spark, "lake_readings", rows[1:3]))
    assert (
        lake_maintenance.migrate_to_natural_key(
            spark.table(view_name), str(tmp_path / "second"), view_name
        ).removed
        == 0
    )


def test_migration_publishes_nothing_when_verification_fails(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lake_maintenance, "keep_first", lambda df, *_: df)
    with pytest.raises(DuplicateKeyError):
        lake_maintenance.migrate_to_natural_key(
            table(spark, "lake_readings", [lake_row(1, 0)] * 2), str(tmp_path)
        )
    assert not list(tmp_path.glob("batch=*"))


def test_compaction_keeps_latest_record_without_merging_columns(spark, tmp_path):
    rows = [
        lake_row(1, 0, timestamp_extracted=at(700), frequency=None),
        lake_row(2, 0, frequency=50.0),
        lake_row(3, None),
        lake_row(4, None),
    ]
    compacted_df = lake_maintenance.compact(
        table(spark, "lake_readings", rows), str(tmp_path / "first")
    )
    assert_rows_equal(
        compacted_df.select("reading_id", "frequency", "copies"),
        [(1, None, 2), (3, None, 1), (4, None, 1)],
    )
    assert (tmp_path / "first" / "reading_date=2025-03-05").is_dir()
    assert_rows_equal(
        lake_maintenance.compact(compacted_df, str(tmp_path / "second")).drop("copies"),
        compacted_df.drop("copies"),
    )


def test_dead_letter_write_and_replay_are_idempotent(spark, tmp_path):
    strict_registry = Registry([replace(METER_FORMAT, num_columns=3)])
    messages_df = table(
        spark,
        "device_messages",
        make_message_rows([SAMPLE_READING, {**SAMPLE_READING, "new": 1}, {"other": 1}]),
    )
    dead_letters = dead_letter_table(spark, str(tmp_path / "letters"))
    lake = Lake(spark, str(tmp_path / "lake"), strict_registry)
    for _ in range(2):
        write_dead_letters(messages_df, strict_registry, dead_letters)
    assert_rows_equal(dead_letters.read().select("seq"), [(1,), (2,)])
    assert [
        replay_dead_letters(dead_letters, strict_registry.loosened(), lake).count()
        for _ in range(2)
    ] == [1, 0]
    assert_rows_equal(dead_letters.read().select("seq"), [(2,)])

    # Simulate a replay that was interrupted before it deleted the dead letter.
    write_dead_letters(messages_df, strict_registry, dead_letters)
    replay_dead_letters(dead_letters, strict_registry.loosened(), lake)
    assert_rows_equal(lake.read().select("reading_id", "volts"), [(1, 230.0)])
