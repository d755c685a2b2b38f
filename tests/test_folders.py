"""Tests for folder listing and incremental file processing."""

import pytest

from meterflow.sources.folders import IncrementalFileProcessor, read_folder
from meterflow.sources.inputs import Pace
from tests.comparison import assert_rows_equal


def test_read_folder_recurses_and_returns_only_files(spark, tmp_path):
    (tmp_path / "2025/03/empty").mkdir(parents=True)
    (tmp_path / "2025/03/deep.csv").write_text("deep")
    (tmp_path / "top.csv").write_text("top")
    files_df = read_folder(spark, str(tmp_path)).select("file_path", "body")
    assert_rows_equal(files_df, [("2025/03/deep.csv", "deep"), ("top.csv", "top")])


@pytest.fixture
def six_files(spark, tmp_path):
    columns = (
        "string(id) AS file_path",
        "timestamp_seconds(id div 3) AS modified_at",
        "string(id) AS body",
    )
    spark.range(6).selectExpr(*columns).write.parquet(f"{tmp_path}/files")
    return spark.read.parquet(f"{tmp_path}/files")


def test_each_batch_scans_only_its_own_rows(spark, tmp_path, six_files):
    bodies = []
    scanned_files = list(six_files.inputFiles())

    def process_batch(batch_df, label):
        bodies.append(sorted(row["body"] for row in batch_df.collect()))
        scanned_files.extend(batch_df.inputFiles())

    IncrementalFileProcessor(
        spark, f"{tmp_path}/steps", process_batch, Pace(max_files=2)
    ).from_rows(six_files)
    assert bodies == [["0", "1"], ["2", "3"], ["4", "5"]]
    assert len(scanned_files) == len(set(scanned_files))


def test_interrupted_batch_is_retried_with_same_files_and_label(
    spark, tmp_path, six_files
):
    calls = []

    def process_batch(batch_df, label):
        calls.append((label, sorted(row["body"] for row in batch_df.collect())))
        if len(calls) == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        IncrementalFileProcessor(
            spark, f"{tmp_path}/steps", process_batch, Pace(max_files=2)
        ).from_rows(six_files)
    IncrementalFileProcessor(
        spark, f"{tmp_path}/steps", process_batch, Pace(max_files=2)
    ).from_rows(six_files)
    assert [bodies for _, bodies in calls] == [
        ["0", "1"],
        ["2", "3"],
        ["2", "3"],
        ["4", "5"],
    ]
    assert calls[1] == calls[2]
