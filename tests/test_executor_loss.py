"""Tests that job results are unchanged when executors lose their shuffle output and cached blocks between steps."""

import pytest

from meterflow.plans import quality, quality_sql, serving, serving_sql
from meterflow.sources.tables import BatchTable
from tests.comparison import assert_rows_equal, run_sql


@pytest.fixture
def losses(spark, monkeypatch) -> list:
    """Drop all shuffle output and cached blocks after every table write and checkpoint, and record those calls."""
    spark_context = spark.sparkContext._jsc.sc()
    calls = []

    def with_executor_loss(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            spark_context.env().mapOutputTracker().removeOutputsOnExecutor(
                spark_context.env().executorId()
            )
            for rdd_info in spark_context.getRDDStorageInfo():
                spark_context.env().blockManager().master().removeRdd(
                    rdd_info.id(), True
                )
            calls.append(method)
            return result

        return wrapper

    for cls, method_name in [
        (BatchTable, "append"),
        (type(spark.range(0)), "checkpoint"),
    ]:
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )
    return calls


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            serving.logger_file_load, serving_sql.LOGGER_FILE_LOAD, id="repair"
        ),
        pytest.param(
            quality.shared_outage_groups,
            quality_sql.SHARED_OUTAGE_GROUPS,
            id="components",
        ),
    ],
)
def test_results_are_unchanged_after_executor_loss(
    spark, data_root, losses, query, statement
):
    data_dir = str(data_root / "sf0.01")
    assert_rows_equal(query(spark, data_dir), run_sql(statement, data_dir))
    assert len(losses) >= 3
