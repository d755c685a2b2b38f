"""Tests that every query handles empty input tables."""

import pyarrow.parquet as pq
import pytest

from meterflow.plans.catalog import discover_queries
from meterflow.schemas import INPUT_SCHEMAS
from meterflow.streaming.live_path import END_STATES
from tests.builders import make_arrow_table
from tests.comparison import assert_rows_equal

EXPECTED_ROWS_ON_EMPTY_INPUT = {
    "reading_count": [(0,)],
    "pause_resume_point": [(None, None)],
    "message_end_states": [(state, 0) for state in END_STATES],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, start_all):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        pq.write_table(make_arrow_table(name, []), input_dir / f"{name}.parquet")
    return start_all(
        lambda name: discover_queries()[name](spark, str(input_dir)).toArrow()
    )


@pytest.mark.parametrize("name", discover_queries())
def test_query_on_empty_tables(results, name):
    assert_rows_equal(
        results[name].result(), EXPECTED_ROWS_ON_EMPTY_INPUT.get(name, [])
    )
