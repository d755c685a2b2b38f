"""Check each named query against its reference SQL, where one exists."""

import importlib

import pytest

from meterflow.plans.catalog import discover_queries
from tests.comparison import assert_rows_equal, run_sql

QUERIES = discover_queries()


def get_reference_sql(query_name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


@pytest.fixture(scope="module")
def results(spark, data_dir, start_all):
    return start_all(
        lambda name: (
            QUERIES[name](spark, data_dir).toArrow(),
            run_sql(get_reference_sql(name), data_dir),
        )
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, name):
    assert_rows_equal(*results[name].result())
