"""Check that every query with a plain SQL equivalent returns the same result as that SQL in DuckDB.

Scheduling overhead dominates on data this small, so each test class runs its queries concurrently.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from termwise import plain_sql
from termwise.operators.joins import BROADCAST_BYTES_SETTING, BROADCAST_KEYS_SETTING
from termwise.operators.skew import HOT_KEY_SETTING
from termwise.registry import discover_queries
from tests.support import (
    assert_same_table,
    run_sql,
    get_sample_folder,
    session_settings,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(filter(plain_sql.has_statement, QUERIES))

LARGE_SCALE_CONF = {
    HOT_KEY_SETTING: 20,
    BROADCAST_BYTES_SETTING: -1,
    BROADCAST_KEYS_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.session.timeZone": "America/Bogota",
}


def run_selected_queries(request, spark, folder: str) -> dict[str, Future]:
    """Run the queries for the requesting class's selected tests. Each failure is isolated in its query's future."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestOnSampleData:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark):
        return run_selected_queries(request, spark, get_sample_folder("sf0.01"))

    def test_matches_sql(self, results, name):
        assert_same_table(
            results[name].result(),
            run_sql(plain_sql.statement(name), get_sample_folder("sf0.01")),
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestOnDirtyDataWithLargeScalePlans:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, rough_folder):
        with session_settings(spark, LARGE_SCALE_CONF):
            return run_selected_queries(request, spark, rough_folder)

    def test_matches_sql(self, results, rough_folder, name):
        assert_same_table(
            results[name].result(), run_sql(plain_sql.statement(name), rough_folder)
        )


@pytest.mark.parametrize("name", sorted(QUERIES))
class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty_folder):
        return run_selected_queries(request, spark, empty_folder)

    def test_returns_non_empty_schema(self, results, name):
        assert results[name].result().num_columns > 0
