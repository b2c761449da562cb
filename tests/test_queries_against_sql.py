"""Check each named query that has reference SQL against DuckDB's result for that SQL."""

from functools import partial

import pytest

from landfall.plans.catalog import QUERIES, load_expected_sql
from landfall.workspace import run_concurrently
from tests.helpers import assert_same_table, open_duckdb


@pytest.mark.parametrize("name", [name for name in QUERIES if load_expected_sql(name)])
def test_query_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    def assert_matches_duckdb(data_dir: str) -> None:
        expected = open_duckdb(data_dir).sql(load_expected_sql(name)).to_arrow_table()
        assert_same_table(QUERIES[name](spark, data_dir), expected)

    # A query on so little data leaves most cores idle, so check the three datasets concurrently.
    run_concurrently(
        spark,
        [
            partial(assert_matches_duckdb, data_dir)
            for data_dir in (sample_dir, odd_dir, empty_dir)
        ],
    )
