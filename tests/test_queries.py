"""Tests that compare registered queries with their reference SQL."""

import pytest

from keywharf.registry import discover_queries, read_reference_sql
from tests.support import assert_same_table, run_sql

QUERIES = discover_queries()
QUERY_NAMES_WITH_SQL = [
    name for name, query in QUERIES.items() if read_reference_sql(query)
]


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_matches_reference_sql_on_sample_tables(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_same_table(
        QUERIES[name](spark, str(data_dir)),
        run_sql(read_reference_sql(QUERIES[name]), data_dir),
    )


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert_same_table(
        QUERIES[name](spark, str(awkward_dir)),
        run_sql(read_reference_sql(QUERIES[name]), awkward_dir),
    )
