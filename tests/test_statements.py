"""Check that each query with a reference SQL statement returns exactly the same rows."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from shelfscope import registry
from shelfscope.statements import load_statement, statement_files
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [name for name in registry.queries() if name in statement_files()]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run a dataset's selected comparisons concurrently, since no single one uses all cores."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def compare_with_sql(name, data_dir):
        result_df = registry.queries()[name](spark, data_dir)
        assert_matches_sql(result_df, load_statement(name), data_dir)

    @cache
    def run_comparisons(fixture_name):
        data_dir = request.getfixturevalue(fixture_name)
        query_names = [
            case["name"] for case in selected_cases if case["tables"] == fixture_name
        ]
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(compare_with_sql, name, data_dir)
                for name in query_names
            }

    return run_comparisons


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons(tables)[name].result()
