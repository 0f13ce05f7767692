"""Validate each registered query against its reference SQL."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from rainledger.queries import discover_queries
from tests.builders import physical_plan
from tests.comparison import assert_same_table, run_sql
from tests.conditions import large_table_plans

QUERIES = discover_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected comparisons on one dataset and return futures keyed by query name.

    The queries run concurrently because each is too small to use all cores. The edge-case
    dataset runs with the execution plans used for large tables.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_the_query_matches_its_sql
    }

    def validate_query(name):
        result_df = QUERIES[name](spark, data_dir)
        assert_same_table(result_df, run_sql(SQL[name], data_dir))
        assert not re.search("Cartesian|NestedLoop|Python", physical_plan(result_df))

    plan_context = (
        large_table_plans(spark) if request.param == "awkward_dir" else nullcontext()
    )
    with plan_context, ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(validate_query, name) for name in sorted(selected_names)
        }


@pytest.mark.parametrize("name", SQL)
def test_the_query_matches_its_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_queries_without_sql_preserve_schema_on_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    edge_case_df, empty_df = (
        QUERIES[name](spark, path) for path in (awkward_dir, empty_dir)
    )
    assert edge_case_df.dtypes == empty_df.dtypes
    assert len(edge_case_df.collect()) >= len(empty_df.collect())
