"""Test that every query with reference SQL matches it exactly on the sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from reelwright.queries import available_queries
from tests.support import assert_matches_sql


def _collect_query_sql_pairs() -> dict[str, tuple]:
    pairs = {}
    for name, query in available_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and (
            sql := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            pairs[name] = query, sql
    return pairs


QUERIES = _collect_query_sql_pairs()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since one query on these small tables leaves most cores idle."""
    table_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(name: str, tables: str) -> int:
        query, sql = QUERIES[name]
        return assert_matches_sql(
            query(spark, table_dirs[tables]), table_dirs[tables], sql
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    assert (
        comparisons[request.node.nodeid].result() > 0
    ), f"the {tables} tables give {name} nothing to do"
