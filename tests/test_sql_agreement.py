"""Check that each query with reference SQL returns the same columns and rows as DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter.queries.catalogue import all_queries
from tests import awkward
from tests.support import JOIN_STRATEGIES, assert_matches_sql, write_tables


def get_reference_sql(name, query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := get_reference_sql(name, query))
}


@pytest.fixture(scope="module")
def inputs(data_dir, tmp_path_factory):
    """Map each dataset name to its data directory and Spark session options."""
    edge_case_dir = write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())
    return {
        "delivered": (data_dir, {}),
        "awkward": (edge_case_dir, JOIN_STRATEGIES["salted"]),
        "empty": (write_tables(tmp_path_factory.mktemp("empty")), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, inputs):
    """Yield futures for the selected queries, run concurrently as they mostly wait on small jobs."""

    def run_query(dataset, name):
        session, (data_dir, options) = spark.newSession(), inputs[dataset]
        for key, value in options.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    cases = [(params["tables"], params["name"]) for params in test_params]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", ["delivered", "awkward", "empty"])
def test_query_matches_reference_sql(inputs, results, tables, name):
    assert_matches_sql(results[tables, name].result(), inputs[tables][0], SQL[name])


@pytest.mark.parametrize(
    ("tables", "name"), [("empty", q) for q in QUERIES if q not in SQL]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, tables, name
):
    assert results[tables, name].result().num_rows == 0
