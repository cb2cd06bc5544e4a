"""Check that every query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leadledger.cli import named_queries
from leadledger.plans.definitions import list_definitions, load_definition
from tests.samples import DEGENERATE_EXPORTS, make_edge_case_exports
from tests.support import assert_same_rows, run_sql, collect_tuples, write_exports

QUERIES = {
    name: query for name, query in named_queries().items() if name in list_definitions()
}
SYNTHETIC_INPUTS = {
    "awkward": make_edge_case_exports(),
    "sparse": make_edge_case_exports(rows=16),
    "degenerate": DEGENERATE_EXPORTS,
    "empty": {},
}


@pytest.fixture(scope="module", params=["given", *SYNTHETIC_INPUTS])
def outcomes(request, spark, medium_dir, tmp_path_factory):
    """Map each selected query to a future of its Spark and SQL results for one input dataset.

    The queries are small, so they run concurrently.
    """
    data_dir = medium_dir
    if request.param in SYNTHETIC_INPUTS:
        data_dir = write_exports(
            tmp_path_factory.mktemp("exports"), **SYNTHETIC_INPUTS[request.param]
        )

    def run_query_and_sql(name):
        df = QUERIES[name](spark, data_dir)
        return (df.columns, collect_tuples(df)), run_sql(
            load_definition(name), data_dir
        )

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query_and_sql, name)
            for name in QUERIES
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(name, outcomes):
    (columns, rows), (expected_columns, expected_rows) = outcomes[name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
