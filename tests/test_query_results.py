"""Tests that each query with reference SQL returns the same rows and types as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from eventlayers.queries.registry import get_named_queries
from eventlayers.scratch import scratch_scope
from tests.equivalence import assert_same_rows, run_sql, get_reference_sql

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(session, request):
    """Yield a future per selected case, running four at a time because small queries leave most cores idle."""

    def run_query(name, data_dir):
        with scratch_scope(session):
            return QUERIES[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, request, name, dataset):
    expected = run_sql(
        get_reference_sql(QUERIES[name]), request.getfixturevalue(dataset)
    )
    assert_same_rows(results[name, dataset].result(), expected)
