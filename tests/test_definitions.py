"""Test each query against its SQL definition on sample data, edge cases with skewed groups split, and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_tables_equal, run_sql_definition
from tests.support.session import TINY_SLICE_ROWS
from turnfold import definitions
from turnfold.catalog import discover_queries
from turnfold.operators.skew import SLICE_ROWS_SETTING

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions.names()]
# Every step also runs as part of a job, so individual steps only need the edge-case dataset.
JOBS = [
    name
    for name, query in QUERIES.items()
    if not query.__module__.startswith("turnfold.steps")
]
CASES = [
    *[("sample", name) for name in JOBS if name in QUERIES_WITH_SQL],
    *[("odd", name) for name in QUERIES_WITH_SQL],
    *[("empty", name) for name in JOBS],
]


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures keyed by selected test case. Queries run concurrently because each leaves most cores idle."""
    skew_session = spark.newSession()
    skew_session.conf.set(SLICE_ROWS_SETTING, TINY_SLICE_ROWS)

    def run_query(data, name):
        return QUERIES[name](
            skew_session if data == "odd" else spark, folders[data]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_sql_definition(results, folders, data, name):
    result = results[data, name].result()
    if name in QUERIES_WITH_SQL:
        assert_tables_equal(result, run_sql_definition(name, folders[data]))
        assert result.num_rows or data == "empty"
    else:
        assert not result.num_rows
