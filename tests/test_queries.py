"""Compare every exact query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterloom.queries import deliveries, households, learning
from tests.compare import assert_same_rows, run_sql
from tests.stated_results import SQL_BY_QUERY

QUERIES_WITHOUT_SQL = [
    deliveries.approx_heavy_meters,
    deliveries.approx_reporting_meters,
    households.archives_to_cohort_readings,
    households.sample_cohort_meter,
    learning.classify_household_meters,
    learning.cluster_load_shapes,
    learning.detect_anomalous_days,
    learning.forecast_day_ahead,
    learning.learned_gap_filling,
    learning.match_peer_meters,
    learning.panel_adjusted_daily_load,
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' queries, run concurrently as one small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    table_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }

    def run_query(query, tables):
        return query(spark, table_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(request, results, query, tables):
    expected = run_sql(request.getfixturevalue(tables), SQL_BY_QUERY[query])
    assert expected.num_rows > 0 or tables == "empty_tables"
    assert_same_rows(results[query, tables].result(), expected)


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_edge_cases_and_empty_input(results, query, tables):
    result = results[query, tables].result()
    assert result.num_rows == 0 or tables != "empty_tables"
