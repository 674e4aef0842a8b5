"""Check that each plan with a reference SQL query matches that query's result in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tidemark.plans import streams
from tidemark.plans.index import PLANS

SQL_STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Yield a future per selected comparison. They run concurrently because small plans leave most cores idle."""

    def compare(name):
        assert_matches_sql(PLANS[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    plan_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in plan_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_streaming_extract_matches_reference_sql_except_processing_time(
    spark, data_dir
):
    extract_df = streams.stream_lookback_etl(spark, data_dir)
    assert extract_df.filter("processing_time IS NULL").isEmpty()
    assert_matches_sql(
        extract_df.drop("processing_time"), data_dir, streams.STREAMED_SALES_SQL
    )
