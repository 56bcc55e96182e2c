"""Test that every analysis with reference SQL matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fevertrace.cli import discover_analyses
from tests.support import assert_matches_sql, sql_beside


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(analysis, folder):
        assert_matches_sql(
            analysis(spark, folders[folder]), sql_beside(analysis), folders[folder]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "analysis", list(filter(sql_beside, discover_analyses().values()))
)
def test_result_matches_reference_sql(request, comparisons, analysis, folder):
    comparisons[request.node.name].result()
