"""Test that every query with a SQL definition matches that definition exactly on dirty data."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from portolan.catalog import QUERIES
from portolan.operators.ordering import SLICE_ROWS_SETTING
from tests.helpers import assert_tables_equal, run_sql_definition

ORDERING_QUERIES = (
    "plan_pending_requests",
    "duplicate_report_rows",
    "forecast_rankings",
    "dashboard_menus",
)


@pytest.fixture(scope="module")
def results(request, spark, rough_dir) -> dict[str, Future]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_matches_its_definition"
    ]

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, rough_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", ORDERING_QUERIES)
def test_result_is_unchanged_when_groups_exceed_task_row_limit(
    spark, rough_dir, setting, name
):
    setting(SLICE_ROWS_SETTING, 3)
    assert_tables_equal(
        QUERIES[name](spark, rough_dir), run_sql_definition(name, rough_dir)
    )


def test_dimensions_match_sql_definitions(rough, rough_dir):
    assert_tables_equal(
        rough.countries, run_sql_definition("country_dimension", rough_dir)
    )
    assert_tables_equal(
        rough.products, run_sql_definition("product_dimension", rough_dir)
    )
