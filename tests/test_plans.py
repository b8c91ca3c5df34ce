"""Compare each plan's output with its reference SQL."""

import re

import pytest

from footfall.plans.catalog import PLANS, get_reference_sql
from tests.support import assert_matches_sql, physical_plan

QUERIES_WITH_SQL = sorted(name for name in PLANS if get_reference_sql(name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_plan_matches_sql_on_sample_data(spark, sample_site, name):
    assert_matches_sql(
        PLANS[name](spark, sample_site), get_reference_sql(name), sample_site
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_plan_matches_sql_on_edge_cases_with_split_keys(
    spark, odd_site, as_if_large, name
):
    result = PLANS[name](spark, odd_site)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result)
    )
    assert_matches_sql(result, get_reference_sql(name), odd_site)


@pytest.mark.parametrize(
    "name", sorted(PLANS.keys() - {"table_audit", "traffic_forecast"})
)
def test_plan_returns_no_rows_for_empty_tables(spark, empty_site, name):
    assert PLANS[name](spark, empty_site).collect() == []
