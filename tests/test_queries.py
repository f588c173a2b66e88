"""Check each catalog query against its reference SQL on typical, edge-case and empty tables."""

import re
from unittest import mock

import pytest

from tests.comparison import assert_matches_sql
from wardtally.plans import catalog
from wardtally.plans.sql import queries_with_sql

# These queries have no single correct result and are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_patients",
    "approx_wait_quantiles",
    "audit_sample",
    "cluster_site_profiles",
    "flag_odd_records",
    "forecast_hourly_arrivals",
    "predict_admission",
    "predict_wait",
    "republish_archive",
    "suggest_missing_referral",
}
CASES = [
    f"{name}-{dataset}"
    for name in queries_with_sql()
    for dataset in ("small", "odd", "empty")
]


def assert_scalable(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan), plan


@pytest.fixture(scope="module")
def outcomes(spark, datasets, run_cases):
    def check_query(case):
        name, dataset = case.split("-")
        result_df = catalog()[name](spark, datasets[dataset])
        assert_scalable(result_df)
        assert_matches_sql(result_df, name, datasets[dataset])

    def with_plan_check(write_fn):
        return lambda df: assert_scalable(df) or write_fn(df)

    # A job's result only reads its output, so also check the plan of every write and checkpoint.
    df_class = type(spark.range(0))
    patches = {
        "write": property(with_plan_check(df_class.write.fget)),
        "checkpoint": with_plan_check(df_class.checkpoint),
    }
    with mock.patch.multiple(df_class, **patches):
        return run_cases(check_query)


@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(outcomes, case):
    outcomes[case].result()
