"""Physical plans: no Python evaluation, filters and column pruning at the scan, lookups broadcast."""

from __future__ import annotations

import pytest

from firmscope.plans import modelling, queries
from firmscope.plans.jobs import Registry

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_master_records", "event_counts_per_company", "build_company_features", "source_quality_report",
     "unparseable_value_report", "band_registered_capital", "repair_registration_dates", "business_changes_monthly"],
)
def test_no_python_in_plans(spark, sf_dir, name):
    plan = plan_of(getattr(queries, name)(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_training_input_has_no_python(spark, sf_dir):
    plan = plan_of(modelling.training_feature_set(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_key_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = plan_of(queries.event_counts_per_company(spark, sf_dir))
    assert "PushedFilters: [Not(EqualNullSafe(company_name,company_name)), IsNotNull(chanle_id)" in plan
    assert "ReadSchema: struct<change_time:string,chanle_id:bigint,company_gather_time:string,company_name:string>" \
        in plan


def test_lookups_are_broadcast(spark, sf_dir):
    reg = Registry(spark, sf_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        from firmscope.operators.features import build_features

        profiles = reg.profiles.checkpoint(eager=True)  # leave only the lookup joins in the plan
        plan = plan_of(build_features(profiles, reg.industry_lookup, reg.type_lookup, reg.district_lookup))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
