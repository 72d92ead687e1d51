"""Physical plans: work stays in the JVM, filters and pruning reach the scan."""

import re

import pytest
from ledgerlens.plans import model_queries as MQ
from ledgerlens.plans import store_queries as SQ

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_custom_predictor_runs_in_arrow_batches(spark, sf001):
    assert "MapInPandas" in plan_of(MQ.score_with_custom_predictor(spark, sf001))


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(SQ.fraud_trend_rows(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("EqualTo(currency,USD)" in p for p in pushed)
    schema = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)[0]
    assert "merchant" not in schema and "velocity_last_hour" not in schema
    plan = plan_of(SQ.fraud_count_by_country(spark, sf001))
    assert any("EqualTo(is_fraudulent,true)" in p for p in re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "ReadSchema: struct<country:string,is_fraudulent:boolean>" in plan


def test_requests_are_broadcast_not_shuffled_with_the_store(spark, sf001):
    plan = plan_of(SQ.fraud_trends_for_requests(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
