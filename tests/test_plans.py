"""Plan checks: no Cartesian products and no row-at-a-time Python UDFs."""

import pytest

from textgraph import jobs

JOBS = ["top_entities", "entity_leaders", "lookup_replay", "resolved_triples", "lexicon_mentions",
        "cluster_silhouette", "late_feed_records"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cartesian_or_row_udf(spark, small_tables, name):
    plan = getattr(jobs, name)(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_feed_filters_reach_the_scan(spark, small_tables):
    df = jobs.late_feed_records(spark, small_tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<offset:bigint,partition:int,timestamp:timestamp>" in plan
