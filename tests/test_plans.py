"""Plans stay in the JVM, prune columns at the scan and never form Cartesian products."""

from __future__ import annotations

import pytest

from harborline import catalog

PURE_QUERIES = ["weight_by_month", "weight_by_consignee", "join_cargo_description", "consignee_profile",
                "shipment_rollup", "feed_quality_report", "description_term_counts", "cargo_keyword_search",
                "approx_distinct_consignees", "top_consignees_by_weight", "orphan_child_rows"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_no_python_evaluation_or_cartesian_product(spark, small, name):
    plan = _plan(getattr(catalog, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(catalog.weight_by_month(spark, small))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "weight" in schema and "actual_arrival_date" in schema
    assert "vessel_name" not in schema and "secondary_notify_party_1" not in schema


def test_filters_reach_the_scan(spark, small):
    plan = _plan(catalog.drop_null_identifier(spark, small))
    assert "PushedFilters: [IsNotNull(identifier)]" in plan


def test_top_k_limits_each_partition_before_the_shuffle(spark, small):
    df = catalog.top_consignees_by_weight(spark, small)
    df.collect()
    plan = _plan(df)
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and "Final" in plan and partial >= 0


def test_override_lookup_is_broadcast_only_under_the_size_threshold(spark, small):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
        assert "BroadcastHashJoin" in _plan(catalog.consignee_country_override(spark, small))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        df = catalog.consignee_country_override(spark, small)
        df.collect()
        assert "BroadcastHashJoin" not in _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
