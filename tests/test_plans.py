"""Plan shapes: no Python evaluation or Cartesian products; filters reach the scan."""

from __future__ import annotations

import os
import re

import pytest

from tidemark.plans import audits, marts, reports, staging, timelines


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    staging.stage_site_history_job, staging.stage_state_metrics_job, marts.sites_wide_job,
    marts.sites_with_metrics_job, marts.fact_new_sites_job,
    lambda spark, folder: marts.dim_operator_scd(staging.stage_site_history_job(spark, folder)),
    marts.operator_history_job, reports.state_capacity_vs_price_job,
])
def test_no_python_or_cartesian(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_sites_wide_needs_no_join(spark, data_root):
    text = plan_text(marts.sites_wide_job(spark, os.path.join(data_root, "sf0.001")))
    assert "Join" not in text


def test_stream_filter_is_pushed_to_the_scan(spark, data_root):
    spark.catalog.clearCache()  # other tests cache the same input, which would replace the scan
    df = staging.stage_current_sites_job(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(stream), EqualTo(stream,public.sites)]" in text


def test_live_sites_are_not_shuffled_month_by_month(spark, data_root):
    text = plan_text(audits.live_sites_by_month_job(spark, os.path.join(data_root, "sf0.001")))
    assert not re.search(r"hashpartitioning\(m#\d+, id#", text)


def test_month_ends_shuffle_spans_and_not_months(spark, data_root):
    text = plan_text(timelines.month_end_restatements_job(spark, os.path.join(data_root, "sf0.001")))
    assert not re.search(r"hashpartitioning\(final#\d+, m#", text)


def test_wide_sites_read_only_what_their_columns_need(spark, data_root):
    spark.catalog.clearCache()
    text = plan_text(marts.sites_wide_job(spark, os.path.join(data_root, "sf0.001"), ["id", "sqft", "second_county"]))
    assert "sqft:" in text and "county:" in text and "operator:" not in text and "lon:" not in text
