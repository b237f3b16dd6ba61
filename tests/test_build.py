"""Full builds: every model written in order, restart resumes, checks gate publishing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.plans import build
from tidemark.sources import tables


def test_build_resumes_and_gates_publishing(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    feed = tables.read_site_feed(spark, folder)
    landed = tables.read_profile_landed(spark, folder)
    counts = {r["model"]: r["row_count"] for r in build.build_all_models(spark, feed, landed, scratch).collect()}
    assert list(counts) == build.MODEL_ORDER and all(v >= 0 for v in counts.values())
    wh = build.Warehouse(spark, scratch)
    assert wh.exists("fact_new_sites")
    again = {r["model"]: r["row_count"] for r in build.build_all_models(spark, feed, landed, scratch).collect()}
    assert again == counts  # written tables are reused, so a restart resumes and a rebuild agrees
    report = build.publish_marts_with_checks(spark, feed, landed, f"{scratch}/p").collect()
    assert len(report) == 8
    failing = {r["model"] for r in report if not r["passed"]}
    assert sorted(report) == sorted(build.run_checks(build.build_models(spark, feed, landed, wh)).collect())  # observed and read alike
    for model in ["sites_wide", "state_metrics_wide", "fact_new_sites"]:
        shown = spark.catalog.tableExists(build.table_name(model))
        assert shown == (model not in failing) and (not shown or spark.table(build.table_name(model)).count() == counts[model])
    assert wh.exists("check_report", layer="marts", schema="checks")


def test_schema_names():
    assert build.schema_name("  electricity ", "default") == "electricity"
    assert build.schema_name(None, "default") == build.schema_name("  ", "default") == "default"


def test_check_report_counts_match_single_checks(spark, data_root, scratch):
    from tidemark.plans import checks

    folder = os.path.join(data_root, "sf0.001")
    report = {(r["check_name"], r["column_name"]): r["failing_rows"] for r in build.publish_marts_with_checks(
        spark, tables.read_site_feed(spark, folder), tables.read_profile_landed(spark, folder), scratch).collect()}
    assert report[("accepted_values", "type")] == checks.check_site_type_values_job(spark, folder).count()
    assert report[("unique", "id")] == checks.check_fact_id_unique_job(spark, folder).count()
    assert report[("min_value", "direct_use_rank")] == checks.check_direct_use_rank_min_job(spark, folder).count()
    units = checks.check_single_units_job(spark, folder).filter(F.col("column_name") == "direct_use_units").count()
    assert report[("single_value", "direct_use_units")] == units
