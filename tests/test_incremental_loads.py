"""Stored monthly loads equal one full build, resume and rerun safely; profile syncs follow the cursor."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from made_records import change, changes_frame, landed_frame, naive, ts
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import cdc
from tidemark.plans import build, incremental_loads, marts, staging
from tidemark.sources import api, tables

JAN, FEB, MAR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
feb, mar = ts(1) + dt.timedelta(days=31), ts(1) + dt.timedelta(days=60)


def made_changes(spark):
    return changes_frame(spark, [
        change(1, "c", 1, "001", ts(2), operator="A"), change(2, "c", 1, None, ts(3)), change(3, "c", 2, "001", ts(20)),
        change(4, "u", 1, "001", feb, operator="B"), change(5, "d", 1, None, feb),
        # A replay with other content, and a change that arrives behind the staged high-water mark.
        change(1, "c", 1, "001", ts(2), operator="Z", extracted=feb), change(6, "c", 3, "001", ts(4), extracted=feb),
        # March only repeats and ends what is known.
        change(4, "u", 1, "001", feb, operator="B", extracted=mar), change(7, "d", 2, "001", mar),
        change(8, "c", None, None, mar, stream="public.heartbeat"),
    ])


def test_monthly_loads(spark, scratch):
    changes = made_changes(spark)
    first = incremental_loads.load_site_syncs(spark, changes, scratch, before=FEB)
    assert {r["run_month"] for r in first.collect()} == {JAN}
    done = incremental_loads.load_site_syncs(spark, changes, scratch).collect()
    got = {(r["run_month"].month, r["table_name"]): tuple(r)[2:] for r in done}
    assert got == {
        (1, "replicate_sites_current"): (3, 0, 0, 3), (1, "replicate_sites_history"): (3, 0, 0, 3),
        (1, "stage_site_history"): (3, 0, 0, 3),
        (2, "replicate_sites_current"): (1, 1, 1, 3), (2, "replicate_sites_history"): (3, 0, 0, 6),
        (2, "stage_site_history"): (2, 0, 0, 5),
        (3, "replicate_sites_current"): (0, 0, 1, 2), (3, "replicate_sites_history"): (1, 0, 0, 7),
        (3, "stage_site_history"): (1, 0, 0, 6),
    }
    feed = tables.decode_change_feed(changes)
    replica = incremental_loads.site_replica(spark, scratch, MAR)
    assert replica.exceptAll(cdc.current_state(feed)).isEmpty() and replica.count() == 2
    history = spark.read.parquet(f"{scratch}/replicate_sites_history").select(*schemas.HISTORY_COLUMNS)
    assert history.exceptAll(cdc.history(feed)).isEmpty()
    assert sorted(incremental_loads.load_site_syncs(spark, changes, scratch).collect()) == sorted(done)


def test_a_run_stores_only_the_versions_it_brings(spark, scratch):
    late = changes_frame(spark, [
        # An update of a held key and one of a deleted key, both made before what is held.
        change(9, "u", 2, "001", ts(10), operator="L", extracted=feb), change(10, "u", 1, None, ts(1), extracted=mar),
    ])
    changes = made_changes(spark).unionByName(late)
    incremental_loads.load_site_syncs(spark, changes, scratch).collect()
    stored = spark.read.parquet(f"{scratch}/replicate_sites_current").groupBy("run_month").count().collect()
    assert {r["run_month"]: r["count"] for r in stored} == {JAN: 3, FEB: 3, MAR: 1}
    for run, end in ((JAN, feb), (FEB, mar), (MAR, mar + dt.timedelta(days=31))):
        expected = cdc.current_state(tables.decode_change_feed(changes.filter(F.col("_airbyte_extracted_at") < F.lit(end))))
        replica = incremental_loads.site_replica(spark, scratch, run)
        assert replica.exceptAll(expected).isEmpty() and expected.exceptAll(replica).isEmpty()


def test_a_cut_off_run_starts_over(spark, scratch):
    changes = made_changes(spark)
    expected = sorted(incremental_loads.load_site_syncs(spark, changes, f"{scratch}/whole").collect())
    root = f"{scratch}/cut"
    incremental_loads.load_site_syncs(spark, changes, root, before=FEB)
    # The February run wrote part of its history and then stopped.
    started = tables.decode_change_feed(changes).limit(1).select(*schemas.HISTORY_COLUMNS, "op")
    started.write.parquet(f"{root}/replicate_sites_history/run_month=2024-02-01")
    assert sorted(incremental_loads.load_site_syncs(spark, changes, root).collect()) == expected


def test_empty_feed_loads_nothing(spark, scratch):
    assert incremental_loads.load_site_syncs(spark, changes_frame(spark, []), scratch).isEmpty()


def test_profile_sync_fetches_from_the_cursor_on(spark):
    landed = landed_frame(spark, [
        ("a", 1, ts(1), "2021", "GA", "Georgia", "1"), ("b", 1, ts(5), "2022", "GA", "Georgia", "2"),
        ("c", 1, ts(9), "2022", "VA", "Virginia", "3"), ("d", 1, ts(5), "2022", "US", "Total", "NA"),
    ])
    # Made-up answers: a page, its record repeated in the same page, and a rate-limited request.
    records = [{"period": p, "stateid": s, "average-retail-price": v} for p, s, v in [
        ("2021", "GA", "old"), ("2022", "GA", "7"), ("2022", "GA", "8"), ("2022", "VA", "late"), ("2023", "GA", "9"), ("x", "GA", "0"),
    ]]
    body = json.dumps({"response": {"total": "6", "data": records}})
    pages = spark.createDataFrame([(4, ts(5), "u", 0, 9, 200, body), (5, ts(6), "u", 0, 9, 429, "{}")], schemas.PROFILE_PAGES)
    got = incremental_loads.sync_state_profiles(landed, pages).collect()
    assert {(r["period"], r["stateid"]): (r["average_retail_price"], r["loaded_at"], r["request_id"]) for r in got} == {
        ("2021", "GA"): ("1", naive(ts(1)), None), ("2022", "GA"): ("8", naive(ts(5)), 4),
        ("2022", "VA"): ("3", naive(ts(9)), None), ("2022", "US"): ("NA", naive(ts(5)), None),
        ("2023", "GA"): ("9", naive(ts(5)), 4),
    }


def test_requests_name_metrics_order_and_start(spark):
    def fetch(params):
        record = {"period": params["start"], "stateid": params["sort[0][column]"], "stateDescription": params["sort[0][direction]"],
                  "direct-use": ",".join(params[f"data[{i}]"] for i in range(4))}
        return 200, json.dumps({"response": {"total": "1", "data": [record]}})

    spark.dataSource.register(api.profile_api_source(fetch))
    landed = landed_frame(spark, [("a", 1, ts(1), "2021", "GA", "Georgia", "1")])
    (row,) = incremental_loads.request_new_profiles(spark, landed, length="10").collect()
    assert tuple(row)[:4] == (
        "2021", "period", "asc", "average-retail-price,average-retail-price-rank,direct-use,direct-use-rank"
    )


def test_a_build_folder_refuses_other_input(spark, scratch):
    wh, landed = build.Warehouse(spark, scratch), landed_frame(spark, [("a", 1, ts(1), "2021", "GA", "Georgia", "1")])
    feed = tables.decode_change_feed(made_changes(spark))
    build.tie_to_input(wh, feed, landed)
    build.tie_to_input(wh, feed, landed)
    with pytest.raises(ValueError, match="other input"):
        build.tie_to_input(wh, feed.filter("change_seq < 7"), landed)


def test_models_built_from_a_failing_one_are_held_back(spark, scratch):
    wh = build.Warehouse(spark, scratch)
    for name in build.MODEL_ORDER:
        spark.range(1).write.parquet(wh.path(name))
    report = spark.createDataFrame([("fact_new_sites", False), ("fact_new_sites", True), ("sites_wide", True)], "model string, passed boolean")
    published = build.publish(wh, report)
    assert published == [m for m in build.MODEL_ORDER if m not in ("fact_new_sites", "fact_new_sites_yearly")]


def test_two_names_under_one_operator_key(spark):
    feed = tables.decode_change_feed(changes_frame(spark, [
        change(i, "c", i, "001", ts(i), operator=name) for i, name in enumerate(["A", "A", "B", "A", "C", None], 1)
    ]))
    history = staging.stage_site_history(feed).withColumn(
        "operator_key", F.when(F.col("operator").isin("A", "B"), 1).when(F.col("operator") == "C", 2).otherwise(3).cast("long")
    )
    got = {(r[0], r[1], r[2].day) for r in marts.operator_history(history).collect()}
    assert got == {(1, "A", 1), (1, "B", 3), (1, "A", 4), (2, "C", 5), (3, "Unknown", 6)}
