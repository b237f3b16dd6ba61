"""Streaming jobs equal their batch results, across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from made_records import change, changes_frame, site_id, ts
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import cdc
from tidemark.plans import build
from tidemark.sources import tables
from tidemark.streaming import jobs
from tidemark.streaming.partitioned import PartitionedTable
from tidemark.streaming.refresh import ModelRefresh


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def parts(spark, data_root, tmp_path_factory):
    """The small feed split by delivery time into four files, landed one by one."""
    raw = tables.read_site_changes(spark, os.path.join(data_root, "sf0.001"))
    folder = str(tmp_path_factory.mktemp("feed"))
    syncs = sorted(r[0] for r in raw.select("_airbyte_extracted_at").distinct().collect())
    cuts = [syncs[len(syncs) * i // 4] for i in range(1, 4)]
    bounds = [None, *cuts, None]
    pieces = []
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("_airbyte_extracted_at") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("_airbyte_extracted_at") < F.lit(bounds[i + 1]))
        pieces.append(raw.filter(cond))
    return raw, folder, pieces


def land(pieces, folder, upto):
    for i in range(upto):
        target = f"{folder}/part{i}"
        if not os.path.exists(target):
            pieces[i].coalesce(1).write.parquet(target)


def stream_of(spark, folder):
    return spark.readStream.schema(schemas.SITE_CHANGES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part*")


def test_replica_survives_restart(spark, parts, scratch):
    raw, folder, pieces = parts
    land(pieces, folder, 2)
    jobs.stream_sites_current(spark, stream_of(spark, folder), scratch)
    land(pieces, folder, 4)
    final = jobs.stream_sites_current(spark, stream_of(spark, folder), scratch)  # restart from checkpoint
    assert rows(final) == rows(cdc.current_state(tables.decode_change_feed(raw)))


def test_history_survives_restart(spark, parts, scratch):
    raw, folder, pieces = parts
    land(pieces, folder, 4)
    jobs.stream_sites_history(spark, stream_of(spark, folder), scratch)
    again = jobs.stream_sites_history(spark, stream_of(spark, folder), scratch)  # nothing new: no duplicates
    assert rows(again) == rows(cdc.history(tables.decode_change_feed(raw)))


def test_late_changes_count_and_replays_do_not(spark, scratch):
    """A change 40 days late reaches both tables; a replay with other content changes nothing."""
    late = dt.timedelta(days=40)
    batches = [
        [change(2, "c", 2, "001", ts(1), operator="B")],
        [change(4, "u", 2, "001", ts(30) + late, operator="C")],
        [change(1, "c", 1, "001", ts(2), operator="A", extracted=ts(30) + late)],
        [change(4, "u", 2, "001", ts(30) + late, operator="changed", extracted=ts(30) + 2 * late)],
    ]
    for n, batch in enumerate(batches):
        changes_frame(spark, batch).coalesce(1).write.parquet(f"{scratch}/feed/part={n}")
        stream = spark.readStream.schema(schemas.SITE_CHANGES).parquet(f"{scratch}/feed/part=*")
        current = jobs.stream_sites_current(spark, stream, f"{scratch}/current")
        firsts = jobs.stream_dedup_changes(spark, stream, f"{scratch}/firsts")
        alerts = jobs.stream_late_change_alerts(spark, stream, f"{scratch}/alerts")
    assert sorted((r["id"], r["operator"]) for r in current.collect()) == [(site_id(1), "A"), (site_id(2), "C")]
    assert sorted((r["change_seq"], r["operator"]) for r in firsts.collect()) == [(1, "A"), (2, "B"), (4, "C")]
    assert sorted(r["change_seq"] for r in alerts.collect()) == [1, 4]


def test_hourly_counts_and_alerts(spark, parts, scratch):
    raw, folder, pieces = parts
    land(pieces, folder, 4)
    hourly = jobs.stream_changes_per_hour(spark, stream_of(spark, folder), f"{scratch}/h")
    feed = tables.decode_change_feed(raw)
    want = feed.groupBy(F.window("_ab_cdc_updated_at", "1 hour").start.alias("s"), "op").count()
    assert hourly.agg(F.sum("changes")).first()[0] == feed.count()
    assert hourly.count() == want.count()
    alerts = jobs.stream_late_change_alerts(spark, stream_of(spark, folder), f"{scratch}/a")
    assert alerts.filter(F.col("delay_seconds") <= 86400).count() == 0


def test_sessions_match_batch(spark, parts, scratch):
    raw, folder, pieces = parts
    land(pieces, folder, 4)
    feed = tables.decode_change_feed(raw)
    got = jobs.stream_site_edit_sessions(spark, stream_of(spark, folder), scratch)
    assert rows(got) == rows(jobs.edit_sessions(feed).select("id", "session_start", "session_end", "changes"))
    assert got.agg(F.sum("changes")).first()[0] == feed.count()


def test_refreshed_models_equal_full_builds(spark, data_root, scratch):
    """After a batch, a replay included, each model equals its full build over all changes so far."""
    landed = tables.read_profile_landed(spark, os.path.join(data_root, "sf0.001"))
    first = [
        change(1, "c", 1, "001", ts(1), operator="A"), change(2, "c", 1, "003", ts(1), operator="B"),
        change(3, "c", 2, "001", ts(2), operator=None), change(4, "c", 3, "001", ts(2), operator="A"),
    ]
    batches = [
        first, [change(5, "d", 1, "001", ts(3)), change(6, "u", 3, "001", ts(4), operator="C")],
        [first[0], change(7, "d", 2, "001", ts(5)), change(8, "c", 4, "001", ts(1, 5), operator="D", state="Ohio", state_abb="OH", state_id="39")],
        [], [change(9, "c", 2, "001", ts(9), operator="E")],
    ]
    refresh, seen = ModelRefresh(spark, f"{scratch}/stream", landed, partitions=16), []
    for number, batch in enumerate(batches):
        seen += batch
        raw = changes_frame(spark, batch)
        refresh.apply(raw, number)
        if number == 2:
            refresh.apply(raw, number)
        if number in (0, 3):
            continue
        full = build.build_models(
            spark, tables.decode_change_feed(changes_frame(spark, seen)), landed, build.Warehouse(spark, f"{scratch}/full{number}")
        )
        for name in build.MODEL_ORDER:
            got = refresh.model(name).select(*full[name].columns)
            assert sorted(map(str, got.collect())) == sorted(map(str, full[name].collect())), (number, name)
        failing = {r["model"] for r in build.run_checks(full).filter("not passed").collect()}
        if "fact_new_sites" not in failing:
            assert sorted(map(str, refresh.model("fact_new_sites", True).collect())) == sorted(map(str, refresh.model("fact_new_sites").collect()))
    assert len(refresh.changed["sites_wide"]) == 1  # the last batch touches one site


def test_continuous_run_returns_its_query(spark, parts, scratch):
    _, folder, pieces = parts
    land(pieces, folder, 4)
    query = jobs.stream_sites_current(spark, stream_of(spark, folder), scratch, processing_time="6 minutes")
    assert query.isActive
    query.stop()


def test_half_replaced_partitions_are_redone(spark, scratch):
    """A version that was set aside is applied from there, whatever its rows depend on now."""
    table = PartitionedTable(spark, f"{scratch}/table")
    rows = lambda *values: spark.createDataFrame([(v, v % 2) for v in values], "v int, part int")
    table.replace(rows(1, 2, 4), [0, 1], 1)
    table.replace(rows(3), [1], 2)
    table.replace(rows(9), [1], 2)
    assert sorted(r["v"] for r in table.read().collect()) == [2, 3, 4]
    table.replace(rows(), [0])
    assert [r["v"] for r in table.read().collect()] == [3]
