"""Edge cases of change application, incremental loads and null-aware lookups."""

from __future__ import annotations

import pytest
from made_records import change, changes_frame, landed_frame, site_id, ts

from tidemark import schemas
from tidemark.operators import cdc
from tidemark.operators.incremental import incremental_append, incremental_merge
from tidemark.plans import marts, staging
from tidemark.sources import landing, tables


def live_row(seq, op, sid, county, at, **kw):
    base = dict(state="Georgia", state_abb="GA", state_id="13", county="C", operator="Acme", sqft=10, type="building")
    base.update(kw)
    return change(seq, op, sid, county, at, **base)


def test_empty_target_counts_as_first_run(spark):
    source = changes_frame(spark, [live_row(1, "c", 1, "001", ts(1)), live_row(2, "c", 2, "001", ts(2))])
    empty = source.filter("false")
    assert incremental_append(empty, source, "_ab_cdc_updated_at", "change_seq").count() == 2
    assert incremental_append(None, source, "_ab_cdc_updated_at", "change_seq").count() == 2


def test_boundary_rows_are_kept_and_rerun_appends_nothing(spark):
    first = changes_frame(spark, [live_row(1, "c", 1, "001", ts(1)), live_row(2, "c", 2, "001", ts(2))])
    later = changes_frame(spark, [
        live_row(1, "c", 1, "001", ts(1)), live_row(2, "c", 2, "001", ts(2)),
        live_row(3, "c", 3, "001", ts(2)),  # new change sharing the boundary time
    ])
    delta = incremental_append(first, later, "_ab_cdc_updated_at", "change_seq")
    assert [r["change_seq"] for r in delta.collect()] == [3]
    target = first.unionByName(delta)
    assert incremental_append(target, later, "_ab_cdc_updated_at", "change_seq").count() == 0
    replayed = incremental_append(first, later, "_ab_cdc_updated_at", unique_key=None)
    assert replayed.count() == 2  # boundary row replayed plus the new one


def test_merge_never_revises_earlier_years(spark):
    target = spark.createDataFrame([(2022, "GA", 1), (2023, "GA", 2)], "year int, state_abb string, v int")
    source = spark.createDataFrame([(2022, "GA", 9), (2023, "GA", 3), (2024, "GA", 4)], "year int, state_abb string, v int")
    got = sorted(tuple(r) for r in incremental_merge(target, source, ["year", "state_abb"], "year").collect())
    assert got == [(2022, "GA", 1), (2023, "GA", 3), (2024, "GA", 4)]


def test_two_changes_at_one_time_latest_log_position_wins(spark):
    feed = tables.decode_change_feed(changes_frame(spark, [
        live_row(5, "u", 1, "001", ts(2), operator="Later"),
        live_row(4, "u", 1, "001", ts(2), operator="Earlier"),
        live_row(1, "c", 1, "001", ts(1)),
    ]))
    assert [r["operator"] for r in cdc.current_state(feed).collect()] == ["Later"]


def test_old_update_after_delete_does_not_revive(spark):
    state = cdc.latest_per_key(tables.decode_change_feed(changes_frame(spark, [
        live_row(1, "c", 1, "001", ts(1)),
        change(3, "d", 1, "001", ts(3)),
    ])).select(*schemas.REPLICA_COLUMNS, "op"))
    late = tables.decode_change_feed(changes_frame(spark, [
        live_row(2, "u", 1, "001", ts(2), extracted=ts(9)),
    ])).select(*schemas.REPLICA_COLUMNS, "op")
    assert cdc.live_rows(cdc.merge_changes(state, late)).count() == 0


def test_replays_and_repeats_count_once(spark):
    rows = [live_row(1, "c", 1, "001", ts(1)), live_row(1, "c", 1, "001", ts(1)),
            live_row(1, "c", 1, "001", ts(1), extracted=ts(8))]
    feed = tables.decode_change_feed(changes_frame(spark, rows))
    assert feed.count() == 1


def test_deleting_one_county_of_two(spark):
    feed = tables.decode_change_feed(changes_frame(spark, [
        live_row(1, "c", 1, "001", ts(1)), live_row(2, "c", 1, "002", ts(1)), change(3, "d", 1, "001", ts(2)),
    ]))
    wide = marts.sites_wide(staging.stage_current_sites(cdc.current_state(feed))).collect()
    assert [(r["county_id"], r["second_county_id"]) for r in wide] == [("002", None)]


def test_null_site_state_code_empties_metric_only_states(spark):
    feed = tables.decode_change_feed(changes_frame(spark, [
        live_row(1, "c", 1, "001", ts(1)),
        live_row(2, "c", 2, "001", ts(1), state_abb=None),
    ]))
    history = staging.stage_site_history(cdc.history(feed))
    metrics = staging.stage_state_metrics(landed_frame(spark, [("x", 1, ts(5), "2023", "AK", "Alaska", "1.0")]))
    dim = marts.dim_state(history, metrics).collect()
    assert {r["state_abb"] for r in dim} == {"GA", None}


def test_respelt_state_gives_two_dimension_rows_and_fact_stays_unique(spark):
    feed = tables.decode_change_feed(changes_frame(spark, [
        live_row(1, "c", 1, "001", ts(1)), live_row(2, "c", 2, "001", ts(1), state="Georgia "),
    ]))
    history = staging.stage_site_history(cdc.history(feed))
    metrics = staging.stage_state_metrics(landed_frame(spark, [("x", 1, ts(5), "2023", "GA", "Georgia", "1.0")]))
    dim = marts.dim_state(history, metrics)
    assert dim.filter("state_abb = 'GA'").count() == 2
    fact = marts.fact_new_sites(history, dim)
    assert fact.count() == fact.select("id").distinct().count() == 2


def test_unmapped_stream_fails_before_landing(spark):
    rows = [live_row(1, "c", 1, "001", ts(1)), change(2, "c", None, None, ts(1), stream="public.site_notes")]
    with pytest.raises(landing.UnmappedStream):
        landing.land_streams(changes_frame(spark, rows))
    report = {r["stream"]: (r["namespace"], r["table_name"]) for r in landing.route_report(changes_frame(spark, rows)).collect()}
    assert report == {"public.sites": ("raw_sites", "sites"), "public.site_notes": (None, None)}


def test_site_ids_keep_leading_zeros(spark):
    feed = tables.decode_change_feed(changes_frame(spark, [live_row(1, "c", 7, "001", ts(1))]))
    assert feed.first()["id"] == site_id(7) == "00000000007"
