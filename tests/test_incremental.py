"""Applying the landed feed sync by sync equals one full build; reruns change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import cdc
from tidemark.plans import audits, staging
from tidemark.sources import tables

STATE = schemas.REPLICA_COLUMNS + ["op"]


def rows(df):
    """Rows in a stable order that tolerates NULLs."""
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return tables.read_site_changes(spark, os.path.join(data_root, "sf0.001")).cache()


def sync_batches(raw, n_batches=4):
    """Split the deliveries into consecutive groups of syncs, in delivery order."""
    syncs = sorted(r[0] for r in raw.select("_airbyte_extracted_at").distinct().collect())
    step = max(len(syncs) // n_batches, 1)
    bounds = [syncs[i] for i in range(0, len(syncs), step)][1:] + [None]
    lo = None
    for hi in bounds:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_airbyte_extracted_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("_airbyte_extracted_at") < F.lit(hi))
        yield raw.filter(cond)
        lo = hi


def test_replica_batches_equal_full_build(raw):
    state = None
    for batch in sync_batches(raw):
        changes = tables.decode_change_feed(batch).select(*STATE)
        state = cdc.latest_per_key(changes) if state is None else cdc.merge_changes(state, changes)
        state = state.select(*STATE).cache()
    full = cdc.current_state(tables.decode_change_feed(raw))
    assert rows(cdc.live_rows(state)) == rows(full)
    rerun = cdc.merge_changes(state, tables.decode_change_feed(raw).select(*STATE))
    assert rows(rerun) == rows(state)


def test_history_batches_equal_full_build(raw):
    history = None
    for batch in sync_batches(raw):
        changes = cdc.history(tables.decode_change_feed(batch))
        new = changes if history is None else cdc.new_changes(history, changes)
        history = new if history is None else history.unionByName(new)
        history = history.cache()
    full = cdc.history(tables.decode_change_feed(raw))
    assert history.count() == full.count()
    assert rows(history) == rows(full)
    assert cdc.new_changes(history, full).count() == 0


def test_staged_history_rerun_appends_nothing(raw):
    history = cdc.history(tables.decode_change_feed(raw))
    target = staging.stage_site_history(history).cache()
    assert staging.stage_site_history_increment(target, history).count() == 0
    assert staging.stage_site_history_increment(None, history).count() == target.count()


def test_metrics_sync_by_sync_equals_declarative(spark, data_root):
    landed = tables.read_profile_landed(spark, os.path.join(data_root, "sf0.001")).cache()
    target = None
    for (sync,) in sorted(landed.select("sync_id").distinct().collect()):
        target = staging.stage_state_metrics_run(target, landed.filter(F.col("sync_id") == sync)).cache()
        target.count()
    assert rows(target) == rows(staging.stage_state_metrics(landed))


def test_replay_ends_at_replica_size(raw):
    timeline = audits.replay_feed_by_sync_batches(raw).orderBy(F.col("sync_at").desc()).first()
    assert timeline["live_keys"] == cdc.current_state(tables.decode_change_feed(raw)).count()


def test_as_of_last_change_equals_replica(raw):
    feed = tables.decode_change_feed(raw)
    last = feed.agg(F.max("_ab_cdc_updated_at")).first()[0]
    assert rows(audits.sites_as_of_time(feed, last)) == rows(cdc.current_state(feed))
