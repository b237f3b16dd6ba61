"""Reports checked against brute-force computations on small inputs with odd rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.plans import audits, marts, reports, staging
from tidemark.sources import tables


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return tables.read_site_feed(spark, os.path.join(data_root, "odd")).cache()


@pytest.fixture(scope="module")
def wide(feed):
    return marts.sites_wide(staging.stage_current_sites(cdc.current_state(feed))).cache()


def test_nearest_rank_quantiles(wide):
    got = {r["type"]: (r["sites"], r["median_sqft"], r["p90_sqft"]) for r in reports.site_area_quantiles_by_type(wide).collect()}
    values = defaultdict(list)
    for r in wide.filter("sqft IS NOT NULL AND type IS NOT NULL").collect():
        values[r["type"]].append(r["sqft"])
    want = {}
    for t, vs in values.items():
        vs.sort()
        n = len(vs)
        want[t] = (n, vs[math.ceil(0.5 * n) - 1], vs[math.ceil(0.9 * n) - 1])
    assert got == want


def test_approximate_distinct_within_five_percent(wide):
    got = {r["state_abb"]: r["approx_operators"] for r in reports.approx_distinct_operators_by_state(wide).collect()}
    exact = defaultdict(set)
    for r in wide.filter("state_abb IS NOT NULL AND operator IS NOT NULL").collect():
        exact[r["state_abb"]].add(r["operator"])
    assert set(got) == set(exact)
    assert all(abs(got[s] - len(ops)) <= 0.05 * len(ops) for s, ops in exact.items())


def test_approximate_quantiles_within_rank_error(wide):
    got = {r["state_abb"]: r for r in reports.approx_area_quantiles_by_state(wide).collect()}
    values = defaultdict(list)
    for r in wide.filter("state_abb IS NOT NULL AND sqft IS NOT NULL").collect():
        values[r["state_abb"]].append(float(r["sqft"]))
    for state, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[state]["sites"] == n
        for q, col in [(0.5, "approx_median"), (0.9, "approx_p90")]:
            lo = vs[max(math.ceil((q - 0.01) * n), 1) - 1]
            hi = vs[min(math.ceil((q + 0.01) * n), n) - 1]
            assert lo <= got[state][col] <= hi


def test_heavy_hitters(feed):
    counts = Counter(r["id"] for r in feed.select("id").collect())
    n = sum(counts.values())
    got = {r["id"]: r["approx_changes"] for r in reports.approx_top_changed_sites(feed).collect()}
    assert {i for i, c in counts.items() if c > 0.01 * n} <= set(got)
    assert all(counts[i] >= 0.009 * n and abs(got[i] - counts[i]) <= 0.001 * n for i in got)


def test_live_sites_by_month_brute_force(feed):
    got = {r["month"]: (r["live_keys"], r["live_sites"]) for r in audits.live_sites_by_month(feed).collect()}
    changes = sorted(feed.select("id", "county_id", "op", "_ab_cdc_updated_at", "change_seq").collect(),
                     key=lambda r: (r["_ab_cdc_updated_at"], r["change_seq"]))
    for month in sorted(got)[::5]:
        end = month.replace(year=month.year + (month.month == 12), month=month.month % 12 + 1)
        state = {}
        for r in changes:
            if r["_ab_cdc_updated_at"].date() < end:
                state[(r["id"], r["county_id"])] = r["op"]
        live = [k for k, op in state.items() if op != "d"]
        assert got[month] == (len(live), len({k[0] for k in live if k[0] is not None}))


def test_yearly_counts_sum_to_fact_rows(feed, spark, data_root):
    history = staging.stage_site_history(cdc.history(feed))
    metrics = staging.stage_state_metrics(tables.read_profile_landed(spark, os.path.join(data_root, "odd")))
    fact = marts.fact_new_sites(history, marts.dim_state(history, metrics))
    # The odd tables hold a site change without id; it forms a fact row the count skips.
    ids = fact.filter("id IS NOT NULL").count()
    assert marts.fact_new_sites_yearly(fact).agg(F.sum("num_new_datacenters")).first()[0] == ids
    cumulative = reports.cumulative_sites_by_state_year(fact)
    last = cumulative.groupBy("state_key").agg(F.max_by("cumulative_sites", "year").alias("c"))
    dated = fact.filter("service_start_date IS NOT NULL").count()  # a row without id has no start year
    assert last.agg(F.sum("c")).first()[0] == dated


def test_tenures_never_overlap(feed):
    scd = marts.dim_operator_scd(staging.stage_site_history(cdc.history(feed))).collect()
    per_site = defaultdict(list)
    for r in scd:
        per_site[r["id"]].append((r["valid_from"], r["valid_to"]))
    for spans in per_site.values():
        spans.sort()
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to is not None and a_to <= b_from
        assert sum(1 for _, to in spans if to is None) <= 1
