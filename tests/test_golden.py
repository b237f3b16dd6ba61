"""A ten-change scenario with hand-worked results for every model."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from made_records import change, changes_frame, landed_frame, naive, site_id, ts

from tidemark.functions import surrogate_key
from tidemark.operators import cdc
from tidemark.plans import marts, staging
from tidemark.sources import tables

T1, T2, T3 = ts(1), ts(2), ts(3)


def site(seq, op, sid, county_id, at, state, state_abb, state_id, operator, sqft, type_):
    return change(seq, op, sid, county_id, at, state=state, state_abb=state_abb, state_id=state_id,
                  county=f"County {county_id}", operator=operator, name=f"Site {sid}", sqft=sqft,
                  lon=-80.0, lat=35.0, type=type_)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        site(1, "c", 1, "097", T1, "Georgia", "GA", "13", "Acme", 100, "building"),
        site(2, "c", 1, "067", T1, "Georgia", "GA", "13", "Acme", 100, "building"),
        site(3, "c", 1, "121", T1, "Georgia", "GA", "13", "Acme", 100, "building"),
        site(4, "c", 2, "127", T1, "Puerto Rico", "PR", "72", None, None, "point"),
        site(5, "c", 3, "107", T1, "Virginia", "VA", "51", "Birch", 300, "campus"),
        site(6, "c", 4, "085", T1, "California", "CA", "06", "Acme", 400, "building"),
        site(7, "u", 3, "107", T2, "Virginia", "VA", "51", "Cedar", 350, "campus"),
        site(8, "c", 14, "121", T2, "Georgia", "GA", "13", "Birch", 50, "building"),
        change(9, "d", 4, "085", T3),
        site(10, "u", 3, "107", T3, "Virginia", "VA", "51", "Birch", 350, "campus"),
    ]
    return tables.decode_change_feed(changes_frame(spark, rows)).cache()


@pytest.fixture(scope="module")
def landed(spark):
    e1, e2 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    return landed_frame(spark, [
        ("a1", 1, e1, "2022", "GA", "Georgia", "12.0"),
        ("a2", 1, e1, "2022", "VA", "Virginia", "10.0"),
        ("a3", 1, e1, "2023", "GA", "Georgia", "11.0"),
        ("a4", 1, e1, "2023", "AK", "Alaska", "21.0"),
        ("a5", 1, e1, "2023", "US", "United States", "12.5"),
        ("b1", 2, e2, "2022", "GA", "Georgia", "99.0"),
        ("b2", 2, e2, "2023", "GA", "Georgia", "11.5"),
        ("b3", 2, e2, "2024", "GA", "Georgia", "11.8"),
        ("b4", 2, e2, "2024", "HI", "Hawaii", "38.0"),
    ])


@pytest.fixture(scope="module")
def history(feed):
    return staging.stage_site_history(cdc.history(feed)).cache()


@pytest.fixture(scope="module")
def metrics(landed):
    return staging.stage_state_metrics(landed).cache()


def test_surrogate_key_of_unknown(spark):
    assert spark.range(1).select(surrogate_key(F.lit("Unknown"))).first()[0] == 612915856079085326


def test_start_dates(history):
    got = {r["id"]: r["service_start_date"] for r in history.select("id", "service_start_date").distinct().collect()}
    assert got == {
        site_id(1): dt.date(2016, 1, 12), site_id(2): dt.date(2009, 11, 19), site_id(3): dt.date(2019, 7, 18),
        site_id(4): dt.date(2010, 5, 28), site_id(14): dt.date(2016, 4, 24),
    }


def test_current_sites(feed):
    current = staging.stage_current_sites(cdc.current_state(feed)).collect()
    assert len(current) == 6
    assert site_id(4) not in {r["id"] for r in current}
    s3 = [r for r in current if r["id"] == site_id(3)][0]
    assert (s3["operator"], s3["sqft"]) == ("Birch", Decimal("350.00"))


def test_history_keeps_tombstones(history):
    assert history.count() == 10
    tomb = history.filter("_ab_cdc_deleted_at IS NOT NULL").collect()
    assert len(tomb) == 1 and tomb[0]["operator"] == "Unknown"


def test_state_metrics(metrics):
    got = {(r["year"], r["state_abb"]): r["average_retail_price"] for r in metrics.collect()}
    assert got == {
        (2022, "GA"): Decimal("12.00"), (2022, "VA"): Decimal("10.00"), (2023, "GA"): Decimal("11.50"),
        (2023, "AK"): Decimal("21.00"), (2024, "GA"): Decimal("11.80"), (2024, "HI"): Decimal("38.00"),
    }


def test_state_metrics_sync_by_sync_equals_declarative(landed, metrics):
    target = None
    for sync in [1, 2]:
        target = staging.stage_state_metrics_run(target, landed.filter(f"sync_id = {sync}")).cache()
    assert sorted(target.collect()) == sorted(metrics.collect())


def test_operator_history(history):
    rows = marts.operator_history(history).collect()
    assert sorted((r["operator"], r["operator_modified_at"]) for r in rows) == [
        ("Acme", naive(T1)), ("Birch", naive(T1)), ("Cedar", naive(T2)), ("Unknown", naive(T1))
    ]


def test_sites_wide(feed):
    wide = marts.sites_wide(staging.stage_current_sites(cdc.current_state(feed))).collect()
    assert len(wide) == 4
    s1 = [r for r in wide if r["id"] == site_id(1)][0]
    assert (s1["county_id"], s1["second_county_id"]) == ("067", "097")


def test_sites_with_metrics(feed, metrics):
    wide = marts.sites_wide(staging.stage_current_sites(cdc.current_state(feed)))
    rows = marts.sites_with_metrics(wide, marts.state_metrics_wide(metrics)).collect()
    assert sorted(r["id"] for r in rows) == [site_id(1), site_id(14)]
    assert {r["eia_sep_state_year"] for r in rows} == {"GA-2024"}
    s1 = [r for r in rows if r["id"] == site_id(1)][0]
    assert s1["second_county_id"] == "067"


def test_dim_state(history, metrics):
    got = {r["state_abb"]: r["state_id"] for r in marts.dim_state(history, metrics).collect()}
    assert got == {"CA": 6, "GA": 13, "VA": 51, "PR": 72, "AK": 73, "HI": 74}


def test_fact_and_yearly(history, metrics):
    dim = marts.dim_state(history, metrics)
    fact = marts.fact_new_sites(history, dim).cache()
    assert fact.count() == 5
    assert [r["sqft"] for r in fact.filter(f"id = '{site_id(3)}'").collect()] == [Decimal("300.00")]
    keys = {r["state_abb"]: r["state_key"] for r in dim.collect()}
    yearly = {(r["year"], r["state_key"]): (r["num_new_datacenters"], r["total_new_sqft"])
              for r in marts.fact_new_sites_yearly(fact).collect()}
    assert yearly == {
        (2009, keys["PR"]): (1, None), (2010, keys["CA"]): (1, Decimal("400.00")),
        (2016, keys["GA"]): (2, Decimal("150.00")), (2019, keys["VA"]): (1, Decimal("300.00")),
    }


def test_operator_switches(history):
    rows = marts.site_operator_switches(history).collect()
    assert len(rows) == 7
    s3 = sorted((r["operator_modified_at"], r["operator"]) for r in rows if r["id"] == site_id(3))
    assert [o for _, o in s3] == ["Birch", "Cedar", "Birch"]


def test_operator_tenures(history):
    rows = marts.dim_operator_scd(history).collect()
    assert len(rows) == 7
    assert sum(r["is_current"] for r in rows) == 4
    s4 = [r for r in rows if r["id"] == site_id(4)]
    assert [(r["operator"], r["valid_from"], r["valid_to"]) for r in s4] == [("Acme", naive(T1), naive(T3))]
