"""Bulk load of the text export, key reports, API pages and the paging data source."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.sources import api, landing, snapshot


def export(spark, rows):
    return spark.createDataFrame(rows, schemas.SITE_SNAPSHOT)


def row(id_, county_id, *, state_id="13", sqft="100", lon="-80.5", lat="35.1", name="Site", operator="Acme"):
    # export order: id, state, state_abb, state_id, county, county_id, operator, ref, name, sqft, lon, lat, type
    return (id_, "Georgia", "GA", state_id, "Fulton", county_id, operator, "DC-1", name, sqft, lon, lat, "building")


def test_bulk_load_validates_and_types(spark):
    rows = [
        row("00000000001", "001"),
        row("00000000001", "001"),                      # exact repeat: counts once
        row("00000000002", "001", name="A"),
        row("00000000002", "001", name="B"),            # same key, other name: both rejected
        row("00000000003", "001", sqft="12,500"),
        row("00000000004", "001", sqft="approx 3000"),
        row("00000000005", "001", sqft="-1"),
        row("00000000006", "001", sqft="1.2e5"),
        row("00000000011", "001", sqft="12345678901234567"),  # more digits than the column holds
        row("00000000007", "001", state_id="6"),        # lost its leading zero
        row("00000000008", None),
        row("00000000009", "001", lat=" 33.25", sqft="\t12.5 "),
        row("00000000010", "001", sqft=None, name="Zoë's"),
    ]
    accepted, rejected = snapshot.bulk_load(export(spark, rows))
    got = {r["id"]: r for r in accepted.collect()}
    assert sorted(got) == ["00000000001", "00000000009", "00000000010"]
    assert got["00000000009"]["lat"] == 33.25 and got["00000000009"]["sqft"] == Decimal("12.50")
    assert got["00000000010"]["name"] == "Zoë's" and got["00000000010"]["sqft"] is None
    assert got["00000000001"]["operator"] == "Acme" and got["00000000001"]["ref"] == "DC-1"
    reasons = {(r["id"], r["reason"]) for r in rejected.collect()}
    assert ("00000000002", "duplicate_key") in reasons
    assert {("00000000003", "sqft_format"), ("00000000005", "sqft_format"), ("00000000011", "sqft_format"), ("00000000007", "state_id_format"),
            ("00000000008", "county_format")} <= reasons


def test_key_violations(spark):
    rows = [row("00000000001", "001"), row("00000000001", "001"), row("00000000002", None),
            row("00000000002", None), row("00000000003", "001")]
    got = {(r["id"], r["county_id"]): r["row_count"] for r in snapshot.key_violations(export(spark, rows)).collect()}
    assert got == {("00000000001", "001"): 2, ("00000000002", None): 2}


def test_snapshot_records_keep_text(spark):
    rows = [row("00000000001", "001", state_id="06"), row("00000000001", "001", state_id="06")]
    out = snapshot.snapshot_records(export(spark, rows)).collect()
    assert len(out) == 2 and out[0]["state_id"] == "06" and out[0]["op"] == "r"


def test_sampled_ranges_cover_every_row_once_and_evenly(spark):
    # All ids share a long prefix, as in tables numbered from one.
    ids = spark.range(40_000).select(F.concat(F.lit("00000"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("id"))
    odd = spark.createDataFrame([(None,), (None,), ("",), ("it's",), ("é",)], "id string")
    table = ids.union(odd)
    clauses = snapshot.range_predicates("id", snapshot.split_points(table, 8))
    sizes = [table.filter(c).count() for c in clauses]
    assert len(sizes) == 8 and sum(sizes) == 40_005 and max(sizes) < 2 * min(sizes)
    few = snapshot.range_predicates("id", snapshot.split_points(odd, 3))
    assert sum(odd.filter(c).count() for c in few) == 5
    assert snapshot.range_predicates("id", snapshot.split_points(odd.limit(0), 3)) == ["1 = 1"]


# Made-up API pages; the request URLs carry no real key.
RECORD = {"period": "2023", "stateid": "GA", "stateDescription": "Georgia", "direct-use": "12",
          "direct-use-rank": None, "direct-use-units": "MWh", "average-retail-price": "NA",
          "average-retail-price-rank": "3", "average-retail-price-units": "cents per kilowatthour"}


def page(total, records):
    return json.dumps({"response": {"total": str(total), "data": records}, "request": {}, "apiVersion": "2"})


def test_unpack_pages(spark):
    pages = spark.createDataFrame([
        (1, None, "u?offset=0", 0, 2, 429, json.dumps({"error": {"code": "OVER_RATE_LIMIT"}})),
        (2, None, "u?offset=0", 0, 2, 200, page(3, [RECORD, dict(RECORD, stateid="VA")])),
        (3, None, "u?offset=2", 2, 2, 200, page(3, [dict(RECORD, stateid="US")])),
    ], schemas.PROFILE_PAGES)
    out = api.unpack_pages(pages).collect()
    assert [(r["request_id"], r["stateid"]) for r in out] == [(2, "GA"), (2, "VA"), (3, "US")]
    assert out[0]["state_description"] == "Georgia" and out[0]["direct_use_rank"] is None
    assert out[0]["average_retail_price"] == "NA"


def test_landing_names():
    assert api.landing_name_py("stateDescription") == "state_description"
    assert api.landing_name_py("average-retail-price-units") == "average_retail_price_units"


def test_paging_source_reads_every_page_and_retries(spark):
    records = [dict(RECORD, stateid=f"S{i}") for i in range(5)]
    calls = []

    def fetch(params):
        calls.append(params["offset"])
        if params["offset"] == "2" and calls.count("2") == 1:
            return 429, "{}"
        start = int(params["offset"])
        return 200, page(len(records), records[start:start + int(params["length"])])

    assert api.fetch_with_retry(fetch, {"offset": "2", "length": "2"}, backoff=0.0)
    calls.clear()
    pages = {str(o): page(len(records), records[o:o + 2]) for o in range(0, len(records), 2)}
    spark.dataSource.register(api.profile_api_source(lambda p: (200, pages[p["offset"]])))
    got = spark.read.format("state_profiles_api").option("length", "2").option("api_key", "test-key").load()
    assert sorted(r["stateid"] for r in got.collect()) == [f"S{i}" for i in range(5)]
    assert "test-key" not in " ".join(map(str, got.collect()))


def test_dedup_overwrite_and_cursor(spark):
    from made_records import landed_frame, ts
    landed = landed_frame(spark, [
        ("a", 1, ts(1), "2021", "GA", "Georgia", "1"), ("b", 2, ts(2), "2021", "GA", "Georgia", "2"),
        ("c", 2, ts(2), "2022", "GA", "Georgia", "3"), ("d", 2, ts(2), "20x2", "GA", "Georgia", "4"),
    ])
    newest = {(r["period"], r["stateid"]): r["_airbyte_raw_id"] for r in landing.dedup_extracts(landed).collect()}
    assert newest[("2021", "GA")] == "b"
    assert {r["_airbyte_raw_id"] for r in landing.latest_extract(landed).collect()} == {"b", "c", "d"}
    assert landing.next_start_period(landed).first()["next_start"] == 2022
    assert landing.next_start_period(landed.filter(F.lit(False))).first()["next_start"] == 2008


def test_landing_names_are_upper_cased_with_hyphens_kept(spark):
    df = spark.createDataFrame([("2023", "1")], "`period` string, `direct-use` string")
    assert landing.normalize_landing_names(df).columns == ["PERIOD", "DIRECT-USE"]


def test_enforce_primary_key_refuses_the_load(spark):
    import pytest

    clean = export(spark, [row("00000000001", "001"), row("00000000001", "002")])
    assert snapshot.enforce_primary_key(clean) is clean
    with pytest.raises(snapshot.PrimaryKeyViolation):
        snapshot.enforce_primary_key(export(spark, [row("00000000001", "001"), row("00000000001", "001")]))
    with pytest.raises(snapshot.PrimaryKeyViolation):
        snapshot.enforce_primary_key(export(spark, [row("00000000002", None)]))
