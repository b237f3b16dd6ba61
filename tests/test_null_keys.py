"""NULL ids and counties follow the same rules as other keys; default times are UTC everywhere."""

import datetime as dt

from made_records import change, changes_frame, naive, ts
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.plans import audits, marts, reports, staging
from tidemark.sources import snapshot, tables


def feed_of(spark, rows):
    return tables.decode_change_feed(changes_frame(spark, rows))


def test_operator_of_a_live_key_without_county(spark):
    feed = feed_of(spark, [
        change(1, "c", 1, None, ts(1), operator="Alpha"), change(2, "c", 1, "005", ts(2), operator="Beta"),
        change(3, "d", 1, "005", ts(3)), change(4, "c", None, "001", ts(1), operator="Gamma"),
    ])
    got = marts.dim_operator_scd(staging.stage_site_history(feed)).collect()
    tenures = sorted((str(r["id"]), r["valid_from"], r["operator"], r["is_current"]) for r in got)
    site = "00000000001"
    assert tenures == [
        (site, naive(ts(1)), "Alpha", False), (site, naive(ts(2)), "Beta", False), (site, naive(ts(3)), "Alpha", True),
        ("None", naive(ts(1)), "Gamma", True),
    ]


def test_a_live_site_without_id_is_not_deleted(spark):
    feed = feed_of(spark, [
        change(1, "c", None, "001", ts(1)), change(2, "c", None, "002", ts(1)), change(3, "d", None, "002", ts(2)),
        change(4, "c", 7, "001", ts(1)), change(5, "d", 7, "001", ts(4)),
    ])
    assert [r["id"] for r in audits.deleted_sites(feed, cdc.current_state(feed)).collect()] == ["00000000007"]


def test_default_times_name_their_zone():
    for default in (audits.AS_OF_DEFAULT, reports.TENURE_AS_OF, snapshot.SNAPSHOT_TIME):
        assert default.utcoffset() == dt.timedelta(0)


def test_the_state_is_looked_up_after_the_choice(spark):
    feed = feed_of(spark, [
        change(1, "c", 1, "001", ts(1), state_abb="TX", sqft=5), change(2, "u", 1, "001", ts(2), state_abb="OK", sqft=6),
        change(3, "c", 2, "001", ts(1), state_abb="ZZ"),
    ])
    states = spark.createDataFrame(
        [(9, "48", "TX", "Texas"), (4, "48", "TX", "TEXAS"), (1, "40", "OK", "Oklahoma")],
        "state_key long, state_id string, state_abb string, state string",
    )
    fact = marts.fact_new_sites(staging.stage_site_history(feed), states)
    assert {r["id"][-1]: r["state_key"] for r in fact.collect()} == {"1": 4, "2": None}
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("min_by")
    assert fact.filter(F.col("id").endswith("1")).count() == 1
