"""Hand-worked county moves, operator portfolios and map tiles."""

import datetime as dt
from decimal import Decimal

from made_records import change, changes_frame, naive, site_id, ts

from tidemark.plans import staging, timelines
from tidemark.sources import tables


def test_county_moves(spark):
    feed = tables.decode_change_feed(changes_frame(spark, [
        change(1, "c", 1, "001", ts(1)), change(2, "c", 1, None, ts(2)), change(3, "d", 1, "001", ts(3)),
        change(4, "d", 1, None, ts(4)), change(5, "c", 1, None, ts(5)),
        change(6, "d", 1, None, ts(6)), change(7, "c", 1, "009", ts(6)), change(8, "c", 2, "001", ts(1)),
    ]))
    got = {(r["changed_at"], r["county_id"]): (r["action"], r["move"]) for r in timelines.site_county_moves(feed).collect()}
    assert got == {
        (naive(ts(2)), None): ("added", "added"), (naive(ts(3)), "001"): ("dropped", "dropped"),
        (naive(ts(6)), None): ("dropped", "replaced"), (naive(ts(6)), "009"): ("added", "replaced"),
    }


def test_operator_portfolio(spark):
    february = ts(1) + dt.timedelta(days=31)
    feed = tables.decode_change_feed(changes_frame(spark, [
        change(1, "c", 1, "001", ts(5), operator="A", sqft=10), change(2, "c", 2, "001", ts(6), operator="A"),
        change(3, "u", 1, "001", february, operator="A", sqft=30), change(4, "u", 2, "001", february, operator="B", sqft=7),
        change(5, "d", 1, "001", february + dt.timedelta(days=40)),
    ]))
    history = staging.stage_site_history(feed)
    got = timelines.operator_portfolio_timeline(history, (dt.date(2024, 1, 1), dt.date(2024, 3, 1))).collect()
    assert sorted((r["month"].month, r["operator"], r["live_sites"], r["total_sqft"]) for r in got) == [
        (1, "A", 2, Decimal(10)), (2, "A", 1, Decimal(30)), (2, "B", 1, Decimal(7)), (3, "B", 1, Decimal(7)),
    ]


def test_map_tiles(spark):
    sites = spark.createDataFrame(
        [(site_id(1), -90.0, 40.0, Decimal(5)), (site_id(2), -89.0, 41.0, None), (site_id(3), 90.0, -40.0, Decimal(2)),
         (site_id(4), 180.0, 0.0, Decimal(1)), (site_id(5), None, 0.0, Decimal(1)), (site_id(6), 0.0, 86.0, Decimal(1))],
        "id string, lon double, lat double, sqft decimal(18,2)",
    )
    got = {(r["zoom"], r["tile_x"], r["tile_y"]): (r["sites"], r["total_sqft"]) for r in timelines.site_map_tiles(sites, range(3)).collect()}
    assert got == {
        (0, 0, 0): (3, Decimal(7)), (1, 0, 0): (2, Decimal(5)), (1, 1, 1): (1, Decimal(2)),
        (2, 1, 1): (2, Decimal(5)), (2, 3, 2): (1, Decimal(2)),
    }


def test_site_versions(spark):
    feed = tables.decode_change_feed(changes_frame(spark, [
        change(1, "c", 1, None, ts(1), name="x"), change(2, "u", 1, None, ts(2), name="x"),
        change(3, "u", 1, None, ts(3), name="y"), change(4, "u", 1, None, ts(3), name="x "),
        change(5, "d", 1, None, ts(4)), change(6, "c", 1, None, ts(5), name="x "), change(7, "d", 2, "001", ts(1)),
    ]))
    got = sorted((r["valid_from"], r["valid_to"], r["name"], r["is_current"]) for r in timelines.dim_site_scd(feed).collect())
    assert got == [
        (naive(ts(1)), naive(ts(3)), "x", False), (naive(ts(3)), naive(ts(4)), "x ", False), (naive(ts(5)), None, "x ", True),
    ]


def test_cohort_survival(spark):
    month = dt.timedelta(days=31)
    feed = tables.decode_change_feed(changes_frame(spark, [
        change(1, "c", 1, "001", ts(5)), change(2, "c", 1, "002", ts(6)), change(3, "d", 1, "001", ts(7)),
        change(4, "c", 2, "001", ts(5)), change(5, "d", 2, "001", ts(3) + month), change(6, "c", 2, "001", ts(3) + 2 * month),
        change(7, "c", 3, "001", ts(3) + month), change(8, "d", 3, "001", ts(4) + month), change(9, "d", 4, "001", ts(1)),
    ]))
    got = timelines.site_cohort_survival(feed, dt.date(2024, 3, 1)).collect()
    assert sorted((r[0].month, r[1].month, *tuple(r)[2:]) for r in got) == [
        (1, 1, 2, 2, 1.0), (1, 2, 2, 1, 0.5), (1, 3, 2, 2, 1.0), (2, 2, 1, 0, 0.0), (2, 3, 1, 0, 0.0),
    ]


def test_month_end_restatements(spark):
    february = ts(1) + dt.timedelta(days=31)
    late = february + dt.timedelta(days=9)
    changes = changes_frame(spark, [
        change(1, "c", 1, "001", ts(5), state_abb="GA", sqft=10), change(1, "c", 1, "001", ts(5), state_abb="VA", extracted=late),
        change(2, "u", 1, "001", ts(20), state_abb="VA", sqft=30, extracted=late), change(3, "c", 2, None, ts(6), state_abb="GA"),
        change(4, "c", 2, "002", ts(7), sqft=4, extracted=late), change(5, "d", 1, "001", february),
    ])
    got = timelines.month_end_restatements(changes, (dt.date(2024, 1, 1), dt.date(2024, 2, 1))).collect()
    assert {(r["month"].month, r["state_abb"]): tuple(map(int, r[2:])) for r in got} == {
        (1, "GA"): (2, 0, 10, 0), (1, "VA"): (0, 1, 0, 30), (1, None): (0, 1, 0, 4), (2, None): (1, 1, 4, 4),
    }
