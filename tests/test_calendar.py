"""The calendar dimension: one row per day with ISO week and period boundaries."""

from __future__ import annotations

import datetime as dt

from tidemark.plans import marts


def test_calendar_days_and_attributes(spark):
    cal = marts.dim_date(spark, dt.date(2008, 1, 1), dt.date(2009, 1, 1))
    rows = {r["date_day"]: r for r in cal.collect()}
    assert len(rows) == 366  # 2008 is a leap year; the end is exclusive
    first = rows[dt.date(2008, 1, 1)]
    assert first["day_of_week"] == 2 and first["day_of_week_name"] == "Tuesday"
    assert first["iso_week_start_date"] == dt.date(2007, 12, 31)
    assert first["iso_week_end_date"] == dt.date(2008, 1, 6)
    leap = rows[dt.date(2008, 2, 29)]
    assert leap["month_end_date"] == dt.date(2008, 2, 29) and leap["quarter_end_date"] == dt.date(2008, 3, 31)
    assert leap["prior_year_date_day"] == dt.date(2007, 2, 28)
    assert rows[dt.date(2008, 12, 31)]["year_end_date"] == dt.date(2008, 12, 31)
