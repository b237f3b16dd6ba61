"""Builders of small made-up change records and landed API records."""

from __future__ import annotations

import datetime as dt
import decimal

from tidemark import schemas

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    """A UTC time in January 2024 (test clock)."""
    return dt.datetime(2024, 1, day, hour, minute, second, tzinfo=UTC)


def naive(t: dt.datetime) -> dt.datetime:
    """A UTC time as Spark collects it (naive, in the pinned UTC zone)."""
    return t.astimezone(UTC).replace(tzinfo=None)


def site_id(n: int) -> str:
    return str(n).zfill(11)


def change(
    seq: int, op: str, sid: int, county_id: str, at: dt.datetime, *, state=None, state_abb=None, state_id=None,
    county=None, ref=None, operator=None, name=None, sqft=None, lon=None, lat=None, type=None,
    extracted: dt.datetime | None = None, stream: str = "public.sites",
) -> dict:
    """One made-up change record of the site table."""
    deleted = at if op == "d" else None
    return {
        "change_seq": seq, "stream": stream, "op": op, "id": site_id(sid) if sid is not None else None,
        "state": state, "state_abb": state_abb, "state_id": state_id, "county": county, "county_id": county_id,
        "ref": ref, "operator": operator, "name": name,
        "sqft": None if sqft is None else decimal.Decimal(str(sqft)).quantize(decimal.Decimal("0.01")),
        "lon": lon, "lat": lat, "type": type,
        "_ab_cdc_updated_at": at, "_ab_cdc_deleted_at": deleted,
        "_airbyte_extracted_at": extracted or at + dt.timedelta(minutes=6),
    }


def changes_frame(spark, rows: list[dict]):
    cols = [f.name for f in schemas.SITE_CHANGES.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schemas.SITE_CHANGES)


def landed_frame(spark, rows: list[tuple]):
    """Landed API records from (raw_id, sync_id, extracted_at, period, stateid, description, price)."""
    out = []
    for raw_id, sync_id, extracted, period, stateid, description, price in rows:
        out.append((
            raw_id, extracted, sync_id, period, stateid, description,
            "1000", "1", "megawatthours", price, "1", "cents per kilowatthour",
        ))
    return spark.createDataFrame(out, schemas.PROFILE_LANDED)
