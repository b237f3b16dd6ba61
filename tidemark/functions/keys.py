"""Deterministic keys and synthetic dates.

The surrogate key is the integer value of the first 15 hex digits of the
lower-case MD5 of the UTF-8 text. It is portable (any engine with MD5 computes
the same number), non-negative and fits a 64-bit integer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Synthetic service start dates run from this day over this many days
# (2008-01-01 to 2024-12-31 inclusive).
SERVICE_EPOCH = dt.date(2008, 1, 1)
SERVICE_SPAN_DAYS = 6210


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(c: Column | str) -> Column:
    """Integer hash of text: the first 15 hex digits of its MD5, as a bigint."""
    return F.conv(F.substring(F.md5(_col(c).cast("string")), 1, 15), 16, 10).cast("long")


def hash_bucket(c: Column | str, n: int) -> Column:
    """A stable bucket 0..n-1 from the surrogate key of the text."""
    return F.pmod(surrogate_key(c), F.lit(n)).cast("int")


def offset_date(start: dt.date, days: Column) -> Column:
    """``start`` plus ``days`` days."""
    return F.date_add(F.lit(start), days.cast("int"))


def service_start_date(site_id: Column | str) -> Column:
    """Synthetic but stable service start date of a site, constant per id."""
    return offset_date(SERVICE_EPOCH, hash_bucket(site_id, SERVICE_SPAN_DAYS))
