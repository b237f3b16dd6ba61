"""Bulk loads of the site table's text export and its initial snapshot records.

The export holds every column as text in its own column order; columns are
always matched by name, never by position (``operator`` and ``ref`` are swapped
relative to the table's DDL, so a positional load would silently mix them up).
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import is_digits, trimmed

# Default time stamped on snapshot records: the initial read of the feed.
SNAPSHOT_TIME = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)

# Whole-text patterns (\A and \z, so a trailing line break never passes).
_AREA = r"\A[0-9]+(\.[0-9]{1,2})?\z"
_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


class PrimaryKeyViolation(ValueError):
    """Raised when a load would break the table's primary key."""


def key_violations(df: DataFrame, keys: Sequence[str] = schemas.SITE_KEY) -> DataFrame:
    """One row per key value that is NULL in any part or occurs in two or more rows.

    Keys compare as exact text. ``row_count`` counts rows, exact repeats included.
    """
    keys = list(keys)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counted.filter(any_null | (F.col("row_count") > 1))


def enforce_primary_key(df: DataFrame, keys: Sequence[str] = schemas.SITE_KEY) -> DataFrame:
    """Return ``df`` unchanged, or refuse the whole load when any key is violated."""
    bad = key_violations(df, keys)
    if not bad.isEmpty():
        raise PrimaryKeyViolation(f"primary key {tuple(keys)} violated by {bad.count()} key values")
    return df


def snapshot_rules(df: DataFrame) -> Column:
    """Array of the validation rules a snapshot row breaks (empty when valid)."""
    sqft, lon, lat = trimmed("sqft"), trimmed("lon"), trimmed("lat")
    checks = [
        ("id_format", F.col("id").isNull() | ~is_digits("id", 11)),
        ("county_format", F.col("county_id").isNull() | ~is_digits("county_id", 3)),
        ("state_id_format", F.col("state_id").isNotNull() & ~is_digits("state_id", 2)),
        # An area of more digits than the table's column holds is as unusable as one that is no number.
        ("sqft_format", sqft.isNotNull() & (~sqft.rlike(_AREA) | sqft.try_cast("decimal(18,2)").isNull())),
        ("lon_format", lon.isNull() | ~lon.rlike(_NUMBER)),
        ("lat_format", lat.isNull() | ~lat.rlike(_NUMBER)),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )


def typed_sites(df: DataFrame) -> DataFrame:
    """Cast validated export rows to the site table's types (text kept as written)."""
    return df.select(
        "id", "state", "state_abb", "state_id", "county", "county_id", "ref", "operator", "name",
        trimmed("sqft").cast("decimal(18,2)").alias("sqft"),
        trimmed("lon").cast("double").alias("lon"),
        trimmed("lat").cast("double").alias("lat"),
        "type",
    )


def bulk_load(export: DataFrame, keys: Sequence[str] = schemas.SITE_KEY) -> tuple[DataFrame, DataFrame]:
    """Split an export into (typed accepted rows, rejected rows with a reason).

    Format rules are checked first. Exact repeated rows count once; among the rest,
    every row of a key that still occurs more than once is rejected as
    ``duplicate_key``. Rejected rows keep their text and get one row per reason.
    """
    keys = list(keys)
    text = export.select(*schemas.SITE_COLUMNS)
    marked = text.withColumn("_rules", snapshot_rules(text))
    valid = marked.filter(F.size("_rules") == 0).drop("_rules").distinct()
    per_key = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], "_n"
    )
    counted = valid.join(per_key, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], "inner").drop(
        *[f"_k_{k}" for k in keys]
    )
    accepted = typed_sites(counted.filter(F.col("_n") == 1).drop("_n"))
    duplicate = counted.filter(F.col("_n") > 1).drop("_n").withColumn("reason", F.lit("duplicate_key"))
    invalid = marked.filter(F.size("_rules") > 0).select(
        *schemas.SITE_COLUMNS, F.explode("_rules").alias("reason")
    )
    return accepted, invalid.unionByName(duplicate)


def snapshot_records(export: DataFrame, at: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """The source table as initial snapshot change records: op 'r' at time ``at``.

    Every row is kept (repeats included) and every value stays text as exported.
    """
    return export.select(
        *schemas.SITE_COLUMNS,
        F.lit("r").alias("op"),
        F.lit(at).cast("timestamp").alias("_ab_cdc_updated_at"),
        F.lit(None).cast("timestamp").alias("_ab_cdc_deleted_at"),
    )


def split_points(keys: DataFrame, parts: int, per_part: int = 200) -> list[str]:
    """Texts that cut a table's key into ``parts`` ranges of nearly equal size, from a sample.

    ``keys`` has one text column. About ``per_part`` keys per range are sampled, so the driver
    holds a number of short keys that depends on ``parts`` alone. A key that fills several ranges
    gives one point, and so fewer ranges.
    """
    present = keys.toDF("key").filter("key is not null")
    fraction = min(1.0, parts * per_part / max(1, present.count()))
    sampled = sorted((r["key"] for r in present.sample(fraction, seed=7).toLocalIterator()), key=str.encode)
    return list(dict.fromkeys(sampled[len(sampled) * n // parts] for n in range(1, parts) if sampled))


def range_predicates(column: str, points: Sequence[str]) -> list[str]:
    """WHERE clauses for the ranges between ascending ``points``; the first also takes NULL keys.

    Every row meets exactly one of them.
    """
    texts = ["'" + p.replace("'", "''") + "'" for p in points]
    if not texts:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in itertools.pairwise(texts)]
    return [f"{column} < {texts[0]} OR {column} IS NULL", *between, f"{column} >= {texts[-1]}"]


def jdbc_snapshot(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], parts: int = 200, sampled_percent: float = 1.0
) -> DataFrame:
    """Read the source table over JDBC, one task per range of ids, every column as text.

    The ranges come from ``sampled_percent`` of the table's ids. Ids are compared byte by byte
    (collation ``C``), as the points are sorted.
    """
    sample = f"(SELECT id FROM {table} TABLESAMPLE BERNOULLI ({sampled_percent})) AS sampled"
    points = split_points(spark.read.jdbc(url, sample, properties=properties).select(F.col("id").cast("string")), parts)
    raw = spark.read.jdbc(url, table, predicates=range_predicates('id COLLATE "C"', points), properties=properties)
    return raw.select(*[F.col(c).cast("string").alias(c) for c in schemas.SITE_COLUMNS])
