"""Landing rules for raw tables: stream routing, dedup, full refresh and cursors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.incremental import keep_newest
from tidemark.sources.catalog import replace_table

DEFAULT_ROUTES = {"public.sites": "raw_sites", "public.heartbeat": "raw_system"}
FIRST_PERIOD = 2008


class UnmappedStream(ValueError):
    """Raised when the feed holds a stream that no route maps."""


def route_report(changes: DataFrame, routes: Mapping[str, str] = DEFAULT_ROUTES, prefix: str = "") -> DataFrame:
    """Per distinct stream: its namespace and table name (NULL when unmapped) and row count."""
    mapping = F.create_map(*[x for k, v in routes.items() for x in (F.lit(k), F.lit(v))])
    counted = changes.groupBy("stream").agg(F.count(F.lit(1)).alias("row_count"))
    namespace = F.try_element_at(mapping, F.col("stream"))
    table = F.when(
        namespace.isNotNull(), F.concat(F.lit(prefix), F.substring_index(F.col("stream"), ".", -1))
    )
    return counted.select("stream", namespace.alias("namespace"), table.alias("table_name"), "row_count")


def land_streams(changes: DataFrame, routes: Mapping[str, str] = DEFAULT_ROUTES, prefix: str = "") -> DataFrame:
    """Land each stream's rows in the catalog table ``namespace.table_name``; returns the route report.

    A later call replaces the tables. Fails before writing anything when any stream is unmapped.
    """
    report = route_report(changes, routes, prefix)
    found = report.collect()  # one row per stream
    unmapped = [r["stream"] for r in found if r["namespace"] is None]
    if unmapped:
        raise UnmappedStream(f"unmapped streams: {sorted(str(s) for s in unmapped)}")
    for row in found:
        replace_table(changes.filter(F.col("stream") == row["stream"]), f"{row['namespace']}.{row['table_name']}")
    return changes.sparkSession.createDataFrame(found, report.schema)


def normalize_landing_names(df: DataFrame) -> DataFrame:
    """Field names as the warehouse loader lands them: upper-cased, hyphens kept."""
    return df.toDF(*[c.upper() for c in df.columns])


def dedup_extracts(landed: DataFrame, keys=("period", "stateid")) -> DataFrame:
    """Newest landed record per natural key: latest extraction, then greatest record id."""
    return keep_newest(landed, list(keys), ["_airbyte_extracted_at", "_airbyte_raw_id"])


def latest_extract(landed: DataFrame) -> DataFrame:
    """Rows of the latest sync only (full-refresh overwrite mode)."""
    return landed.filter(F.col("sync_id") == landed.select(F.max("sync_id")).scalar())


def next_start_period(landed: DataFrame, first: int = FIRST_PERIOD) -> DataFrame:
    """One row: the year to request from next, the greatest valid landed period.

    The latest landed year is requested again, since it may still be revised.
    """
    valid = landed.filter(F.col("period").rlike(r"\A[0-9]{4}\z"))
    return valid.agg(F.coalesce(F.max(F.col("period").cast("int")), F.lit(first)).alias("next_start"))
