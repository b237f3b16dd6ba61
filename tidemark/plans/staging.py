"""Staging models: current sites, site history and annual state metrics.

Each model is a pure function of DataFrames. The ``*_job(spark, source_dir)``
functions read the landed tables under ``source_dir`` and build the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import default_unknown, parse_decimal, parse_int, service_start_date, surrogate_key
from tidemark.operators import cdc
from tidemark.operators.incremental import incremental_append, incremental_merge, keep_newest
from tidemark.plans.sql_views import view_sql, with_views
from tidemark.sources import tables

NATIONAL_TOTAL = "US"


# --- current sites -----------------------------------------------------------

def stage_current_sites(replica: DataFrame, columns: Sequence[str] = schemas.SITE_COLUMNS) -> DataFrame:
    """The 13 business columns of each live key, or some of them, values unchanged."""
    return replica.select(*columns)


def replica_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cdc.current_state(tables.read_site_feed(spark, source_dir))


def stage_current_sites_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_current_sites(replica_job(spark, source_dir))


# --- site history --------------------------------------------------------------

def stage_site_history(history: DataFrame) -> DataFrame:
    """Defaulted operator, its hashed key and a synthetic start date per change row."""
    operator = default_unknown("operator")
    return history.select(
        "id", "state", "state_abb", "state_id", "county", "county_id", "ref",
        operator.alias("operator"),
        surrogate_key(operator).alias("operator_key"),
        "name", "sqft", "lon", "lat", "type",
        service_start_date("id").alias("service_start_date"),
        "_ab_cdc_deleted_at", "_ab_cdc_updated_at", "change_seq",
    )


def stage_site_history_increment(target: DataFrame | None, history: DataFrame) -> DataFrame:
    """Rows to append to the staged history: changes at or after its high-water mark it lacks."""
    return incremental_append(target, stage_site_history(history), "_ab_cdc_updated_at", unique_key="change_seq")


def stage_site_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_site_history(cdc.history(tables.read_site_feed(spark, source_dir)))


# --- state metrics ------------------------------------------------------------

def map_profile_records(landed: DataFrame) -> DataFrame:
    """Rename and type landed API fields; drop national totals and NULL state codes.

    Keeps ``sync_id`` and the landing order columns for the upsert rules.
    """
    return landed.filter(F.col("stateid").isNotNull() & (F.col("stateid") != NATIONAL_TOTAL)).select(
        parse_int("period").alias("year"),
        F.col("stateid").alias("state_abb"),
        F.col("state_description").alias("state"),
        parse_decimal("direct_use").alias("direct_use"),
        F.col("direct_use_units"),
        parse_int("direct_use_rank").alias("direct_use_rank"),
        parse_decimal("average_retail_price").alias("average_retail_price"),
        parse_int("average_retail_price_rank").alias("average_retail_price_rank"),
        F.col("average_retail_price_units"),
        "sync_id", "_airbyte_extracted_at", "_airbyte_raw_id",
    )


def latest_within_sync(mapped: DataFrame) -> DataFrame:
    """Per sync and (year, state_abb): the record landed last (then greatest raw id)."""
    return keep_newest(mapped, ["sync_id", *schemas.METRIC_KEY], ["_airbyte_extracted_at", "_airbyte_raw_id"])


def stage_state_metrics(landed: DataFrame) -> DataFrame:
    """The staged metrics after applying every sync in order, as one declarative plan.

    Run k upserts its rows whose year is at least the greatest year staged by runs
    before it; the first run (or one after only empty runs) takes every row. The
    greatest staged year after run k is the running max of the syncs' greatest
    years, so each sync's threshold is a window over the (small) per-sync summary.
    A key's final row then comes from the last sync that upserted it.
    """
    mapped = latest_within_sync(map_profile_records(landed))
    per_sync = mapped.groupBy("sync_id").agg(F.max("year").alias("_sync_max"))
    before = Window.orderBy("sync_id").rowsBetween(Window.unboundedPreceding, -1)
    thresholds = per_sync.select("sync_id", F.max("_sync_max").over(before).alias("_threshold"))
    accepted = mapped.join(thresholds, "sync_id").filter(
        F.col("_threshold").isNull() | (F.col("year") >= F.col("_threshold"))
    )
    return keep_newest(accepted.select(*schemas.METRIC_COLUMNS, "sync_id"), schemas.METRIC_KEY, ["sync_id"]).select(
        *schemas.METRIC_COLUMNS
    )


def stage_state_metrics_run(target: DataFrame | None, sync_rows: DataFrame) -> DataFrame:
    """One incremental run: upsert one sync's mapped records into the staged table."""
    batch = latest_within_sync(map_profile_records(sync_rows)).select(*schemas.METRIC_COLUMNS)
    if target is not None and target.isEmpty():
        target = None
    return incremental_merge(target, batch, schemas.METRIC_KEY, "year").select(*schemas.METRIC_COLUMNS)


def stage_state_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_state_metrics(tables.read_profile_landed(spark, source_dir))


def full_refresh_metrics(landed: DataFrame) -> DataFrame:
    """Staged metrics rebuilt from the newest landed record of every (period, stateid)."""
    newest = keep_newest(landed, ["period", "stateid"], ["_airbyte_extracted_at", "_airbyte_raw_id"])
    return map_profile_records(newest).select(*schemas.METRIC_COLUMNS)


# --- reference SQL (DuckDB) -------------------------------------------------------

CURRENT_SITES_SQL = with_views(
    "replica",
    "SELECT id, state, state_abb, state_id, county, county_id, ref, operator, name, sqft, lon, lat, type FROM replica",
)
STAGED_HISTORY_SQL = view_sql("staged")
STAGED_METRICS_SQL = view_sql("metrics")
