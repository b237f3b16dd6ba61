"""Ingestion jobs: bulk load, validation, change-feed decoding, replicas and API landing.

Jobs that land data write their tables under a run folder in the shared work area
(see ``tidemark.session``) and return the table read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import is_digits
from tidemark.operators import cdc
from tidemark.plans.sql_views import view_sql, with_views
from tidemark.session import new_run_folder
from tidemark.sources import api, catalog, landing, snapshot, tables

log = logging.getLogger(__name__)

ACCEPTED_TYPES = ["campus", "building", "point"]


def _write_read(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


# --- bulk load of the export ------------------------------------------------------

def load_site_seed(spark: SparkSession, export: DataFrame, root: str) -> DataFrame:
    """Write the typed site table and the quarantine; log the counts; return the table."""
    accepted, rejected = snapshot.bulk_load(export)
    table = _write_read(spark, accepted, f"{root}/raw/datacenters/data_center_atlas")
    quarantine = _write_read(spark, rejected, f"{root}/raw/datacenters/data_center_atlas_rejected")
    log.info("site load: %d rows loaded, %d rejections", table.count(), quarantine.count())
    return table


def load_site_seed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_site_seed(spark, tables.read_site_snapshot(spark, source_dir), new_run_folder(spark, "seed"))


def enforce_site_primary_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The key violations of the export; ``snapshot.enforce_primary_key`` refuses such a load."""
    return snapshot.key_violations(tables.read_site_snapshot(spark, source_dir))


def snapshot_site_source_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.snapshot_records(tables.read_site_snapshot(spark, source_dir))


# --- change feed ------------------------------------------------------------------

def change_rules(feed: DataFrame) -> Column:
    """Array of the schema rules a decoded site change breaks (empty when valid)."""
    not_delete = F.col("op") != "d"
    type_ok = F.coalesce(F.col("type").isin(ACCEPTED_TYPES), F.lit(False))
    is_point = F.coalesce(F.col("type") == "point", F.lit(False))
    sqft = F.col("sqft")
    checks = [
        ("id_format", F.col("id").isNull() | ~is_digits("id", 11)),
        ("county_format", F.col("county_id").isNull() | ~is_digits("county_id", 3)),
        ("state_abb_format", not_delete & (F.col("state_abb").isNull() | ~F.col("state_abb").rlike(r"\A[A-Z]{2}\z"))),
        ("state_id_format", not_delete & (F.col("state_id").isNull() | ~is_digits("state_id", 2))),
        ("type_value", not_delete & ~type_ok),
        ("sqft_type", not_delete & (
            (sqft.isNull() & ~is_point) | (sqft.isNotNull() & is_point) | F.coalesce(sqft < 0, F.lit(False))
        )),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())


def change_violations(feed: DataFrame) -> DataFrame:
    """One row per (change_seq, rule) broken."""
    return feed.select("change_seq", F.explode(change_rules(feed)).alias("rule"))


def split_valid_changes(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes that pass every rule, unchanged; violations to quarantine)."""
    marked = feed.withColumn("_rules", change_rules(feed))
    passed = marked.filter(F.size("_rules") == 0).drop("_rules")
    failed = marked.filter(F.size("_rules") > 0).select("change_seq", F.explode("_rules").alias("rule"))
    return passed, failed


def validate_site_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_folder(spark, "validate")
    passed, failed = split_valid_changes(tables.read_site_feed(spark, source_dir))
    quarantine = _write_read(spark, failed, f"{root}/raw/scd_datacenters/site_changes_rejected")
    passed.write.mode("overwrite").parquet(f"{root}/raw/scd_datacenters/site_changes_valid")
    return quarantine


def read_site_change_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_site_feed(spark, source_dir)


def route_change_streams_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The route report; the rows are landed only when every stream is mapped."""
    changes = tables.read_site_changes(spark, source_dir)
    try:
        return landing.land_streams(changes)
    except landing.UnmappedStream as error:
        log.warning("nothing landed: %s", error)
        return landing.route_report(changes)


# --- replicas -----------------------------------------------------------------------

def replicate_sites_current(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Write the latest version of every key (tombstones kept) and return the live replica.

    Storing tombstones lets later syncs be folded in with ``cdc.merge_changes`` without
    an older change reviving a deleted key.
    """
    state = cdc.latest_per_key(feed.select(*schemas.REPLICA_COLUMNS, "op"))
    stored = _write_read(spark, state, f"{root}/raw/datacenters/data_center_atlas_state")
    return cdc.live_rows(stored)


def replicate_sites_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return replicate_sites_current(spark, tables.read_site_feed(spark, source_dir), new_run_folder(spark, "replica"))


def replicate_sites_history(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Write the append-only history ordered by log position and return it."""
    return _write_read(
        spark, cdc.history(feed).orderBy("change_seq"), f"{root}/raw/scd_datacenters/scd_data_center_atlas"
    )


def replicate_sites_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return replicate_sites_history(spark, tables.read_site_feed(spark, source_dir), new_run_folder(spark, "history"))


# --- API landing ------------------------------------------------------------------

def fetch_state_profiles_api_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_folder(spark, "api")
    records = api.unpack_pages(tables.read_profile_pages(spark, source_dir))
    return _write_read(spark, records, f"{root}/raw/electricity/state_electricity_profiles_pages")


def cursor_next_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.next_start_period(tables.read_profile_landed(spark, source_dir))


def land_state_profiles_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_folder(spark, "dedup")
    newest = landing.dedup_extracts(tables.read_profile_landed(spark, source_dir))
    return _write_read(spark, newest, f"{root}/raw/electricity/state_electricity_profiles")


def land_state_profiles_overwrite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the landed API table with the latest extract and return it."""
    latest = landing.latest_extract(tables.read_profile_landed(spark, source_dir))
    return catalog.replace_table(latest, "raw_electricity.state_electricity_profiles")


# --- reference SQL (DuckDB) -------------------------------------------------------

SITE_SEED_SQL = """
WITH marked AS (
  SELECT *,
    (id IS NULL OR NOT regexp_full_match(id, '[0-9]{11}'))
    OR (county_id IS NULL OR NOT regexp_full_match(county_id, '[0-9]{3}'))
    OR (state_id IS NOT NULL AND NOT regexp_full_match(state_id, '[0-9]{2}'))
    OR (sqft IS NOT NULL AND NOT regexp_full_match(trim(sqft), '[0-9]+([.][0-9]{1,2})?'))
    OR (lon IS NULL OR TRY_CAST(trim(lon) AS DOUBLE) IS NULL)
    OR (lat IS NULL OR TRY_CAST(trim(lat) AS DOUBLE) IS NULL) AS bad
  FROM site_snapshot
), valid AS (
  SELECT DISTINCT id, state, state_abb, state_id, county, county_id, ref, operator, name, sqft, lon, lat, type
  FROM marked WHERE NOT bad
)
SELECT id, state, state_abb, state_id, county, county_id, ref, operator, name,
       CAST(trim(sqft) AS DECIMAL(18,2)) AS sqft, CAST(trim(lon) AS DOUBLE) AS lon,
       CAST(trim(lat) AS DOUBLE) AS lat, type
FROM valid
QUALIFY count(*) OVER (PARTITION BY id, county_id) = 1
"""

KEY_VIOLATIONS_SQL = """
SELECT id, county_id, count(*) AS row_count
FROM site_snapshot
GROUP BY id, county_id
HAVING county_id IS NULL OR count(*) > 1
"""

CHANGE_RULE_VIOLATIONS_SQL = with_views("feed", """
SELECT change_seq, 'id_format' AS rule FROM feed WHERE id IS NULL OR NOT regexp_full_match(id, '[0-9]{11}')
UNION ALL
SELECT change_seq, 'county_format' FROM feed WHERE county_id IS NULL OR NOT regexp_full_match(county_id, '[0-9]{3}')
UNION ALL
SELECT change_seq, 'state_abb_format' FROM feed
WHERE op <> 'd' AND (state_abb IS NULL OR NOT regexp_full_match(state_abb, '[A-Z]{2}'))
UNION ALL
SELECT change_seq, 'state_id_format' FROM feed
WHERE op <> 'd' AND (state_id IS NULL OR NOT regexp_full_match(state_id, '[0-9]{2}'))
UNION ALL
SELECT change_seq, 'type_value' FROM feed
WHERE op <> 'd' AND (type IS NULL OR type NOT IN ('campus', 'building', 'point'))
UNION ALL
SELECT change_seq, 'sqft_type' FROM feed
WHERE op <> 'd' AND ((sqft IS NULL AND type IS DISTINCT FROM 'point')
                     OR (sqft IS NOT NULL AND type = 'point') OR sqft < 0)
""")

SNAPSHOT_RECORDS_SQL = """
SELECT id, state, state_abb, state_id, county, county_id, ref, operator, name, sqft, lon, lat, type,
       'r' AS op, TIMESTAMPTZ '2023-01-01 00:00:00+00' AS _ab_cdc_updated_at,
       CAST(NULL AS TIMESTAMPTZ) AS _ab_cdc_deleted_at
FROM site_snapshot
"""

DECODED_FEED_SQL = view_sql("feed")

STREAM_ROUTES_SQL = """
SELECT stream,
       CASE stream WHEN 'public.sites' THEN 'raw_sites' WHEN 'public.heartbeat' THEN 'raw_system' END AS namespace,
       CASE WHEN stream IN ('public.sites', 'public.heartbeat') THEN regexp_extract(stream, '[^.]*$') END
           AS table_name,
       count(*) AS row_count
FROM site_changes
GROUP BY stream
"""

REPLICA_SQL = view_sql("replica")

HISTORY_SQL = with_views("feed", """
SELECT id, state, state_abb, state_id, county, county_id, ref, operator, name, sqft, lon, lat, type,
       _ab_cdc_deleted_at, _ab_cdc_updated_at, change_seq
FROM feed
""")

API_RECORDS_SQL = """
WITH records AS (
  SELECT request_id, fetched_at, unnest(json_extract(body, '$.response.data[*]')) AS rec
  FROM profile_pages WHERE http_status = 200
)
SELECT request_id, fetched_at,
       json_extract_string(rec, '$.period') AS period,
       json_extract_string(rec, '$.stateid') AS stateid,
       coalesce(json_extract_string(rec, '$.stateDescription'), json_extract_string(rec, '$.state_description'))
           AS state_description,
       json_extract_string(rec, '$."direct-use"') AS direct_use,
       json_extract_string(rec, '$."direct-use-rank"') AS direct_use_rank,
       json_extract_string(rec, '$."direct-use-units"') AS direct_use_units,
       json_extract_string(rec, '$."average-retail-price"') AS average_retail_price,
       json_extract_string(rec, '$."average-retail-price-rank"') AS average_retail_price_rank,
       json_extract_string(rec, '$."average-retail-price-units"') AS average_retail_price_units
FROM records
"""

NEXT_START_SQL = """
SELECT CAST(coalesce(max(TRY_CAST(period AS INTEGER)) FILTER (WHERE regexp_full_match(period, '[0-9]{4}')), 2008)
            AS INTEGER) AS next_start
FROM profile_landed
"""

NEWEST_EXTRACTS_SQL = """
SELECT * FROM profile_landed
QUALIFY row_number() OVER (PARTITION BY period, stateid ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
"""

LATEST_EXTRACT_SQL = """
SELECT * FROM profile_landed WHERE sync_id = (SELECT max(sync_id) FROM profile_landed)
"""
