"""Loads that keep tables stored between runs: monthly site syncs and annual state metrics."""

from __future__ import annotations

import datetime as dt
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import cdc
from tidemark.operators.incremental import keep_newest
from tidemark.plans import staging
from tidemark.session import new_run_folder, path_exists
from tidemark.sources import api, landing, tables
from tidemark.sources.catalog import bucketed_table, write_buckets

REPLICA, HISTORY, STAGED = "replicate_sites_current", "replicate_sites_history", "stage_site_history"
REPORT = "load_report"
REPORT_COLUMNS = (
    "table_name string, rows_added long, rows_changed long, rows_removed long, row_count long, buckets int, run_month date"
)
# The first run, usually by far the largest, decides into how many buckets the tables are stored.
FIRST_ROWS_PER_BUCKET, LEAST_BUCKETS = 300_000, 4
BUCKET_KEYS = {REPLICA: "site", HISTORY: "change_seq", STAGED: "change_seq"}


# --- site syncs ---------------------------------------------------------------------

def load_site_syncs(spark: SparkSession, changes: DataFrame, root: str, before: dt.date | None = None) -> DataFrame:
    """Load the change feed month by month of delivery into the tables under ``root``.

    Every run reads only its own month's deliveries. It appends the changes that the history
    lacks, adds to the replica the new version of every key they change (``op = 'd'`` marks
    deleted keys, see :func:`site_replica`) and appends to the staged history what lies at or
    after that table's latest change time. The run's report is written last and marks the run as
    complete: a later call skips it, and a run that was cut off starts over and replaces its own
    files.

    The tables are bucketed by the keys that a run looks up in them, so a run shuffles and writes
    its own changes only, however much is stored.

    Load a month when all its syncs have landed; ``before`` leaves out the months from that
    date on. Returns the reports of all runs so far, one row per run and table.
    """
    sites = changes.filter(F.col("stream") == tables.SITE_STREAM)
    if before is not None:
        sites = sites.filter(F.col("_airbyte_extracted_at") < F.lit(before).cast("timestamp"))
    month = F.trunc("_airbyte_extracted_at", "month").alias("run_month")
    months = dict(sorted(tuple(row) for row in sites.groupBy(month).count().collect()))
    due = [run for run in months if not path_exists(spark, f"{root}/{REPORT}/run_month={run}/_SUCCESS")]
    if due:
        buckets = _reports(spark, root).agg(F.max("buckets")).first()[0]
        buckets = buckets or max(months[due[0]] // FIRST_ROWS_PER_BUCKET, LEAST_BUCKETS)
        feed = tables.decode_change_feed(sites)
        layouts = {
            REPLICA: _site_versions(feed).withColumn("held_before", F.lit(None).cast("long")),
            HISTORY: feed.select(*schemas.HISTORY_COLUMNS, "op"),
            STAGED: staging.stage_site_history(feed),
        }
        with ExitStack() as opened:
            stored = {
                name: opened.enter_context(
                    bucketed_table(spark, f"{root}/{name}", rows.schema, "run_month", BUCKET_KEYS[name], buckets)
                )
                for name, rows in layouts.items()
            }
            for run in due:
                _load_month(spark, sites, root, stored, buckets, run)
    return _reports(spark, root).select("run_month", "table_name", "rows_added", "rows_changed", "rows_removed", "row_count")


def site_replica(spark: SparkSession, root: str, run: dt.date) -> DataFrame:
    """The live replica as it stood after the run of a month."""
    versions = spark.read.parquet(f"{root}/{REPLICA}").filter(F.col("run_month") <= F.lit(run))
    return cdc.current_state(versions.select("site.*", *[c for c in versions.columns if c != "site"]))


def _reports(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/{REPORT}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], REPORT_COLUMNS)
    return spark.read.schema(REPORT_COLUMNS).parquet(path)


def _site_versions(feed: DataFrame) -> DataFrame:
    """Changes with their key as one value, which is never NULL though its parts may be."""
    values = [c for c in schemas.REPLICA_COLUMNS if c not in schemas.SITE_KEY]
    return feed.select(F.struct(*schemas.SITE_KEY).alias("site"), *values, "op")


def _load_month(
    spark: SparkSession, sites: DataFrame, root: str, stored: dict[str, str], buckets: int, run: dt.date
) -> None:
    def write(df: DataFrame, name: str) -> DataFrame:
        write_buckets(df, f"{root}/{name}/run_month={run}", BUCKET_KEYS[name], buckets)
        spark.catalog.recoverPartitions(stored[name])
        return spark.table(stored[name]).filter(this_run)

    this_run, earlier = F.col("run_month") == F.lit(run), F.col("run_month") < F.lit(run)
    start = F.lit(run).cast("timestamp")
    end = F.lit((run + dt.timedelta(days=31)).replace(day=1)).cast("timestamp")
    delivered = F.col("_airbyte_extracted_at")
    # A merge join takes the stored side as it lies and brings the month's rows into its buckets.
    known = spark.table(stored[HISTORY]).filter(earlier).select("change_seq").hint("merge")
    unseen = sites.filter((delivered >= start) & (delivered < end)).join(known, "change_seq", "left_anti")
    fresh = write(tables.decode_change_feed(unseen).select(*schemas.HISTORY_COLUMNS, "op"), HISTORY)

    version = F.struct(*cdc.VERSION_ORDER)
    held = spark.table(stored[REPLICA]).filter(earlier).groupBy("site").agg(
        F.max(version).alias("held"), F.max_by("op", version).alias("held_op")
    )
    newer = _site_versions(fresh).join(held.hint("merge"), "site", "left").filter(
        F.col("held").isNull() | (version > F.col("held"))
    )
    held_before = F.when(~cdc.is_delete("held_op"), F.col("held.change_seq")).alias("held_before")
    newest = cdc.latest_per_key(newer.select(*_site_versions(fresh).columns, held_before), ["site"])
    versions = write(newest, REPLICA)

    staged = spark.table(stored[STAGED]).filter(earlier)
    appended = write(staging.stage_site_history_increment(staged, cdc.history(fresh)), STAGED)

    live, known = ~cdc.is_delete(), F.col("held_before").isNotNull()
    counts = versions.select(
        F.lit(REPLICA).alias("table_name"),
        F.count_if(live & ~known).alias("rows_added"),
        F.count_if(live & known).alias("rows_changed"),
        F.count_if(~live & known).alias("rows_removed"),
    )
    none = F.lit(0).cast("long")
    for name, rows in ((HISTORY, fresh), (STAGED, appended)):
        counts = counts.unionByName(rows.select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_added"),
            none.alias("rows_changed"), none.alias("rows_removed"),
        ))
    growth = F.col("rows_added") - F.col("rows_removed")
    before = _reports(spark, root).filter(earlier).groupBy("table_name").agg(F.sum(growth).alias("rows_before"))
    report = counts.join(before, "table_name", "left").select(
        *counts.columns, (F.coalesce("rows_before", F.lit(0)) + growth).alias("row_count"), F.lit(buckets).alias("buckets")
    )
    report.coalesce(1).write.mode("overwrite").parquet(f"{root}/{REPORT}/run_month={run}")


def load_site_syncs_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return load_site_syncs(spark, tables.read_site_changes(spark, source_dir), root or new_run_folder(spark, "site-syncs"))


# --- annual state metrics -------------------------------------------------------------

def request_new_profiles(spark: SparkSession, landed: DataFrame, **options: str) -> DataFrame:
    """Request the records from the saved cursor on, through the registered API source.

    Register it first with ``spark.dataSource.register(api.profile_api_source(fetch))``.
    """
    start = landing.next_start_period(landed).first()["next_start"]
    return spark.read.format("state_profiles_api").options(**options).option("start", str(start)).load()


def sync_state_profiles(landed: DataFrame, pages: DataFrame) -> DataFrame:
    """The landed table after merging the API's answers from the saved cursor on.

    The cursor is the latest landed year, which is fetched again; older years stay as landed.
    Of each year and state the newest record is kept, a fetched one before a landed one of the
    same time. Values stay text as delivered. ``request_id`` is NULL for landed records.
    """
    cursor = landing.next_start_period(landed).scalar()
    newer = F.col("period").rlike(r"\A[0-9]{4}\z") & (F.col("period").cast("int") >= cursor)
    fetched = api.page_records(pages).filter(newer).select(
        *schemas.PROFILE_VALUE_COLUMNS, F.col("fetched_at").alias("loaded_at"), "request_id", "position",
        F.lit("").alias("raw_id"),
    )
    stored = landed.select(
        *schemas.PROFILE_VALUE_COLUMNS, F.col("_airbyte_extracted_at").alias("loaded_at"),
        F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("int").alias("position"),
        F.col("_airbyte_raw_id").alias("raw_id"),
    )
    newest = keep_newest(stored.unionByName(fetched), ["period", "stateid"], ["loaded_at", "request_id", "position", "raw_id"])
    return newest.drop("position", "raw_id")


def sync_state_profiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the stored answers into the landed table and return the written result."""
    merged = sync_state_profiles(tables.read_profile_landed(spark, source_dir), tables.read_profile_pages(spark, source_dir))
    path = f"{new_run_folder(spark, 'profile-sync')}/raw/electricity/state_electricity_profiles"
    merged.write.parquet(path)
    return spark.read.parquet(path)
