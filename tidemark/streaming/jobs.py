"""Structured Streaming jobs over the site change feed.

Every job has its own checkpoint folder, so each keeps its own feed position and a
restart resumes after the last committed micro-batch. ``foreachBatch`` outputs are
written to a folder named by the batch id, so a replayed batch overwrites its own
output and never applies twice. The jobs run with ``trigger(availableNow=True)``
(process what is there and stop) by default; with ``processing_time="6 minutes"``
they keep to that schedule and return the running query instead of a table.

Each ``*_job(spark, source_dir)`` runs its stream to the end of the landed feed in
a fresh run folder and returns the final table read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import schemas
from tidemark.operators import cdc, sequence
from tidemark.plans import build
from tidemark.plans.sql_views import with_views
from tidemark.session import materialize, new_run_folder
from tidemark.sources import tables
from tidemark.streaming.partitioned import PARTITIONS, DeliveredChanges, PartitionedTable, part_of, parts_in
from tidemark.streaming.refresh import ModelRefresh

LATENESS = "21 days"
# Edits more than 30 minutes apart start a new session (exactly 30 minutes stays in one).
SESSION_GAP_DELTA = dt.timedelta(minutes=30, microseconds=1)
LATE_ALERT_SECONDS = 86400


# --- plumbing ---------------------------------------------------------------------

def change_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landed change feed as a stream, read with its declared schema."""
    reader = spark.readStream.schema(schemas.SITE_CHANGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.option("pathGlobFilter", "site_changes.parquet").parquet(source_dir)


def _start(writer, checkpoint: str, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _run(writer, checkpoint: str, processing_time: str | None = None):
    query = _start(writer, checkpoint, processing_time)
    if processing_time is None:
        query.awaitTermination()
    return query


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the complete ``batch=<id>`` outputs under ``folder``."""
    fs, p = _hadoop_fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch={batch_id}"


def _read_batches(spark: SparkSession, folder: str, schema_ddl: str | None = None) -> DataFrame | None:
    ids = committed_batches(spark, folder)
    if not ids:
        return None
    return spark.read.option("basePath", folder).parquet(*[_batch_path(folder, i) for i in ids])


# --- current-state replica ------------------------------------------------------------

def update_replica(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, partitions: int) -> None:
    """Fold a batch into the stored replica: the latest change per key, deletes kept as such.

    Of several deliveries of a change the first counts. However late a change arrives it counts,
    and an older change arriving after a delete cannot revive the key.
    """
    replica, delivered = PartitionedTable(spark, f"{root}/replica"), DeliveredChanges(spark, f"{root}/delivered", partitions)
    new = delivered.new_ones(tables.decode_change_feed(batch), batch_id)
    changes = new.select(*schemas.REPLICA_COLUMNS, "op", part_of("id", partitions))
    parts = parts_in(changes)
    replica.replace(cdc.latest_per_key(replica.with_rows(changes, parts)), parts, batch_id)


def stream_sites_current(
    spark: SparkSession, stream: DataFrame, root: str, processing_time: str | None = None, partitions: int = PARTITIONS
) -> DataFrame | StreamingQuery:
    """Keep the replica current from the feed; returns the live replica after the run.

    The replica is stored in hash partitions of the site id, and a micro-batch reads and
    rewrites only those that it touches (see :func:`update_replica`).
    """
    sites = stream.filter(F.col("stream") == tables.SITE_STREAM)
    writer = sites.writeStream.foreachBatch(lambda batch, number: update_replica(spark, root, batch, number, partitions))
    query = _run(writer, f"{root}/_checkpoints/replica", processing_time)
    if processing_time:
        return query
    state = PartitionedTable(spark, f"{root}/replica").read()
    if state is None:
        return spark.createDataFrame([], schemas.SITE_CHANGES).select(*schemas.REPLICA_COLUMNS)
    return cdc.live_rows(state)


def stream_sites_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_sites_current(spark, change_stream(spark, source_dir), new_run_folder(spark, "stream-replica"))


# --- history ----------------------------------------------------------------------------

def append_to_history(spark: SparkSession, history_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Append the batch's changes that the history lacks (replays of landed changes dropped)."""
    changes = cdc.history(tables.decode_change_feed(batch))
    landed = _read_batches(spark, history_dir)
    if landed is not None:
        landed = landed.filter(F.col("batch") != batch_id).drop("batch")
        changes = cdc.new_changes(landed, changes)
    changes.write.mode("overwrite").parquet(_batch_path(history_dir, batch_id))


def stream_sites_history(
    spark: SparkSession, stream: DataFrame, root: str, processing_time: str | None = None
) -> DataFrame | StreamingQuery:
    """Append every change to the history from an independent feed position."""
    history_dir = f"{root}/history"
    writer = stream.writeStream.foreachBatch(lambda b, i: append_to_history(spark, history_dir, b, i))
    query = _run(writer, f"{root}/_checkpoints/history", processing_time)
    if processing_time:
        return query
    landed = _read_batches(spark, history_dir)
    if landed is None:
        return spark.createDataFrame([], schemas.SITE_CHANGES).select(*schemas.HISTORY_COLUMNS)
    return landed.select(*schemas.HISTORY_COLUMNS)


def stream_sites_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_sites_history(spark, change_stream(spark, source_dir), new_run_folder(spark, "stream-history"))


# --- hourly change counts ------------------------------------------------------------------

def stream_changes_per_hour(
    spark: SparkSession, stream: DataFrame, root: str, processing_time: str | None = None
) -> DataFrame | StreamingQuery:
    """Changes per commit hour and operation, deduplicated within a 21-day watermark.

    The streaming state is the deduplication state only (bounded by the watermark);
    each micro-batch adds its partial hourly counts, kept per batch id.
    """
    counts_dir = f"{root}/hourly"
    deduped = (
        stream.filter(F.col("stream") == tables.SITE_STREAM)
        .withWatermark("_ab_cdc_updated_at", LATENESS)
        .dropDuplicatesWithinWatermark(["change_seq"])
    )

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("_ab_cdc_updated_at", "1 hour")
        partial = batch.groupBy(hour.alias("w"), "op").agg(F.count(F.lit(1)).alias("changes"))
        partial.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op", "changes"
        ).write.mode("overwrite").parquet(_batch_path(counts_dir, batch_id))

    query = _run(deduped.writeStream.foreachBatch(add_counts), f"{root}/_checkpoints/hourly", processing_time)
    if processing_time:
        return query
    partials = _read_batches(spark, counts_dir)
    if partials is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, op string, changes bigint")
    return partials.groupBy("window_start", "window_end", "op").agg(F.sum("changes").cast("long").alias("changes"))


def stream_changes_per_hour_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_changes_per_hour(spark, change_stream(spark, source_dir), new_run_folder(spark, "stream-hourly"))


# --- deduplicated feed ---------------------------------------------------------------------------

DEDUP_COLUMNS = schemas.SITE_COLUMNS + [
    "change_seq", "stream", "op", "_ab_cdc_updated_at", "_ab_cdc_deleted_at", "_airbyte_extracted_at",
]


def earliest_deliveries(changes: DataFrame) -> DataFrame:
    """One row per change_seq: its earliest delivery among ``changes``."""
    cols = [c for c in DEDUP_COLUMNS if c != "change_seq"]
    first = changes.groupBy("change_seq").agg(F.min_by(F.struct(*cols), "_airbyte_extracted_at").alias("_r"))
    return first.select(*[F.col(c) if c == "change_seq" else F.col(f"_r.{c}").alias(c) for c in DEDUP_COLUMNS])


def stream_dedup_changes(
    spark: SparkSession, stream: DataFrame, root: str, processing_time: str | None = None
) -> DataFrame | StreamingQuery:
    """One row per change_seq: its earliest delivery, all streams.

    Each micro-batch is reduced to its earliest deliveries and stored; reading reduces the
    stored ones once more. No watermark is involved, so a change or a replay may be any time late.
    """
    out_dir = f"{root}/dedup"

    def write(batch: DataFrame, batch_id: int) -> None:
        earliest_deliveries(batch).write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    query = _run(stream.writeStream.foreachBatch(write), f"{root}/_checkpoints/dedup", processing_time)
    if processing_time:
        return query
    stored = _read_batches(spark, out_dir)
    if stored is None:
        return spark.createDataFrame([], schemas.SITE_CHANGES).select(*DEDUP_COLUMNS)
    return earliest_deliveries(stored)


def stream_dedup_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_dedup_changes(spark, change_stream(spark, source_dir), new_run_folder(spark, "stream-dedup"))


# --- late delivery alerts -----------------------------------------------------------------------

def delay_seconds() -> Column:
    return F.floor((F.unix_micros("_airbyte_extracted_at") - F.unix_micros("_ab_cdc_updated_at")) / 1_000_000).cast("long")


def stream_late_change_alerts(
    spark: SparkSession, stream: DataFrame, root: str, processing_time: str | None = None
) -> DataFrame | StreamingQuery:
    """Deliveries more than a day after their commit time, each once, in whatever order they arrive."""
    alerts_dir = f"{root}/alerts"
    late_micros = F.unix_micros("_airbyte_extracted_at") - F.unix_micros("_ab_cdc_updated_at")
    late = stream.filter((F.col("stream") == tables.SITE_STREAM) & (late_micros > LATE_ALERT_SECONDS * 1_000_000))
    alerts = late.select(
        "change_seq", "id", "county_id", "_ab_cdc_updated_at", "_airbyte_extracted_at", delay_seconds().alias("delay_seconds")
    )
    delivery = ["change_seq", "_airbyte_extracted_at"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(delivery).write.mode("overwrite").parquet(_batch_path(alerts_dir, batch_id))

    query = _run(alerts.writeStream.foreachBatch(write), f"{root}/_checkpoints/alerts", processing_time)
    if processing_time:
        return query
    stored = _read_batches(spark, alerts_dir)
    if stored is None:
        return spark.createDataFrame([], alerts.schema)
    return stored.drop("batch").dropDuplicates(delivery)


def stream_late_change_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_late_change_alerts(spark, change_stream(spark, source_dir), new_run_folder(spark, "stream-alerts"))


# --- editing sessions ------------------------------------------------------------------------------

def edit_sessions(feed: DataFrame, gap: dt.timedelta = SESSION_GAP_DELTA) -> DataFrame:
    """Sessions of each site's changes: a gap of ``gap`` or more starts a new session.

    The scans are skew-safe: the changes of a constantly edited site are cut into ranges.
    """
    rows = feed.select("id", "_ab_cdc_updated_at", "change_seq")
    order = ["_ab_cdc_updated_at", "change_seq"]
    marked = materialize(sequence.previous_row(rows, ["id"], order, ["_ab_cdc_updated_at"], "_prev", unique="change_seq"))
    gap_micros = int(gap.total_seconds() * 1_000_000)
    starts = F.col("_prev").isNull() | (
        F.unix_micros("_ab_cdc_updated_at") - F.unix_micros("_prev._ab_cdc_updated_at") >= gap_micros
    )
    opened = sequence.running(
        marked, ["id"], order, {"session_start": ("last", F.when(starts, F.col("_ab_cdc_updated_at")))}, unique="change_seq"
    )
    return opened.groupBy("id", "session_start").agg(
        F.max("_ab_cdc_updated_at").alias("session_end"), F.count(F.lit(1)).alias("changes")
    )


def update_sessions(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Log the batch's new changes (first deliveries only) and re-sessionize the sites they touch.

    The change log is the stored first delivery of every change: within the batch the
    earliest delivery wins, and a change already logged by an earlier batch is dropped.
    Sessions of every site touched by the batch are rebuilt from its logged changes,
    so late changes (which may join or split sessions) are placed exactly.
    """
    log_dir, out_dir = f"{root}/changes", f"{root}/sessions"
    firsts = tables.decode_change_feed(batch)
    logged = _read_batches(spark, log_dir)
    if logged is not None:
        firsts = cdc.new_changes(logged.filter(F.col("batch") != batch_id).drop("batch"), firsts)
    firsts.write.mode("overwrite").parquet(_batch_path(log_dir, batch_id))
    log = _read_batches(spark, log_dir)
    log = log.filter(F.col("batch") <= batch_id).drop("batch")
    touched = firsts.select(F.col("id").alias("_t_id")).distinct()
    affected = log.join(touched, F.col("id").eqNullSafe(F.col("_t_id")), "left_semi")
    edit_sessions(affected).write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))


def stream_site_edit_sessions(
    spark: SparkSession, stream: DataFrame, root: str, processing_time: str | None = None
) -> DataFrame | StreamingQuery:
    """Per-site editing sessions, kept exact as late changes arrive.

    Each micro-batch logs its new changes and rebuilds the sessions of the sites it touched.
    The result keeps, per site, the sessions of the latest batch that rebuilt it.
    """
    sites = stream.filter(F.col("stream") == tables.SITE_STREAM)
    writer = sites.writeStream.foreachBatch(lambda b, i: update_sessions(spark, root, b, i))
    query = _run(writer, f"{root}/_checkpoints/sessions", processing_time)
    if processing_time:
        return query
    rebuilt = _read_batches(spark, f"{root}/sessions")
    if rebuilt is None:
        return spark.createDataFrame([], "id string, session_start timestamp, session_end timestamp, changes bigint")
    newest = rebuilt.groupBy("id").agg(F.max("batch").alias("_newest"))
    kept = rebuilt.join(
        newest, rebuilt["id"].eqNullSafe(newest["id"]) & (rebuilt["batch"] == newest["_newest"]), "left_semi"
    )
    return kept.select("id", "session_start", "session_end", "changes")


def stream_site_edit_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_site_edit_sessions(spark, change_stream(spark, source_dir), new_run_folder(spark, "stream-sessions"))


# --- mart refresh ------------------------------------------------------------------------------------

def stream_refresh_marts(
    spark: SparkSession, stream: DataFrame, landed: DataFrame, root: str, processing_time: str | None = None,
    partitions: int = PARTITIONS,
) -> DataFrame | StreamingQuery:
    """Refresh, check and publish the models after each micro-batch; returns their row counts.

    Only what a batch touches is recomputed (see :class:`tidemark.streaming.refresh.ModelRefresh`).
    """
    refresh = ModelRefresh(spark, root, landed, partitions)
    query = _run(stream.writeStream.foreachBatch(refresh.apply), f"{root}/_checkpoints/marts", processing_time)
    return query if processing_time else refresh.row_counts()


def stream_refresh_marts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_refresh_marts(
        spark, change_stream(spark, source_dir), tables.read_profile_landed(spark, source_dir),
        new_run_folder(spark, "stream-marts"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------------------------------

HOURLY_CHANGES_SQL = with_views("feed", """
SELECT timezone('UTC', date_trunc('hour', _ab_cdc_updated_at AT TIME ZONE 'UTC')) AS window_start,
       timezone('UTC', date_trunc('hour', _ab_cdc_updated_at AT TIME ZONE 'UTC')) + INTERVAL 1 HOUR AS window_end,
       op, count(*) AS changes
FROM feed GROUP BY 1, 2, 3
""")

FIRST_DELIVERIES_SQL = """
SELECT id, state, state_abb, state_id, county, county_id, ref, operator, name, sqft, lon, lat, type,
       change_seq, stream, op, _ab_cdc_updated_at, _ab_cdc_deleted_at, _airbyte_extracted_at
FROM site_changes
QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY _airbyte_extracted_at) = 1
"""

EDIT_SESSIONS_SQL = with_views("feed", """
WITH gaps AS (
  SELECT id, change_seq, _ab_cdc_updated_at AS t,
         lag(_ab_cdc_updated_at) OVER (PARTITION BY id ORDER BY _ab_cdc_updated_at, change_seq) AS prev
  FROM feed
), numbered AS (
  SELECT id, t, sum(CASE WHEN prev IS NULL OR t - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY id ORDER BY t, change_seq ROWS UNBOUNDED PRECEDING) AS session_no
  FROM gaps
)
SELECT id, min(t) AS session_start, max(t) AS session_end, count(*) AS changes
FROM numbered GROUP BY id, session_no
""")

LATE_DELIVERIES_SQL = """
SELECT DISTINCT change_seq, id, county_id, _ab_cdc_updated_at, _airbyte_extracted_at,
       CAST((epoch_us(_airbyte_extracted_at) - epoch_us(_ab_cdc_updated_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM site_changes
WHERE stream = 'public.sites' AND epoch_us(_airbyte_extracted_at) - epoch_us(_ab_cdc_updated_at) > 86400000000
"""
