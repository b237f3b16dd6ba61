"""Reports over the site change feed: counts, late and repeated deliveries, key histories.

Per-key histories use the skew-safe scans of ``operators.sequence`` (one site
receives a large share of all changes); per-key firsts and lasts are ``min_by`` /
``max_by`` aggregates, combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import cdc, sequence
from tidemark.plans.sql_views import with_views
from tidemark.session import materialize
from tidemark.sources import tables

ORDER = cdc.VERSION_ORDER
INSERTS = ["c", "r"]
AS_OF_DEFAULT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
HISTORY_MONTHS = (dt.date(2023, 1, 1), dt.date(2024, 12, 1))


def sites_as_of_time(feed: DataFrame, at: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """The site table at time ``at``: latest change per key at or before it, deletes absent."""
    return cdc.state_as_of(feed, F.lit(at).cast("timestamp"))


def site_change_counts_monthly(feed: DataFrame) -> DataFrame:
    """Changes per calendar month (UTC) of commit time and operation."""
    month = F.trunc(F.to_date("_ab_cdc_updated_at"), "month")
    return feed.groupBy(month.alias("month"), "op").agg(F.count(F.lit(1)).alias("changes"))


def late_change_report(changes: DataFrame) -> DataFrame:
    """Changes a commit-time high-water load would skip because they arrived late.

    A change's high-water mark is the greatest commit time among changes first
    delivered in earlier syncs: a running max over the per-sync summary, which has
    one row per sync (bounded by the sync schedule, not the data volume).
    """
    rows = changes.filter(F.col("stream") == tables.SITE_STREAM)
    cols = ["id", "county_id", "op", "_ab_cdc_updated_at"]
    firsts = rows.groupBy("change_seq").agg(
        F.min("_airbyte_extracted_at").alias("first_extracted_at"),
        F.min_by(F.struct(*cols), "_airbyte_extracted_at").alias("_r"),
    ).select("change_seq", *[F.col(f"_r.{c}").alias(c) for c in cols], "first_extracted_at")
    per_sync = firsts.groupBy("first_extracted_at").agg(F.max("_ab_cdc_updated_at").alias("_sync_max"))
    earlier = Window.orderBy("first_extracted_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_sync.select("first_extracted_at", F.max("_sync_max").over(earlier).alias("high_water_at"))
    joined = firsts.join(marks, "first_extracted_at")
    return joined.filter(F.col("_ab_cdc_updated_at") < F.col("high_water_at")).select(
        "change_seq", "id", "county_id", "op", "_ab_cdc_updated_at", "first_extracted_at", "high_water_at"
    )


def duplicate_change_audit(changes: DataFrame) -> DataFrame:
    """Change records delivered more than once (all streams)."""
    return (
        changes.groupBy("change_seq")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("_airbyte_extracted_at").alias("distinct_syncs"),
            F.min("_airbyte_extracted_at").alias("first_extracted_at"),
            F.max("_airbyte_extracted_at").alias("last_extracted_at"),
        )
        .filter(F.col("deliveries") > 1)
    )


def orphan_change_keys(feed: DataFrame) -> DataFrame:
    """Keys whose first change is an update or a delete."""
    first = feed.groupBy(*schemas.SITE_KEY).agg(
        F.min_by(F.struct("op", "_ab_cdc_updated_at"), F.struct(*ORDER)).alias("_f")
    )
    return first.filter(F.col("_f.op").isin("u", "d")).select(
        *schemas.SITE_KEY, F.col("_f.op").alias("first_op"), F.col("_f._ab_cdc_updated_at").alias("first_at")
    )


def reinserted_sites(feed: DataFrame) -> DataFrame:
    """Deletes followed, later in the key's order, by an insert or snapshot read of the key."""
    rows = feed.select(*schemas.SITE_KEY, "op", *ORDER)
    insert_time = F.when(F.col("op").isin(*INSERTS), F.col("_ab_cdc_updated_at"))
    marked = sequence.running(
        rows, schemas.SITE_KEY, ORDER, {"reinserted_at": ("next", insert_time)}, unique="change_seq", ahead=True
    )
    return marked.filter((F.col("op") == "d") & F.col("reinserted_at").isNotNull()).select(
        *schemas.SITE_KEY, F.col("_ab_cdc_updated_at").alias("deleted_at"), "reinserted_at"
    )


def busiest_sites_by_changes(feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sites with the most changes (a top-k report)."""
    counts = feed.groupBy("id").agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col("id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("id").asc())).cast("int").alias("rank"),
        "id", "changes",
    )


def deleted_sites(feed: DataFrame, replica: DataFrame) -> DataFrame:
    """Sites that were live at some point but have no live county row now."""
    per_site = feed.groupBy("id").agg(
        F.min(F.when(F.col("op") != "d", F.col("_ab_cdc_updated_at"))).alias("first_live_at"),
        F.max(F.when(F.col("op") == "d", F.col("_ab_cdc_updated_at"))).alias("deleted_at"),
    )
    live_ids = replica.select(F.col("id").alias("_live_id")).distinct()
    seen = per_site.filter(F.col("first_live_at").isNotNull())
    return seen.join(live_ids, F.col("id").eqNullSafe(F.col("_live_id")), "left_anti")


def site_attribute_change_counts(feed: DataFrame) -> DataFrame:
    """Per attribute: updates that changed it compared with the key's previous version."""
    attrs = schemas.SITE_ATTRIBUTES
    rows = feed.select(*schemas.SITE_KEY, "op", *ORDER, *attrs)
    marked = sequence.previous_row(rows, schemas.SITE_KEY, ORDER, ["op", *attrs], "_prev", unique="change_seq")
    compared = marked.filter(
        (F.col("op") == "u") & F.col("_prev").isNotNull() & (F.col("_prev.op") != "d")
    )
    totals = compared.agg(
        *[F.count_if(~F.col(a).eqNullSafe(F.col(f"_prev.{a}"))).alias(a) for a in attrs]
    )
    stacked = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("long").alias("changed_updates")) for a in attrs])
    return totals.select(F.explode(stacked).alias("s")).select("s.*")


def _month_index(c):
    """Months since year 0, so that consecutive months are consecutive integers."""
    return F.year(c) * 12 + F.month(c) - 1


def live_sites_by_month(feed: DataFrame, months: tuple[dt.date, dt.date] = HISTORY_MONTHS) -> DataFrame:
    """Live keys and distinct live sites at the end of each month.

    A key's changes are first reduced to its state at the end of each month in which it changed.
    A state lasts until the month of the next one. The months are counted site by site, from the
    spans of its few keys, so no table of sites and months is built.
    """
    first_m = months[0].year * 12 + months[0].month - 1
    last_m = months[1].year * 12 + months[1].month - 1
    key = schemas.SITE_KEY
    since = F.greatest(_month_index(F.col("_ab_cdc_updated_at")), F.lit(first_m)).alias("lo")
    monthly = feed.select(*key, since, F.struct(*ORDER, (~cdc.is_delete()).alias("live")).alias("version")).filter(
        F.col("lo") <= last_m
    ).groupBy(*key, "lo").agg(F.max("version").alias("version"))
    following = F.lead("lo").over(Window.partitionBy(*key).orderBy("lo"))
    spans = monthly.select("id", "lo", "version.live", (F.coalesce(following, F.lit(last_m + 1)) - 1).alias("hi")).filter("live")
    per_site = spans.groupBy("id").agg(F.flatten(F.collect_list(F.sequence("lo", "hi"))).alias("held"))
    counted = per_site.select("id", "held", F.explode(F.array_distinct("held")).alias("m"))
    keys = F.size(F.filter("held", lambda held: held == F.col("m")))
    per_month = counted.select("id", "m", keys.alias("keys")).groupBy("m").agg(
        F.sum("keys").alias("live_keys"), F.count("id").alias("live_sites")
    )
    spark = feed.sparkSession
    calendar = spark.range(first_m, last_m + 1).select(F.col("id").cast("int").alias("m"))
    month = F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    return calendar.join(per_month, "m", "left").select(
        month.alias("month"),
        F.coalesce("live_keys", F.lit(0)).cast("long").alias("live_keys"),
        F.coalesce("live_sites", F.lit(0)).cast("long").alias("live_sites"),
    )


def replay_feed_by_sync_batches(changes: DataFrame) -> DataFrame:
    """Size of the live replica after applying the feed sync by sync.

    After sync s a key's state is its greatest change (by commit time, then log
    position) among changes first delivered at or before s. Per key, a running max
    over its syncs gives the state after each sync it was touched in; the change in
    its liveness is summed per sync and accumulated over the (bounded) sync list.
    """
    rows = changes.filter(F.col("stream") == tables.SITE_STREAM)
    syncs = rows.select(F.col("_airbyte_extracted_at").alias("sync_at")).distinct()
    first = F.struct("id", "county_id", "_ab_cdc_updated_at", (F.col("op") == "d").alias("is_delete"))
    firsts = rows.groupBy("change_seq").agg(
        F.min("_airbyte_extracted_at").alias("sync_at"),
        F.min_by(first, "_airbyte_extracted_at").alias("_f"),
    ).select("change_seq", "sync_at", "_f.*")
    new_changes = firsts.groupBy("sync_at").agg(F.count(F.lit(1)).alias("new_changes"))
    key = schemas.SITE_KEY
    version = F.struct("_ab_cdc_updated_at", "change_seq", (~F.col("is_delete")).alias("live"))
    per_key_sync = firsts.groupBy(*key, "sync_at").agg(F.max(version).alias("_best"))
    state = materialize(sequence.running(per_key_sync, key, ["sync_at"], {"_state": ("max", F.col("_best"))}))
    state = sequence.previous_row(state, key, ["sync_at"], ["_state"], "_prev")
    live_now = F.col("_state.live").cast("int")
    live_before = F.coalesce(F.col("_prev._state.live").cast("int"), F.lit(0))
    deltas = state.groupBy("sync_at").agg(F.sum(live_now - live_before).alias("_delta"))
    timeline = syncs.join(deltas, "sync_at", "left").join(new_changes, "sync_at", "left")
    running = Window.orderBy("sync_at").rowsBetween(Window.unboundedPreceding, 0)
    return timeline.select(
        "sync_at",
        F.coalesce("new_changes", F.lit(0)).cast("long").alias("new_changes"),
        F.sum(F.coalesce("_delta", F.lit(0))).over(running).cast("long").alias("live_keys"),
    )


# --- jobs -----------------------------------------------------------------------

def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_site_feed(spark, source_dir)


def sites_as_of_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sites_as_of_time(_feed(spark, source_dir))


def site_change_counts_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_change_counts_monthly(_feed(spark, source_dir))


def late_change_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_change_report(tables.read_site_changes(spark, source_dir))


def duplicate_change_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_change_audit(tables.read_site_changes(spark, source_dir))


def orphan_change_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_change_keys(_feed(spark, source_dir))


def reinserted_sites_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reinserted_sites(_feed(spark, source_dir))


def busiest_sites_by_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return busiest_sites_by_changes(_feed(spark, source_dir))


def deleted_sites_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = _feed(spark, source_dir)
    return deleted_sites(feed, cdc.current_state(feed))


def site_attribute_change_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_attribute_change_counts(_feed(spark, source_dir))


def live_sites_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return live_sites_by_month(_feed(spark, source_dir))


def replay_feed_by_sync_batches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return replay_feed_by_sync_batches(tables.read_site_changes(spark, source_dir))


# --- reference SQL (DuckDB) -------------------------------------------------------

SITES_AT_2024_SQL = with_views("feed", """
SELECT id, state, state_abb, state_id, county, county_id, ref, operator, name, sqft, lon, lat, type,
       _ab_cdc_updated_at, change_seq
FROM (
  SELECT * FROM feed WHERE _ab_cdc_updated_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id, county_id ORDER BY _ab_cdc_updated_at DESC, change_seq DESC) = 1
) WHERE op <> 'd'
""")

MONTHLY_CHANGE_COUNTS_SQL = with_views("feed", """
SELECT CAST(date_trunc('month', _ab_cdc_updated_at AT TIME ZONE 'UTC') AS DATE) AS month, op, count(*) AS changes
FROM feed GROUP BY 1, 2
""")

LATE_CHANGES_SQL = """
WITH firsts AS (
  SELECT change_seq, id, county_id, op, _ab_cdc_updated_at, _airbyte_extracted_at AS first_extracted_at
  FROM site_changes WHERE stream = 'public.sites'
  QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY _airbyte_extracted_at) = 1
), per_sync AS (
  SELECT first_extracted_at, max(_ab_cdc_updated_at) AS m FROM firsts GROUP BY 1
), marks AS (
  SELECT first_extracted_at,
         max(m) OVER (ORDER BY first_extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_at
  FROM per_sync
)
SELECT f.change_seq, f.id, f.county_id, f.op, f._ab_cdc_updated_at, f.first_extracted_at, k.high_water_at
FROM firsts f JOIN marks k USING (first_extracted_at)
WHERE f._ab_cdc_updated_at < k.high_water_at
"""

REPEATED_DELIVERIES_SQL = """
SELECT change_seq, count(*) AS deliveries, count(DISTINCT _airbyte_extracted_at) AS distinct_syncs,
       min(_airbyte_extracted_at) AS first_extracted_at, max(_airbyte_extracted_at) AS last_extracted_at
FROM site_changes GROUP BY change_seq HAVING count(*) > 1
"""

ORPHAN_KEYS_SQL = with_views("feed", """
SELECT id, county_id, op AS first_op, _ab_cdc_updated_at AS first_at
FROM (
  SELECT * FROM feed
  QUALIFY row_number() OVER (PARTITION BY id, county_id ORDER BY _ab_cdc_updated_at, change_seq) = 1
) WHERE op IN ('u', 'd')
""")

REINSERTIONS_SQL = with_views("feed", """
SELECT d.id, d.county_id, d._ab_cdc_updated_at AS deleted_at, min(i._ab_cdc_updated_at) AS reinserted_at
FROM feed d
JOIN feed i ON i.id IS NOT DISTINCT FROM d.id AND i.county_id IS NOT DISTINCT FROM d.county_id AND i.op IN ('c', 'r')
 AND (i._ab_cdc_updated_at > d._ab_cdc_updated_at
      OR (i._ab_cdc_updated_at = d._ab_cdc_updated_at AND i.change_seq > d.change_seq))
WHERE d.op = 'd'
GROUP BY d.id, d.county_id, d._ab_cdc_updated_at, d.change_seq
""")

TOP_CHANGED_SITES_SQL = with_views("feed", """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, id) AS INTEGER) AS rank, id, changes
FROM (SELECT id, count(*) AS changes FROM feed GROUP BY id)
QUALIFY row_number() OVER (ORDER BY changes DESC, id) <= 20
""")

GONE_SITES_SQL = with_views("replica", extra=("feed",), body="""
SELECT id, min(_ab_cdc_updated_at) FILTER (WHERE op <> 'd') AS first_live_at,
       max(_ab_cdc_updated_at) FILTER (WHERE op = 'd') AS deleted_at
FROM feed f
GROUP BY id
HAVING count(*) FILTER (WHERE op <> 'd') > 0
   AND NOT EXISTS (SELECT 1 FROM replica r WHERE r.id IS NOT DISTINCT FROM f.id)
""")

ATTRIBUTE_CHANGES_SQL = with_views("feed", """
WITH compared AS (
  SELECT * FROM (
    SELECT op, lag(op) OVER w AS p_op, row_number() OVER w AS rn,
           state, lag(state) OVER w AS p_state, state_abb, lag(state_abb) OVER w AS p_state_abb,
           state_id, lag(state_id) OVER w AS p_state_id, county, lag(county) OVER w AS p_county,
           ref, lag(ref) OVER w AS p_ref, operator, lag(operator) OVER w AS p_operator,
           name, lag(name) OVER w AS p_name, sqft, lag(sqft) OVER w AS p_sqft,
           lon, lag(lon) OVER w AS p_lon, lat, lag(lat) OVER w AS p_lat, type, lag(type) OVER w AS p_type
    FROM feed
    WINDOW w AS (PARTITION BY id, county_id ORDER BY _ab_cdc_updated_at, change_seq)
  ) WHERE op = 'u' AND rn > 1 AND p_op <> 'd'
)
SELECT 'state' AS attribute, count(*) FILTER (WHERE state IS DISTINCT FROM p_state) AS changed_updates FROM compared
UNION ALL SELECT 'state_abb', count(*) FILTER (WHERE state_abb IS DISTINCT FROM p_state_abb) FROM compared
UNION ALL SELECT 'state_id', count(*) FILTER (WHERE state_id IS DISTINCT FROM p_state_id) FROM compared
UNION ALL SELECT 'county', count(*) FILTER (WHERE county IS DISTINCT FROM p_county) FROM compared
UNION ALL SELECT 'ref', count(*) FILTER (WHERE ref IS DISTINCT FROM p_ref) FROM compared
UNION ALL SELECT 'operator', count(*) FILTER (WHERE operator IS DISTINCT FROM p_operator) FROM compared
UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS DISTINCT FROM p_name) FROM compared
UNION ALL SELECT 'sqft', count(*) FILTER (WHERE sqft IS DISTINCT FROM p_sqft) FROM compared
UNION ALL SELECT 'lon', count(*) FILTER (WHERE lon IS DISTINCT FROM p_lon) FROM compared
UNION ALL SELECT 'lat', count(*) FILTER (WHERE lat IS DISTINCT FROM p_lat) FROM compared
UNION ALL SELECT 'type', count(*) FILTER (WHERE type IS DISTINCT FROM p_type) FROM compared
""")

MONTH_END_LIVE_SITES_SQL = with_views("feed", """
WITH months AS (
  SELECT CAST(m AS DATE) AS month, timezone('UTC', m + INTERVAL 1 MONTH) AS t
  FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) r(m)
), states AS (
  SELECT m.month, f.id, f.op
  FROM months m JOIN feed f ON f._ab_cdc_updated_at < m.t
  QUALIFY row_number() OVER (PARTITION BY m.month, f.id, f.county_id
                             ORDER BY f._ab_cdc_updated_at DESC, f.change_seq DESC) = 1
)
SELECT m.month, count(s.op) AS live_keys, count(DISTINCT s.id) AS live_sites
FROM months m LEFT JOIN states s ON s.month = m.month AND s.op <> 'd'
GROUP BY m.month
""")

LIVE_KEYS_PER_SYNC_SQL = """
WITH firsts AS (
  SELECT change_seq, id, county_id, op, _ab_cdc_updated_at, _airbyte_extracted_at AS f,
         epoch_us(_ab_cdc_updated_at)::HUGEINT * 10000000000 + change_seq AS v
  FROM site_changes WHERE stream = 'public.sites'
  QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY _airbyte_extracted_at) = 1
), per_key_sync AS (
  SELECT id, county_id, f, max(v) AS v FROM firsts GROUP BY id, county_id, f
), running AS (
  SELECT id, county_id, f, max(v) OVER (PARTITION BY id, county_id ORDER BY f ROWS UNBOUNDED PRECEDING) AS sv
  FROM per_key_sync
), liveness AS (
  SELECT r.id, r.county_id, r.f, CAST(x.op <> 'd' AS INTEGER) AS live
  FROM running r JOIN firsts x ON x.v = r.sv
), deltas AS (
  SELECT f, sum(live - coalesce(prev, 0)) AS delta FROM (
    SELECT f, live, lag(live) OVER (PARTITION BY id, county_id ORDER BY f) AS prev FROM liveness
  ) GROUP BY f
), syncs AS (
  SELECT DISTINCT _airbyte_extracted_at AS sync_at FROM site_changes WHERE stream = 'public.sites'
), news AS (
  SELECT f, count(*) AS n FROM firsts GROUP BY f
)
SELECT s.sync_at, coalesce(n.n, 0) AS new_changes,
       CAST(sum(coalesce(d.delta, 0)) OVER (ORDER BY s.sync_at ROWS UNBOUNDED PRECEDING) AS BIGINT) AS live_keys
FROM syncs s LEFT JOIN deltas d ON d.f = s.sync_at LEFT JOIN news n ON n.f = s.sync_at
"""
