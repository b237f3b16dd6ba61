"""Site versions, and reports along time and across the map."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import cdc, sequence
from tidemark.plans import marts, staging
from tidemark.plans.sql_views import with_views
from tidemark.session import materialize, stored
from tidemark.sources import tables

PORTFOLIO_MONTHS = (dt.date(2023, 1, 1), dt.date(2024, 12, 1))
# Web Mercator tiles end at this latitude.
MAP_EDGE = 85.05


def site_county_moves(feed: DataFrame) -> DataFrame:
    """Counties that a site gained or lost between two consecutive non-empty sets of live counties.

    A site's first set, its deletion and its return with the same set are no moves. ``move`` is
    ``replaced`` when counties were both added and dropped. NULL counts as a county of its own.

    Only the starts and ends of the counties' live periods are compared. While a site has no
    live county, its changes wait for its return and are netted with those of that time.
    """
    periods = marts.site_row_periods(feed, ["id"], cdc.is_delete())
    ends = F.array(F.struct(F.col("valid_from").alias("t"), F.lit(1).alias("step")), F.struct(F.col("valid_to").alias("t"), F.lit(-1).alias("step")))
    steps = materialize(periods.select("id", "county_id", F.inline(ends)).filter("t is not null"))
    times = materialize(sequence.running(
        steps.groupBy("id", "t").agg(F.sum("step").alias("step")), ["id"], ["t"], {"live": ("sum", F.col("step"))}
    ))
    followed = sequence.next_row(times, ["id"], ["t"], ["t"], "_next")
    firsts = times.groupBy(F.col("id").alias("_id")).agg(F.min("t").alias("_first"))
    counted = followed.join(firsts, F.col("id").eqNullSafe(F.col("_id"))).filter("t > _first").select(
        F.col("id").alias("_id"), F.col("t").alias("_t"), F.when(F.col("live") > 0, F.col("t")).otherwise(F.col("_next.t")).alias("changed_at")
    )
    net = (
        steps.join(counted, F.col("id").eqNullSafe(F.col("_id")) & (F.col("t") == F.col("_t")))
        .filter("changed_at is not null").groupBy("id", "changed_at", "county_id").agg(F.sum("step").alias("step")).filter("step != 0")
    )
    both = Window.partitionBy("id", "changed_at")
    action = F.when(F.col("step") > 0, "added").otherwise("dropped")
    move = F.when(F.min("step").over(both) > 0, "added").when(F.max("step").over(both) < 0, "dropped").otherwise("replaced")
    return net.select("id", "changed_at", "county_id", action.alias("action"), move.alias("move"))


def operator_portfolio_timeline(
    staged_history: DataFrame, months: tuple[dt.date, dt.date] = PORTFOLIO_MONTHS
) -> DataFrame:
    """Live sites and their floor area per operator at the end of each month.

    A site counts for the operator it had just before the next month began (UTC), with the
    floor area it had then; unknown areas count as 0.
    """
    index = lambda ts: F.year(ts) * 12 + F.month(ts) - 1
    first, last = (m.year * 12 + m.month - 1 for m in months)
    spans = marts.site_tenures(staged_history, ["operator", "sqft"]).select(
        "row.operator", "row.sqft", F.greatest(index("valid_from"), F.lit(first)).alias("lo"),
        F.least(F.coalesce(index("valid_to") - 1, F.lit(last)), F.lit(last)).alias("hi"),
    )
    held = spans.filter("lo <= hi").select("operator", "sqft", F.explode(F.sequence("lo", "hi")).alias("m"))
    month = F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1))
    return held.groupBy("m", "operator").agg(
        F.count(F.lit(1)).alias("live_sites"), F.coalesce(F.sum("sqft"), F.lit(0)).cast("decimal(28,2)").alias("total_sqft")
    ).select(month.alias("month"), "operator", "live_sites", "total_sqft")


def month_end_restatements(changes: DataFrame, months: tuple[dt.date, dt.date] = PORTFOLIO_MONTHS) -> DataFrame:
    """Sites and floor area per state at each month end, as first reported and as known now.

    The reported figures use only changes that had been delivered by the month's end (UTC); the
    final ones use all changes committed by then. A site counts in the state, and with the floor
    area, of its lowest live county; unknown areas count as 0.

    A key's changes are first reduced to the latest of each month, so the running latest per key
    never sees more rows than there are months, however often the key changes. A site's few spans
    are gathered before they are laid out over the months.
    """
    index = lambda ts: F.year(ts) * 12 + F.month(ts) - 1
    first, last = (m.year * 12 + m.month - 1 for m in months)
    feed = tables.decode_change_feed(
        changes, columns=[*schemas.SITE_KEY, "op", "state_abb", "sqft", *cdc.VERSION_ORDER, "_airbyte_extracted_at"]
    )
    committed, delivered = index("_ab_cdc_updated_at"), index("_airbyte_extracted_at")
    known = F.array(
        F.struct(F.lit(True).alias("final"), committed.alias("since")),
        F.struct(F.lit(False).alias("final"), F.greatest(committed, delivered).alias("since")),
    )
    version = F.struct(*cdc.VERSION_ORDER, "op", "state_abb", "sqft").alias("version")
    key = ["final", *schemas.SITE_KEY]
    monthly = (
        feed.select(*schemas.SITE_KEY, version, F.inline(known)).filter(F.col("since") <= last)
        .groupBy(*key, F.greatest("since", F.lit(first)).alias("since")).agg(F.max("version").alias("version"))
    )
    by_month = Window.partitionBy(*key).orderBy("since")
    spans = monthly.select(
        *key, "since", F.max("version").over(by_month).alias("version"),
        (F.coalesce(F.lead("since").over(by_month), F.lit(last + 1)) - 1).alias("until"),
    ).filter("version.op != 'd'")
    span = F.struct(F.col("county_id").isNull().alias("last"), "county_id", "since", "until", "version.state_abb", "version.sqft")
    held = spans.groupBy("final", "id").agg(F.collect_list(span).alias("spans"))
    in_month = F.filter("spans", lambda s: F.col("m").between(s["since"], s["until"]))
    sites = held.withColumn("m", F.explode(F.sequence(F.lit(first), F.lit(last)))).select(
        "final", "m", F.array_min(in_month).alias("site")
    ).filter("site is not null").select("final", "m", "site.state_abb", "site.sqft")
    final, month = F.col("final"), F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1))
    area = lambda view: F.coalesce(F.sum(F.when(view, F.col("sqft"))), F.lit(0)).cast("decimal(28,2)")
    return sites.groupBy("m", "state_abb").agg(
        F.count_if(~final).alias("reported_sites"), F.count_if(final).alias("final_sites"),
        area(~final).alias("reported_sqft"), area(final).alias("final_sqft"),
    ).select(month.alias("month"), "state_abb", "reported_sites", "final_sites", "reported_sqft", "final_sqft")


def dim_site_scd(feed: DataFrame) -> DataFrame:
    """Type 2 history of every site row: one version per unbroken period with equal attributes.

    Of several changes of a key at one time the last counts. A delete ends a version, and a
    reinsert opens a new one. ``[valid_from, valid_to)`` is open-ended while current.
    """
    periods = marts.site_row_periods(feed, schemas.SITE_ATTRIBUTES, cdc.is_delete())
    values = [c if c in schemas.SITE_KEY else f"row.{c}" for c in schemas.SITE_COLUMNS]
    return periods.select(*values, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def site_cohort_survival(feed: DataFrame, last: dt.date = PORTFOLIO_MONTHS[1]) -> DataFrame:
    """Share of the sites that first appeared in a month that is live at each month end up to ``last``.

    Each site key is first reduced to its state at the end of every month in which it changed,
    so a site's later steps handle a few rows, however often it is edited.
    """
    month = F.year("_ab_cdc_updated_at") * 12 + F.month("_ab_cdc_updated_at") - 1
    end = F.lit(last.year * 12 + last.month - 1)
    months = materialize(
        feed.filter(F.col("id").isNotNull()).groupBy(*schemas.SITE_KEY, month.alias("m")).agg(
            F.max_by(~cdc.is_delete(), F.struct(*cdc.VERSION_ORDER)).alias("live"),
            F.bool_or(~cdc.is_delete()).alias("seen"),
        )
    )
    cohorts = months.filter("seen").groupBy("id").agg(F.min("m").alias("cohort"))
    following = F.lead("m").over(Window.partitionBy(*schemas.SITE_KEY).orderBy("m"))
    spans = months.withColumn("upto", F.least(F.coalesce(following - 1, end), end)).filter("live and m <= upto")
    alive = spans.select("id", F.explode(F.sequence("m", "upto")).alias("m")).distinct()
    survivors = alive.join(cohorts, "id").groupBy("cohort", "m").agg(F.count(F.lit(1)).alias("live_sites"))
    sizes = cohorts.filter(F.col("cohort") <= end).groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_sites"))
    grid = sizes.withColumn("m", F.explode(F.sequence("cohort", end)))

    def first_day(m: str) -> Column:
        return F.make_date(F.floor(F.col(m) / 12).cast("int"), F.col(m) % 12 + 1, F.lit(1))

    live_sites = F.coalesce("live_sites", F.lit(0).cast("long"))
    return grid.join(survivors, ["cohort", "m"], "left").select(
        first_day("cohort").alias("cohort_month"), first_day("m").alias("month"), "cohort_sites",
        live_sites.alias("live_sites"), (live_sites / F.col("cohort_sites")).alias("live_share"),
    )


def site_map_tiles(wide_sites: DataFrame, zooms: range = range(11)) -> DataFrame:
    """Sites and floor area per Web Mercator tile at every zoom level.

    Sites are summed once on the deepest level; a tile above sums its four tiles below. Sites
    without a location on the map are left out.
    """
    deepest = 2 ** max(zooms)
    lat = F.radians("lat")
    x = F.floor(deepest * (F.col("lon") + 180) / 360).cast("int")
    y = F.floor(deepest * (1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2).cast("int")
    on_map = wide_sites.filter((F.col("lon") >= -180) & (F.col("lon") < 180) & F.col("lat").between(-MAP_EDGE, MAP_EDGE))
    tiles = on_map.groupBy(x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("sites"), F.sum("sqft").alias("sqft"))
    levels = tiles.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    up = F.lit(max(zooms)) - F.col("zoom")
    return levels.groupBy(
        "zoom", F.call_function("shiftright", "x", up).alias("tile_x"), F.call_function("shiftright", "y", up).alias("tile_y")
    ).agg(F.sum("sites").alias("sites"), F.coalesce(F.sum("sqft"), F.lit(0)).cast("decimal(28,2)").alias("total_sqft"))


def site_county_moves_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_county_moves(tables.read_site_feed(spark, source_dir))


def operator_portfolio_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return operator_portfolio_timeline(staging.stage_site_history_job(spark, source_dir))


def site_map_tiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_map_tiles(marts.sites_wide_job(spark, source_dir))


def dim_site_scd_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the site dimension and return the written table."""
    return stored(dim_site_scd(tables.read_site_feed(spark, source_dir)), "dim_site_scd")


def site_cohort_survival_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_cohort_survival(tables.read_site_feed(spark, source_dir))


def month_end_restatements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return month_end_restatements(tables.read_site_changes(spark, source_dir))


# --- reference SQL (DuckDB) -------------------------------------------------------

SITE_VERSIONS_SQL = with_views("feed", """
WITH lasts AS (
  SELECT *, CASE WHEN op <> 'd' THEN row(state, state_abb, state_id, county, ref, operator, name, sqft, lon, lat, type) END AS v
  FROM feed QUALIFY row_number() OVER (PARTITION BY id, county_id, _ab_cdc_updated_at ORDER BY change_seq DESC) = 1
), points AS (
  SELECT * FROM lasts
  QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY id, county_id ORDER BY _ab_cdc_updated_at)
), bounded AS (
  SELECT *, lead(_ab_cdc_updated_at) OVER (PARTITION BY id, county_id ORDER BY _ab_cdc_updated_at) AS valid_to FROM points
)
SELECT id, state, state_abb, state_id, county, county_id, ref, operator, name, sqft, lon, lat, type,
       _ab_cdc_updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM bounded WHERE op <> 'd'
""")

COHORT_SURVIVAL_SQL = with_views("feed", """
WITH ends AS (
  SELECT CAST(m AS DATE) AS month, timezone('UTC', m + INTERVAL 1 MONTH) AS t
  FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS r(m)
), cohorts AS (
  SELECT id, CAST(date_trunc('month', min(_ab_cdc_updated_at) AT TIME ZONE 'UTC') AS DATE) AS cohort_month
  FROM feed WHERE id IS NOT NULL AND op <> 'd' GROUP BY id
), alive AS (
  SELECT month, id FROM (
    SELECT month, id, county_id, arg_max(op, (_ab_cdc_updated_at, change_seq)) AS op
    FROM ends JOIN feed ON _ab_cdc_updated_at < t WHERE id IS NOT NULL GROUP BY ALL
  ) WHERE op <> 'd' GROUP BY ALL
)
SELECT cohort_month, month, count(*) AS cohort_sites, count(alive.id) AS live_sites,
       count(alive.id) / count(*) AS live_share
FROM cohorts JOIN ends ON month >= cohort_month LEFT JOIN alive USING (month, id) GROUP BY ALL
""")

RESTATED_MONTH_ENDS_SQL = """
WITH ends AS (
  SELECT CAST(m AS DATE) AS month, timezone('UTC', m + INTERVAL 1 MONTH) AS t
  FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS r(m)
), firsts AS (
  SELECT * FROM site_changes WHERE stream = 'public.sites'
  QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY _airbyte_extracted_at) = 1
), known AS (
  SELECT month, view, id, county_id, op, state_abb, sqft
  FROM ends JOIN firsts ON _ab_cdc_updated_at < t
  JOIN (VALUES ('final'), ('reported')) AS v(view) ON view = 'final' OR _airbyte_extracted_at < t
  QUALIFY row_number() OVER (
    PARTITION BY month, view, id, county_id ORDER BY _ab_cdc_updated_at DESC, change_seq DESC) = 1
), sites AS (
  SELECT * FROM known WHERE op <> 'd'
  QUALIFY row_number() OVER (PARTITION BY month, view, id ORDER BY county_id NULLS LAST) = 1
)
SELECT month, state_abb,
       count(*) FILTER (view = 'reported') AS reported_sites, count(*) FILTER (view = 'final') AS final_sites,
       CAST(coalesce(sum(sqft) FILTER (view = 'reported'), 0) AS DECIMAL(28,2)) AS reported_sqft,
       CAST(coalesce(sum(sqft) FILTER (view = 'final'), 0) AS DECIMAL(28,2)) AS final_sqft
FROM sites GROUP BY ALL
"""
