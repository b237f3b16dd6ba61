"""Reports over the current sites, the star schema and the staged state metrics.

Groups here are per state, per operator, per type or per year: every aggregate is
a partial (map-side combined) aggregate. The few windows run over already
aggregated rows whose groups are bounded by the number of states, years or
distinct values, never over raw change rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import UNKNOWN_OPERATOR, fold_spaces, trimmed
from tidemark.operators import sequence
from tidemark.operators.graph import connected_components
from tidemark.operators.nearest import nearest_other
from tidemark.plans import marts, staging
from tidemark.plans.sql_views import with_views
from tidemark.session import materialize, shared_root
from tidemark.sources import tables

FIRST_METRIC_YEAR = 2008
TENURE_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SECONDS_PER_DAY = 86400.0


def _area(col: str = "sqft"):
    """Sum of non-NULL floor area, 0 when there is none."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


# --- current sites ----------------------------------------------------------------

def operator_area_share_by_state(wide_sites: DataFrame) -> DataFrame:
    """Per state and operator: sites, floor area and share of the state's floor area."""
    per_op = wide_sites.groupBy(
        "state_abb", F.coalesce("operator", F.lit(UNKNOWN_OPERATOR)).alias("operator")
    ).agg(F.count(F.lit(1)).alias("sites"), _area().alias("total_sqft"))
    state_total = F.sum("total_sqft").over(Window.partitionBy("state_abb"))
    share = F.when(state_total != 0, F.col("total_sqft").cast("double") / state_total.cast("double"))
    return per_op.select("state_abb", "operator", "sites", "total_sqft", share.alias("area_share"))


def top_operators_by_area(wide_sites: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` operators with the largest current floor area (a top-k report)."""
    per_op = wide_sites.filter(F.col("operator").isNotNull()).groupBy("operator").agg(
        F.count(F.lit(1)).alias("sites"), _area().alias("total_sqft")
    )
    order = [F.col("total_sqft").desc(), F.col("operator").asc()]
    top = per_op.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "operator", "sites", "total_sqft")


def nearest_rank_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank quantiles per group: the smallest v with at least q of values <= v.

    Values are first counted per (group, value), a partial aggregate; cumulative
    counts then run over distinct values with the skew-safe running sum, so one large
    group is not sorted in a single task.
    """
    rows = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    counts = materialize(rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")))
    cum = sequence.running(counts, [group], [value], {"_cum": ("sum", F.col("_c"))})
    sizes = counts.groupBy(group).agg(F.sum("_c").alias("n"))
    ranked = cum.join(sizes, group)
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.lit(q) * F.col("n")), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy(group).agg(F.first("n").alias("sites"), *picks)


def site_area_quantiles_by_type(wide_sites: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (nearest rank) of floor area per site type."""
    q = nearest_rank_quantiles(wide_sites, "type", "sqft", {"median_sqft": 0.5, "p90_sqft": 0.9})
    return q.select("type", F.col("sites").cast("long").alias("sites"), "median_sqft", "p90_sqft")


def multi_state_sites(current_sites: DataFrame) -> DataFrame:
    """Sites whose live county rows lie in two or more states (codes trimmed, upper-cased)."""
    code = F.upper(trimmed("state_abb"))
    per_site = current_sites.groupBy("id").agg(
        F.count(F.lit(1)).alias("counties"), F.count_distinct(code).alias("states")
    )
    return per_site.filter(F.col("states") >= 2)


def cross_state_county_codes(current_sites: DataFrame) -> DataFrame:
    """County codes used in two or more states among current rows."""
    per_code = current_sites.groupBy("county_id").agg(
        F.count_distinct("state_id").alias("states"), F.count(F.lit(1)).alias("rows")
    )
    return per_code.filter(F.col("states") >= 2)


def operator_name_variants(feed: DataFrame) -> DataFrame:
    """Operator texts that agree with another text after case folding and white-space cleanup."""
    named = feed.filter((F.col("op") != "d") & F.col("operator").isNotNull())
    per_text = named.groupBy("operator").agg(F.count(F.lit(1)).alias("changes"))
    normalized = per_text.withColumn("normalized_operator", fold_spaces("operator"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized_operator"))
    return normalized.withColumn("_n", variants).filter(F.col("_n") > 1).select(
        "normalized_operator", "operator", "changes"
    )


def state_capacity_vs_price(wide_sites: DataFrame, staged_metrics: DataFrame) -> DataFrame:
    """Per site state: sites and floor area, with that state's latest price and direct use."""
    per_state = wide_sites.filter(F.col("state_abb").isNotNull()).groupBy("state_abb").agg(
        F.count(F.lit(1)).alias("sites"), _area().alias("total_sqft")
    )
    latest = staged_metrics.groupBy("state_abb").agg(
        F.max_by(F.struct("year", "average_retail_price", "direct_use"), "year").alias("_m")
    ).select(
        "state_abb",
        F.col("_m.year").alias("metrics_year"),
        F.col("_m.average_retail_price").alias("average_retail_price"),
        F.col("_m.direct_use").alias("direct_use"),
    )
    return per_state.join(latest, "state_abb", "left").select(
        "state_abb", "sites", "total_sqft", "metrics_year", "average_retail_price", "direct_use"
    )


def states_without_sites(staged_metrics: DataFrame, current_sites: DataFrame) -> DataFrame:
    """Metric states with no current site (exact codes; NULL codes ignored on both sides)."""
    per_state = staged_metrics.filter(F.col("state_abb").isNotNull()).groupBy("state_abb").agg(
        F.count(F.lit(1)).alias("years")
    )
    site_codes = current_sites.filter(F.col("state_abb").isNotNull()).select("state_abb").distinct()
    return per_state.join(site_codes, "state_abb", "left_anti")


# --- star schema --------------------------------------------------------------------

def new_sites_with_start_year_metrics(fact_with_state: DataFrame, staged_metrics: DataFrame) -> DataFrame:
    """Each new site with its state's metrics in its service start year (NULL when none)."""
    metrics = staged_metrics.select(
        F.col("state_abb").alias("_m_state_abb"), F.col("year").alias("_m_year"),
        "average_retail_price", "direct_use",
    )
    sites = fact_with_state.select("id", "state_abb", F.year("service_start_date").alias("start_year"))
    cond = (F.col("state_abb") == F.col("_m_state_abb")) & (F.col("start_year") == F.col("_m_year"))
    return sites.join(metrics, cond, "left").select(
        "id", "state_abb", F.col("start_year").cast("int").alias("start_year"), "average_retail_price", "direct_use"
    )


def cumulative_sites_by_state_year(fact: DataFrame) -> DataFrame:
    """Running totals of new sites and floor area per state key, zero years included."""
    yearly = fact.groupBy("state_key", F.year("service_start_date").alias("year")).agg(
        F.count(F.lit(1)).alias("_new"), F.sum("sqft").alias("_sqft")
    )
    last_year = yearly.select(F.max("year")).scalar()
    spans = yearly.groupBy("state_key").agg(F.min("year").alias("_first")).select(
        "state_key", F.explode(F.sequence("_first", last_year)).alias("year")
    )
    filled = spans.join(
        yearly.withColumnRenamed("state_key", "_k").withColumnRenamed("year", "_y"),
        F.col("state_key").eqNullSafe(F.col("_k")) & (F.col("year") == F.col("_y")),
        "left",
    )
    upto = Window.partitionBy("state_key").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "state_key",
        F.col("year").cast("int").alias("year"),
        F.coalesce("_new", F.lit(0)).cast("long").alias("new_sites"),
        F.sum(F.coalesce("_new", F.lit(0))).over(upto).cast("long").alias("cumulative_sites"),
        F.coalesce(F.sum("_sqft").over(upto), F.lit(0)).cast("decimal(28,2)").alias("cumulative_sqft"),
    )


def operator_tenure_lengths(scd: DataFrame, as_of: dt.datetime = TENURE_AS_OF) -> DataFrame:
    """Per operator: tenures, distinct sites and total tenure length in days."""
    end = F.coalesce("valid_to", F.lit(as_of).cast("timestamp"))
    days = (F.unix_micros(end) - F.unix_micros("valid_from")) / F.lit(SECONDS_PER_DAY * 1e6)
    return scd.groupBy("operator").agg(
        F.count(F.lit(1)).alias("tenures"),
        F.count_distinct("id").alias("sites"),
        F.sum(days).cast("double").alias("total_days"),
    )


def operator_succession_groups(switches: DataFrame) -> DataFrame:
    """Operators linked by sites passing between them, grouped as connected components."""
    known = switches.filter(F.col("operator") != UNKNOWN_OPERATOR).select(F.col("operator").alias("node")).distinct()
    paired = sequence.previous_row(switches, ["id"], ["operator_modified_at", "operator_key"], ["operator"], "_prev")
    edges = paired.filter(
        F.col("_prev").isNotNull()
        & (F.col("_prev.operator") != UNKNOWN_OPERATOR)
        & (F.col("operator") != UNKNOWN_OPERATOR)
    ).select(F.col("_prev.operator").alias("src"), F.col("operator").alias("dst"))
    labels = connected_components(known, edges)
    size = F.count(F.lit(1)).over(Window.partitionBy("label"))
    return labels.select(
        F.col("node").alias("operator"), F.col("label").alias("group_label"), size.cast("long").alias("group_size")
    )


# --- state metrics ------------------------------------------------------------------

def state_metric_revisions(landed: DataFrame) -> DataFrame:
    """Every landed record that revised a key's direct use or price relative to the record before it.

    A key's records are bounded by the number of syncs, so a plain window is enough.
    """
    w = Window.partitionBy("period", "stateid").orderBy("_airbyte_extracted_at", "_airbyte_raw_id")
    out = []
    for field in ["direct_use", "average_retail_price"]:
        marked = landed.select(
            "period", "stateid", "_airbyte_raw_id", "sync_id",
            F.col("_airbyte_extracted_at").alias("revised_at"),
            F.lag(field).over(w).alias("old_value"),
            F.col(field).alias("new_value"),
            F.row_number().over(w).alias("_rn"),
        )
        changed = marked.filter((F.col("_rn") > 1) & ~F.col("old_value").eqNullSafe(F.col("new_value")))
        out.append(changed.select(
            "period", "stateid", F.lit(field).alias("field"), "_airbyte_raw_id", "sync_id",
            "revised_at", "old_value", "new_value",
        ))
    return out[0].unionByName(out[1])


def state_metrics_yoy(staged_metrics: DataFrame) -> DataFrame:
    """Year-over-year change of direct use and price per state (previous year only)."""
    prev = staged_metrics.select(
        F.col("state_abb").alias("_p_state"), (F.col("year") + 1).alias("_p_year"),
        F.col("direct_use").alias("prev_direct_use"),
        F.col("average_retail_price").alias("prev_average_retail_price"),
    )
    joined = staged_metrics.join(
        prev, (F.col("state_abb") == F.col("_p_state")) & (F.col("year") == F.col("_p_year")), "left"
    )

    def change(cur: str, old: str):
        return F.when(F.col(old) != 0, F.col(cur).cast("double") / F.col(old).cast("double") - 1)

    return joined.select(
        "state_abb", "year",
        "direct_use", "prev_direct_use", change("direct_use", "prev_direct_use").alias("direct_use_change"),
        "average_retail_price", "prev_average_retail_price",
        change("average_retail_price", "prev_average_retail_price").alias("average_retail_price_change"),
    )


def state_rank_recheck(staged_metrics: DataFrame) -> DataFrame:
    """Published ranks that disagree with ranks recomputed from the values within each year."""
    out = []
    for metric, rank_col in [("direct_use", "direct_use_rank"), ("average_retail_price", "average_retail_price_rank")]:
        w = Window.partitionBy("year").orderBy(F.col(metric).desc_nulls_last())
        computed = F.when(F.col(metric).isNotNull(), F.rank().over(w)).cast("int")
        ranked = staged_metrics.select(
            "year", "state_abb", F.lit(metric).alias("metric"),
            F.col(rank_col).alias("published_rank"), computed.alias("computed_rank"),
        )
        out.append(ranked.filter(~F.col("published_rank").eqNullSafe(F.col("computed_rank"))))
    return out[0].unionByName(out[1])


def metric_coverage_gaps(staged_metrics: DataFrame, first_year: int = FIRST_METRIC_YEAR) -> DataFrame:
    """State-years missing between the first year and the greatest staged year."""
    last_year = staged_metrics.select(F.max("year")).scalar()
    expected = staged_metrics.select("state_abb").distinct().select(
        "state_abb", F.explode(F.sequence(F.lit(first_year), last_year)).alias("year")
    )
    present = staged_metrics.select("state_abb", "year")
    return expected.join(present, ["state_abb", "year"], "left_anti").select(
        "state_abb", F.col("year").cast("int").alias("year")
    )


def metric_revisions_missed(landed: DataFrame) -> DataFrame:
    """Cells where the incremental staged metrics differ from a full refresh of the extracts."""
    cols = ["direct_use", "direct_use_rank", "average_retail_price", "average_retail_price_rank"]
    incremental = staging.stage_state_metrics(landed).select(
        *schemas.METRIC_KEY, *[F.col(c).alias(f"i_{c}") for c in cols], F.lit(True).alias("_i")
    )
    full = staging.full_refresh_metrics(landed).select(
        *schemas.METRIC_KEY, *[F.col(c).alias(f"f_{c}") for c in cols], F.lit(True).alias("_f")
    )
    both = incremental.join(full, schemas.METRIC_KEY, "full_outer")
    one_side = F.col("_i").isNull() | F.col("_f").isNull()
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"i_{c}").cast("string").alias("incremental_value"),
            F.col(f"f_{c}").cast("string").alias("full_value"),
            (one_side | ~F.col(f"i_{c}").eqNullSafe(F.col(f"f_{c}"))).alias("_diff"),
        )
        for c in cols
    ])
    exploded = both.select(*schemas.METRIC_KEY, F.explode(cells).alias("c"))
    return exploded.filter("c._diff").select(
        *schemas.METRIC_KEY, "c.column_name", "c.incremental_value", "c.full_value"
    )


def state_metric_trend_fit(staged_metrics: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares price trend per state and next year's forecast."""
    rows = staged_metrics.filter(F.col("average_retail_price").isNotNull())
    price, year = F.col("average_retail_price").cast("double"), F.col("year").cast("double")
    fit = rows.groupBy("state_abb").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope(price, year).alias("slope"),
        F.regr_intercept(price, year).alias("intercept"),
        (F.max("year") + 1).cast("int").alias("forecast_year"),
    ).filter(F.col("n_years") >= min_years)
    return fit.select(
        "state_abb", "n_years", "slope", "intercept", "forecast_year",
        (F.col("intercept") + F.col("slope") * F.col("forecast_year")).alias("forecast_price"),
    )


def metric_outliers(staged_metrics: DataFrame, threshold: float = 5.0) -> DataFrame:
    """State-years whose direct use is more than ``threshold`` MADs from the state's median."""
    rows = staged_metrics.filter(F.col("direct_use").isNotNull()).select(
        "state_abb", "year", "direct_use", F.col("direct_use").cast("double").alias("_v")
    )
    med = rows.groupBy("state_abb").agg(F.median("_v").alias("median"))
    dev = rows.join(med, "state_abb").withColumn("_d", F.abs(F.col("_v") - F.col("median")))
    mad = dev.groupBy("state_abb").agg(F.median("_d").alias("mad"))
    flagged = dev.join(mad, "state_abb").filter(
        (F.col("mad") > 0) & (F.col("_d") > F.lit(threshold) * F.col("mad"))
    )
    return flagged.select("state_abb", "year", "direct_use", "median", "mad")


# --- approximate reports -------------------------------------------------------------

def approx_distinct_operators_by_state(wide_sites: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct operators per state."""
    rows = wide_sites.filter(F.col("state_abb").isNotNull() & F.col("operator").isNotNull())
    return rows.groupBy("state_abb").agg(
        F.approx_count_distinct("operator", rsd).cast("double").alias("approx_operators")
    )


def approx_area_quantiles_by_state(wide_sites: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based median and 90th percentile of floor area per state (rank error 1/accuracy)."""
    rows = wide_sites.filter(F.col("state_abb").isNotNull() & F.col("sqft").isNotNull())
    q = F.percentile_approx(F.col("sqft").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("state_abb").agg(F.count(F.lit(1)).alias("sites"), q.alias("_q")).select(
        "state_abb", "sites", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p90")
    )


def approx_top_changed_sites(feed: DataFrame, share: float = 0.01, tracked: int = 20000) -> DataFrame:
    """Sites holding more than ``share`` of all changes, from one bounded-memory sketch pass.

    ``approx_top_k`` keeps a frequent-items sketch of ``tracked`` counters per task and
    merges them; its count error is a small fraction of N/tracked. Ids are reported
    when their estimate exceeds the midpoint between 0.9 * share and share; fewer than
    2 / share ids can, and so many are taken from the sketch.
    """
    k = math.ceil(2 / share)
    tracked = max(tracked, 10 * k)
    sketch = feed.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(id, {k}, {tracked})").alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("id"), F.col("t.count").cast("double").alias("approx_changes"), "n"
    )
    cut = F.lit(0.95 * share) * F.col("n")
    return items.filter(F.col("approx_changes") > cut).select("id", "approx_changes")


# --- location clusters ---------------------------------------------------------------

def _cell_id(x, y):
    """One integer per grid cell (cell indices offset to stay positive)."""
    return (x + 100000) * 1000000 + (y + 100000)


def site_location_clusters(
    wide_sites: DataFrame, cell_degrees: float = 0.5, density_factor: float = 2.0, min_sites: int = 5
) -> DataFrame:
    """Regional hubs: connected groups of unusually dense grid cells of site locations.

    Sites are snapped to a grid of ``cell_degrees``. A cell is dense when it holds at
    least ``min_sites`` sites and at least ``density_factor`` times the mean count of
    occupied cells; dense cells that touch (8-neighbourhood) form one hub. Returns one
    row per hub with its cells, sites, centre and bounding box, and one with a NULL
    ``hub_id`` for all sites outside any hub.
    """
    pts = wide_sites.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "id", "lon", "lat",
        F.floor(F.col("lon") / cell_degrees).cast("long").alias("cx"),
        F.floor(F.col("lat") / cell_degrees).cast("long").alias("cy"),
    )
    occupied = pts.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"))
    mean_count = occupied.select(F.avg("n")).scalar()
    cells = occupied.filter((F.col("n") >= min_sites) & (F.col("n") >= F.lit(density_factor) * mean_count))
    nodes = cells.select(_cell_id(F.col("cx"), F.col("cy")).alias("node"), "cx", "cy")
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)])
    edges = nodes.select("node", "cx", "cy", F.explode(offsets).alias("o")).select(
        F.col("node").alias("src"), _cell_id(F.col("cx") + F.col("o.dx"), F.col("cy") + F.col("o.dy")).alias("dst")
    )
    labels = connected_components(nodes.select("node"), edges)
    members = pts.select("id", "lon", "lat", _cell_id(F.col("cx"), F.col("cy")).alias("node")).join(labels, "node", "left")
    return members.groupBy(F.col("label").alias("hub_id")).agg(
        F.count_distinct("node").alias("cells"),
        F.count(F.lit(1)).alias("sites"),
        F.avg("lon").alias("center_lon"), F.avg("lat").alias("center_lat"),
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
    )


# --- jobs -----------------------------------------------------------------------------

def _wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.sites_wide_job(spark, source_dir)


def _metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_state_metrics_job(spark, source_dir)


def operator_area_share_by_state_job(spark, source_dir):
    return operator_area_share_by_state(_wide(spark, source_dir))


def state_capacity_vs_price_job(spark, source_dir):
    return state_capacity_vs_price(_wide(spark, source_dir), _metrics(spark, source_dir))


def multi_state_sites_job(spark, source_dir):
    return multi_state_sites(staging.stage_current_sites_job(spark, source_dir))


def operator_name_variants_job(spark, source_dir):
    return operator_name_variants(tables.read_site_feed(spark, source_dir))


def state_metric_revisions_job(spark, source_dir):
    return state_metric_revisions(tables.read_profile_landed(spark, source_dir))


def state_metrics_yoy_job(spark, source_dir):
    return state_metrics_yoy(_metrics(spark, source_dir))


def state_rank_recheck_job(spark, source_dir):
    return state_rank_recheck(_metrics(spark, source_dir))


def metric_coverage_gaps_job(spark, source_dir):
    return metric_coverage_gaps(_metrics(spark, source_dir))


def cumulative_sites_by_state_year_job(spark, source_dir):
    return cumulative_sites_by_state_year(marts.fact_new_sites_job(spark, source_dir))


def top_operators_by_area_job(spark, source_dir):
    return top_operators_by_area(_wide(spark, source_dir))


def site_area_quantiles_by_type_job(spark, source_dir):
    return site_area_quantiles_by_type(marts.sites_wide_job(spark, source_dir, ["id", "type", "sqft"]))


def operator_tenure_lengths_job(spark, source_dir):
    return operator_tenure_lengths(marts.dim_operator_scd_job(spark, source_dir))


def cross_state_county_codes_job(spark, source_dir):
    return cross_state_county_codes(staging.stage_current_sites_job(spark, source_dir))


def states_without_sites_job(spark, source_dir):
    return states_without_sites(_metrics(spark, source_dir), staging.stage_current_sites_job(spark, source_dir))


def new_sites_with_start_year_metrics_job(spark, source_dir):
    history = staging.stage_site_history_job(spark, source_dir)
    metrics = _metrics(spark, source_dir)
    fact = marts.fact_new_sites(history, marts.dim_state(history, metrics), extra=("state_abb",))
    return new_sites_with_start_year_metrics(fact, metrics)


def metric_revisions_missed_job(spark, source_dir):
    return metric_revisions_missed(tables.read_profile_landed(spark, source_dir))


def operator_succession_groups_job(spark, source_dir):
    shared_root(spark)
    return operator_succession_groups(marts.site_operator_switches_job(spark, source_dir))


def approx_distinct_operators_by_state_job(spark, source_dir):
    return approx_distinct_operators_by_state(_wide(spark, source_dir))


def approx_area_quantiles_by_state_job(spark, source_dir):
    return approx_area_quantiles_by_state(_wide(spark, source_dir))


def approx_top_changed_sites_job(spark, source_dir):
    return approx_top_changed_sites(tables.read_site_feed(spark, source_dir))


def state_metric_trend_fit_job(spark, source_dir):
    return state_metric_trend_fit(_metrics(spark, source_dir))


def metric_outliers_job(spark, source_dir):
    return metric_outliers(_metrics(spark, source_dir))


def nearest_site_job(spark, source_dir):
    """The nearest other site of every current site, and its great-circle distance."""
    return nearest_other(marts.sites_wide_job(spark, source_dir, ["id", "lon", "lat"]))


def site_location_clusters_job(spark, source_dir):
    shared_root(spark)
    return site_location_clusters(_wide(spark, source_dir))



# --- reference SQL (DuckDB) -------------------------------------------------------

OPERATOR_AREA_SHARE_SQL = with_views("sites_wide", """
WITH per_op AS (
  SELECT state_abb, coalesce(operator, 'Unknown') AS operator, count(*) AS sites,
         CAST(coalesce(sum(sqft), 0) AS DECIMAL(28,2)) AS total_sqft
  FROM sites_wide GROUP BY 1, 2
)
SELECT state_abb, operator, sites, total_sqft,
       CASE WHEN sum(total_sqft) OVER (PARTITION BY state_abb) <> 0
            THEN CAST(total_sqft AS DOUBLE) / CAST(sum(total_sqft) OVER (PARTITION BY state_abb) AS DOUBLE) END
           AS area_share
FROM per_op
""")

TOP_OPERATORS_SQL = with_views("sites_wide", """
SELECT CAST(row_number() OVER (ORDER BY total_sqft DESC, operator) AS INTEGER) AS rank, operator, sites, total_sqft
FROM (
  SELECT operator, count(*) AS sites, CAST(coalesce(sum(sqft), 0) AS DECIMAL(28,2)) AS total_sqft
  FROM sites_wide WHERE operator IS NOT NULL GROUP BY operator
)
QUALIFY row_number() OVER (ORDER BY total_sqft DESC, operator) <= 10
""")

AREA_QUANTILES_BY_TYPE_SQL = with_views("sites_wide", """
WITH ranked AS (
  SELECT type, sqft, row_number() OVER (PARTITION BY type ORDER BY sqft) AS pos, count(*) OVER (PARTITION BY type) AS n
  FROM sites_wide WHERE type IS NOT NULL AND sqft IS NOT NULL
)
SELECT type, max(n) AS sites,
       max(sqft) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS median_sqft,
       max(sqft) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_sqft
FROM ranked GROUP BY type
""")

MULTI_STATE_SITES_SQL = with_views("replica", """
SELECT id, count(*) AS counties, count(DISTINCT upper(trim(state_abb))) AS states
FROM replica GROUP BY id HAVING count(DISTINCT upper(trim(state_abb))) >= 2
""")

SHARED_COUNTY_CODES_SQL = with_views("replica", """
SELECT county_id, count(DISTINCT state_id) AS states, count(*) AS rows
FROM replica GROUP BY county_id HAVING count(DISTINCT state_id) >= 2
""")

OPERATOR_SPELLINGS_SQL = with_views("feed", """
WITH per_text AS (
  SELECT operator, count(*) AS changes FROM feed WHERE op <> 'd' AND operator IS NOT NULL GROUP BY operator
), normalized AS (
  SELECT lower(trim(regexp_replace(operator, '\\s+', ' ', 'g'))) AS normalized_operator, operator, changes
  FROM per_text
)
SELECT normalized_operator, operator, changes FROM normalized
WHERE normalized_operator IN (SELECT normalized_operator FROM normalized GROUP BY 1 HAVING count(*) > 1)
""")

CAPACITY_VS_PRICE_SQL = with_views("sites_wide", extra=("metrics",), body="""
WITH per_state AS (
  SELECT state_abb, count(*) AS sites, CAST(coalesce(sum(sqft), 0) AS DECIMAL(28,2)) AS total_sqft
  FROM sites_wide WHERE state_abb IS NOT NULL GROUP BY state_abb
), latest_metrics AS (
  SELECT state_abb, year AS metrics_year, average_retail_price, direct_use FROM metrics
  QUALIFY row_number() OVER (PARTITION BY state_abb ORDER BY year DESC) = 1
)
SELECT p.state_abb, p.sites, p.total_sqft, l.metrics_year, l.average_retail_price, l.direct_use
FROM per_state p LEFT JOIN latest_metrics l ON l.state_abb = p.state_abb
""")

METRIC_STATES_WITHOUT_SITES_SQL = with_views("metrics", extra=("replica",), body="""
SELECT state_abb, count(*) AS years FROM metrics m
WHERE state_abb IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM replica r WHERE r.state_abb = m.state_abb)
GROUP BY state_abb
""")

START_YEAR_METRICS_SQL = with_views("fact", extra=("metrics",), body="""
SELECT f.id, f.state_abb, CAST(year(f.service_start_date) AS INTEGER) AS start_year,
       m.average_retail_price, m.direct_use
FROM fact f LEFT JOIN metrics m ON m.state_abb = f.state_abb AND m.year = year(f.service_start_date)
""")

CUMULATIVE_NEW_SITES_SQL = with_views("fact", """
WITH yearly AS (
  SELECT state_key, CAST(year(service_start_date) AS INTEGER) AS year, count(*) AS n, sum(sqft) AS area
  FROM fact GROUP BY 1, 2
), spans AS (
  SELECT state_key, CAST(y AS INTEGER) AS year
  FROM (SELECT state_key, min(year) AS first FROM yearly GROUP BY state_key) s,
       generate_series(s.first, (SELECT max(year) FROM yearly)) g(y)
)
SELECT s.state_key, s.year, coalesce(y.n, 0) AS new_sites,
       CAST(sum(coalesce(y.n, 0)) OVER w AS BIGINT) AS cumulative_sites,
       CAST(coalesce(sum(y.area) OVER w, 0) AS DECIMAL(28,2)) AS cumulative_sqft
FROM spans s LEFT JOIN yearly y ON y.state_key IS NOT DISTINCT FROM s.state_key AND y.year = s.year
WINDOW w AS (PARTITION BY s.state_key ORDER BY s.year ROWS UNBOUNDED PRECEDING)
""")

TENURE_LENGTHS_SQL = with_views("scd", """
SELECT operator, count(*) AS tenures, count(DISTINCT id) AS sites,
       sum(epoch_us(coalesce(valid_to, TIMESTAMPTZ '2025-01-01 00:00:00+00')) - epoch_us(valid_from)) / 86400000000.0
           AS total_days
FROM scd GROUP BY operator
""")

METRIC_REVISIONS_SQL = """
WITH ordered AS (
  SELECT period, stateid, _airbyte_raw_id, sync_id, _airbyte_extracted_at AS revised_at,
         direct_use, lag(direct_use) OVER w AS prev_direct_use,
         average_retail_price, lag(average_retail_price) OVER w AS prev_price,
         row_number() OVER w AS rn
  FROM profile_landed
  WINDOW w AS (PARTITION BY period, stateid ORDER BY _airbyte_extracted_at, _airbyte_raw_id)
)
SELECT period, stateid, 'direct_use' AS field, _airbyte_raw_id, sync_id, revised_at,
       prev_direct_use AS old_value, direct_use AS new_value
FROM ordered WHERE rn > 1 AND prev_direct_use IS DISTINCT FROM direct_use
UNION ALL
SELECT period, stateid, 'average_retail_price', _airbyte_raw_id, sync_id, revised_at, prev_price, average_retail_price
FROM ordered WHERE rn > 1 AND prev_price IS DISTINCT FROM average_retail_price
"""

YEAR_OVER_YEAR_SQL = with_views("metrics", """
SELECT c.state_abb, c.year, c.direct_use, p.direct_use AS prev_direct_use,
       CASE WHEN p.direct_use <> 0 THEN CAST(c.direct_use AS DOUBLE) / CAST(p.direct_use AS DOUBLE) - 1 END
           AS direct_use_change,
       c.average_retail_price, p.average_retail_price AS prev_average_retail_price,
       CASE WHEN p.average_retail_price <> 0
            THEN CAST(c.average_retail_price AS DOUBLE) / CAST(p.average_retail_price AS DOUBLE) - 1 END
           AS average_retail_price_change
FROM metrics c LEFT JOIN metrics p ON p.state_abb = c.state_abb AND p.year = c.year - 1
""")

RANK_DISAGREEMENTS_SQL = with_views("metrics", """
WITH ranked AS (
  SELECT year, state_abb, 'direct_use' AS metric, direct_use_rank AS published_rank,
         CASE WHEN direct_use IS NOT NULL THEN CAST(rank() OVER (PARTITION BY year ORDER BY direct_use DESC NULLS LAST) AS INTEGER) END
             AS computed_rank
  FROM metrics
  UNION ALL
  SELECT year, state_abb, 'average_retail_price', average_retail_price_rank,
         CASE WHEN average_retail_price IS NOT NULL
              THEN CAST(rank() OVER (PARTITION BY year ORDER BY average_retail_price DESC NULLS LAST) AS INTEGER) END
  FROM metrics
)
SELECT * FROM ranked WHERE published_rank IS DISTINCT FROM computed_rank
""")

COVERAGE_GAPS_SQL = with_views("metrics", """
SELECT s.state_abb, CAST(g.y AS INTEGER) AS year
FROM (SELECT DISTINCT state_abb FROM metrics) s,
     generate_series(2008, (SELECT max(year) FROM metrics)) g(y)
WHERE NOT EXISTS (SELECT 1 FROM metrics m WHERE m.state_abb = s.state_abb AND m.year = g.y)
""")

MISSED_REVISIONS_SQL = with_views("metrics", """
WITH newest AS (
  SELECT * FROM profile_landed
  QUALIFY row_number() OVER (PARTITION BY period, stateid ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
), full_refresh AS (
  SELECT TRY_CAST(period AS INTEGER) AS year, stateid AS state_abb,
         TRY_CAST(direct_use AS DECIMAL(18,2)) AS direct_use, TRY_CAST(direct_use_rank AS INTEGER) AS direct_use_rank,
         TRY_CAST(average_retail_price AS DECIMAL(18,2)) AS average_retail_price,
         TRY_CAST(average_retail_price_rank AS INTEGER) AS average_retail_price_rank
  FROM newest WHERE stateid IS NOT NULL AND stateid <> 'US'
), j AS (
  SELECT coalesce(i.year, f.year) AS year, coalesce(i.state_abb, f.state_abb) AS state_abb,
         i.year IS NULL OR f.year IS NULL AS one_side,
         i.direct_use AS i1, f.direct_use AS f1, i.direct_use_rank AS i2, f.direct_use_rank AS f2,
         i.average_retail_price AS i3, f.average_retail_price AS f3,
         i.average_retail_price_rank AS i4, f.average_retail_price_rank AS f4
  FROM metrics i FULL OUTER JOIN full_refresh f ON i.year = f.year AND i.state_abb = f.state_abb
)
SELECT year, state_abb, 'direct_use' AS column_name, CAST(i1 AS VARCHAR) AS incremental_value, CAST(f1 AS VARCHAR) AS full_value
FROM j WHERE one_side OR i1 IS DISTINCT FROM f1
UNION ALL SELECT year, state_abb, 'direct_use_rank', CAST(i2 AS VARCHAR), CAST(f2 AS VARCHAR) FROM j WHERE one_side OR i2 IS DISTINCT FROM f2
UNION ALL SELECT year, state_abb, 'average_retail_price', CAST(i3 AS VARCHAR), CAST(f3 AS VARCHAR) FROM j WHERE one_side OR i3 IS DISTINCT FROM f3
UNION ALL SELECT year, state_abb, 'average_retail_price_rank', CAST(i4 AS VARCHAR), CAST(f4 AS VARCHAR) FROM j WHERE one_side OR i4 IS DISTINCT FROM f4
""")

PRICE_TREND_SQL = with_views("metrics", """
SELECT state_abb, count(*) AS n_years,
       regr_slope(CAST(average_retail_price AS DOUBLE), CAST(year AS DOUBLE)) AS slope,
       regr_intercept(CAST(average_retail_price AS DOUBLE), CAST(year AS DOUBLE)) AS intercept,
       CAST(max(year) + 1 AS INTEGER) AS forecast_year,
       regr_intercept(CAST(average_retail_price AS DOUBLE), CAST(year AS DOUBLE))
         + regr_slope(CAST(average_retail_price AS DOUBLE), CAST(year AS DOUBLE)) * (max(year) + 1) AS forecast_price
FROM metrics WHERE average_retail_price IS NOT NULL
GROUP BY state_abb HAVING count(*) >= 3
""")

DIRECT_USE_OUTLIERS_SQL = with_views("metrics", """
WITH v AS (
  SELECT state_abb, year, direct_use, CAST(direct_use AS DOUBLE) AS x FROM metrics WHERE direct_use IS NOT NULL
), med AS (
  SELECT state_abb, median(x) AS median FROM v GROUP BY state_abb
), dev AS (
  SELECT v.*, med.median, abs(v.x - med.median) AS d FROM v JOIN med USING (state_abb)
), mad AS (
  SELECT state_abb, median(d) AS mad FROM dev GROUP BY state_abb
)
SELECT dev.state_abb, dev.year, dev.direct_use, dev.median, mad.mad
FROM dev JOIN mad USING (state_abb)
WHERE mad.mad > 0 AND dev.d > 5 * mad.mad
""")
