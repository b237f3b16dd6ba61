"""Mart models: wide tables, the star schema and the operator histories.

Each model is a pure function of DataFrames; the ``*_job(spark, source_dir)``
functions read the landed tables and build the model with its upstream models.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import SERVICE_EPOCH, composite_label, surrogate_key
from tidemark.operators import cdc, sequence
from tidemark.operators.joins import not_in
from tidemark.operators.sweep import first_open_interval
from tidemark.plans import staging
from tidemark.plans.sql_views import view_sql, with_views
from tidemark.session import materialize, stored
from tidemark.sources import tables

SECOND_COLUMNS = ["county", "county_id", "state", "state_abb", "state_id"]
ACCEPTED_SITE_TYPES = ["campus", "building", "point"]


def live(staged_history: DataFrame) -> DataFrame:
    """History rows that are not tombstones."""
    return staged_history.filter(F.col("_ab_cdc_deleted_at").isNull())


# --- wide tables ----------------------------------------------------------------

def sites_wide(current_sites: DataFrame, columns: Sequence[str] = schemas.SITES_WIDE_COLUMNS) -> DataFrame:
    """One row per site; the second county (by county_id text) fills the second_* columns.

    With ``columns``, only these are built, and ``current_sites`` needs only what they are made of.

    One window over the site's live counties gives both the rank and the next
    row's values, so no self-join is needed. A site's group is its few counties.
    """
    w = Window.partitionBy("id").orderBy(F.col("county_id").asc_nulls_last())
    ranked = current_sites.withColumn("_rn", F.row_number().over(w))
    second = [c for c in SECOND_COLUMNS if f"second_{c}" in columns]
    if second:
        ranked = ranked.withColumn("_next", F.lead(F.struct(*second)).over(w))
    values = {f"second_{c}": F.col(f"_next.{c}").alias(f"second_{c}") for c in second}
    return ranked.filter(F.col("_rn") == 1).select(*[values.get(c, F.col(c)) for c in columns])


def state_metrics_wide(staged_metrics: DataFrame) -> DataFrame:
    """Staged metrics without the national total (NULL codes dropped too)."""
    return staged_metrics.filter(F.col("state_abb") != staging.NATIONAL_TOTAL).select(*schemas.METRIC_COLUMNS)


def sites_with_metrics(wide_sites: DataFrame, wide_metrics: DataFrame, keep_secondary: bool = False) -> DataFrame:
    """Sites with the metrics of their state in the latest year of the whole metrics table.

    An inner match: sites whose state has no row that year are dropped. By default the
    second_* columns repeat the site's own county and state.
    """
    latest_year = wide_metrics.select(F.max("year")).scalar()
    latest = wide_metrics.filter(F.col("year") == latest_year).select(
        F.col("state_abb").alias("_m_state_abb"),
        composite_label("state_abb", "year").alias("eia_sep_state_year"),
        F.col("direct_use").alias("eia_sep_direct_use"),
        F.col("direct_use_units").alias("eia_sep_direct_use_units"),
        F.col("direct_use_rank").alias("eia_sep_direct_use_rank"),
        F.col("average_retail_price").alias("eia_sep_retail_price"),
        F.col("average_retail_price_rank").alias("eia_sep_average_retail_price_rank"),
        F.col("average_retail_price_units").alias("eia_sep_average_retail_price_units"),
    )
    joined = wide_sites.join(latest, F.col("state_abb") == F.col("_m_state_abb"), "inner")
    second = (
        [F.col(f"second_{c}") for c in SECOND_COLUMNS]
        if keep_secondary
        else [F.col(c).alias(f"second_{c}") for c in SECOND_COLUMNS]
    )
    return joined.select(
        "id", "county", "county_id", "state", "state_abb", "state_id", *second,
        "ref", "operator", "name", "sqft", "lon", "lat", "type",
        "eia_sep_state_year", "eia_sep_direct_use", "eia_sep_direct_use_units", "eia_sep_direct_use_rank",
        "eia_sep_retail_price", "eia_sep_average_retail_price_rank", "eia_sep_average_retail_price_units",
    )


# --- star schema ----------------------------------------------------------------

def dim_state(staged_history: DataFrame, staged_metrics: DataFrame) -> DataFrame:
    """States from site history and metric-only states, with generated ids and hashed keys.

    Metric states are those whose code is NOT IN the site states' codes (SQL NULL
    rules: one NULL site code leaves no metric-only state). They get ids after the
    greatest site id, in state_abb order; that window runs over the new members only.
    """
    site_states = (
        staged_history.filter(F.col("state").isNotNull())
        .select(F.col("state_id").try_cast("int").alias("state_id"), "state_abb", "state")
        .distinct()
    )
    metric_states = (
        staged_metrics.filter(F.col("state").isNotNull()).select("state_abb", "state").distinct()
    )
    new_states = not_in(metric_states, "state_abb", site_states.select("state_abb"))
    base = F.coalesce(site_states.select(F.max("state_id")).scalar(), F.lit(0))
    numbered = new_states.select(
        (base + F.row_number().over(Window.orderBy("state_abb", "state"))).cast("int").alias("state_id"),
        "state_abb", "state",
    )
    members = site_states.unionByName(numbered)
    key = surrogate_key(F.concat(F.lit("["), F.col("state_id").cast("string"), F.lit("]")))
    return members.select(key.alias("state_key"), "state_id", "state_abb", "state")


def first_site_versions(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The earliest of the rows of every site, with its ``columns`` (default: all)."""
    order = F.struct(
        "service_start_date", "_ab_cdc_updated_at",
        F.col("county_id").isNull(), "county_id", "change_seq",
    )
    values = F.struct(*[c for c in columns or rows.columns if c != "id"])
    return rows.groupBy("id").agg(F.min_by(values, order).alias("_r")).select("id", "_r.*")


def fact_new_sites(staged_history: DataFrame, states: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The earliest live version of every site ever seen, with its state key.

    ``extra`` names further history columns to carry from the chosen row.
    The choice per id is a ``min_by`` aggregate, so a site with very many changes is
    combined map-side rather than sorted in one task. The state is looked up for the chosen
    rows only; a code with several dimension rows takes the one with the lowest key.
    """
    dim = states.groupBy(F.col("state_abb").alias("_d_state_abb")).agg(
        F.min_by(F.struct("state_key", "state_id"), F.struct(F.col("state_key").isNull(), "state_key")).alias("_d")
    )
    cols = [c for c in schemas.FACT_NEW_SITES_COLUMNS if c != "id"] + list(extra)
    looked_up = {"state_key": F.col("_d.state_key"), "state_id": F.col("_d.state_id")}
    carried = dict.fromkeys(["state_abb", *(c for c in cols if c not in looked_up)])
    first = first_site_versions(live(staged_history), list(carried))
    found = first.join(dim, F.col("state_abb") == F.col("_d_state_abb"), "left")
    return found.select("id", *[looked_up.get(c, F.col(c)).alias(c) for c in cols])


def fact_new_sites_yearly(fact: DataFrame, *by: str) -> DataFrame:
    """New sites and their total floor area per start year and state key (not cumulative), and ``by``."""
    return fact.groupBy(
        *by, F.year("service_start_date").alias("year"), "state_key"
    ).agg(F.count("id").alias("num_new_datacenters"), F.sum("sqft").alias("total_new_sqft"))


def dim_date(spark: SparkSession, start: dt.date = SERVICE_EPOCH, end: dt.date | None = None) -> DataFrame:
    """Calendar from ``start`` up to ``end`` (exclusive): one row per day with its attributes."""
    end = end or dt.date.today()
    days = max((end - start).days, 0)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("date_day"))
    dow_iso = ((F.dayofweek("date_day") + 5) % 7) + 1
    week_start = F.date_sub("date_day", (dow_iso - 1).cast("int"))
    return base.select(
        "date_day",
        F.date_sub("date_day", 1).alias("prior_date_day"),
        F.date_add("date_day", 1).alias("next_date_day"),
        F.add_months("date_day", -12).alias("prior_year_date_day"),
        dow_iso.cast("int").alias("day_of_week"),
        F.dayofmonth("date_day").alias("day_of_month"),
        F.dayofyear("date_day").alias("day_of_year"),
        F.date_format("date_day", "EEEE").alias("day_of_week_name"),
        F.date_format("date_day", "EEE").alias("day_of_week_name_short"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        F.date_format("date_day", "MMM").alias("month_name_short"),
        F.weekofyear("date_day").alias("iso_week_of_year"),
        week_start.alias("iso_week_start_date"),
        F.date_add(week_start, 6).alias("iso_week_end_date"),
        F.month("date_day").alias("month_of_year"),
        F.trunc("date_day", "month").alias("month_start_date"),
        F.last_day("date_day").alias("month_end_date"),
        F.quarter("date_day").alias("quarter_of_year"),
        F.trunc("date_day", "quarter").alias("quarter_start_date"),
        F.date_sub(F.add_months(F.trunc("date_day", "quarter"), 3), 1).alias("quarter_end_date"),
        F.year("date_day").alias("year_number"),
        F.trunc("date_day", "year").alias("year_start_date"),
        F.date_sub(F.add_months(F.trunc("date_day", "year"), 12), 1).alias("year_end_date"),
    )


# --- operator histories ---------------------------------------------------------

def operator_history(staged_history: DataFrame) -> DataFrame:
    """First appearance of each operator key among live changes, plus any rename under it.

    One aggregate finds the first appearances, however many rows a key such as 'Unknown'
    holds. Only keys that stand for several names (hash collisions) have their rows scanned.
    """
    rows = live(staged_history).select("operator_key", "operator", "_ab_cdc_updated_at", "change_seq")
    order = ["_ab_cdc_updated_at", "change_seq"]
    firsts = materialize(rows.groupBy("operator_key").agg(
        F.min_by("operator", F.struct(*order)).alias("operator"),
        F.min("_ab_cdc_updated_at").alias("operator_modified_at"),
        (F.min("operator") != F.max("operator")).alias("renamed"),
    ))
    out = firsts.filter("not renamed").drop("renamed")
    renamed = firsts.filter("renamed").select("operator_key")
    if renamed.isEmpty():
        return out
    changed = sequence.changed_rows(
        rows.join(renamed, "operator_key", "left_semi"), ["operator_key"], order, "operator",
        unique="change_seq",
    )
    return out.unionByName(
        changed.select("operator_key", "operator", F.col("_ab_cdc_updated_at").alias("operator_modified_at"))
    )


def site_operator_switches(staged_history: DataFrame) -> DataFrame:
    """Each site's first live change and every change of its operator key after it."""
    rows = live(staged_history).select("id", "operator_key", "operator", "_ab_cdc_updated_at", "change_seq")
    changed = sequence.changed_rows(
        rows, ["id"], ["_ab_cdc_updated_at", "change_seq"], "operator_key",
        unique="change_seq",
    )
    return changed.select("id", "operator_key", "operator", F.col("_ab_cdc_updated_at").alias("operator_modified_at"))


def site_row_periods(history: DataFrame, columns: list[str], deleted: Column) -> DataFrame:
    """Unbroken periods in which a site's county key is live with equal ``columns``.

    Returns ``id, county_id, row`` (a struct of ``columns``), ``valid_from`` and ``valid_to``,
    NULL while current. Of several changes of a key at one time the last counts. A delete ends
    a period, and a reinsert opens a new one.
    """
    row = F.when(~deleted, F.struct(*columns))
    versions = materialize(
        history.groupBy(*schemas.SITE_KEY, F.col("_ab_cdc_updated_at").alias("t"))
        .agg(F.max_by(F.struct(row.alias("row")), "change_seq").alias("_at"))
        .select(*schemas.SITE_KEY, "t", "_at.row")
    )
    bounded = sequence.runs(versions, schemas.SITE_KEY, ["t"], "row", "_next").filter("row is not null")
    return bounded.select(*schemas.SITE_KEY, "row", F.col("t").alias("valid_from"), F.col("_next.t").alias("valid_to"))


def site_tenures(staged_history: DataFrame, columns: list[str]) -> DataFrame:
    """Unbroken periods in which a site is live with equal ``columns``: ``id``, ``row``, ``valid_from``, ``valid_to``.

    A site is live while any of its county keys is, and its columns are those of the live key
    with the lowest county_id, a NULL one last. A sweep over the keys' own periods finds it.
    """
    periods = materialize(site_row_periods(staged_history, columns, F.col("_ab_cdc_deleted_at").isNotNull()))
    held = materialize(first_open_interval(periods, "id", "valid_from", "valid_to", "county_id", ["row"]))
    bounded = sequence.runs(held, ["id"], ["at"], "held", "_next").filter("held is not null")
    return bounded.select("id", "held.row", F.col("at").alias("valid_from"), F.col("_next.at").alias("valid_to"))


def dim_operator_scd(staged_history: DataFrame) -> DataFrame:
    """Type 2 history of each site's operator: one row per unbroken tenure.

    A tenure ends when the operator's text changes or the site's last live county is deleted.
    Intervals are [valid_from, valid_to), valid_to NULL while current.
    """
    return site_tenures(staged_history, ["operator"]).select(
        "id",
        surrogate_key("row.operator").alias("operator_key"),
        "row.operator",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


# --- jobs -----------------------------------------------------------------------

def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_site_history_job(spark, source_dir)


def operator_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return operator_history(_history(spark, source_dir))


def sites_wide_job(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = schemas.SITES_WIDE_COLUMNS
) -> DataFrame:
    """The wide site table, or some of its ``columns``; only what these need is read and shuffled."""
    needed = {*schemas.SITE_KEY, *(c.removeprefix("second_") for c in columns)}
    current = cdc.current_state(
        tables.read_site_feed(spark, source_dir), columns=[c for c in schemas.SITE_COLUMNS if c in needed]
    )
    return sites_wide(staging.stage_current_sites(current, current.columns), columns)


def state_metrics_wide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_metrics_wide(staging.stage_state_metrics_job(spark, source_dir))


def sites_with_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sites_with_metrics(sites_wide_job(spark, source_dir), state_metrics_wide_job(spark, source_dir))


def dim_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_state(_history(spark, source_dir), staging.stage_state_metrics_job(spark, source_dir))


def fact_new_sites_job(spark: SparkSession, source_dir: str) -> DataFrame:
    history = _history(spark, source_dir)
    return fact_new_sites(history, dim_state(history, staging.stage_state_metrics_job(spark, source_dir)))


def fact_new_sites_yearly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_new_sites_yearly(fact_new_sites_job(spark, source_dir))


def site_operator_switches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the operator switches and return the written table."""
    return stored(site_operator_switches(_history(spark, source_dir)), "site_operator_switches")


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar from 2008-01-01 through the day of the latest site change."""
    history = _history(spark, source_dir)
    last = history.agg(F.max(F.to_date("_ab_cdc_updated_at")).alias("d")).first()["d"]
    return dim_date(spark, SERVICE_EPOCH, (last or SERVICE_EPOCH) + dt.timedelta(days=1))


def dim_operator_scd_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the operator dimension and return the written table."""
    return stored(dim_operator_scd(_history(spark, source_dir)), "dim_operator_scd")


# --- reference SQL (DuckDB) -------------------------------------------------------

OPERATOR_FIRST_APPEARANCES_SQL = view_sql("operator_firsts")
SITES_WIDE_SQL = view_sql("sites_wide")
WIDE_METRICS_SQL = view_sql("wide_metrics")
SITES_WITH_METRICS_SQL = view_sql("sites_with_metrics")
DIM_STATE_SQL = view_sql("dim_state")
FACT_NEW_SITES_SQL = with_views("fact", """
SELECT id, state_key, state_id, ref, operator_key, name, sqft, lon, lat, type, service_start_date, _ab_cdc_updated_at
FROM fact
""")
NEW_SITES_PER_YEAR_SQL = with_views("fact", """
SELECT CAST(year(service_start_date) AS INTEGER) AS year, state_key,
       count(id) AS num_new_datacenters, CAST(sum(sqft) AS DECIMAL(28,2)) AS total_new_sqft
FROM fact GROUP BY 1, 2
""")
OPERATOR_SWITCHES_SQL = view_sql("switches")
OPERATOR_TENURES_SQL = view_sql("scd")
