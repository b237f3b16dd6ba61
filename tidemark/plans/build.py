"""Full builds of every staging and mart table, with checks and checked publishing.

Tables are written under ``root/<layer>/<schema>/<name>`` in dependency order and
read back by their readers, so each shared intermediate is computed once and the
lineage of later steps starts at a written table. A table already written by the
same build (its ``_SUCCESS`` marker exists) is not rebuilt, so a restart after a
failure resumes at the first table not yet written.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import SERVICE_EPOCH
from tidemark.operators import cdc
from tidemark.operators.quality import Check, check_report, observed_terms
from tidemark.plans import marts, staging
from tidemark.plans.sql_views import with_views
from tidemark.session import new_run_folder, path_exists
from tidemark.sources import tables
from tidemark.sources.catalog import switch_table

log = logging.getLogger(__name__)

CHECK_START = dt.date(2008, 1, 1)
CHECK_END = dt.date(2024, 12, 31)

# The declared checks of the mart tables.
DECLARED_CHECKS = [
    Check("accepted_values", "sites_wide", "type", "accepted_values", (tuple(marts.ACCEPTED_SITE_TYPES),)),
    Check("columns_differ", "sites_wide", "county_id", "columns_differ", ("second_county_id",)),
    Check("single_value", "state_metrics_wide", "direct_use_units", "single_value"),
    Check("single_value", "state_metrics_wide", "average_retail_price_units", "single_value"),
    Check("min_value", "state_metrics_wide", "direct_use_rank", "min_value", (1,)),
    Check("not_null", "sites_with_metrics", "state", "not_null"),
    Check("unique", "fact_new_sites", "id", "unique"),
    Check("date_between", "fact_new_sites", "service_start_date", "date_between", (CHECK_START, CHECK_END)),
]

CHECK_REPORT = "check_name string, model string, column_name string, failing_rows long, passed boolean"

# Model name -> (layer, schema).
LOCATIONS = {
    "stage_current_sites": ("staging", "datacenters"),
    "stage_site_history": ("staging", "scd_datacenters"),
    "stage_state_metrics": ("staging", "electricity"),
    "operator_history": ("staging", "scd_datacenters"),
    "sites_wide": ("marts", "composite"),
    "state_metrics_wide": ("marts", "composite"),
    "sites_with_metrics": ("marts", "composite"),
    "dim_date": ("marts", "factdim"),
    "dim_state": ("marts", "factdim"),
    "fact_new_sites": ("marts", "factdim"),
    "fact_new_sites_yearly": ("marts", "factdim"),
}

MODEL_ORDER = list(LOCATIONS)

# The models that each model is built from.
UPSTREAM = {
    "operator_history": ["stage_site_history"],
    "sites_wide": ["stage_current_sites"],
    "state_metrics_wide": ["stage_state_metrics"],
    "sites_with_metrics": ["sites_wide", "state_metrics_wide"],
    "dim_date": ["stage_site_history"],
    "dim_state": ["stage_site_history", "stage_state_metrics"],
    "fact_new_sites": ["stage_site_history", "dim_state"],
    "fact_new_sites_yearly": ["fact_new_sites"],
}


def schema_name(custom: str | None, default: str) -> str:
    """A model's schema: its own schema name, trimmed, when it sets one; else the default."""
    return custom.strip() if custom and custom.strip() else default


def table_name(model: str) -> str:
    """A model's name in the catalog: its schema and its own name."""
    return f"{LOCATIONS[model][1]}.{model}"


def observable(checks: list[Check]) -> list[Check]:
    """The checks that can be counted while a table is written."""
    return [c for c in checks if c.kind != "unique"]


class Warehouse:
    """Parquet tables under one root folder, addressed by layer, schema and name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.observed: dict[str, list[int]] = {}

    def path(self, name: str, layer: str | None = None, schema: str | None = None) -> str:
        if layer is None:
            layer, default = LOCATIONS[name]
            schema = schema_name(schema, default)
        return f"{self.root}/{layer}/{schema}/{name}"

    def exists(self, name: str, **where) -> bool:
        return path_exists(self.spark, self.path(name, **where) + "/_SUCCESS")

    def write(
        self, df: DataFrame, name: str, sort_by: list[str] | None = None, within_files: bool = False, **where
    ) -> DataFrame:
        """Write a table; ``sort_by`` orders it globally, or within each file when ``within_files``.

        The violations of a model's declared checks are counted on the way, into ``observed``.
        """
        if sort_by:
            out = df.sortWithinPartitions(*sort_by) if within_files else df.orderBy(*sort_by)
        else:
            out = df
        terms = observed_terms(observable([c for c in DECLARED_CHECKS if c.model == name]))
        seen = Observation() if terms else None
        (out.observe(seen, *terms) if seen else out).write.mode("overwrite").parquet(self.path(name, **where))
        self.observed[name] = [seen.get[f"r{i}"] for i in range(len(terms))] if seen else []
        return self.read(name, **where)

    def read(self, name: str, **where) -> DataFrame:
        return self.spark.read.parquet(self.path(name, **where))


def calendar_end(history: DataFrame) -> dt.date:
    """Exclusive end of the calendar: the day after the latest change (one scalar)."""
    last = history.agg(F.max(F.to_date("_ab_cdc_updated_at")).alias("d")).first()["d"]
    return (last or SERVICE_EPOCH) + dt.timedelta(days=1)


def build_models(spark: SparkSession, feed: DataFrame, landed: DataFrame, wh: Warehouse) -> dict[str, DataFrame]:
    """Build and write every model in dependency order; return them read back."""
    built: dict[str, DataFrame] = {}

    def step(name: str, make: Callable[[], DataFrame], sort_by: list[str] | None = None, within: bool = False) -> None:
        built[name] = wh.read(name) if wh.exists(name) else wh.write(make(), name, sort_by, within)

    step("stage_current_sites", lambda: staging.stage_current_sites(cdc.current_state(feed)))
    # Sorted within each file, so Parquet row-group statistics answer high-water filters.
    step("stage_site_history", lambda: staging.stage_site_history(cdc.history(feed)), ["_ab_cdc_updated_at"], True)
    step("stage_state_metrics", lambda: staging.stage_state_metrics(landed))
    step("operator_history", lambda: marts.operator_history(built["stage_site_history"]))
    step("sites_wide", lambda: marts.sites_wide(built["stage_current_sites"]))
    step("state_metrics_wide", lambda: marts.state_metrics_wide(built["stage_state_metrics"]))
    step("sites_with_metrics", lambda: marts.sites_with_metrics(built["sites_wide"], built["state_metrics_wide"]))
    step("dim_date", lambda: marts.dim_date(spark, SERVICE_EPOCH, calendar_end(built["stage_site_history"])))
    step("dim_state", lambda: marts.dim_state(built["stage_site_history"], built["stage_state_metrics"]))
    step("fact_new_sites", lambda: marts.fact_new_sites(built["stage_site_history"], built["dim_state"]),
         ["service_start_date"])
    step("fact_new_sites_yearly", lambda: marts.fact_new_sites_yearly(built["fact_new_sites"]))
    return built


def row_counts(spark: SparkSession, built: dict[str, DataFrame]) -> DataFrame:
    """One row per model with its row count (counts of written tables, small)."""
    rows = [(name, built[name].count()) for name in MODEL_ORDER if name in built]
    return spark.createDataFrame(rows, "model string, row_count bigint")


def run_checks(built: dict[str, DataFrame], checks=DECLARED_CHECKS, observed: dict[str, list[int]] | None = None) -> DataFrame:
    """The check report over the built tables.

    ``observed`` has the violations that were counted while a model was written (see
    :meth:`Warehouse.write`); only its other checks, and other models, are read, in one pass each.
    """
    observed, reports = observed or {}, []
    for model in dict.fromkeys(c.model for c in checks):
        own = [c for c in checks if c.model == model]
        if model in observed:
            counted = observable(own)
            rows = [(c.name, model, c.column, n, n == 0) for c, n in zip(counted, observed[model], strict=True)]
            own = [c for c in own if c not in counted]
            if rows:
                reports.append(built[model].sparkSession.createDataFrame(rows, CHECK_REPORT))
        if own:
            reports.append(check_report(built[model], own))
    return reduce(DataFrame.unionByName, reports)


def publish(wh: Warehouse, report: DataFrame) -> list[str]:
    """Let the catalog tables of all sound models show the versions in ``wh``; returns their names.

    Nothing is copied. A model with a failing check is held back, and so is every model built from
    one that is held back; their names keep showing the previous version.
    """
    failing = {r["model"] for r in report.filter("not passed").select("model").distinct().collect()}
    done: list[str] = []
    for name in MODEL_ORDER:
        if name not in failing and all(source in done for source in UPSTREAM.get(name, [])):
            switch_table(wh.spark, table_name(name), wh.path(name))
            done.append(name)
    return done


def build_all_models(spark: SparkSession, feed: DataFrame, landed: DataFrame, root: str) -> DataFrame:
    """Full refresh of every model under ``root`` with its check report; returns model row counts.

    A call with the same ``root`` resumes a build that was cut off. It must see the same input:
    tables of another input raise a ValueError instead of being taken for new ones.
    """
    wh = Warehouse(spark, root)
    tie_to_input(wh, feed, landed)
    built = build_models(spark, feed, landed, wh)
    report = wh.write(run_checks(built, observed=wh.observed), "check_report", layer="marts", schema="checks")
    for row in report.filter("not passed").collect():
        log.warning("check %s on %s.%s: %d rows fail", *row[:4])
    return row_counts(spark, built)


def tie_to_input(wh: Warehouse, feed: DataFrame, landed: DataFrame) -> None:
    """Record which input the warehouse is built from, or compare with what it records."""
    where = {"layer": "staging", "schema": "build"}

    def state(df: DataFrame, *cols: str) -> DataFrame:
        return df.select(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*cols)).alias("content"))

    now = state(feed, "change_seq", "_ab_cdc_updated_at").unionAll(state(landed, "_airbyte_raw_id", "sync_id"))
    if not wh.exists("input_state", **where):
        wh.write(now.coalesce(1), "input_state", **where)
    elif set(now.collect()) != set(wh.read("input_state", **where).collect()):
        raise ValueError(f"{wh.root} holds a build of other input; choose a new folder")


def build_all_models_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_folder(spark, "build")
    feed = tables.read_site_feed(spark, source_dir)
    landed = tables.read_profile_landed(spark, source_dir)
    return build_all_models(spark, feed, landed, root)


def publish_marts_with_checks(spark: SparkSession, feed: DataFrame, landed: DataFrame, root: str) -> DataFrame:
    """Build every model, run the declared checks, publish the passing tables; returns the report."""
    wh = Warehouse(spark, root)
    built = build_models(spark, feed, landed, wh)
    report = wh.write(run_checks(built, observed=wh.observed), "check_report", layer="marts", schema="checks")
    publish(wh, report)
    return report


def publish_marts_with_checks_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_folder(spark, "publish")
    feed = tables.read_site_feed(spark, source_dir)
    landed = tables.read_profile_landed(spark, source_dir)
    return publish_marts_with_checks(spark, feed, landed, root)


# --- reference SQL (DuckDB) -------------------------------------------------------

MODEL_ROW_COUNTS_SQL = with_views("sites_with_metrics", extra=("operator_firsts", "fact", "metrics"), body="""
SELECT 'stage_current_sites' AS model, (SELECT count(*) FROM replica) AS row_count
UNION ALL SELECT 'stage_site_history', (SELECT count(*) FROM staged)
UNION ALL SELECT 'stage_state_metrics', (SELECT count(*) FROM metrics)
UNION ALL SELECT 'operator_history', (SELECT count(*) FROM operator_firsts)
UNION ALL SELECT 'sites_wide', (SELECT count(*) FROM sites_wide)
UNION ALL SELECT 'state_metrics_wide', (SELECT count(*) FROM wide_metrics)
UNION ALL SELECT 'sites_with_metrics', (SELECT count(*) FROM sites_with_metrics)
UNION ALL SELECT 'dim_date',
  (SELECT CAST(date_diff('day', DATE '2008-01-01', max(CAST(_ab_cdc_updated_at AT TIME ZONE 'UTC' AS DATE))) + 1 AS BIGINT)
   FROM staged)
UNION ALL SELECT 'dim_state', (SELECT count(*) FROM dim_state)
UNION ALL SELECT 'fact_new_sites', (SELECT count(*) FROM fact)
UNION ALL SELECT 'fact_new_sites_yearly',
  (SELECT count(*) FROM (SELECT DISTINCT year(service_start_date), state_key FROM fact))
""")
