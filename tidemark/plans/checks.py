"""The declared data checks of the mart tables, each as a violations query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import quality
from tidemark.plans import build, marts
from tidemark.plans.sql_views import with_views


def check_site_type_values(wide_sites: DataFrame) -> DataFrame:
    return quality.check_accepted_values(wide_sites, "type", marts.ACCEPTED_SITE_TYPES, keep=["id"])


def check_second_county_differs(wide_sites: DataFrame) -> DataFrame:
    return quality.check_columns_differ(wide_sites, "county_id", "second_county_id", keep=["id"])


def check_direct_use_rank_min(wide_metrics: DataFrame) -> DataFrame:
    return quality.check_min_value(wide_metrics, "direct_use_rank", 1, keep=["year", "state_abb"])


def check_service_start_range(fact: DataFrame) -> DataFrame:
    return quality.check_date_between(fact, "service_start_date", build.CHECK_START, build.CHECK_END, keep=["id"])


def check_single_units(wide_metrics: DataFrame) -> DataFrame:
    return quality.check_single_value(wide_metrics, ["direct_use_units", "average_retail_price_units"])


def check_state_not_null(with_metrics: DataFrame) -> DataFrame:
    return quality.check_not_null(with_metrics, "state", keep=["id"])


def check_fact_id_unique(fact: DataFrame) -> DataFrame:
    return quality.check_unique(fact, "id")


def check_site_type_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_site_type_values(marts.sites_wide_job(spark, source_dir))


def check_second_county_differs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_second_county_differs(marts.sites_wide_job(spark, source_dir))


def check_direct_use_rank_min_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_direct_use_rank_min(marts.state_metrics_wide_job(spark, source_dir))


def check_service_start_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_service_start_range(marts.fact_new_sites_job(spark, source_dir))


def check_single_units_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_single_units(marts.state_metrics_wide_job(spark, source_dir))


def check_state_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_state_not_null(marts.sites_with_metrics_job(spark, source_dir))


def check_fact_id_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_fact_id_unique(marts.fact_new_sites_job(spark, source_dir))


# Reference SQL of each check, over the landed tables.
SITE_TYPE_VIOLATIONS_SQL = with_views(
    "sites_wide",
    "SELECT id, type FROM sites_wide WHERE type IS NOT NULL AND type NOT IN ('campus', 'building', 'point')",
)
EQUAL_COUNTY_VIOLATIONS_SQL = with_views(
    "sites_wide", "SELECT id, county_id, second_county_id FROM sites_wide WHERE county_id = second_county_id"
)
DIRECT_USE_RANK_VIOLATIONS_SQL = with_views(
    "wide_metrics", "SELECT year, state_abb, direct_use_rank FROM wide_metrics WHERE direct_use_rank < 1"
)
SERVICE_START_VIOLATIONS_SQL = with_views(
    "fact",
    "SELECT id, service_start_date FROM fact "
    "WHERE service_start_date < DATE '2008-01-01' OR service_start_date > DATE '2024-12-31'",
)
MIXED_UNITS_SQL = with_views(
    "wide_metrics",
    """SELECT 'direct_use_units' AS column_name, count(DISTINCT direct_use_units) AS distinct_count
FROM wide_metrics HAVING count(DISTINCT direct_use_units) > 1
UNION ALL
SELECT 'average_retail_price_units', count(DISTINCT average_retail_price_units)
FROM wide_metrics HAVING count(DISTINCT average_retail_price_units) > 1""",
)
STATELESS_SITES_SQL = with_views("sites_with_metrics", "SELECT id FROM sites_with_metrics WHERE state IS NULL")
REPEATED_FACT_IDS_SQL = with_views(
    "fact",
    "SELECT id, count(*) AS occurrences FROM fact WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1",
)

CHECK_REPORT_SQL = with_views(
    "sites_with_metrics",
    """SELECT check_name, model, column_name, failing_rows, failing_rows = 0 AS passed FROM (
SELECT 'accepted_values' AS check_name, 'sites_wide' AS model, 'type' AS column_name,
  (SELECT count(*) FROM sites_wide WHERE type IS NOT NULL AND type NOT IN ('campus', 'building', 'point')) AS failing_rows
UNION ALL SELECT 'columns_differ', 'sites_wide', 'county_id',
  (SELECT count(*) FROM sites_wide WHERE county_id = second_county_id)
UNION ALL SELECT 'single_value', 'state_metrics_wide', 'direct_use_units',
  (SELECT CASE WHEN count(DISTINCT direct_use_units) > 1 THEN 1 ELSE 0 END FROM wide_metrics)
UNION ALL SELECT 'single_value', 'state_metrics_wide', 'average_retail_price_units',
  (SELECT CASE WHEN count(DISTINCT average_retail_price_units) > 1 THEN 1 ELSE 0 END FROM wide_metrics)
UNION ALL SELECT 'min_value', 'state_metrics_wide', 'direct_use_rank',
  (SELECT count(*) FROM wide_metrics WHERE direct_use_rank < 1)
UNION ALL SELECT 'not_null', 'sites_with_metrics', 'state',
  (SELECT count(*) FROM sites_with_metrics WHERE state IS NULL)
UNION ALL SELECT 'unique', 'fact_new_sites', 'id',
  (SELECT count(*) FROM (SELECT id FROM fact WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'date_between', 'fact_new_sites', 'service_start_date',
  (SELECT count(*) FROM fact WHERE service_start_date < DATE '2008-01-01' OR service_start_date > DATE '2024-12-31')
)""",
    extra=("fact",),
)
