"""Jobs that build one model from the landed tables and replace its catalog table with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import marts, staging
from tidemark.plans.build import table_name
from tidemark.sources.catalog import replace_table


def write_current_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(staging.stage_current_sites_job(spark, source_dir), table_name("stage_current_sites"))


def write_site_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted within files, so that high-water filters skip most row groups."""
    history = staging.stage_site_history_job(spark, source_dir).sortWithinPartitions("_ab_cdc_updated_at")
    return replace_table(history, table_name("stage_site_history"))


def write_state_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(staging.stage_state_metrics_job(spark, source_dir), table_name("stage_state_metrics"))


def write_operator_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(marts.operator_history_job(spark, source_dir), table_name("operator_history"))


def write_sites_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(marts.sites_wide_job(spark, source_dir), table_name("sites_wide"))


def write_state_metrics_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(marts.state_metrics_wide_job(spark, source_dir), table_name("state_metrics_wide"))


def write_sites_with_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(marts.sites_with_metrics_job(spark, source_dir), table_name("sites_with_metrics"))


def write_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(marts.dim_state_job(spark, source_dir), table_name("dim_state"))


def write_new_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(marts.fact_new_sites_job(spark, source_dir), table_name("fact_new_sites"))


def write_new_sites_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(marts.fact_new_sites_yearly_job(spark, source_dir), table_name("fact_new_sites_yearly"))
