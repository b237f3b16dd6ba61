"""Readers for the landed raw tables, always with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas

SITE_STREAM = "public.sites"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_site_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "site_changes")


def read_site_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "site_snapshot")


def read_profile_landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "profile_landed")


def read_profile_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "profile_pages")


def decode_change_feed(
    changes: DataFrame, stream: str = SITE_STREAM, columns: Sequence[str] = schemas.FEED_COLUMNS
) -> DataFrame:
    """Changes of one published table, one row per change_seq: its first delivery.

    Exact repeats and later replays of a change carry the same ``change_seq``; the
    earliest delivery wins (replays may differ in content). A change has only a few
    deliveries, so this is a window over (change_seq) groups of a few rows: one
    shuffle and one sort, with no group large enough to need map-side combining.
    """
    rows = changes.filter(F.col("stream") == stream).select(
        *dict.fromkeys([*columns, "change_seq", "_airbyte_extracted_at"])
    )
    first = Window.partitionBy("change_seq").orderBy("_airbyte_extracted_at")
    return rows.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1).select(*columns)


def read_site_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The decoded, distinct change feed of the site table."""
    return decode_change_feed(read_site_changes(spark, source_dir))
