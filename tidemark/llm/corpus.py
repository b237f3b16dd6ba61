"""Reading corpus tables and shared column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ...) stored as Parquet under ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fold_of(column: str | Column, folds: int) -> Column:
    """A stable fold number of an id: CRC-32 of its decimal text modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary") if isinstance(column, str) else column) % folds


def numbered(
    df: DataFrame, key: Column, out: str, tie: Column, rows_per_bin: int = 50_000, bins: Column | None = None
) -> DataFrame:
    """Add ``out``: a gapless row number from 0 within ``key``, in a hashed order.

    A window over a key would send all rows of a large key to one task. Here ``tie``, a
    non-negative hash of the row, deals each key's rows into bins of about
    ``rows_per_bin`` rows; rows are numbered inside (key, bin) and shifted by the counts of
    the earlier bins. ``key`` must not be NULL.

    With ``bins``, which must not be NULL either, rows are numbered in the order of ``bins``
    and then ``tie`` instead; each bin should hold a bounded number of rows.
    """
    held = df.withColumn("_key", key).withColumn("_tie", tie)
    if bins is None:
        most = held.groupBy("_key").count().agg(F.max("count")).first()[0] or 0
        bins = F.col("_tie") % max(1, -(-most // rows_per_bin))
    dealt = held.withColumn("_bin", bins)
    earlier = Window.partitionBy("_key").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy("_key", "_bin").count().select(
        "_key", "_bin", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_shift")
    )
    inside = Window.partitionBy("_key", "_bin").orderBy("_tie")
    return (
        dealt.withColumn("_row", F.row_number().over(inside) - 1)
        .join(shifts, ["_key", "_bin"])
        .withColumn(out, (F.col("_row") + F.col("_shift")).cast("long"))
        .drop("_key", "_tie", "_bin", "_row", "_shift")
    )


def row_tie(*columns: str) -> Column:
    """A non-negative hash of some columns, for :func:`numbered`."""
    return F.xxhash64(*columns).bitwiseAND(F.lit(2**62 - 1))
