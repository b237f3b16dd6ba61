"""Parquet tables in hash partitions, of which an update rewrites only those it touches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize, path_exists

# Enough to keep updates local on a test-sized table; a large one takes more.
PARTITIONS = 16


def part_of(key: str, partitions: int) -> Column:
    """The hash partition of a key; NULL has one too."""
    return F.pmod(F.hash(key), F.lit(partitions)).alias("part")


def parts_in(rows: DataFrame) -> list[int]:
    """The partition numbers that occur in ``rows``: at most one small number per partition."""
    return sorted(r["part"] for r in rows.select("part").distinct().collect())


class PartitionedTable:
    """Rows with a ``part`` column under one folder, replaced partition by partition.

    Replacing partitions is not atomic. An update that depends on the rows it replaces is
    therefore written aside first: when its version is applied again after a crash, the rows
    set aside are used, not the half-replaced table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self, parts: Iterable[int] | None = None) -> DataFrame | None:
        """The rows of some partitions or of all; None before the first update."""
        if not path_exists(self.spark, f"{self.path}/rows"):
            return None
        rows = self.spark.read.parquet(f"{self.path}/rows").filter("not filler").drop("filler")
        return rows if parts is None else rows.filter(F.col("part").isin(list(parts)))

    def with_rows(self, new: DataFrame, parts: Iterable[int]) -> DataFrame:
        """``new`` rows together with the stored ones of some partitions."""
        held = self.read(parts)
        return new if held is None else held.unionByName(new)

    def replace(self, rows: DataFrame, parts: list[int], version: int | None = None) -> None:
        """Let ``parts`` hold exactly ``rows``; with ``version``, set them aside first."""
        if not parts:
            return
        # A filler row in each partition makes one that becomes empty be replaced as well.
        filler = self.spark.createDataFrame([(part, True) for part in parts], "part int, filler boolean")
        filled = rows.withColumn("filler", F.lit(False)).unionByName(filler, allowMissingColumns=True).repartition("part")
        if version is not None:
            aside = f"{self.path}/aside"
            if not self._holds(aside, version):
                filled.withColumn("version", F.lit(version)).write.mode("overwrite").parquet(aside)
            filled = self.spark.read.parquet(aside).drop("version").repartition("part")
        filled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{self.path}/rows")

    def _holds(self, aside: str, version: int) -> bool:
        if not path_exists(self.spark, f"{aside}/_SUCCESS"):
            return False
        return self.spark.read.parquet(aside).select("version").first()["version"] == version


class DeliveredChanges:
    """The numbers of all changes that earlier batches delivered, in hash partitions.

    A replay may differ from the first delivery in any column but its number, its key included. A
    batch is compared only with the partitions that can hold its own numbers.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = PARTITIONS):
        self.spark, self.path, self.partitions = spark, path, partitions

    def new_ones(self, changes: DataFrame, version: int) -> DataFrame:
        """The changes that no other batch delivered, noted under ``version``; one row per change is given."""
        if path_exists(self.spark, self.path):
            slots = parts_in(changes.select(part_of("change_seq", self.partitions)))
            known = self.spark.read.parquet(self.path).filter(F.col("part").isin(slots) & (F.col("batch") != version))
            changes = changes.join(known.select("change_seq"), "change_seq", "left_anti")
        new = materialize(changes)
        if not new.isEmpty():
            numbers = new.select("change_seq", part_of("change_seq", self.partitions)).repartition("part")
            numbers.write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/batch={version}")
        return new
