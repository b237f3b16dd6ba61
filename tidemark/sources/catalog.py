"""Named tables in Spark's catalog that are replaced in one step.

Every version of a table is written to a folder of its own. The name is a view of the current
version, and replacing the view is a single catalog change: readers see the old rows or the new
ones, and a load that is cut off leaves the old version in place. Earlier versions stay on disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.session import new_run_folder, path_exists


def _part(text: str) -> str:
    return f"`{text.replace('`', '``')}`"


def quoted(name: str) -> str:
    """An SQL identifier for a dotted name, whatever characters its parts hold."""
    return ".".join(map(_part, name.split(".")))


def switch_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Let ``namespace.table`` show the Parquet table stored at ``path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name.rsplit('.', 1)[0])}")
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS SELECT * FROM parquet.{_part(path)}")
    return spark.table(quoted(name))


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the new version of ``namespace.table`` and return the named table."""
    path = f"{new_run_folder(df.sparkSession, 'tables')}/{name.replace('.', '/')}"
    df.write.parquet(path)
    return switch_table(df.sparkSession, name, path)


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Replace the Parquet files under ``path`` by ``df``, whose rows go into buckets by ``key``."""
    name = f"written_{uuid.uuid4().hex}"
    df.write.mode("overwrite").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")


@contextmanager
def bucketed_table(
    spark: SparkSession, path: str, schema: StructType, partition: str, key: str, buckets: int
) -> Iterator[str]:
    """A catalog name, for the time of a ``with`` block, of a table stored under ``path``.

    Each value of ``partition`` (a date) has a folder written by :func:`write_buckets` with the
    same key and number of buckets. Joins and groupings by that key read the table without
    shuffling it. ``spark.catalog.recoverPartitions`` makes folders visible that are added later.
    """
    name = f"stored_{uuid.uuid4().hex}"
    columns = ", ".join(f"{_part(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}, {_part(partition)} date) USING parquet PARTITIONED BY ({_part(partition)}) "
        f"CLUSTERED BY ({_part(key)}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        if path_exists(spark, path):
            spark.catalog.recoverPartitions(name)
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")
