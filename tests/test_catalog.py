"""A second load replaces the first under the same name; a load that is cut off leaves the first."""

import pytest
from made_records import change, changes_frame, ts
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.sources import landing
from tidemark.sources.catalog import bucketed_table, replace_table, write_buckets


def test_replacing_a_table(spark):
    name = "made_up.some_rows"
    assert replace_table(spark.range(3), name).count() == 3
    broken = spark.range(5).select(F.assert_true(F.col("id") < 4, "cut off").alias("a"))
    with pytest.raises(PySparkException):
        replace_table(broken, name)
    assert spark.table("made_up.some_rows").count() == 3
    assert replace_table(spark.range(2).select(F.lit("x").alias("other")), name).collect() == [("x",), ("x",)]


def test_each_stream_has_its_own_table(spark):
    rows = [change(n, "c", n, "001", ts(n), stream=s) for n, s in enumerate(["public.sites", "public.heartbeat", "public.sites"], 1)]
    for upto in (3, 2):
        report = landing.land_streams(changes_frame(spark, rows[:upto]), prefix="p_").collect()
        assert {tuple(r) for r in report} == {
            ("public.sites", "raw_sites", "p_sites", upto - 1), ("public.heartbeat", "raw_system", "p_heartbeat", 1)
        }
        assert spark.table("raw_sites.p_sites").count() == upto - 1
    with pytest.raises(landing.UnmappedStream):
        landing.land_streams(changes_frame(spark, [change(9, "c", 9, "001", ts(9), stream="public.notes")]))


def test_bucketed_tables_are_not_shuffled(spark, scratch):
    path, rows = f"{scratch}/it's stored", spark.range(100).withColumn("text", F.col("id").cast("string"))
    before = {t.name for t in spark.catalog.listTables()}
    write_buckets(rows.filter("id < 60"), f"{path}/day=2024-01-01", "id", 4)
    with bucketed_table(spark, path, rows.schema, "day", "id", 4) as name:
        write_buckets(rows.filter("id >= 40"), f"{path}/day=2024-01-02", "id", 4)
        spark.catalog.recoverPartitions(name)
        counts = spark.table(name).groupBy("id").count()
        assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
        assert {(r["count"], r["n"]) for r in counts.groupBy("count").agg(F.count("id").alias("n")).collect()} == {(1, 80), (2, 20)}
    assert {t.name for t in spark.catalog.listTables()} == before
    assert spark.read.parquet(f"{path}/day=2024-01-01").count() == 60
