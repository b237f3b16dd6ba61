"""The skew-safe scans equal plain per-key windows, including for one very hot key."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import sequence


@pytest.fixture(scope="module")
def events(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for seq in range(3000):
        key = None if rnd.random() < 0.4 else f"k{rnd.randrange(60)}"
        at = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))
        value = rnd.choice([None, "a", "b", "c"])
        rows.append((key, at, seq, value, rnd.randrange(100)))
    return spark.createDataFrame(rows, "k string, t timestamp, seq long, v string, n int").cache()


ORDER = ["t", "seq"]


def plain(events, expr):
    return events.withColumn("want", expr.over(Window.partitionBy("k").orderBy(*ORDER)))


def compare(events, got_col, want_expr, got_df):
    want = {r["seq"]: r["want"] for r in plain(events, want_expr).collect()}
    got = {r["seq"]: r[got_col] for r in got_df.collect()}
    assert got == want


@pytest.mark.parametrize("split_rows", [sequence.SPLIT_ROWS, 70])
def test_previous_row(events, split_rows):
    got = sequence.previous_row(events, ["k"], ORDER, ["v"], "p", split_rows).withColumn("p", F.col("p.v"))
    want = {r["seq"]: r["want"] for r in plain(events, F.lag("v")).collect()}
    firsts = {r["seq"] for r in plain(events, F.row_number()).filter("want = 1").collect()}
    rows = got.select("seq", "p", F.col("p").isNull().alias("_n")).collect()
    assert {r["seq"]: r["p"] for r in rows} == want
    assert events.count() == got.count()
    assert firsts  # every key has a first row


@pytest.mark.parametrize("split_rows", [sequence.SPLIT_ROWS, 70])
def test_next_row(events, split_rows):
    got = sequence.next_row(events, ["k"], ORDER, ["v"], "nx", split_rows).withColumn("nx", F.col("nx.v"))
    compare(events, "nx", F.lead("v"), got)


@pytest.mark.parametrize("split_rows", [sequence.SPLIT_ROWS, 70])
def test_running(events, split_rows):
    so_far = Window.partitionBy("k").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("k").orderBy(*ORDER).rowsBetween(1, Window.unboundedFollowing)
    wanted = events.select(
        "seq", F.last("v", ignorenulls=True).over(so_far).alias("f"), F.max("n").over(so_far).alias("m"),
        F.sum("n").over(so_far).alias("s"), F.bit_xor("n").over(so_far).alias("x"),
    )
    got = sequence.running(events, ["k"], ORDER, {
        "f": ("last", F.col("v")), "m": ("max", F.col("n")), "s": ("sum", F.col("n")), "x": ("xor", F.col("n")),
    }, split_rows)
    assert sorted(got.select(*wanted.columns).collect()) == sorted(wanted.collect())
    ahead = sequence.running(events, ["k"], ORDER, {"f": ("next", F.col("v"))}, split_rows, "seq", ahead=True)
    want = {r["seq"]: r["f"] for r in events.withColumn("f", F.first("v", ignorenulls=True).over(after)).collect()}
    assert {r["seq"]: r["f"] for r in ahead.collect()} == want


@pytest.mark.parametrize("split_rows", [sequence.SPLIT_ROWS, 70])
def test_changed_rows(events, split_rows):
    got = sequence.changed_rows(events, ["k"], ORDER, "v", split_rows)
    marked = plain(events, F.lag("v")).withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*ORDER)))
    want = {r["seq"] for r in marked.filter("rn = 1 OR NOT (want <=> v)").collect()}
    assert {r["seq"] for r in got.collect()} == want


def test_a_key_with_one_time_is_cut_and_read_once(spark, scratch):
    """A snapshot gives all rows of a key one time; they still spread over several tasks."""
    at = dt.datetime(2024, 1, 1)
    spark.range(5000).select(
        F.when(F.col("id") < 4000, "hot").otherwise(F.col("id").cast("string")).alias("k"), F.lit(at).alias("t"),
        F.col("id").alias("seq"),
    ).write.parquet(f"{scratch}/snapshot")
    rows = spark.read.parquet(f"{scratch}/snapshot")
    cuts = sequence.hot_key_cuts(rows, ["k"], ORDER, ["seq"], 500, "seq").collect()
    assert {c["_key"]["k"] for c in cuts} == {"hot"} and 5 <= len(cuts) <= 12
    edges = [0, *sorted(c["_at"]["seq"] for c in cuts), 4000]
    assert max(b - a for a, b in zip(edges, edges[1:])) < 1000
    got = sequence.previous_row(rows, ["k"], ORDER, ["seq"], "p", 500, "seq")
    assert got._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert {r["seq"]: r["p"] and r["p"]["seq"] for r in got.filter("k = 'hot'").collect()} == {
        i: i - 1 if i else None for i in range(4000)
    }


@pytest.mark.parametrize("split_rows", [sequence.SPLIT_ROWS, 70])
def test_runs(events, split_rows):
    """Each run starts once and ends where the next one starts, also when it goes on over cuts."""
    # One long run, then short ones.
    slow = events.withColumn("v", F.when(F.col("t") < "2024-01-04", F.lit("long")).otherwise(F.col("v")))
    want, by_key = {}, {}
    for r in slow.collect():
        by_key.setdefault(r["k"], []).append((r["t"], r["seq"], r["v"]))
    for rows in by_key.values():
        rows.sort(key=lambda r: r[:2])
        firsts = [r for i, r in enumerate(rows) if i == 0 or rows[i - 1][2] != r[2]]
        want.update({r[1]: after and after[1] for r, after in zip(firsts, [*firsts[1:], None])})
    got = sequence.runs(slow, ["k"], ORDER, "v", "next", split_rows)
    assert {r["seq"]: r["next"] and r["next"]["seq"] for r in got.collect()} == want


def test_runs_are_found_in_one_shuffle(events):
    plan = sequence.runs(events, ["k"], ORDER, "v", "next")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
