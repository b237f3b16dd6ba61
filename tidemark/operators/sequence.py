"""Skew-safe scans along an ordered key: previous/next row, changed rows, fill, running totals.

A plain window partitioned by key sends every row of a key to one task. In a
change feed one site, one operator or the NULL operator can hold a large share of
all rows, so that task would carry it alone.

These scans cut the rows of a hot key into ranges of its order, wherever its rows lie. Scans
for a neighbouring row copy the one row at each cut into the range beside it, so every
neighbour is found inside a range, in a single read and a single shuffle of the input.
Running scans add to each range what the earlier ranges of its key come to, from a summary
with one row per range. Without a hot key each scan is one ordinary window.

Every function keeps all input rows and adds its output columns. ``order`` must be a total
order within the key (end it with a unique column); NULL is a key of its own. Keys with more
than about ``split_rows`` rows are spread over several tasks. ``unique`` names a column that no
two rows share, if there is one; finding hot keys then costs less.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.session import materialize

# Keys with more rows than this are cut; a window sorts a range of about as many rows in a task.
SPLIT_ROWS = 1_000_000
SAMPLED_PER_SPLIT = 64
MOST_CUTS = 1000

# Running aggregates: over a window, over a range with its order, and joined with the earlier ranges.
RUNNING = {
    "sum": (F.sum, lambda v, at: F.sum(v), lambda own, carried: own + carried),
    "max": (F.max, lambda v, at: F.max(v), F.greatest),
    "xor": (F.bit_xor, lambda v, at: F.bit_xor(v), lambda own, carried: own.bitwiseXOR(carried)),
    "last": (
        lambda v: F.last(v, ignorenulls=True), lambda v, at: F.max_by(v, F.when(F.col(v).isNotNull(), F.col(at))),
        lambda own, carried: own,
    ),
    "next": (
        lambda v: F.last(v, ignorenulls=True), lambda v, at: F.min_by(v, F.when(F.col(v).isNotNull(), F.col(at))),
        lambda own, carried: own,
    ),
}


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def hot_key_cuts(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], split_rows: int,
    unique: str | None,
) -> DataFrame | None:
    """Rows at which keys with more than about ``split_rows`` rows are cut; None without such a key.

    A sample chosen by a hash of the rows' content stands for the order: each key is cut at
    every so many sampled rows, ``MOST_CUTS`` in all at most. With ``unique``, the hash covers
    that column alone, and the filter reaches below an upstream step that groups by it.
    Returns ``_key``, ``_nth`` (from 0 within the key), ``_at`` and ``_v``.
    """
    rate = max(1, split_rows // SAMPLED_PER_SPLIT)
    basis = [unique] if unique else [*keys, *order]
    sampled = df.filter(F.pmod(F.xxhash64(*basis), F.lit(rate)) == 0)
    rows = sampled.count()
    if rows < SAMPLED_PER_SPLIT:
        return None
    spacing = max(SAMPLED_PER_SPLIT, -(-rows // MOST_CUTS))
    found = (
        sampled.select(F.struct(*keys).alias("_key"), _order_struct(order).alias("_at"), F.struct(*cols).alias("_v"))
        .withColumn("_n", F.row_number().over(Window.partitionBy("_key").orderBy("_at")))
        .filter(F.col("_n") % spacing == 0)
        .dropDuplicates(["_key", "_at"])
        .withColumn("_nth", F.row_number().over(Window.partitionBy("_key").orderBy("_at")) - 1)
    )
    cuts = materialize(found.select("_key", "_nth", "_at", "_v"))
    return None if cuts.isEmpty() else cuts


def _ranged(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, Column], cuts: DataFrame, ahead: bool
) -> DataFrame:
    """The rows as ``_key``, ``_at``, ``values`` and ``_row``, with the number of their ``_range``.

    A range ends with its cut or, when looking ahead, starts with it. ``cuts`` has at most MOST_CUTS rows.
    """
    per_key = F.broadcast(cuts.groupBy("_key").agg(F.collect_list("_at").alias("_cuts")))
    held = df.select(
        F.struct(*keys).alias("_key"), _order_struct(order).alias("_at"), F.struct(*df.columns).alias("_row"),
        *[value.alias(name) for name, value in values.items()],
    ).join(per_key, "_key", "left")
    passed = F.filter("_cuts", lambda cut: cut <= F.col("_at") if ahead else cut < F.col("_at"))
    return held.withColumn("_range", F.coalesce(F.size(passed), F.lit(0))).withColumn("_hot", F.col("_cuts").isNotNull()).drop("_cuts")


def _neighbour(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], out: str, split_rows: int,
    unique: str | None, ahead: bool,
) -> DataFrame:
    keys, order, cols = list(keys), list(order), list(cols)
    shift = F.lead if ahead else F.lag
    cuts = hot_key_cuts(df, keys, order, cols, split_rows, unique)
    if cuts is None:
        return df.withColumn(out, shift(F.struct(*cols)).over(Window.partitionBy(*keys).orderBy(*order)))
    # The copy of a cut stands first, or last when looking ahead, in the range on its other side.
    rows = _ranged(df, keys, order, {"_v": F.struct(*cols)}, cuts, ahead)
    copies = cuts.select("_key", "_at", "_v", (F.col("_nth") if ahead else F.col("_nth") + 1).alias("_range"))
    within = Window.partitionBy("_key", "_range").orderBy("_at")
    scanned = rows.unionByName(copies, allowMissingColumns=True).withColumn("_near", shift("_v").over(within))
    return scanned.filter("_row is not null").select("_row.*", F.col("_near").alias(out))


def previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], out: str,
    split_rows: int = SPLIT_ROWS, unique: str | None = None,
) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the previous row of the key, NULL for the first."""
    return _neighbour(df, keys, order, cols, out, split_rows, unique, ahead=False)


def next_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], out: str,
    split_rows: int = SPLIT_ROWS, unique: str | None = None,
) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the next row of the key, NULL for the last."""
    return _neighbour(df, keys, order, cols, out, split_rows, unique, ahead=True)


def running(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], totals: dict[str, tuple[str, Column]],
    split_rows: int = SPLIT_ROWS, unique: str | None = None, ahead: bool = False,
) -> DataFrame:
    """Add running aggregates over the key's rows at or before each row.

    ``totals`` maps each new column to a kind and a value: ``"sum"``, ``"max"``, ``"xor"`` or
    ``"last"`` (the last value that is not NULL). With ``ahead``, and the kind ``"next"``, it is the
    first value after each row that is not NULL.
    """
    keys, order = list(keys), list(order)
    kinds = {name: RUNNING[kind] for name, (kind, _) in totals.items()}
    first, last = Window.unboundedPreceding, -1 if ahead else 0

    def sort(*names: str) -> list[Column]:
        # A frame that grows from the partition's start is updated row by row, so looking ahead
        # is looking back in descending order.
        return [F.col(name).desc() if ahead else F.col(name).asc() for name in names]

    cuts = hot_key_cuts(df, keys, order, order[:1], split_rows, unique)
    if cuts is None:
        window = Window.partitionBy(*keys).orderBy(*sort(*order)).rowsBetween(first, last)
        values = df.withColumns({f"_v_{name}": value for name, (_, value) in totals.items()})
        return values.withColumns({name: kinds[name][0](f"_v_{name}").over(window) for name in totals}).drop(*[f"_v_{name}" for name in totals])
    rows = _ranged(df, keys, order, {f"_v_{name}": value for name, (_, value) in totals.items()}, cuts, ahead)
    window = Window.partitionBy("_key", "_range").orderBy(*sort("_at")).rowsBetween(first, last)
    earlier = Window.partitionBy("_key").orderBy(*sort("_range")).rowsBetween(first, -1)
    # One row for each range of a hot key.
    ranges = rows.filter("_hot").groupBy("_key", "_range").agg(*[kinds[name][1](f"_v_{name}", "_at").alias(name) for name in totals])
    carried = ranges.select("_key", "_range", *[kinds[name][0](name).over(earlier).alias(f"_c_{name}") for name in totals])
    local = rows.withColumns({name: kinds[name][0](f"_v_{name}").over(window) for name in totals})
    joined = local.join(F.broadcast(carried), ["_key", "_range"], "left")
    return joined.select("_row.*", *[
        F.coalesce(kinds[name][2](F.col(name), F.col(f"_c_{name}")), F.col(name), F.col(f"_c_{name}")).alias(name) for name in totals
    ])


def changed_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], compare: str, split_rows: int = SPLIT_ROWS,
    unique: str | None = None,
) -> DataFrame:
    """Keep the first row of each key and rows whose ``compare`` differs from the previous row.

    A, A, B, A gives A, B, A. NULL compares unequal only to non-NULL values.
    """
    marked = previous_row(df, keys, order, [compare], "_prev", split_rows, unique)
    keep = F.col("_prev").isNull() | ~F.col(f"_prev.{compare}").eqNullSafe(F.col(compare))
    return marked.filter(keep).drop("_prev")


def runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], compare: str, out: str, split_rows: int = SPLIT_ROWS,
    unique: str | None = None,
) -> DataFrame:
    """The rows of :func:`changed_rows`, with ``out``: a struct of ``order`` from the key's next such row, NULL for the last.

    Both are found in one shuffle of the input. Of hot keys, the ranges' first such rows are found
    beforehand, so a run that goes on over a cut ends where the next one starts.
    """
    keys, order = list(keys), list(order)

    def starts(rows: DataFrame, within: WindowSpec, value: str) -> DataFrame:
        changed = (F.row_number().over(within) == 1) | ~F.lag(value).over(within).eqNullSafe(F.col(value))
        return rows.withColumn("_starts", changed).filter("_starts").drop("_starts")

    cuts = hot_key_cuts(df, keys, order, [compare], split_rows, unique)
    if cuts is None:
        within = Window.partitionBy(*keys).orderBy(*order)
        return starts(df, within, compare).withColumn(out, F.lead(_order_struct(order)).over(within))
    rows = _ranged(df, keys, order, {"_v": F.col(compare)}, cuts, ahead=False)
    copies = cuts.select("_key", "_at", F.col(f"_v.{compare}").alias("_v"), (F.col("_nth") + 1).alias("_range"))
    within = Window.partitionBy("_key", "_range").orderBy("_at")

    def ranged_starts(part: DataFrame) -> DataFrame:
        return starts(part.unionByName(copies, allowMissingColumns=True), within, "_v").filter("_row is not null")

    firsts = ranged_starts(rows.filter("_hot")).groupBy("_key", "_range").agg(F.min("_at").alias("_first"))
    per_key = F.broadcast(materialize(firsts.groupBy("_key").agg(F.collect_list("_first").alias("_firsts"))))
    later = F.array_min(F.filter("_firsts", lambda first: first > F.col("_at")))
    found = ranged_starts(rows).withColumn("_near", F.lead("_at").over(within)).join(per_key, "_key", "left")
    return found.select("_row.*", F.coalesce("_near", later).alias(out))
