"""Incremental loads against a stored target: high-water append and keyed upsert.

Both are pure functions that return the new target; the caller writes the
result to a new location (plain Parquet cannot be overwritten while it is read).
An empty or missing target counts as a first run and loads everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame | None, cursor: str):
    """Greatest cursor value of the target, or None for a missing or empty target.

    One scalar is collected; on Parquet the max is answered from the footers' statistics
    when the column is stored in order, and otherwise costs one aggregate pass.
    """
    if target is None:
        return None
    return target.agg(F.max(cursor).alias("m")).first()["m"]


def high_water_filter(source: DataFrame, mark, cursor: str) -> DataFrame:
    """Rows at or after the mark (``>=`` so rows sharing the boundary time are not lost)."""
    if mark is None:
        return source
    return source.filter(F.col(cursor) >= F.lit(mark))


def incremental_append(
    target: DataFrame | None, source: DataFrame, cursor: str, unique_key: str | None = None
) -> DataFrame:
    """Rows of ``source`` to append to ``target``.

    With ``unique_key``, boundary rows already in the target are not appended again,
    so a rerun appends nothing. Without it, the boundary rows are replayed on each run.
    """
    mark = high_water_mark(target, cursor)
    delta = high_water_filter(source, mark, cursor)
    if mark is None or unique_key is None:
        return delta
    landed = target.filter(F.col(cursor) >= F.lit(mark)).select(unique_key)
    return delta.join(landed, unique_key, "left_anti")


def incremental_merge(
    target: DataFrame | None, source: DataFrame, keys: Sequence[str], cursor: str
) -> DataFrame:
    """The target after upserting ``source`` rows at or after the target's greatest cursor.

    Rows of earlier cursor values are never revised and nothing is deleted.
    """
    keys = list(keys)
    mark = high_water_mark(target, cursor)
    if mark is None:
        return source
    delta = high_water_filter(source, mark, cursor).select(*target.columns)
    kept = target.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta)


def keep_newest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest in ``order`` (an aggregate, combined map-side)."""
    keys = list(keys)
    cols = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols]).select(
        *df.columns
    )
