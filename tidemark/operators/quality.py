"""Data-quality checks. Each check returns its violations; it passes when there are none.

``check_report`` evaluates several checks of one table in a single aggregate
pass and returns a small report (one row per check) that is safe to collect.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose non-NULL value is not one of ``values`` (exact text)."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).select(*keep, col)


def check_columns_differ(df: DataFrame, a: str, b: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows where both columns are non-NULL and equal (two NULLs pass)."""
    return df.filter(F.col(a) == F.col(b)).select(*keep, a, b)


def check_min_value(df: DataFrame, col: str, minimum, keep: Sequence[str] = ()) -> DataFrame:
    """Rows below the minimum; NULL passes."""
    return df.filter(F.col(col) < F.lit(minimum)).select(*keep, col)


def check_date_between(df: DataFrame, col: str, start: dt.date, end: dt.date, keep: Sequence[str] = ()) -> DataFrame:
    """Rows outside the inclusive range; NULL passes."""
    return df.filter(~F.col(col).between(F.lit(start), F.lit(end))).select(*keep, col)


def check_single_value(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column holding two or more distinct non-NULL values."""
    counts = df.agg(*[F.count_distinct(c).alias(c) for c in cols])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("distinct_count")) for c in cols])
        ).alias("s")
    ).select("s.*")
    return stacked.filter(F.col("distinct_count") > 1)


def check_not_null(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose value is NULL (the empty string passes)."""
    return df.filter(F.col(col).isNull()).select(*keep)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Repeated non-NULL values with their number of occurrences."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


@dataclass(frozen=True)
class Check:
    """A declared check of one column of one model."""

    name: str
    model: str
    column: str
    kind: str
    args: tuple = ()


def _row_violation(check: Check) -> Column | None:
    c = F.col(check.column)
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(check.args[0]))
    if check.kind == "columns_differ":
        return c == F.col(check.args[0])
    if check.kind == "min_value":
        return c < F.lit(check.args[0])
    if check.kind == "date_between":
        return ~c.between(F.lit(check.args[0]), F.lit(check.args[1]))
    if check.kind == "not_null":
        return c.isNull()
    return None


def observed_terms(checks: Sequence[Check]) -> list[Column]:
    """Metrics to observe while a table is written, one per check; none of them needs a second read.

    A column holds several values when its least and greatest differ. ``unique`` cannot be observed.
    """
    terms = []
    for i, c in enumerate(checks):
        cond = _row_violation(c)
        if cond is not None:
            failing = F.count_if(cond)
        elif c.kind == "single_value":
            failing = F.coalesce((F.min(c.column) != F.max(c.column)).cast("long"), F.lit(0))
        else:
            raise ValueError(f"{c.kind} checks cannot be observed")
        terms.append(failing.alias(f"r{i}"))
    return terms


def check_report(df: DataFrame, checks: Sequence[Check], *by: str) -> DataFrame:
    """Failing-row counts of all ``checks`` of one table, computed in one pass.

    Row-level checks become ``count_if`` terms. ``single_value`` counts as one failing
    row when the column holds two or more distinct values. ``unique`` counts the
    repeated values; with a unique check the table is first combined per value
    (one shuffle), and the other terms are summed over those groups. ``by`` names columns to
    report separately, such as partitions between which no checked value is shared.
    """
    unique = [c for c in checks if c.kind == "unique"]
    if len(unique) > 1:
        raise ValueError("at most one unique check per table")
    if unique:
        key = unique[0].column
        parts = [F.count(F.lit(1)).alias("_n")]
        for i, c in enumerate(checks):
            cond = _row_violation(c)
            if cond is not None:
                parts.append(F.count_if(cond).alias(f"_c{i}"))
            elif c.kind == "single_value":
                raise ValueError("single_value and unique checks on one table are not combined")
        grouped = df.groupBy(*by, key).agg(*parts)
        terms = []
        for i, c in enumerate(checks):
            if c.kind == "unique":
                terms.append(F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("long").alias(f"_r{i}"))
            else:
                terms.append(F.coalesce(F.sum(f"_c{i}"), F.lit(0)).cast("long").alias(f"_r{i}"))
        totals = grouped.groupBy(*by).agg(*terms)
    else:
        terms = []
        for i, c in enumerate(checks):
            cond = _row_violation(c)
            if cond is not None:
                terms.append(F.count_if(cond).cast("long").alias(f"_r{i}"))
            elif c.kind == "single_value":
                terms.append(F.when(F.count_distinct(c.column) > 1, 1).otherwise(0).cast("long").alias(f"_r{i}"))
            else:
                raise ValueError(f"unknown check kind {c.kind}")
        totals = df.groupBy(*by).agg(*terms)
    rows = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.lit(c.model).alias("model"),
                F.lit(c.column).alias("column_name"),
                F.col(f"_r{i}").alias("failing_rows"),
            )
            for i, c in enumerate(checks)
        ]
    )
    report = totals.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")
    return report.withColumn("passed", F.col("failing_rows") == 0)
