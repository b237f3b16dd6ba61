"""Null-aware membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NOT IN ``members`` (one column), with SQL NULL rules.

    One NULL among the members empties the result; a NULL in ``df`` is kept only
    when ``members`` is empty. Spark plans this as a null-aware
    anti join that broadcasts the members, so they are made distinct first.
    """
    return df.filter(~F.col(column).isin(members.distinct()))
