"""Change application: current state, history, point-in-time state.

All "latest change per key" steps are aggregates (``max_by`` over the version
order), not windows: Spark combines them map-side, so a key that receives a large
share of all changes still ships one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas

VERSION_ORDER = ["_ab_cdc_updated_at", "change_seq"]


def is_delete(op: str = "op") -> Column:
    """A change is a delete when its operation says so."""
    return F.col(op) == "d"


def latest_per_key(
    changes: DataFrame,
    keys: Sequence[str] = schemas.SITE_KEY,
    order: Sequence[str] = VERSION_ORDER,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the change that is greatest in ``order`` (tombstones included)."""
    keys = list(keys)
    cols = [c for c in (cols or changes.columns) if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return changes.groupBy(*keys).agg(latest.alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def current_state(
    feed: DataFrame,
    keys: Sequence[str] = schemas.SITE_KEY,
    order: Sequence[str] = VERSION_ORDER,
    columns: Sequence[str] = schemas.REPLICA_COLUMNS,
) -> DataFrame:
    """Current-state replica: latest change per key, then keys whose latest is a delete dropped.

    Arrival order does not matter: only the version order decides.
    """
    latest = latest_per_key(feed.select(*set(columns) | {"op", *order, *keys}), keys, order)
    return latest.filter(~is_delete()).select(*columns)


def state_as_of(
    feed: DataFrame,
    at: str | Column,
    keys: Sequence[str] = schemas.SITE_KEY,
    inclusive: bool = True,
    columns: Sequence[str] = schemas.REPLICA_COLUMNS,
) -> DataFrame:
    """The replica as it stood at time ``at`` (changes at or before it, or strictly before)."""
    at_col = F.lit(at).cast("timestamp") if isinstance(at, str) else at
    ts = F.col("_ab_cdc_updated_at")
    upto = feed.filter(ts <= at_col if inclusive else ts < at_col)
    return current_state(upto, keys, VERSION_ORDER, columns)


def history(feed: DataFrame) -> DataFrame:
    """Append-only history rows: every change, deletes kept as tombstones."""
    return feed.select(*schemas.HISTORY_COLUMNS)


def merge_changes(state: DataFrame, batch: DataFrame, keys: Sequence[str] = schemas.SITE_KEY) -> DataFrame:
    """Fold a batch of changes into a stored latest-version table (tombstones kept).

    Keeping tombstones in the stored state means an older change that arrives
    after a delete cannot revive the key. Replays are harmless: the same version
    wins again. Filter tombstones on read with :func:`live_rows`.
    """
    cols = state.columns
    return latest_per_key(state.unionByName(batch.select(*cols)), keys, VERSION_ORDER).select(*cols)


def live_rows(state: DataFrame, columns: Sequence[str] = schemas.REPLICA_COLUMNS) -> DataFrame:
    return state.filter(~is_delete()).select(*columns)


def new_changes(history_table: DataFrame, batch: DataFrame, key: str = "change_seq") -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not yet in the history (replays dropped).

    The history side is pruned to the batch's key range first; with a history
    written in key order the range filter is answered from Parquet statistics.
    """
    bounds = batch.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return batch.limit(0)
    landed = history_table.select(key).filter(F.col(key).between(bounds["lo"], bounds["hi"]))
    return batch.dropDuplicates([key]).join(landed, key, "left_anti")
