"""Model refreshes that follow the changes of a micro-batch.

A batch of site changes touches some sites, operators and perhaps states. Only the partitions that
hold them are read and rewritten, from stored intermediate tables: the latest version of every
site row, the first version of every site, the first appearance of every operator name and the
states seen. After every batch each model equals its full build over all changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import SERVICE_EPOCH
from tidemark.operators import cdc
from tidemark.operators.quality import check_report
from tidemark.plans import build, marts, staging
from tidemark.session import materialize, path_exists
from tidemark.sources import tables
from tidemark.streaming.partitioned import PARTITIONS, DeliveredChanges, PartitionedTable, part_of, parts_in

WHOLE = [0]  # the single partition of a small table
STATE = ["state_id", "state_abb", "state"]


def at_once(*steps: Callable[[], None]) -> None:
    """Run independent steps side by side, since each is a few small Spark jobs."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in [pool.submit(step) for step in steps]:
            step.result()


class ModelRefresh:
    """The models under ``root/models`` and the published ones under ``root/published``."""

    def __init__(self, spark: SparkSession, root: str, landed: DataFrame, partitions: int = PARTITIONS):
        self.spark, self.root, self.landed, self.partitions = spark, root.rstrip("/"), landed, partitions
        self.changed: dict[str, list[int]] = {}

    def _table(self, name: str, folder: str = "models") -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/{folder}/{name}")

    def model(self, name: str, published: bool = False) -> DataFrame | None:
        """A model's rows, or its published ones; None before it has any."""
        if name == "stage_site_history":  # appended to, so the published one is the same
            path = f"{self.root}/models/{name}"
            return self.spark.read.parquet(path).drop("batch", "part") if path_exists(self.spark, path) else None
        rows = self._table(name, "published" if published else "models").read()
        return None if rows is None else rows.drop("part")

    def _put(self, name: str, rows: DataFrame, parts: list[int]) -> DataFrame:
        """Replace partitions of a model and return their rows."""
        self._table(name).replace(rows if "part" in rows.columns else rows.withColumn("part", F.lit(0)), parts)
        self.changed[name] = parts
        return self._table(name).read(parts)

    def apply(self, batch: DataFrame, version: int) -> None:
        """Bring every model up to date with a batch of raw changes, then check and publish."""
        self.changed = {}
        delivered = DeliveredChanges(self.spark, f"{self.root}/delivered", self.partitions)
        part = part_of("id", self.partitions)
        changes = delivered.new_ones(tables.decode_change_feed(batch), version).withColumn("part", part)
        parts, staged = parts_in(changes), staging.stage_site_history(changes).withColumn("part", part)
        if parts:
            history = staged.repartition("part").write.mode("overwrite").partitionBy("part")
            history.parquet(f"{self.root}/models/stage_site_history/batch={version}")
        if self._table("stage_state_metrics").read() is None:
            metrics = self._put("stage_state_metrics", staging.stage_state_metrics(self.landed), WHOLE)
            self._put("state_metrics_wide", marts.state_metrics_wide(metrics), WHOLE)
        at_once(
            lambda: self._sites(changes, parts, version), lambda: self._operators(marts.live(staged), version),
            lambda: self._dates(staged), lambda: self._star(staged, parts, version),
        )
        self._publish(version)

    def _sites(self, changes: DataFrame, parts: list[int], version: int) -> None:
        replica = self._table("site_rows")
        columns = [*schemas.REPLICA_COLUMNS, "op", "part"]
        replica.replace(cdc.latest_per_key(replica.with_rows(changes.select(*columns), parts)), parts, version)
        if not parts:
            return
        part = part_of("id", self.partitions)
        current = self._put("stage_current_sites", cdc.live_rows(replica.read(parts), [*schemas.SITE_COLUMNS, "part"]), parts)
        wide = self._put("sites_wide", marts.sites_wide(current).withColumn("part", part), parts)
        metrics = self._table("state_metrics_wide").read()
        self._put("sites_with_metrics", marts.sites_with_metrics(wide, metrics).withColumn("part", part), parts)

    def _operators(self, live: DataFrame, version: int) -> None:
        """First appearances per key and name; a key with several names is read from the history."""
        names, part = self._table("operator_names"), part_of("operator_key", self.partitions)
        columns = ["operator_key", "operator", "_ab_cdc_updated_at", "change_seq", "_ab_cdc_deleted_at"]
        new = live.select(*columns, part)
        parts = parts_in(new)
        first = F.min_by(F.struct(*columns[2:], "part"), F.struct(*cdc.VERSION_ORDER)).alias("first")
        names.replace(
            names.with_rows(new, parts).groupBy("operator_key", "operator").agg(first).select("operator_key", "operator", "first.*"),
            parts, version,
        )
        if not parts:
            return
        rows = names.read(parts)
        shared = rows.groupBy("operator_key").count().filter("count > 1").select("operator_key")
        if not shared.isEmpty():
            history = self.model("stage_site_history").select(*columns).join(shared, "operator_key", "left_semi")
            rows = rows.drop("part").join(shared, "operator_key", "left_anti").unionByName(marts.live(history))
        self._put("operator_history", marts.operator_history(rows).withColumn("part", part), parts)

    def _dates(self, staged: DataFrame) -> None:
        """Extend the calendar to the day of the latest change."""
        held = self._table("dim_date").read()
        days = [staged.agg(F.max(F.to_date("_ab_cdc_updated_at"))).first()[0]]
        if held is not None:
            days.append(held.agg(F.max("date_day")).first()[0])
        last = max((day for day in days if day), default=SERVICE_EPOCH)
        if held is None or last != days[-1]:
            self._put("dim_date", marts.dim_date(self.spark, SERVICE_EPOCH, last + dt.timedelta(days=1)), WHOLE)

    def _states(self, staged: DataFrame) -> DataFrame | None:
        """Rebuild the state dimension when a batch brings a new state; returns all states seen then."""
        seen = self._table("site_states")
        new = staged.filter("state is not null").select(*STATE, F.lit(0).alias("part"))
        if seen.read() is not None and new.subtract(seen.read().select(new.columns)).isEmpty():
            return None
        states = materialize(seen.with_rows(new, WHOLE).distinct())
        self._put("dim_state", marts.dim_state(states, self._table("stage_state_metrics").read()), WHOLE)
        return states

    def _star(self, staged: DataFrame, parts: list[int], version: int) -> None:
        new_states = self._states(staged)
        self._new_sites(staged, parts, new_states is not None, version)
        if new_states is not None:
            # Last, so that a batch that is cut off and applied again still finds them new.
            self._table("site_states").replace(new_states, WHOLE, version)

    def _new_sites(self, staged: DataFrame, parts: list[int], new_states: bool, version: int) -> None:
        firsts = self._table("site_firsts")
        firsts.replace(marts.first_site_versions(marts.live(firsts.with_rows(staged, parts))), parts, version)
        if new_states:
            parts = sorted({*parts, *(parts_in(firsts.read()) if firsts.read() is not None else [])})
        if not parts:
            return
        facts = marts.fact_new_sites(firsts.read(parts), self._table("dim_state").read())
        facts = self._put("fact_new_sites", facts.withColumn("part", part_of("id", self.partitions)), parts)
        yearly = self._table("new_sites_by_part")
        yearly.replace(marts.fact_new_sites_yearly(facts, "part"), parts)
        totals = yearly.read().groupBy("year", "state_key").agg(
            F.sum("num_new_datacenters").alias("num_new_datacenters"), F.sum("total_new_sqft").cast("decimal(28,2)").alias("total_new_sqft")
        )
        self._put("fact_new_sites_yearly", totals, WHOLE)

    def _publish(self, version: int) -> None:
        """Check the changed partitions; copy to the published models what changed since they last passed."""
        failing = set()

        def check(model: str) -> None:
            counts = self._table(model, "checks")
            if model in self.changed:
                checks = [check for check in build.DECLARED_CHECKS if check.model == model]
                counts.replace(check_report(self._table(model).read(self.changed[model]), checks, "part"), self.changed[model])
            report = counts.read()
            if report is not None and not report.filter("not passed").isEmpty():
                failing.add(model)

        at_once(*[partial(check, model) for model in dict.fromkeys(check.model for check in build.DECLARED_CHECKS)])
        sound: list[str] = []
        waiting = self._table("waiting", "checks")
        for name in build.MODEL_ORDER:
            if name not in failing and all(source in sound for source in build.UPSTREAM.get(name, [])):
                sound.append(name)
        held = waiting.read()
        due = {(r["model"], r["changed"]) for r in held.collect()} if held is not None else set()
        due |= {(model, part) for model, parts in self.changed.items() for part in parts}

        def copy(name: str) -> None:
            parts = sorted(part for model, part in due if model == name)
            if parts:
                self._table(name, "published").replace(self._table(name).read(parts), parts)

        at_once(*[partial(copy, name) for name in sound])
        left = [(model, part, 0) for model, part in sorted(due) if model not in sound]
        waiting.replace(self.spark.createDataFrame(left, "model string, changed int, part int"), WHOLE, version)

    def row_counts(self) -> DataFrame:
        """The number of rows of every model."""
        found = [(name, self.model(name)) for name in build.MODEL_ORDER]
        return self.spark.createDataFrame([(name, rows.count() if rows is not None else 0) for name, rows in found], "model string, row_count bigint")
