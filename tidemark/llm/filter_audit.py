"""Filter interaction audit: what each filter removes in every order of the filters.

A document is reduced to the mask of the filters that it fails, and masks are counted per
part of the corpus. From at most 2**n counts a decision diagram is built for each part: one
level per filter, a pass and a fail branch at each node, and on every node the weight of the
documents below it. Equal subdiagrams are one node. Swapping two adjacent levels gives the
diagram of a neighbouring order, so all orders follow from the first by one swap each. The
path that passes every filter then holds what is kept after each step.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus

SPACE = r"[\x20\x09-\x0D]+"
# The failure conditions of the filters on a text; the next letter stands for repeated texts.
TEXT_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


class Diagram:
    """A weighted decision diagram; nodes are numbers, and equal nodes have the same number."""

    def __init__(self):
        self.nodes: dict[tuple, int] = {}
        self.branches: list[tuple] = []
        self.weights: list[tuple[int, ...]] = []

    def _intern(self, node: tuple, weight: tuple[int, ...]) -> int:
        if node not in self.nodes:
            self.nodes[node] = len(self.branches)
            self.branches.append(node)
            self.weights.append(weight)
        return self.nodes[node]

    def leaf(self, weight: tuple[int, ...]) -> int:
        return self._intern(("leaf", weight), weight)

    def node(self, passed: int, failed: int) -> int:
        weight = tuple(map(sum, zip(self.weights[passed], self.weights[failed], strict=True)))
        return self._intern((passed, failed), weight)

    def swap(self, root: int, level: int) -> int:
        """The root after exchanging ``level`` (from 0) with the level below it."""
        passed, failed = self.branches[root]
        if level:
            return self.node(self.swap(passed, level - 1), self.swap(failed, level - 1))
        (both, second), (first, neither) = self.branches[passed], self.branches[failed]
        return self.node(self.node(both, first), self.node(second, neither))

    def all_pass_path(self, root: int, levels: int) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """What is kept and removed at each level."""
        for _ in range(levels):
            root, failed = self.branches[root]
            yield self.weights[root], self.weights[failed]


def adjacent_swaps(n: int) -> list[int]:
    """Levels to swap with the one below them, one after another, to visit all n! orders once."""
    if n < 2:
        return []
    inner, swaps = adjacent_swaps(n - 1), []
    for turn in range(len(inner) + 1):
        # The last element wanders up through all places, and down again after the next inner swap.
        up = turn % 2 == 0
        swaps += range(n - 2, -1, -1) if up else range(n - 1)
        if turn < len(inner):
            swaps.append(inner[turn] + up)
    return swaps


def order_steps(part: str, counts: dict[int, tuple[int, int, int]], letters: str) -> pd.DataFrame:
    """Every step of every filter order, from the (documents, good, toxic) counts of each mask."""
    diagram, levels = Diagram(), len(letters)

    def build(level: int, mask: int) -> int:
        if level == levels:
            return diagram.leaf(counts.get(mask, (0, 0, 0)))
        return diagram.node(build(level + 1, mask), build(level + 1, mask | 1 << level))

    root, order, rows = build(0, 0), list(letters), []
    fails, unique, shapley = dict.fromkeys(letters, 0), dict.fromkeys(letters, 0), dict.fromkeys(letters, 0)
    for swap in [None, *adjacent_swaps(levels)]:
        if swap is not None:
            root = diagram.swap(root, swap)
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
        path = list(diagram.all_pass_path(root, levels))
        fails[order[0]], unique[order[-1]] = path[0][1][0], path[-1][1][0]
        for step, (letter, (kept, removed)) in enumerate(zip(order, path, strict=True), 1):
            shapley[letter] += removed[0]
            rows.append((part, "".join(order), step, kept[0], removed[0], letter, removed[1], removed[2]))
    steps = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "letter", "good_lost", "toxic_lost"])
    steps["redundant"] = steps["letter"].map(fails) - steps["removed"]
    steps["unique_fails"], steps["shapley"] = steps["letter"].map(unique), steps["letter"].map(shapley)
    return steps[[column.split()[0] for column in STEPS.split(", ")]]


def audit_orders(masks: DataFrame, filters: int) -> DataFrame:
    """Audit all orders of ``filters`` filters (letters from A) in every part.

    ``masks`` has at most one row per ``part`` and ``mask`` (bit i: fails the i-th filter), with
    the numbers ``documents``, ``good`` and ``toxic``. Returns the columns of ``STEPS``:
    documents kept after a step and removed at it, those that fail its filter but went earlier
    (``redundant``) or fail no other (``unique_fails``), labelled documents lost at it, and
    what its filter removes over all orders (``shapley``). An empty table gives an empty result.
    """
    letters = string.ascii_uppercase[:filters]

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        numbers = rows[["documents", "good", "toxic"]].itertuples(index=False, name=None)
        return order_steps(key[0], dict(zip(rows["mask"], numbers, strict=True)), letters)

    return masks.groupBy("part").applyInPandas(audit, STEPS)


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the documents of every source by the filters that they fail.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``, and of repeated labels the greatest counts. The last filter fails a text that a
    document with a smaller id has too; rows that share the smallest id, or have none, pass it.
    NULL texts are empty and a NULL source is the part ''. Further columns are ignored.

    Copies are counted before they are gathered, so a text with very many copies takes a few rows.
    """
    measured = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", SPACE), "")
    measured = measured.select(
        "doc_id", "part", "text", F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_capitals"),
    )
    bits = [F.expr(fails).cast("int") * 2**bit for bit, fails in enumerate(TEXT_FILTERS.values())]
    failed = measured.select("doc_id", "part", F.unhex(F.md5("text")).alias("copy"), sum(bits[1:], bits[0]).alias("mask"))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    alike = ["copy", "mask", "part", "good", "toxic"]
    rows = failed.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("doc_id", *alike).count()
    copies = rows.groupBy(*alike).agg(
        F.sum("count").alias("n"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "count"))).alias("first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("count")).otherwise(0)).alias("nameless"),
    )
    smallest = F.min("first.doc_id").over(Window.partitionBy("copy"))
    new = F.col("nameless") + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.count")).otherwise(0)
    repeat_bit = F.lit(2 ** len(TEXT_FILTERS))
    split = copies.withColumn("smallest", smallest).select("part", "good", "toxic", F.inline(F.array(
        F.struct("mask", new.alias("n")), F.struct((F.col("mask") + repeat_bit).alias("mask"), (F.col("n") - new).alias("n")),
    )))
    return split.groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def filter_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order of the four text filters and the repeated-text filter, for each source of ``documents``."""
    masks = failure_masks(read_corpus(spark, source_dir, "documents"), read_corpus(spark, source_dir, "labels"))
    return audit_orders(masks, len(TEXT_FILTERS) + 1)
