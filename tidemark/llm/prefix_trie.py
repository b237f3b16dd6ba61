"""Prefix trie of conversations: shared beginnings, their subtrees and the text they save.

A node stands for a distinct sequence of first turns, and belongs to its smallest member
conversation. Subtree figures come from the Euler tour of the trie, which enters every node
before its subtree and exits it afterwards: with all arcs in tour order, a subtree's total is the
difference of two prefix sums.

The tour is a linked list, ranked by pointer jumping. A conversation's own nodes form a path,
and long stretches of its arcs follow one another; such a stretch is ranked as one element,
so about two elements for each conversation take part in the jumps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import sequence
from tidemark.session import materialize

# Conversation ids that are joined into one text before they are hashed.
ID_BLOCK_BITS = 12
# Arcs of the tour that one task adds up.
TOUR_RANGE = 50_000
NODE = ["depth", "x", "y"]
PATH_START, NOWHERE = -1, -2
# List elements are shortened in blocks of this many bits of their names' two numbers.
BLOCK_BITS = (12, 8)


def turn_paths(turns: DataFrame) -> DataFrame:
    """Every conversation's prefixes as ``conv_id, depth, x, y, before_x, before_y, chars``.

    ``x`` and ``y`` identify a sequence of turns: the combined hashes of its turns and their
    places. A conversation with very many turns is hashed in ranges of them.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    hashed = materialize(turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.length(text).cast("long").alias("chars"),
    ))
    order = ["turn", "a", "b"]
    placed = sequence.running(hashed, ["conv_id"], order, {"depth": ("sum", F.lit(1))})
    marked = placed.withColumns({"own_x": F.xxhash64("depth", "a", "b"), "own_y": F.xxhash64("b", "depth", "a")})
    found = sequence.running(marked, ["conv_id"], order, {"x": ("xor", F.col("own_x")), "y": ("xor", F.col("own_y"))})
    before = [F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"before_{c}") for c in ("x", "y")]
    return found.select("conv_id", F.col("depth").cast("int").alias("depth"), "x", "y", *before, "chars")


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id`` values in ascending order, joined by commas.

    Ids are joined in blocks first, and a node's blocks stream through one hash, so a node where
    very many conversations end takes little memory.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")).agg(ids.alias("ids"))
    fields = [("depth", pa.int32()), ("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key == node:
                    state.update(b",")
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield rows(done)
        yield rows([(*node, state.hexdigest())] if node else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [[]] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])

    streamed = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
    return streamed.mapInArrow(digest, "depth int, x long, y long, ends_sha256 string")


def shorten(rows: pd.DataFrame) -> pd.DataFrame:
    """Let each element of a block of the list point to where the list leaves the block.

    ``size`` becomes the distance to there. ``entered`` marks the elements that the list comes to
    from outside; only they can be the target of another block's element.
    """
    count = len(rows)
    following = pd.MultiIndex.from_frame(rows[["c", "e"]]).get_indexer(pd.MultiIndex.from_frame(rows[["next_c", "next_e"]]))
    size, inside = rows["size"].to_numpy(), following >= 0
    last, distance = np.where(inside, following, np.arange(count)), np.where(inside, size, 0)
    while inside[last].any():
        distance, last = distance + distance[last], last[last]
    entered = np.ones(count, bool)
    entered[following[inside]] = False
    leaving = rows[["next_c", "next_e"]].to_numpy()[last]
    return rows.assign(size=distance + size[last], next_c=leaving[:, 0], next_e=leaving[:, 1], entered=entered)


def rank_list(elements: DataFrame) -> DataFrame:
    """``c, e, rank``: the total ``size`` from each element to the end of the linked list.

    ``elements`` has ``c, e, size`` and the next element's ``next_c, next_e``; at the end of the list
    no element has that name. The list is first shortened inside blocks of neighbouring names,
    which often follow one another. Then the remaining elements jump: in each round an element
    takes on the size and the next of its next one, so the distance doubles. Rounds are checkpointed.
    """
    block = [F.shiftright("c", BLOCK_BITS[0]).alias("c_block"), F.shiftright("e", BLOCK_BITS[1]).alias("e_block")]
    short = materialize(elements.groupBy(*block).applyInPandas(
        lambda rows: shorten(rows), "c long, e int, size long, next_c long, next_e int, entered boolean"
    ))
    state = materialize(short.filter("entered").select("c", "e", F.col("size").alias("rank"), "next_c", "next_e", F.lit(True).alias("moved")))
    while not state.filter("moved").isEmpty():
        onward = state.select(
            F.col("c").alias("next_c"), F.col("e").alias("next_e"), F.col("rank").alias("further"), F.struct("next_c", "next_e").alias("then")
        )
        state = materialize(state.drop("moved").join(onward, ["next_c", "next_e"], "left").select(
            "c", "e", (F.col("rank") + F.coalesce("further", F.lit(0))).alias("rank"), F.coalesce("then.next_c", "next_c").alias("next_c"),
            F.coalesce("then.next_e", "next_e").alias("next_e"), F.col("then").isNotNull().alias("moved"),
        ))
    onward = state.select(F.col("c").alias("next_c"), F.col("e").alias("next_e"), "rank")
    return short.join(onward, ["next_c", "next_e"], "left").select("c", "e", (F.col("size") + F.coalesce("rank", F.lit(0))).alias("rank"))


def trie_nodes(paths: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes with their members, parent, next sibling and first child, each named by its smallest member."""
    nothing = {name: F.lit(0).cast("long") for name in ("x", "y", "before_x", "before_y", "chars")}
    roots = conversations.withColumn("depth", F.lit(0)).withColumns(nothing)
    nodes = materialize(paths.unionByName(roots).groupBy(*NODE).agg(
        F.min("conv_id").alias("c"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.max("before_x").alias("before_x"), F.max("before_y").alias("before_y"),
    ))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("before_x"), F.col("y").alias("before_y"), F.col("c").alias("parent"))
    linked = materialize(nodes.join(parents, ["depth", "before_x", "before_y"], "left"))
    below = linked.filter("depth > 0")
    siblings = sequence.next_row(below.select("depth", "parent", "c"), ["depth", "parent"], ["c"], ["c"], "next")
    children = below.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("c")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("c").alias("first_child")
    )
    named = linked.join(siblings.select("depth", "c", F.col("next.c").alias("next_sibling")), ["depth", "c"], "left")
    return materialize(named.join(children, ["depth", "c"], "left").fillna(0, ["n_children"]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row for each distinct sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are equal when role and text
    are. ``conversations`` lists all ids in ``conv_id`` if some have no turns. Returns

    - ``conv_id`` and ``depth``, the smallest member and the number of turns: the node's name,
    - ``parent_conv_id``, NULL for the root, which has no turns and depth 0,
    - ``n_convs``, the conversations that begin with it, and ``n_children``,
    - ``n_leaves``, the nodes without children in its subtree, itself included,
    - ``saved_tokens``, the characters that storing each shared turn of the subtree once saves,
    - ``ends_sha256``, a digest of the conversations that end here (see :func:`member_digests`).

    NULL roles and texts are empty. A NULL turn number comes first, turns with the same number are
    ordered by a hash, rows without an id are left out, and without any conversation there is no root.
    """
    paths = materialize(turn_paths(turns))
    listed = turns if conversations is None else conversations
    conversations = materialize(listed.select("conv_id").filter("conv_id is not null").distinct())
    nodes = trie_nodes(paths, conversations)

    # A path's arcs in order: it enters its nodes downwards and exits them upwards. At a node with
    # children of other conversations the exits start anew, after the last of these children.
    resumes = F.when(F.col("n_children") > F.coalesce((F.col("first_child") == F.col("c")).cast("int"), F.lit(0)), F.col("depth"))
    held = sequence.running(nodes.withColumn("resumes", resumes), ["c"], ["depth"], {"below": ("next", F.col("resumes"))}, ahead=True)
    exits = materialize(held.withColumn("e", F.coalesce("resumes", "below", F.lit(PATH_START))))
    to_sibling = F.col("next_sibling").isNotNull()
    after_exit = exits.select(
        "c", "e", "depth", F.lit(1).cast("long").alias("size"), F.coalesce("next_sibling", "parent", "c").alias("next_c"),
        F.when(to_sibling, PATH_START).when(F.col("parent").isNotNull(), F.col("depth") - 1).otherwise(NOWHERE).alias("next_e"),
    )
    ways = exits.groupBy("c").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.max_by("first_child", "depth").alias("next_c")
    )
    entries = ways.select(
        "c", F.lit(PATH_START).alias("e"), F.lit(2**31 - 1).alias("depth"), (F.col("bottom") - F.col("top") + 1).cast("long").alias("size"),
        "next_c", F.lit(PATH_START).alias("next_e"),
    )
    stretches = after_exit.unionByName(entries).groupBy("c", "e").agg(
        F.sum("size").alias("size"), F.min_by(F.struct("next_c", "next_e"), "depth").alias("next")
    )
    ranks = rank_list(stretches.select("c", "e", "size", "next.next_c", "next.next_e"))

    # Arcs count down to the end of the tour; what a node adds is counted where it is entered.
    saved = (F.col("n_convs") - 1) * F.col("chars")
    arcs = exits.join(ways.drop("next_c"), "c").select("*", F.inline(F.array(
        F.struct(F.lit(True).alias("enters"), F.lit(PATH_START).alias("from_e"), (F.col("depth") - F.col("top")).alias("offset")),
        F.struct(F.lit(False).alias("enters"), F.col("e").alias("from_e"), F.when(
            F.col("e") == PATH_START, 2 * F.col("bottom") - F.col("top") + 1 - F.col("depth")
        ).otherwise(F.col("e") - F.col("depth")).alias("offset")),
    )))
    toured = materialize(arcs.join(ranks.withColumnRenamed("e", "from_e"), ["c", "from_e"]).select(
        F.lit(0).alias("tour"), (F.col("offset") - F.col("rank")).alias("at"), "c", "depth", "enters",
        F.when(F.col("enters") & (F.col("n_children") == 0), 1).otherwise(0).alias("leaf"), F.when(F.col("enters"), saved).otherwise(0).alias("saved"),
    ))
    sums = sequence.running(
        toured, ["tour"], ["at"], {"leaves": ("sum", F.col("leaf")), "savings": ("sum", F.col("saved"))}, TOUR_RANGE, "at"
    )

    def subtree(total: str, own: str) -> Column:
        return F.sum(F.when(F.col("enters"), F.col(own) - F.col(total)).otherwise(F.col(total)))

    totals = sums.groupBy("c", "depth").agg(subtree("leaves", "leaf").alias("n_leaves"), subtree("savings", "saved").alias("saved_tokens"))
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"))
    ends = conversations.join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(f"end.{name}", F.lit(0)).alias(name) for name in NODE]
    )
    return nodes.join(totals, ["c", "depth"]).join(member_digests(ends), NODE, "left").select(
        F.col("c").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
