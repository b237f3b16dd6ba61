"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

A source's documents are dealt into blocks, and one block goes into each slot of the mix.
A source with ``share`` of ``total`` shares gets, in every period of ``total`` slots, its
share of blocks. Its i-th block of a period is released at slot floor((i-1) * total / share)
and due by slot ceil(i * total / share); each slot takes the released block with the
earliest deadline. So at every slot each source is less than one block away from its
target weight.

A source ends when its blocks are used up. The others then go on with their shares among
themselves: a new phase with its own slot order. Every document appears exactly once.

The slot order of a period is worked out by SQL array functions on one small row per phase;
documents are only numbered, and looked up by source and place in the period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import numbered, read_corpus, row_tie

# Up to so many sources the slot table is small enough (below 10 MB) to be broadcast.
BROADCAST_SOURCES = 100

# One period: each slot takes, among the released blocks, the one due first (ties: the
# first source). `next` counts each source's blocks from 1; an exhausted share has its next
# release at the period's end, so it is never taken again.
SLOT_ORDER = """
aggregate(
  sequence(0, total - 1),
  named_struct('picks', cast(array() as array<int>), 'next', transform(active, s -> 1L)),
  (state, slot) -> aggregate(
    array(array_min(filter(
      transform(active, (s, i) -> named_struct(
        'due', (state.next[i] * total + s.share - 1) div s.share,
        'i', i,
        'released', (state.next[i] - 1) * total div s.share)),
      b -> b.released <= slot)).i),
    state,
    (old, pick) -> named_struct(
      'picks', concat(old.picks, array(pick)),
      'next', transform(old.next, (n, i) -> if(i = pick, n + 1, n)))),
  state -> state.picks)
"""


def source_key(source: str = "source") -> Column:
    """A source's name as a key that is never NULL; NULL is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("NULL"))


def size_tempered_shares(docs: DataFrame, exponent: float = 0.5, slots: int = 1000) -> DataFrame:
    """Target shares that grow with a power of a source's document count, one at least."""
    weights = docs.groupBy(source_key().alias("key")).agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("w"))
    total = weights.agg(F.sum("w")).first()[0] or 1.0
    share = F.greatest(F.lit(1), F.round(slots * F.col("w") / F.lit(total)))
    return weights.select("key", share.cast("long").alias("share"))


def slot_table(blocks: DataFrame) -> DataFrame:
    """The slots of every phase, from one row (key, share, blocks) per source.

    Returns ``key, nth, from_period, to_period, slot, period_slots, phase_slot``: the nth
    block of a source in each period from ``from_period`` to before ``to_period`` has slot
    ``phase_slot + (period - from_period) * period_slots + slot``.
    """
    one_row = blocks.withColumn("periods", F.expr("(blocks + share - 1) div share")).agg(
        F.array_sort(F.collect_list(F.struct("key", "share", "periods"))).alias("sources")
    )
    phases = (
        one_row.withColumn("ends", F.expr("array_sort(array_distinct(transform(sources, s -> s.periods)))"))
        .select("sources", F.posexplode("ends").alias("phase", "to_period"), "ends")
        .withColumn("from_period", F.expr("if(phase = 0, 0L, ends[phase - 1])"))
        .withColumn("active", F.expr("filter(sources, s -> s.periods > from_period)"))
        .withColumn("total", F.expr("aggregate(active, 0L, (sum, s) -> sum + s.share)"))
        .select("phase", "from_period", "to_period", "active", "total")
    )
    before = Window.orderBy("phase").rowsBetween(Window.unboundedPreceding, -1)
    used = F.sum(F.expr("(to_period - from_period) * total")).over(before)
    slots = (
        phases.withColumn("phase_slot", F.coalesce(used, F.lit(0)))
        .select("*", F.posexplode(F.expr(SLOT_ORDER)).alias("slot", "pick"))
        .select("phase", "from_period", "to_period", "phase_slot", "total", "slot", F.expr("active[pick].key AS key"))
    )
    nth = F.row_number().over(Window.partitionBy("phase", "key").orderBy("slot")) - 1
    return slots.select(
        "key", nth.cast("long").alias("nth"), "from_period", "to_period", "slot",
        F.col("total").alias("period_slots"), "phase_slot",
    )


def mix_sources(docs: DataFrame, shares: DataFrame, block_rows: int = 16) -> DataFrame:
    """Give every document its place in a mix that follows the target shares.

    ``docs`` has ``doc_id`` and ``source``; all its columns are returned, followed by
    ``mix_slot`` (the block's slot) and ``mix_row`` (the document's place in the block,
    from 0). Sort by both to read the mix. ``shares`` has ``key`` (see :func:`source_key`)
    and ``share``, a positive whole number; a source without one has share 1.

    Documents enter their source's blocks in a hashed order. In the last period of a source
    its unfilled slots stay empty, so slots may have gaps there. NULL is a source of its
    own; repeated rows count as rows; an empty table gives an empty result. Columns named
    ``mix_slot`` or ``mix_row`` are replaced.
    """
    named = docs.drop("mix_slot", "mix_row")
    counts = named.groupBy(source_key().alias("key")).count()
    blocks = counts.join(shares.select("key", "share"), "key", "left").select(
        "key", F.greatest(F.coalesce("share", F.lit(1)), F.lit(1)).cast("long").alias("share"),
        F.expr(f"(count + {block_rows - 1}) div {block_rows}").alias("blocks"),
    )
    table = slot_table(blocks)
    if counts.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    columns = [F.col(f"d.{c}") for c in named.columns]
    rows = (
        numbered(named.select(F.struct("*").alias("d")), source_key("d.source"), "_n", row_tie("d.doc_id"))
        .withColumn("_key", source_key("d.source"))
        .join(shares.select(F.col("key").alias("_key"), F.col("share").alias("_share")), "_key", "left")
        .withColumn("_share", F.greatest(F.coalesce("_share", F.lit(1)), F.lit(1)).cast("long"))
        .withColumn("_block", F.expr(f"_n div {block_rows}"))
        .withColumn("_period", F.expr("_block div _share"))
    )
    here = (
        (F.col("_key") == F.col("key")) & (F.expr("_block % _share") == F.col("nth"))
        & (F.col("_period") >= F.col("from_period")) & (F.col("_period") < F.col("to_period"))
    )
    slot = F.expr("phase_slot + (_period - from_period) * period_slots + slot")
    return rows.join(table, here).select(
        *columns, slot.alias("mix_slot"), F.expr(f"_n % {block_rows}").alias("mix_row")
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document in a mix with size-tempered source weights."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, size_tempered_shares(docs))
