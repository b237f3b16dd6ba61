"""Sharding by longest-processing-time scheduling of groups that must stay together.

Documents with equal texts form a group and share a shard. Groups go, largest first, to the
shard with the fewest bytes so far, found through a heap.

The schedule is made over at most ``2 * UNITS`` units, whatever the corpus: a group that
holds at least one ``UNITS``-th of all bytes is a unit of its own (there are at most
``UNITS`` such groups), and the smaller groups are bundled by hash into ``UNITS`` units. The
shards so differ by about one small bundle, unless one group outweighs a whole shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import numbered, read_corpus, row_tie

UNITS = 8192
# Rows of a stored file that are numbered together.
RUN_ROWS = 50_000


def least_loaded_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each unit when the largest go first to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for unit in sorted(range(len(sizes)), key=lambda u: (-sizes[u], u)):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[unit], shard))
        placed[unit] = shard
    return placed


def shard_documents(docs: DataFrame, shards: int = 8, stored_order: bool = False) -> DataFrame:
    """Assign every document to a shard so that shards hold nearly equal bytes.

    ``docs`` has ``doc_id`` and ``text``; all its columns are returned, followed by ``size``
    (UTF-8 bytes of the text plus 1), ``shard`` and ``slot`` (gapless from 0 in each shard).
    NULL texts have size 1 and form one group; repeated rows share a shard and take a slot
    each; an empty table gives an empty result. Input columns with these names are replaced.

    Slots follow a hash of ``doc_id``. With ``stored_order`` they follow the order in which the
    documents are stored: by file name, then by row. ``docs`` must then be read from Parquet.
    """
    spark = docs.sparkSession
    if stored_order:
        docs = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    sized = (
        docs.drop("size", "shard", "slot")
        .withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
        .withColumn("_group", F.xxhash64("text"))
    )
    groups = sized.groupBy("_group").agg(F.sum("size").alias("_bytes"))
    total = groups.agg(F.sum("_bytes")).first()[0] or 0
    alone = F.col("_bytes") * UNITS >= total
    bundle = F.pmod("_group", F.lit(UNITS))
    units = (
        groups.select(alone.alias("alone"), F.when(alone, F.col("_group")).otherwise(bundle).alias("unit"), "_bytes")
        .groupBy("alone", "unit").agg(F.sum("_bytes").alias("bytes"))
        .orderBy("alone", "unit").collect()
    )
    placed = least_loaded_first([u["bytes"] for u in units], shards)
    rows = [(u["alone"], u["unit"], shard) for u, shard in zip(units, placed, strict=True)]
    where = spark.createDataFrame(rows, "_alone boolean, _unit long, _shard int")
    own = F.broadcast(where.filter("_alone").select(F.col("_unit").alias("_group"), F.col("_shard").alias("_own")))
    shared = F.broadcast(where.filter("not _alone").select(F.col("_unit").alias("_bundle"), "_shard"))
    assigned = (
        sized.join(own, "_group", "left").withColumn("_bundle", bundle).join(shared, "_bundle", "left")
        .withColumn("shard", F.coalesce("_own", "_shard"))
        .drop("_group", "_own", "_bundle", "_shard")
    )
    if stored_order:
        run = F.struct("_file", F.expr(f"_at div {RUN_ROWS}").alias("run"))
        return numbered(assigned, F.col("shard"), "slot", F.col("_at"), bins=run).drop("_file", "_at")
    return numbered(assigned, F.col("shard"), "slot", row_tie("doc_id"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of the whole ``documents`` table, balanced by bytes."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    sized = shard_documents(docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))))
    return sized.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
