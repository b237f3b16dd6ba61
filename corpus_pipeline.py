"""From raw documents to training shards: quality, near-duplicates, benchmark passages, mix, shards.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; :func:`run` writes every
result as Parquet to the shared folder and rereads it as the next stage's documents. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.llm.decontamination import remove_passages
from tidemark.llm.line_quality import fit_quality, score_quality
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.sharding import shard_documents
from tidemark.llm.source_mixing import mix_sources, size_tempered_shares
from tidemark.session import new_run_folder

# Documents whose lines are more likely bad than good are rejected.
LEAST_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents that the line model, learned from all labels, finds bad."""
    labelled = read_corpus(spark, source_dir, "documents")
    weights = fit_quality(labelled, read_corpus(spark, source_dir, "labels"))
    return score_quality(docs, weights).filter(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, in one row.

    Rows that share an id but not their text are compared as documents of their own, so no
    text is lost to another one's copy. Rows without an id are all kept.
    """
    named = docs.filter("doc_id is not null").withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(named.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id"
    )
    first = (
        groups.distinct().join(named.select("_row", "doc_id").distinct(), "_row")
        .groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    )
    repeats = Window.partitionBy("_row").orderBy(F.xxhash64(*docs.columns))
    kept = named.join(first, "_row", "left_semi").withColumn("_nth", F.row_number().over(repeats)).filter("_nth = 1")
    return kept.select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that mostly consist of them."""
    return remove_passages(docs, read_corpus(spark, source_dir, "benchmark"))


def order_by_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sort the documents so that any stretch of them follows the target source weights.

    Written, the sorted rows fill files whose names ascend in the same order.
    """
    mixed = mix_sources(docs, size_tempered_shares(docs))
    return mixed.orderBy("mix_slot", "mix_row").select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal bytes; equal texts share a shard.

    Slots follow the stored order, so that a shard read by slot has the mix of the documents.
    """
    return shard_documents(docs, stored_order=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("source_mix", order_by_mix),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table under ``source_dir``."""
    docs, folder = read_corpus(spark, source_dir, "documents"), new_run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
