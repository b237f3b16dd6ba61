"""Near-duplicate documents by b-bit MinHash.

1. One pass over the texts computes each document's minima under ``HASHES`` hash
   functions. Bands of ``BAND_ROWS`` full minima are hashed to band keys; of every minimum
   only the lowest ``BITS`` bits are retained, packed into 64-bit words.
2. Documents with equal shingle sets collapse into one representative.
3. Representatives that share band keys, directly or through others, form a cluster of
   candidates. Inside it, similarities are estimated by counting equal b-bit values in the
   packed words, corrected for chance collisions; pairs far below the threshold go no further.
4. The remaining pairs are confirmed on their full shingle sets, and the confirmed links are
   joined into components.

No pair leaves the task that compares it: a cluster returns only the links that connect its
documents, and documents already connected are not compared again. Large clusters are cut
into blocks, and every two blocks are compared in a task of their own.

A pair at a similarity of exactly 0.75 shares no band with a probability of about 2e-5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.llm.shingles import mixed, shingle_sets
from tidemark.operators.graph import connected_components
from tidemark.session import materialize

BANDS = 40
BAND_ROWS = 5
HASHES = BANDS * BAND_ROWS
BITS = 2
WORDS = -(-HASHES * BITS // 64)
# An estimate from 200 two-bit values has a standard error of 0.037 at 0.75.
ESTIMATE_MARGIN = 0.2
# Documents and bytes of text in a block; a task compares at most two blocks.
BLOCK_ROWS = 4000
BLOCK_BYTES = 16 << 20

_rng = np.random.default_rng(77)
FLIPS = _rng.integers(0, 2**32, (HASHES, 1), dtype=np.uint32)
FACTORS = _rng.integers(0, 2**32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)

SIGNATURE = "doc_id long, text_key long, n_shingles long, set_key binary, band_keys array<long>, low_bits array<long>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(low, ((values[at : at + 1024] ^ FLIPS) * FACTORS).min(axis=1), out=low)
    return low


def packed_low_bits(low: np.ndarray) -> np.ndarray:
    """The lowest ``BITS`` bits of each minimum, side by side in 64-bit words."""
    per_word = 64 // BITS
    padded = np.zeros(WORDS * per_word, dtype=np.uint64)
    padded[: len(low)] = low & np.uint32(2**BITS - 1)
    places = np.arange(per_word, dtype=np.uint64) * np.uint64(BITS)
    return np.bitwise_or.reduce(padded.reshape(WORDS, per_word) << places, axis=1)


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of full minima; the band's number is part of it."""
    bands = low.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for j in range(BAND_ROWS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, j])
    return key


def _sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, set_keys, keys, bits = [], [], [], []
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        for shingles in shingle_sets(texts, width):
            sizes.append(len(shingles))
            sums = (shingles.sum(dtype=np.uint64), mixed(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))
            set_keys.append(np.array([*sums, len(shingles)], dtype=np.uint64).tobytes())
            low = minima(shingles) if len(shingles) else None
            keys.append([] if low is None else band_keys(low).view(np.int64))
            bits.append([] if low is None else packed_low_bits(low).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(set_keys, pa.binary()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "set_key", "band_keys", "low_bits"],
        )


def estimated_similarity(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of a packed signature to others: equal b-bit values, corrected for chance."""
    differing = bits ^ others
    for shift in range(1, BITS):
        differing |= differing >> np.uint64(shift)
    lowest = np.uint64(sum(1 << i for i in range(0, 64, BITS)))
    equal = 1 - np.bitwise_count(differing & lowest).sum(axis=1) / HASHES
    return (equal - 0.5**BITS) / (1 - 0.5**BITS)


def connecting_links(
    sets: list[np.ndarray], bits: np.ndarray, block: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links that connect all sets which any chain of links connects.

    With sets of two blocks, only sets of different blocks are compared.
    """
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    known, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(known), dtype=bool)
    group, later = np.arange(len(sets)), np.arange(len(sets))
    two_blocks = block.min() != block.max()
    links = []
    for i in range(len(sets) - 1):
        rest = later[i + 1 :]
        rest = rest[group[rest] != group[i]]
        if two_blocks:
            rest = rest[block[rest] != block[i]]
        rest = rest[estimated_similarity(bits[i], bits[rest]) >= percent / 100 - ESTIMATE_MARGIN]
        if not len(rest):
            continue
        own = shingle[starts[i] : starts[i] + sizes[i]]
        held[own] = True
        if len(rest) < 20:
            both = np.array([held[shingle[starts[j] : starts[j] + sizes[j]]].sum() for j in rest])
        else:
            both = np.add.reduceat(held[shingle], starts, dtype=np.int64)[rest]
        held[own] = False
        linked = rest[100 * both >= percent * (sizes[i] + sizes[rest] - both)]
        _, first = np.unique(group[linked], return_index=True)
        links += [(i, int(j)) for j in linked[first]]
        group[np.isin(group, group[linked])] = group[i]
    return links


def _link(cluster: pa.Table, width: int, percent: int) -> pa.Table:
    """The connecting links of one cluster, or of two blocks of a large one."""
    ids, block = cluster.column("doc_id").to_pylist(), cluster.column("own").to_numpy()
    bits = np.array(cluster.column("low_bits").to_pylist(), dtype=np.int64).view(np.uint64)
    sets = list(shingle_sets(cluster.column("text").cast(pa.binary()).to_pylist(), width))
    links = connecting_links(sets, bits, block, percent)
    return pa.table({"src": pa.array([ids[i] for i, _ in links], pa.int64()),
                     "dst": pa.array([ids[j] for _, j in links], pa.int64())})


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The near-duplicate component of every document.

    ``docs`` holds ``doc_id`` (long) and ``text``; other columns are ignored. Two documents
    are linked when the intersection of their shingle sets holds at least ``percent`` per
    cent of the union. Returns ``doc_id, n_shingles, component_id`` (the smallest doc_id
    reachable by links) and ``kept`` (``doc_id = component_id``), one row per input row.

    NULL and blank texts have an empty set and link with nothing, not even each other.
    Repeated rows of one doc_id give repeated rows of the result; if their texts differ,
    the id links what any of them links. A NULL doc_id links with nothing and has a NULL
    component; it is kept. An empty table gives an empty result.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = known.withColumn("text_key", F.xxhash64("text"))
    signed = materialize(known.mapInArrow(lambda it: _sign(it, width), SIGNATURE))
    linkable = signed.filter("n_shingles > 0 and doc_id is not null")
    # One row stands for each set. An id whose rows have different texts can stand for several, or for some of them.
    row = F.struct("doc_id", "text_key", "band_keys", "low_bits")
    distinct_sets = materialize(linkable.groupBy("set_key").agg(F.min(row).alias("row")).select("set_key", "row.*"))
    classes = distinct_sets.select("set_key", F.col("doc_id").alias("first_id"))
    copies = linkable.select("doc_id", "set_key").join(classes, "set_key").select("doc_id", "first_id")
    copies = materialize(copies.filter("doc_id != first_id").distinct())

    spread = distinct_sets.select(F.explode("band_keys").alias("key"), "doc_id")
    shared = spread.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("_last"))
    members = materialize(
        spread.join(shared.filter("hub < _last").drop("_last"), "key").filter("hub < doc_id").select("hub", "doc_id").distinct()
    )
    clusters = connected_components(
        members.select(F.explode(F.array("hub", "doc_id")).alias("node")), members.toDF("src", "dst")
    ).toDF("doc_id", "cluster")
    held = (
        distinct_sets.select("doc_id", "text_key", "low_bits").join(clusters, "doc_id")
        .join(known.withColumn("bytes", F.octet_length("text")), ["doc_id", "text_key"])
    )
    held = materialize(held)
    blocks = held.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")
    )
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))))
    dealt = (
        held.join(blocks, "cluster")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.greatest("blocks", F.lit(1))).cast("int"))
        .withColumn("other", other)
        .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                "own", "doc_id", "low_bits", "text")
    )
    links = dealt.groupBy("cluster", "i", "j").applyInArrow(lambda t: _link(t, width, percent), "src long, dst long")
    edges = materialize(links.unionByName(copies.toDF("src", "dst")))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    labels = connected_components(nodes, edges).toDF("doc_id", "label")
    return signed.select("doc_id", "n_shingles").join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles",
        F.coalesce("label", "doc_id").alias("component_id"),
        F.coalesce(F.col("label") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_corpus(spark, source_dir, "documents"))
