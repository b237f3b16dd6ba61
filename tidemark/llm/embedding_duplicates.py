"""Near-duplicate embeddings by random-hyperplane hashing and exact cosine.

In each of ``TABLES`` tables a vector's bucket is the sign pattern of ``PLANES`` random
projections. Vectors that share a bucket are compared by exact cosine; the links give each
vector's count of linked vectors and, through connected components, its duplicate group.

Equal vectors are hashed once, with their number. A bucket's links are counted and reduced
to a spanning forest inside the task, so no pair leaves it; a pair that meets in several
tables counts in the first one only. Large buckets are split into pairs of blocks.

Two vectors at a cosine of exactly 0.95 miss each other in all tables with a probability of
about 3e-5; closer ones meet almost surely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.operators.graph import connected_components
from tidemark.session import materialize

TABLES = 32
PLANES = 12
# Buckets handled by one task at a time, and members of a bucket compared at once.
ZONE_BUCKETS = 64
BLOCK_ROWS = 2000

HASHED = "vec_id long, copies long, vector binary, buckets array<int>"
LINKED = "vec_id long, links long, near long"


def buckets_of(vectors: np.ndarray) -> np.ndarray:
    """The bucket of every vector (row) in every table (column)."""
    planes = np.random.default_rng([515, vectors.shape[1]]).standard_normal((vectors.shape[1], TABLES * PLANES))
    signs = (vectors @ planes > 0).reshape(len(vectors), TABLES, PLANES)
    return (signs << np.arange(PLANES)).sum(axis=2).astype(np.int32)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.array(v, dtype=np.float64) for v in batch.column(2).to_pylist()]
        buckets = [buckets_of(v[None, :])[0] for v in vectors] if len({len(v) for v in vectors}) > 1 else (
            list(buckets_of(np.stack(vectors))) if vectors else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([v.tobytes() for v in vectors], pa.binary()),
             pa.array(buckets, pa.list_(pa.int32()))],
            ["vec_id", "copies", "vector", "buckets"],
        )


def linked_pairs(vectors: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (a < b) of vectors whose cosine reaches the threshold."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= cosine - 1e-9, 1))
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    exact = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (lengths[a] * lengths[b]) >= cosine
    return a[exact], b[exact]


def forest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest index it reaches through the pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (a, b, label[a], label[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _link(zone: pa.Table, cosine: float) -> pa.Table:
    """Count and connect the links found in one zone of buckets of one table."""
    table = zone.column("table")[0].as_py()
    own_block = zone.column("i")[0].as_py() == zone.column("j")[0].as_py()
    ids, copies, own, bucket = (zone.column(c).to_numpy() for c in ("vec_id", "copies", "own", "bucket"))
    raw = zone.column("vector").to_pylist()
    earlier = np.array(zone.column("buckets").to_pylist(), dtype=np.int32)[:, :table]
    order = np.lexsort((ids, bucket))
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for members in np.split(order, cuts):
        if len(members) < 2:
            continue
        lengths = {len(raw[m]) for m in members}
        for length in lengths:
            rows = np.array([m for m in members if len(raw[m]) == length])
            a, b = linked_pairs(np.stack([np.frombuffer(raw[m]) for m in rows]), cosine)
            new = np.ones(len(a), dtype=bool)
            for t in range(table):
                new &= earlier[rows[a], t] != earlier[rows[b], t]
            if not own_block:
                new &= own[rows[a]] != own[rows[b]]
            a, b = a[new], b[new]
            if len(a):
                links = np.bincount(a, copies[rows[b]], len(rows)) + np.bincount(b, copies[rows[a]], len(rows))
                near = ids[rows[forest_labels(len(rows), a, b)]]
                hit = links > 0
                out.append((ids[rows[hit]], links[hit].astype(np.int64), near[hit]))
    columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("vec_id", "links", "near"), columns, strict=True)))


def embedding_duplicates(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links and duplicate group of every vector.

    ``embeddings`` has ``vec_id`` (long) and ``embedding`` (array of numbers); other columns
    are ignored. Returns ``vec_id, n_links`` (other vectors linked directly), ``component_id``
    (the smallest vec_id reachable) and ``kept``, one row per input row.

    A vector that is NULL, empty, all zero or holds NULL or non-finite values links with
    nothing, and so does one with a NULL id. Vectors of different lengths never link.
    Repeated rows are vectors of their own that link with each other. An empty table gives
    an empty result.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    classes = materialize(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    hashed = materialize(classes.select("first_id", "copies", "embedding").mapInArrow(_hash, HASHED))
    spread = hashed.select("*", F.posexplode("buckets").alias("table", "bucket"))
    large = spread.groupBy("table", "bucket").count().filter(F.col("count") > BLOCK_ROWS)
    dealt = (
        spread.join(large, ["table", "bucket"], "left")
        .withColumn("blocks", F.ceil(F.coalesce("count", F.lit(1)) / BLOCK_ROWS).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("zone", F.when(F.col("blocks") > 1, -1 - F.col("bucket")).otherwise(
            F.floor(F.col("bucket") / ZONE_BUCKETS)))
        .select("table", "zone", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                "own", "bucket", "vec_id", "copies", "vector", "buckets")
    )
    found = materialize(
        dealt.groupBy("table", "zone", "i", "j").applyInArrow(lambda zone: _link(zone, cosine), LINKED)
    )
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    edges = found.filter("vec_id != near").select(F.col("vec_id").alias("src"), F.col("near").alias("dst"))
    labels = connected_components(hashed.select(F.col("vec_id").alias("node")), edges)
    groups = (
        classes.join(labels.toDF("first_id", "label"), "first_id")
        .join(counts.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
        .select("embedding", "label", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    linked = usable.join(groups, "embedding").select("vec_id", "n_links", F.col("label").alias("component_id"))
    usable_row = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    alone = rows.filter(~usable_row).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links at a cosine of 0.95 or more over the whole ``embeddings`` table."""
    return embedding_duplicates(read_corpus(spark, source_dir, "embeddings"))
