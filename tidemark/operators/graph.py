"""Connected components of an undirected graph held as DataFrames.

Every node starts with its own label. In each round a node takes the smallest label
among its neighbours' labels and its label's own label, and the node that lends a
label is offered the neighbours' labels too, so whole groups move at once and the
number of rounds grows with the logarithm of a component's size. Labels only move to
smaller nodes of the same component, so the fixed point labels every node with its
component's smallest node.

A round is a few joins and one aggregate spread over the cluster. Its labels are
checkpointed to the shared folder, which keeps the plan small and lets a run survive
lost executors; only the answer to "did a label change" reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``src`` and ``dst``
    (direction ignored; edges to unknown nodes and self loops are dropped).
    Returns ``node, label``.
    """
    known = materialize(nodes.select("node").distinct())
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = materialize(
        both.filter(F.col("src") != F.col("dst"))
        .distinct()
        .join(known.withColumnRenamed("node", "src"), "src", "left_semi")
        .join(known.withColumnRenamed("node", "dst"), "dst", "left_semi")
    )
    linked = links.select(F.col("src").alias("node")).distinct()
    labels = materialize(linked.select("node", F.col("node").alias("label"), F.lit(True).alias("moved")))
    while not labels.filter("moved").isEmpty():
        current = labels.select("node", "label")
        across = links.join(current.toDF("src", "offer"), "src").join(current.toDF("dst", "held"), "dst")
        hops = current.join(current.toDF("label", "hop"), "label").select("node", F.col("hop").alias("label"))
        offers = (
            across.select(F.explode(F.array("dst", "held")).alias("node"), F.col("offer").alias("label"))
            .unionByName(hops)
            .select("node", "label", F.lit(None).cast(current.schema["label"].dataType).alias("old"))
            .unionByName(current.withColumn("old", F.col("label")))
        )
        labels = materialize(
            offers.groupBy("node")
            .agg(F.min("label").alias("label"), F.max("old").alias("old"))
            .select("node", "label", (F.col("label") != F.col("old")).alias("moved"))
        )
    return known.join(labels.select("node", "label"), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )
