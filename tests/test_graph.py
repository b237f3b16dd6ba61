"""Connected components agree with a union-find on random graphs and long chains."""

from __future__ import annotations

import random

from tidemark.operators.graph import connected_components


def union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in range(n):
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def run(spark, n, edges):
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    links = spark.createDataFrame(edges or [(0, 0)], "src long, dst long")
    return {r["node"]: r["label"] for r in connected_components(nodes, links).collect()}


def test_random_graph(spark):
    rnd = random.Random(3)
    n = 120
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(90)]
    assert run(spark, n, edges) == union_find(n, edges)


def test_chain_and_isolated_nodes(spark):
    edges = [(i + 1, i) for i in range(30)]
    got = run(spark, 35, edges)
    assert all(got[i] == 0 for i in range(31)) and all(got[i] == i for i in range(31, 35))
