"""Connected components against a union-find on random graphs."""

import random

from pyspark.sql import functions as F

from footfall.operators.graph import connected_components


def _union_find(n, edges):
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
    return {i: find(i) for i in range(n)}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    n = 300
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(260)] + [(i, i + 1) for i in range(100, 160)]
    df = spark.createDataFrame(edges, "u long, v long")
    nodes = spark.range(n).select(F.col("id").alias("node"))
    got = {r.node: (r.component, r.size) for r in connected_components(df, nodes).collect()}
    roots = _union_find(n, edges)
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {i: (roots[i], sizes[roots[i]]) for i in range(n)}


def test_string_nodes(spark):
    df = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y")], "u string, v string")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "x": ("x", 2), "y": ("x", 2)}
