"""Connected components against a plain union-find, including long chains."""

import random

from geoweft.operators.graph import component_labels, connected_components


def _expected(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def test_labels_match_union_find(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1150)]
    star = [(2000, i) for i in range(2001, 2300)]
    noise = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges = [e for e in chain + star + noise if e[0] != e[1]]
    df = spark.createDataFrame(edges + [(7, 7), (None, 3)], "a long, b long")
    assert {r.node: r.component_id for r in component_labels(df, "a", "b").collect()} == _expected(edges)


def test_no_edges_and_lone_members(spark):
    assert component_labels(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
    rows = spark.createDataFrame([("x", 1), ("y", 2), ("y", 3)], "g string, n long")
    assert {tuple(r) for r in connected_components(rows, "g", "n").collect()} == {(1, 1), (2, 2), (3, 2)}
