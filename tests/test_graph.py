"""Connected components and PageRank against brute-force versions."""

import numpy as np

from clickflow.operators.graph import connected_components, pagerank


def test_connected_components(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a")]
    df = spark.createDataFrame(edges, "src string, dst string")
    nodes = spark.createDataFrame([("g",), ("a",)], "node string")
    got = {r["node"]: r["component"] for r in connected_components(df, nodes).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "g": "g"}


def test_pagerank_fixed_point(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("c", "c", 1), ("b", "d", 1)]
    got = {r["node"]: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src string, dst string, w long")).collect()}
    names = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                contrib += r[i] * w[i] / out[i]
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    for name in names:
        assert abs(got[name] - r[idx[name]]) < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_connected_components_long_chain(spark):
    n = 200
    names = ["n%04d" % i for i in range(n)]
    chain = [(names[i + 1], names[i]) for i in range(n - 1)] + [("x1", "x2")]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "src string, dst string")).collect()}
    assert all(got[x] == "n0000" for x in names)
    assert got["x1"] == got["x2"] == "x1"
