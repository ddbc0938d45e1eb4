"""Iterative graph algorithms on DataFrames: connected components by
minimum-label propagation and weighted PageRank by power iteration.

Each round is a join of edges with the current labels or ranks followed by
an aggregate; one small action per round decides convergence.  Every round is
written with ``checkpoint()`` to the shared folder that the session names, so
plans stay short, a lost executor costs one round, and nothing stays cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``node, component`` where component is the smallest node of its component.

    ``edges`` has string columns ``src, dst`` (undirected); ``nodes`` adds
    isolated nodes.  Labels only decrease, so the loop always ends, when a
    round changes none.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    both = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    sym = _cut(e.select(both.alias("e")).select("e.src", "e.dst").distinct())
    all_nodes = sym.select(F.col("src").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    labels = _cut(all_nodes.distinct().withColumn("component", F.col("node")))
    while True:
        offers = sym.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), F.col("component").alias("offer")
        )
        best = offers.groupBy("node").agg(F.min("offer").alias("offer"))
        hopped = labels.join(best, "node", "left").select(
            "node",
            F.least("component", F.coalesce("offer", F.col("component"))).alias("component"),
            F.col("component").alias("__old"),
        )
        # Pointer jumping: a node also takes its label's label, which is in
        # the same component and no larger; long chains then need about
        # log2(length) rounds instead of their length.
        label_of_label = labels.select(F.col("node").alias("component"), F.col("component").alias("__jump"))
        new = hopped.join(label_of_label, "component", "left").select(
            "node", F.least("component", F.coalesce("__jump", F.col("component"))).alias("component"), "__old"
        )
        new = _cut(new)
        labels = new.drop("__old")
        if new.where(F.col("component") != F.col("__old")).isEmpty():
            return labels


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
    max_rounds: int = 1000,
) -> DataFrame:
    """Weighted PageRank of ``src, dst, w`` edges: ``node, rank`` summing to 1.

    rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/out(u) + dangling/N).  The
    update is a contraction with factor d in the L1 norm, so once a round
    changes the ranks by at most ``tol`` in total, every rank is within
    ``tol * d / (1 - d)`` of the fixed point.
    """
    edges = e = _cut(edges.groupBy("src", "dst").agg(F.sum("w").alias("w")))
    out = e.groupBy("src").agg(F.sum("w").alias("out"))
    e = _cut(e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = _cut(
        nodes.join(out.withColumnRenamed("src", "node"), "node", "left").select("node", F.col("out").isNull().alias("dangling"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    dangling = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        contrib = (
            e.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib, "node", "left").select(
            "node",
            "dangling",
            (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("__old"),
        )
        new = _cut(new)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("__old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = new.drop("__old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] <= tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge to {tol} in {max_rounds} rounds")
    return ranks.select("node", "rank")
