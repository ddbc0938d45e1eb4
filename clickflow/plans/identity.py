"""Identity clusters: accounts linked through shared device identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.graph import connected_components
from clickflow.operators.records import mapped_records, non_empty
from clickflow.session import ensure_checkpoint_dir
from clickflow.sources import raw_log_lines

# Device identifier keys, each its own namespace in the graph.
DEVICE_KEYS = ("guid", "imei", "idfa")


def identity_clusters_of(raw: DataFrame) -> DataFrame:
    df = mapped_records(raw)
    m = F.col("map_col")
    node_list = F.array_compact(
        F.array(
            F.when(F.col("user_id").isNotNull(), F.concat(F.lit("u:"), F.col("user_id").cast("string"))),
            *[F.concat(F.lit(k + ":"), non_empty(m[k])) for k in DEVICE_KEYS],
        )
    )
    # One row per distinct identifier combination: the heavy account with
    # one device collapses to one row before any graph work.
    # Written to the checkpoint folder: the edges and the node list both
    # read it, and the iterations that follow start from a short lineage.
    ensure_checkpoint_dir(raw.sparkSession)
    combos = df.select(node_list.alias("nodes")).where(F.size("nodes") > 0).distinct().checkpoint(eager=True)
    edges = combos.select(
        F.col("nodes")[0].alias("src"), F.explode(F.slice(F.col("nodes"), F.lit(2), F.size("nodes"))).alias("dst")
    )
    nodes = combos.select(F.explode("nodes").alias("node")).where(F.col("node").startswith("u:")).distinct()
    comp = connected_components(edges, nodes)
    users = comp.where(F.col("node").startswith("u:")).select(
        F.substring("node", 3, 20).cast("int").alias("user_id"), "component"
    )
    summary = users.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"), F.count(F.lit(1)).cast("int").alias("n_users")
    )
    return users.join(summary, "component").select("user_id", "cluster_id", "n_users")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the smallest user of its device-linked cluster and the cluster size."""
    return identity_clusters_of(raw_log_lines(spark, data_dir))
