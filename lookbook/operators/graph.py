"""Connected components of a graph given as a table of edges.

Every round rewires each edge to the smallest neighbour of its two ends,
first towards larger neighbours and then towards smaller ones (the
alternating star contraction of Kiveris et al., 2014). Paths shorten by a
constant factor each round, so long chains need few rounds, and the number
of edges never grows. Minima are aggregated map-side, and they are joined
back from a stored copy, so adaptive execution can split a hub's edges over
several tasks. Only a row count and a checksum of the edges reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lookbook.sources.storage import fresh_dir, materialize


def _store_edges(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Write the distinct (hi, lo) edges; return the copy with a fingerprint of its rows."""
    spark, seen = edges.sparkSession, Observation()
    path = fresh_dir(spark, "edges")
    checksum = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    rows = edges.where("hi <> lo").distinct()
    rows.observe(seen, F.count(F.lit(1)).alias("n"), checksum.alias("sum")).write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path), (seen.get["n"], seen.get["sum"])


def components_of_edges(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node of the component. Node values can have
    any type that Spark orders. Edges with a null end and self-loops are ignored.
    """
    hi, lo = F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    valid = F.col(a).isNotNull() & F.col(b).isNotNull()
    stars, mark = _store_edges(edges.where(valid).select(hi, lo))
    while mark[0]:
        smaller = stars.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        smaller = materialize(smaller, "minima")
        # Larger neighbours of a node move to its smallest neighbour.
        moved = stars.join(smaller, F.col("lo") == F.col("node"), "left").select(
            "hi", F.coalesce("least", "lo").alias("lo")
        )
        moved = materialize(moved.distinct(), "edges")
        # Then its smaller neighbours do.
        least = materialize(moved.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least")), "minima")
        linked = moved.join(least, F.col("hi") == F.col("node")).where("lo <> least").select(
            F.col("lo").alias("hi"), F.col("least").alias("lo")
        )
        stars, after = _store_edges(least.select(F.col("node").alias("hi"), F.col("least").alias("lo")).union(linked))
        if after == mark:
            break
        mark = after
    roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "id", group: str = "group") -> DataFrame:
    """Return ``(node, cluster)``: nodes that share a group are linked, and a cluster is named by its smallest node.

    ``nodes`` lists every node once; ``memberships`` holds ``(node, group)``
    rows. Each member is linked to its group's smallest member, so a group
    adds as many edges as it has members. Nodes without a shared group form
    their own cluster.
    """
    members = materialize(memberships.select(node, group).dropna().distinct(), "members")
    first = materialize(members.groupBy(group).agg(F.min(node).alias("first")), "members")
    found = components_of_edges(members.join(first, group), node, "first").withColumnRenamed("node", node)
    return nodes.select(node).join(found, node, "left").select(
        node, F.coalesce("component", node).alias("cluster")
    )


def with_component_size(labels: DataFrame, cluster: str = "cluster") -> DataFrame:
    sizes = labels.groupBy(cluster).agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, cluster)
