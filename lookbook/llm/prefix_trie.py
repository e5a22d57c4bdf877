"""The prefix tree of conversations, with totals of every subtree.

Conversations that begin with the same turns share a path from the root. A node
is named by the smallest conversation that passes through it and by its depth,
so each conversation names a stretch at the end of its own path, and the paths
of these conversations tell every node's ancestors.

Subtree totals come from a centroid decomposition. In each component of the
tree, the centroid is the deepest node with more than half of the component
below it. Its own total there is final; it is added to the nodes between the
centroid and the component's top. Then the centroid is taken out, and what is
left of the component falls into parts of half its size at most. So the number
of levels grows with the logarithm of the number of nodes, however deep the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookbook.operators.ordered import running_totals
from lookbook.sources.storage import materialize, materialize_counted

NODE_KEY = ["depth", "key1", "key2"]
# Ids of this many consecutive numbers are joined to one text at once.
IDS_TOGETHER = 1 << 16


def prefix_keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(conv_id, depth, key1, key2, before1, before2, n_bytes)``: a 128-bit key of every prefix of every conversation.

    Each turn adds a hash of its place, role and text to the key, so a long conversation needs no single
    task. ``before`` is the key of the prefix without its last turn. Depth 0 has no turns and key 0.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    contents = turns.select(
        "conv_id",
        "turn",
        F.xxhash64(F.lit(1), *said).alias("said1"),
        F.xxhash64(F.lit(2), *said).alias("said2"),
        F.octet_length(said[1]).cast("long").alias("n_bytes"),
        F.lit(1).cast("long").alias("one"),
    ).where("conv_id is not null")
    placed = running_totals(contents, ["conv_id"], ["turn", "said1", "said2"], sums=["one"])
    keyed = placed.select(
        "conv_id",
        F.col("running_one").alias("depth"),
        *[F.xxhash64(F.lit(i), "running_one", "said1", "said2").alias(f"key{i}") for i in (1, 2)],
        "n_bytes",
    )
    chained = running_totals(keyed, ["conv_id"], ["depth"], xors=["key1", "key2"])
    none = F.lit(0).cast("long")
    root = conversations.select("conv_id").where("conv_id is not null").distinct().select(
        "conv_id", *[none.alias(c) for c in ("depth", "key1", "key2", "before1", "before2", "n_bytes")]
    )
    return root.unionByName(
        chained.select(
            "conv_id",
            "depth",
            *[F.col(f"running_key{i}").alias(f"key{i}") for i in (1, 2)],
            *[F.col(f"running_key{i}").bitwiseXOR(F.col(f"key{i}")).alias(f"before{i}") for i in (1, 2)],
            "n_bytes",
        )
    )


def _digest_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's joined ids, which arrive in order, perhaps over several batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in batch[[*NODE_KEY, "ids"]].itertuples(index=False):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE_KEY, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE_KEY, "ends_sha256"])


def ending_digests(prefixes: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    A digest needs its ids one after the other. They travel as texts of up to ``IDS_TOGETHER`` ids, and a task reads them as a stream.
    """
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*NODE_KEY), "depth").alias("end")).select("conv_id", "end.*")
    group = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("group")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    joined = last.groupBy(*NODE_KEY, group).agg(ids.alias("ids"))
    ordered = joined.repartition(*NODE_KEY).sortWithinPartitions(*NODE_KEY, "group")
    return ordered.mapInPandas(_digest_batches, "depth long, key1 long, key2 long, ends_sha256 string")


def _representative_paths(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(path, depth, conv_id, parent_conv_id)``: the nodes on the path of every conversation that names some node."""
    named = prefixes.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi")
    found = named.select(F.col("conv_id").alias("path"), *NODE_KEY).join(nodes.select("conv_id", *NODE_KEY), NODE_KEY)
    steps = materialize(found.select("path", "depth", "conv_id"), "steps")
    above = steps.select("path", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return materialize(steps.join(above, ["path", "depth"], "left"), "paths")


def _subtree_sizes(paths: DataFrame) -> DataFrame:
    """Number of nodes in each subtree: every path adds the nodes that it names there."""
    own = paths.where("path = conv_id").groupBy("path").agg(F.count(F.lit(1)).alias("own"), F.max("depth").alias("end"))
    below = F.least("own", F.col("end") - F.col("depth") + 1)
    return paths.join(own, "path").groupBy("conv_id", "depth").agg(F.sum(below).alias("size"))


def subtree_totals(paths: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """``(conv_id, depth)`` and the total of each of ``columns`` over the node's subtree, itself included.

    ``values`` has one row for each node of ``paths`` with its own values.
    """
    top = paths.where("depth = 0").agg(F.min("conv_id")).first()[0]
    above = [F.lit(0).cast("long").alias(f"below_{c}") for c in columns]
    parts = values.join(_subtree_sizes(paths), ["conv_id", "depth"]).select(
        "conv_id", "depth", F.lit(top).cast("long").alias("top"), F.lit(0).cast("long").alias("top_depth"), "size", *columns, *above
    )
    parts, left = materialize_counted(parts, "components")
    finished = []
    while left:
        tops = parts.where("conv_id = top and depth = top_depth").select("top", "top_depth", F.col("size").alias("whole"))
        heavy = parts.join(tops, ["top", "top_depth"]).where("2 * size > whole")
        centroids = heavy.groupBy("top", "top_depth").agg(F.max_by(F.struct("conv_id", "depth"), "depth").alias("c"))
        centroids = centroids.select("top", "top_depth", F.col("c.conv_id").alias("centre"), F.col("c.depth").alias("centre_depth"))

        # The node on each path just below the centroid's depth tells whether the path runs through the centroid.
        step = paths.select(
            F.col("path").alias("conv_id"), (F.col("depth") - 1).alias("centre_depth"), F.col("conv_id").alias("child"), "parent_conv_id"
        )
        below = (F.col("depth") > F.col("centre_depth")) & (F.col("parent_conv_id") == F.col("centre"))
        split = parts.join(centroids, ["top", "top_depth"]).join(step, ["conv_id", "centre_depth"], "left")
        is_centre = (F.col("conv_id") == F.col("centre")) & (F.col("depth") == F.col("centre_depth"))
        split = materialize(
            split.withColumns({"below": F.coalesce(below, F.lit(False)), "is_centre": is_centre}).drop("parent_conv_id"), "split"
        )
        totals = split.where("below or is_centre").groupBy("centre", "centre_depth", "top_depth").agg(
            F.count(F.lit(1)).alias("size"),
            *[F.sum(c).alias(c) for c in columns],
            *[F.sum(F.when(F.col("is_centre"), F.col(f"below_{c}"))).alias(f"below_{c}") for c in columns],
        )
        totals = materialize(totals, "totals")
        # Nodes cut off at earlier levels are in the centroid's sum but not in its component.
        finished.append(
            totals.select(
                F.col("centre").alias("conv_id"),
                F.col("centre_depth").alias("depth"),
                *[(F.col(c) + F.col(f"below_{c}")).alias(c) for c in columns],
            )
        )
        upward = totals.join(paths.select("path", "depth", "conv_id"), F.col("path") == F.col("centre"))
        upward = upward.where("depth < centre_depth and depth >= top_depth").select(
            "conv_id", "depth", F.col("size").alias("cut"), *[F.col(c).alias(f"cut_{c}") for c in columns]
        )
        rest = split.where("not is_centre").join(upward, ["conv_id", "depth"], "left")
        parts, left = materialize_counted(
            rest.select(
                "conv_id",
                "depth",
                F.when(F.col("below"), F.col("child")).otherwise(F.col("top")).alias("top"),
                F.when(F.col("below"), F.col("centre_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
                (F.col("size") - F.coalesce("cut", F.lit(0))).alias("size"),
                *columns,
                *[(F.col(f"below_{c}") + F.coalesce(f"cut_{c}", F.lit(0))).alias(f"below_{c}") for c in columns],
            ),
            "components",
        )
    return reduce(DataFrame.unionByName, finished)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn`` with null first; those with the same number are put in an order of their
    contents. Null roles and texts count as empty, and rows without a conversation are passed over.
    ``conversations`` (conv_id) names all conversations if some have no turns. Repeated conversations are members
    like any others. Without conversations there are no nodes, not even a root.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (bytes of last turns in the
    subtree that sharing saves) and ``ends_sha256`` (digest of the ids of the members that end here).
    """
    prefixes = materialize(prefix_keys(turns, turns if conversations is None else conversations), "prefixes")
    nodes = prefixes.groupBy(*NODE_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.any_value("n_bytes").alias("n_bytes")
    )
    nodes, n_nodes = materialize_counted(nodes, "nodes")
    paths = _representative_paths(prefixes, nodes)
    parents = paths.where("path = conv_id").select("conv_id", "depth", "parent_conv_id")
    children = parents.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    known = nodes.join(parents, ["conv_id", "depth"]).join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
    known = materialize(known.join(ending_digests(prefixes), NODE_KEY, "left"), "nodes")
    own = known.select(
        "conv_id",
        "depth",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    if not n_nodes:
        return known.join(own, ["conv_id", "depth"]).select(*columns)
    totals = subtree_totals(paths, own, ["n_leaves", "saved_tokens"])
    digest = F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")
    return known.join(totals, ["conv_id", "depth"]).select(*columns[:-1], digest)
