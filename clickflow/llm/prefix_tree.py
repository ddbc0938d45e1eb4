"""The tree of shared beginnings of conversations.

A node is a distinct sequence of first turns.  Training on it once instead of
once per conversation saves its tokens, so each node reports how many
conversations share it and what that saves below it.

1. Turns become short keys and conversations paths of keys; equal
   conversations become one path with a count.
2. The paths are sorted and cut into shards of neighbours.  A shard numbers its
   turns densely and packs them into a double-array trie: the child of node
   ``s`` by turn ``c`` lies at ``BASE[s] + c``, where ``CHECK`` names ``s``.
   Walking the paths through the arrays gives the nodes.
3. Only nodes on the border of two shards lie in several of them.  A shard
   knows the paths next to its own, and leaves what an earlier shard has
   counted, so the parts of such a node simply add up.

However many conversations begin alike, their paths spread over shards.

Defined results: a null role or text is empty; turns go by number, nulls first,
then by key; a conversation without turns belongs to the root alone; one
without an id is one conversation, never the smallest member unless alone, and
not among the ends; an empty table gives no nodes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.common import saved

#: A key is the MD5 of a turn's role and text, and the bytes of its text as a 32-bit number.
KEY = 20
SHARD_BYTES = 4 << 20
#: Members that end at one node are gathered by ranges of so many ids.
IDS = 1 << 14
#: Stands for a missing id, which comes last.
LAST_ID = (1 << 63) - 1

NODES = (
    "shared boolean, node binary, parent binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class DoubleArray:
    """A trie in two arrays; codes count from 1, and the root is node 0."""

    def __init__(self, size: int):
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[0] = 0
        self.free = 1  # no cell before this one is free

    def _room(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def add(self, node: int, codes: np.ndarray) -> None:
        """Give ``node`` a child for each of the ascending ``codes``, at the first base where all fit."""
        offsets, start, window = codes - codes[0], self.free, 16
        while True:
            self._room(start + window + int(offsets[-1]) + 1)
            places = np.flatnonzero(self.check[start : start + window] < 0) + start
            fits = places[(self.check[places[:, None] + offsets] < 0).all(axis=1)]
            if len(fits):
                break
            start, window = start + window, min(2 * window, 1024)
        self.base[node] = fits[0] - codes[0]
        self.check[fits[0] + offsets] = node
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``codes``."""
        found = self.base[nodes] + codes
        if not (self.check[found] == nodes).all():
            raise KeyError("a path leaves the trie")
        return found


def common_turns(a: bytes, b: bytes) -> int:
    """Turns that two paths begin with alike."""
    n = min(len(a), len(b)) // KEY
    return next((k for k in range(n) if a[k * KEY : (k + 1) * KEY] != b[k * KEY : (k + 1) * KEY]), n)


def prefix_hashes(path: bytes, depth: int) -> list[bytes]:
    """A hash of the first 0 to ``depth`` turns of a path."""
    whole, out = hashlib.md5(), []
    for k in range(depth + 1):
        out.append(whole.digest())
        whole.update(path[k * KEY : (k + 1) * KEY])
    return out


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of a shard's ``path, n, first_id, ends``; a row with ``side`` -1 or 1 is the path before or after the shard."""
    beside = dict(zip(rows["side"], rows["path"], strict=True))
    rows = rows[rows["side"] == 0].sort_values("path", ignore_index=True)
    paths, n, first_id, ends = (rows[c].to_numpy() for c in ("path", "n", "first_id", "ends"))
    lengths = np.array([len(p) // KEY for p in paths])
    # nodes up to these depths on the first and last path lie in the shards beside this one too
    before = common_turns(beside[-1], paths[0]) if -1 in beside else -1
    after = common_turns(paths[-1], beside[1]) if 1 in beside else -1

    # turns are numbered from the top level down, so that the children of a node have near numbers
    place, level = np.repeat(np.arange(len(paths)), lengths), np.concatenate([np.arange(k) for k in lengths])
    keys = np.array([p[k : k + KEY] for p in paths for k in range(0, len(p), KEY)], object)
    order = np.lexsort((place, level))
    codes = np.empty(len(keys), np.int64)
    codes[order] = pd.factorize(keys[order])[0] + 1
    start = np.cumsum(lengths) - lengths

    trie = DoubleArray(len(keys) + 2)
    number = {0: 0}  # cell of the arrays -> node
    levels = [{"parent": np.array([-1]), "n": np.array([n.sum()]), "first_id": np.array([first_id.min()]), "size": np.array([0]), "lead": np.array([0])}]
    active, at, total = np.flatnonzero(lengths > 0), np.zeros(len(paths), np.int64), 1
    while len(active):
        depth = len(levels)
        parents, taken = at[active], codes[start[active] + depth - 1]
        new = np.concatenate([[True], (parents[1:] != parents[:-1]) | (taken[1:] != taken[:-1])])
        lead = np.flatnonzero(new)  # sorted paths: the first one of each child
        edge = np.flatnonzero(np.concatenate([[True], parents[lead][1:] != parents[lead][:-1]]))
        for children in np.split(lead, edge[1:]):
            trie.add(int(parents[children[0]]), np.sort(taken[children]))
        at[active] = trie.step(parents, taken)
        levels.append(
            {
                "parent": np.array([number[c] for c in parents[lead]]),
                "n": np.add.reduceat(n[active], lead),
                "first_id": np.minimum.reduceat(first_id[active], lead),
                "size": np.array([int.from_bytes(keys[k][-4:], "big") for k in start[active[lead]] + depth - 1]),
                "lead": active[lead],
            }
        )
        number = dict(zip(at[active[lead]].tolist(), range(total, total + len(lead)), strict=True))
        total += len(lead)
        active = active[lengths[active] > depth]

    nodes = pd.DataFrame({c: np.concatenate([x[c] for x in levels]) for c in levels[0]})
    depths = np.repeat(np.arange(len(levels)), [len(x["n"]) for x in levels])
    tops = np.cumsum([0, *(len(x["n"]) for x in levels)])
    # the first node of a level is on the first path if that is so long, and the last node on the last one
    counted, shared, hashes = np.zeros(total, bool), np.zeros(total, bool), np.full(total, None, object)
    for path, depth, pick in ((paths[0], before, lambda k: tops[k]), (paths[-1], after, lambda k: tops[k + 1] - 1)):
        for k, value in enumerate(prefix_hashes(path, depth) if depth >= 0 else []):
            shared[pick(k)], hashes[pick(k)] = True, value
            counted[pick(k)] |= path is paths[0] and k <= before
    parent = nodes["parent"].to_numpy()
    children = np.zeros(total, np.int64)
    np.add.at(children, parent[1:], 1)
    leaves = (children == 0).astype(np.int64)
    if after == lengths[-1]:  # the next shard goes on where the last path ends
        leaves[tops[after + 1] - 1] = 0
    children -= np.bincount(parent[1:][counted[1:]], minlength=total)
    saved_tokens = (nodes["n"].to_numpy() - ~counted) * nodes["size"].to_numpy()
    for a, b in zip(tops[-2:0:-1], tops[:1:-1], strict=True):
        for values in (leaves, saved_tokens):
            np.add.at(values, parent[a:b], values[a:b])
    lead = nodes["lead"].to_numpy()
    above_shared = np.append(shared, False)[parent]  # the root has nothing above it
    above_id = pd.array(nodes["first_id"].to_numpy()[parent], "Int64")
    above_id[0] = pd.NA
    return pd.DataFrame(
        {
            "shared": shared,
            "node": hashes,
            "parent": np.where(above_shared, np.append(hashes, None)[parent], None),
            "conv_id": nodes["first_id"],
            "depth": depths,
            "parent_conv_id": above_id,
            "n_convs": nodes["n"],
            "n_children": children,
            "n_leaves": leaves,
            "saved_tokens": saved_tokens,
            "ends_sha256": np.where(lengths[lead] == depths, ends[lead], None),
        }
    )


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: the keys of a conversation's turns one after another."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    keys = turns.select("conv_id", F.struct("turn", key.alias("key")).alias("turn"))
    if conversations is not None:
        keys = keys.unionByName(conversations.select("conv_id", F.lit(None).cast(keys.schema["turn"].dataType).alias("turn")))
    return keys.groupBy("conv_id").agg(F.unhex(F.array_join(F.sort_array(F.collect_list("turn")).key, "")).alias("path"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``conv_id, turn, role, text``.

    ``conversations`` may name further conversations, which have no turns.

    Returns ``conv_id`` (the smallest member), ``depth, parent_conv_id, n_convs,
    n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens``
    (over the subtree, the bytes of each node's last text times its members but
    one) and ``ends_sha256``, a checksum of the members that end at the node.
    """
    by_range = turn_paths(turns, conversations).groupBy("path", F.floor(F.col("conv_id") / IDS).alias("range"))
    parts = by_range.agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first_id"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    named = F.sort_array(F.collect_list(F.when(F.col("ids") != "", F.struct("range", "ids"))))
    paths = parts.groupBy("path").agg(
        F.sum("n").alias("n"), F.coalesce(F.min("first_id"), F.lit(LAST_ID)).alias("first_id"), F.sha2(F.array_join(named.ids, ","), 256).alias("ends")
    )
    paths = saved(paths)
    total = paths.agg(F.sum(F.octet_length("path") + KEY)).first()[0] or 0
    # kept, as another sample would cut the shards elsewhere
    paths = saved(paths.repartitionByRange(-(-total // SHARD_BYTES) or 1, "path").withColumn("shard", F.spark_partition_id()))
    order = Window.orderBy("shard")  # one row per shard
    edges = paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    beside = edges.select("shard", F.expr("stack(2, -1, before, 1, after) as (side, path)")).where("path is not null")
    rows = paths.withColumn("side", F.lit(0)).unionByName(beside, allowMissingColumns=True)
    nodes = saved(rows.groupBy("shard").applyInPandas(shard_nodes, NODES))

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = nodes.where("shared").groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in sums],
        F.max("ends_sha256").alias("ends_sha256"),
    )
    merged = saved(merged)
    columns = ["parent", "conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    below = nodes.where("not shared").select(columns).unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above_id"))
    joined = below.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above_id")).select(columns)
    found = below.where("parent is null").unionByName(joined)
    return found.select(
        *[F.nullif(c, F.lit(LAST_ID)).alias(c) if c.endswith("conv_id") else F.col(c) for c in columns[1:-1]],
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
