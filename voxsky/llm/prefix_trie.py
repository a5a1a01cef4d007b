"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share the nodes of those turns, which
shows how much a model's prompt cache or a trainer that shares prefixes can save.

Conversations are sorted by their turns over all partitions.  Each task takes them
in shards of a bounded number of turns, and builds a ternary search tree of each.
Nodes that lie inside a shard are final.  Those on the way to its first or last
conversation may go on in the next shard; one pass over these few merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxsky.llm.common import saved

SHARD_TURNS = 100_000

NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_PART = f"{NODE}, shard bigint, item int, parent_item int, turn binary, chars bigint, ends string"
_MERGED = f"{NODE}, parts array<struct<shard:bigint,item:int>>"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """A row per conversation: ``conv_id`` and its ``turns`` in order, each as a 128-bit digest of role and text, and the text's code points."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256), 1, 32))
    hashed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).cast("bigint").alias("chars")).alias("t")
    )
    paths = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return paths.select("conv_id", F.col("t.digest").alias("turns"), F.col("t.chars").alias("chars"))


@dataclass
class _Tree:
    """Ternary search tree: ``low`` and ``high`` lead to other turns at the same depth, ``down`` to the next depth."""

    turn: list[int] = field(default_factory=lambda: [-1])
    low: list[int] = field(default_factory=lambda: [0])
    high: list[int] = field(default_factory=lambda: [0])
    down: list[int] = field(default_factory=lambda: [0])

    def _new(self, turn: int) -> int:
        self.turn.append(turn)
        for links in (self.low, self.high, self.down):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, path: tuple[int, ...]) -> list[int]:
        """The nodes from the root to the end of ``path``, made where absent."""
        way = [0]
        for turn in path:
            links, above = self.down, way[-1]
            while (node := links[above]) and self.turn[node] != turn:
                links, above = (self.low if turn < self.turn[node] else self.high), node
            if not node:
                node = links[above] = self._new(turn)
            way.append(node)
        return way

    def children(self, node: int) -> list[int]:
        """The next turns after ``node``, in ascending order."""
        found, waiting, at = [], [], self.down[node]
        while waiting or at:
            while at:
                waiting.append(at)
                at = self.low[at]
            at = waiting.pop()
            found.append(at)
            at = self.high[at]
        return found


def _medians_first(n: int) -> Iterator[int]:
    """The numbers below ``n``: the middle one, then the middle of each half, and so on, which keeps a search tree balanced."""
    waiting = [(0, n)]
    for low, high in waiting:
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


def _shard_nodes(shard: int, rows: list[tuple[int, list[bytes], list[int]]]) -> list[dict[str, Any]]:
    """Nodes of one shard: final ones, and with ``item`` set those that other shards may share, in depth-first order."""
    digests = sorted({d for _, path, _ in rows for d in path})
    number = {d: n for n, d in enumerate(digests)}
    chars = {d: c for _, path, sizes in rows for d, c in zip(path, sizes, strict=True)}
    ends: dict[tuple[int, ...], list[int]] = {}
    for conv_id, path, _ in rows:
        ends.setdefault(tuple(number[d] for d in path), []).append(conv_id)
    paths = list(ends)
    tree = _Tree()
    members = {tree.insert(paths[k])[-1]: sorted(ends[paths[k]]) for k in _medians_first(len(paths))}
    edge = {*tree.insert(paths[0]), *tree.insert(paths[-1])}

    depth, parent, order = {0: 0}, {0: -1}, []
    waiting = [0]
    while waiting:
        node = waiting.pop()
        order.append(node)
        for child in reversed(tree.children(node)):
            depth[child], parent[child] = depth[node] + 1, node
            waiting.append(child)

    size = len(tree.turn)
    convs, first, children, leaves, saving = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size
    for node in reversed(order):
        own = members.get(node, [])
        convs[node] += len(own)
        first[node] = min([first[node], *own[:1]], key=lambda c: (c is None, c))
        if node in edge:
            continue  # its numbers hold final children only; merging adds the rest
        leaves[node] = leaves[node] or 1
        saving[node] += (convs[node] - 1) * chars[digests[tree.turn[node]]]
        above = parent[node]
        convs[above] += convs[node]
        first[above] = min(first[above], first[node], key=lambda c: (c is None, c))
        children[above] += 1
        leaves[above] += leaves[node]
        saving[above] += saving[node]

    items = {node: n for n, node in enumerate(n for n in order if n in edge)}
    out = []
    for node in order:
        above, text = parent[node], ",".join(map(str, members.get(node, [])))
        row = {"conv_id": first[node], "depth": depth[node], "n_convs": convs[node], "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saving[node], "shard": shard}
        if node in items:
            digest = digests[tree.turn[node]] if node else None
            out.append(row | {"item": items[node], "turn": digest, "chars": chars[digest] if node else 0, "ends": text})
        else:
            out.append(row | {"ends_sha256": hashlib.sha256(text.encode()).hexdigest(), "parent_item": items.get(above), "parent_conv_id": None if above in items else first[above]})
    return out


def _batches(rows: list[dict[str, Any]], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), size):
        yield pa.RecordBatch.from_pylist(rows[start : start + size], schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    parts = pa.list_(pa.struct([("shard", pa.int64()), ("item", pa.int32())]))
    return pa.schema([(name, kinds.get(kind, parts)) for name, kind in (c.split(" ") for c in ddl.split(", "))])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of a partition of sorted conversations, shard by shard."""
    from pyspark import TaskContext

    schema, shard = _schema(_PART), TaskContext.get().partitionId() << 32
    rows: list[tuple[int, list[bytes], list[int]]] = []
    turns = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            for row in zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns), strict=True):
                rows.append(row)
                turns += 1 + len(row[1])
                if turns >= SHARD_TURNS:
                    yield from _batches(_shard_nodes(shard, rows), schema)
                    rows, turns, shard = [], 0, shard + 1
    if rows:
        yield from _batches(_shard_nodes(shard, rows), schema)


class _Open:
    """A node whose members may go on in the next shard."""

    def __init__(self, part: dict[str, Any]) -> None:
        self.row = {k: part[k] for k in ("conv_id", "depth", "turn", "chars")} | dict.fromkeys(("n_convs", "n_children", "n_leaves", "saved_tokens"), 0)
        self.ends, self.listed, self.parts, self.closed = hashlib.sha256(), False, [], []

    def add(self, part: dict[str, Any]) -> None:
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            self.row[name] += part[name]
        self.smallest(part["conv_id"])
        if part["ends"]:
            self.ends.update(("," * self.listed + part["ends"]).encode())
            self.listed = True
        self.parts.append({"shard": part["shard"], "item": part["item"]})

    def smallest(self, conv_id: int | None) -> None:
        known = [c for c in (self.row["conv_id"], conv_id) if c is not None]
        self.row["conv_id"] = min(known) if known else None


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the open nodes of successive shards.

    ``way`` holds the nodes from the root to the present one.  A part with another
    turn at its depth closes the nodes from there on, which adds them to their
    parents.  Children wait at their parent for its smallest member.
    """
    schema = _schema(_MERGED)
    way: list[_Open] = []

    def close(depth: int) -> list[dict[str, Any]]:
        done = []
        while len(way) > depth:
            node = way.pop()
            row = node.row
            row["n_leaves"] = row["n_leaves"] or 1
            row["saved_tokens"] += (row["n_convs"] - 1) * row["chars"]
            done += [child | {"parent_conv_id": row["conv_id"]} for child in node.closed]
            row |= {"ends_sha256": node.ends.hexdigest(), "parts": node.parts}
            if not way:
                done.append(row | {"parent_conv_id": None})
                continue
            above = way[-1]
            above.closed.append(row)
            above.smallest(row["conv_id"])
            above.row["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above.row[name] += row[name]
        return done

    for batch in batches:
        for part in batch.to_pylist():
            depth = part["depth"]
            if len(way) > depth and way[depth].row["turn"] != part["turn"]:
                yield from _batches(close(depth), schema)
            if len(way) == depth:
                way.append(_Open(part))
            way[depth].add(part)
    yield from _batches(close(0), schema)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations in ``paths``, as ``conversation_paths`` gives them.

    Returns a row per node, the beginning of ``depth`` turns: ``conv_id``, the
    smallest conversation that has it; ``parent_conv_id``, that of the node one turn
    shorter (null for the root, which has no turns); ``n_convs`` that begin so;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree;
    ``saved_tokens``, the code points that storing each node's last text once saves
    in its subtree; and ``ends_sha256``, the SHA-256 of the ids of those conversations
    that end here, ascending and joined by commas.

    Turns are equal if role and text are; nulls count as empty.  Turns go by
    ``turn``, null first, then by role and digest, and repeated turns count twice.
    Rows without a ``conv_id`` belong to no conversation and are left out.  A path
    without turns ends at the root.  Each ``conv_id`` in ``paths`` stands once.
    Without conversations there are no nodes, not even a root.
    """
    ordered = paths.select("conv_id", "turns", "chars").orderBy("turns", "conv_id")
    nodes = saved(ordered.mapInArrow(_shards, _PART), "trie-nodes")
    # Two ways down a tree for each shard: few rows, and the merge holds one way at a time.
    edge = nodes.filter("item is not null").repartition(1).sortWithinPartitions("shard", "item")
    merged = saved(edge.mapInArrow(_merge, _MERGED), "trie-edge")
    names = [c.split(" ")[0] for c in NODE.split(", ")]
    known = merged.select(F.col("conv_id").alias("above"), F.inline("parts")).toDF("above", "shard", "parent_item")
    inner = nodes.filter("item is null")
    loose = inner.filter("parent_item is not null").join(known, ["shard", "parent_item"], "left").withColumn("parent_conv_id", F.col("above"))
    return inner.filter("parent_item is null").select(names).unionByName(loose.select(names)).unionByName(merged.select(names))
