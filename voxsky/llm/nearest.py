"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Each tree halves the space again and again.  The direction to cut is the projection on
the line between the centres of two groups that grow from two random vectors; the cut
goes where both halves hold as many.  A query walks all trees at once: one priority
queue orders the branches of every tree by how far the query lies from the planes on
the way, and the best leaves are searched.  The vectors in them are ranked by their
exact inner product.

Vectors are dealt into a fixed number of shares.  The queries go to every share, whose
vectors stream past them leaf by leaf, and take only their best ones of it along.  So the
rows that leave a share grow with the queries alone, and a task holds queries and one
batch of vectors, however large the table is.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxsky.llm.common import saved

LEAF = 1024
# Levels of a tree at most: further down, the sample has too few points to place a cut.
DEPTH = 7
SHARES = 24
# Distinct queries that a task holds, and how many of them and of the vectors are multiplied at once.
LOT = 1 << 15
ROWS, COLUMNS = 4096, 1024


def _direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Direction between the centres of two groups that start from two random points."""
    centres = points[rng.choice(len(points), 2, replace=False)]
    for _ in range(8):
        first = points @ (centres[0] - centres[1]) > 0
        if first.all() or not first.any():
            return rng.normal(size=points.shape[1])
        centres = np.array([points[first].mean(axis=0), points[~first].mean(axis=0)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-12
    return centres[0] - centres[1]


def grow_tree(points: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Planes and offsets of a complete binary tree in heap order, each splitting its points in half."""
    planes = np.zeros(((1 << depth) - 1, points.shape[1]))
    offsets = np.zeros(len(planes))
    inside = {0: np.arange(len(points))}
    for node in range(len(planes)):
        rows = inside.pop(node)
        plane = _direction(points[rows], rng) if len(rows) > 2 else rng.normal(size=points.shape[1])
        planes[node] = plane / (np.linalg.norm(plane) + 1e-12)
        side = points[rows] @ planes[node]
        offsets[node] = np.median(side) if len(rows) else 0.0
        inside[2 * node + 1], inside[2 * node + 2] = rows[side <= offsets[node]], rows[side > offsets[node]]
    return planes, offsets


def leaves_of(points: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    planes, offsets = tree
    node = np.zeros(len(points), np.int64)
    for _ in range(int(math.log2(len(planes) + 1))):
        right = np.einsum("ij,ij->i", points, planes[node]) > offsets[node]
        node = 2 * node + 1 + right
    return node - len(planes)


def search_order(query: np.ndarray, forest: list[tuple[np.ndarray, np.ndarray]], visits: int) -> list[tuple[int, int]]:
    """The ``visits`` leaves (tree, leaf) nearest to the query, over all trees at once."""
    sides = [planes @ query - offsets for planes, offsets in forest]
    queue = [(0.0, tree, 0) for tree in range(len(forest))]
    found: list[tuple[int, int]] = []
    while queue and len(found) < visits:
        far, tree, node = heapq.heappop(queue)
        side = sides[tree]
        while node < len(side):
            margin = side[node]
            near, other = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
            heapq.heappush(queue, (far + margin * margin, tree, other))
            node = near
        found.append((tree, node - len(side)))
    return found


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class _Search:
    """The best ``keep`` entries that each of some queries has met so far."""

    def __init__(self, queries: pa.Table, width: int, keep: int):
        self.width, self.keep = width, keep
        self.heads = pc.list_element(queries.column("ids").combine_chunks(), 0)
        self.points = _matrix(queries.column("v").combine_chunks(), width)
        visits = np.frombuffer(b"".join(queries.column("visits").to_pylist()), np.uint8)
        self.visits = np.unpackbits(visits.reshape(len(queries), -1), axis=1).astype(bool)
        # Scores below these no longer count.
        self.limit = np.full(len(queries), -np.inf)
        self.found: list[pa.Table] = []
        self.waiting = 0

    def meet(self, leaf: int, vectors: pa.RecordBatch) -> None:
        """Compare the vectors of a leaf with the queries that visit it."""
        asking = np.flatnonzero(self.visits[:, leaf])
        for first in range(0, vectors.num_rows, COLUMNS):
            part = vectors.slice(first, COLUMNS)
            points, ids = _matrix(part.column("v"), self.width).T, part.column("ids")
            for start in range(0, len(asking), ROWS):
                rows = asking[start : start + ROWS]
                scores = self.points[rows] @ points
                new = np.flatnonzero(self.limit[rows] == -np.inf)
                if len(new) and len(ids) > self.keep:
                    self.limit[rows[new]] = np.partition(scores[new], -self.keep, axis=1)[:, -self.keep]
                query, at = np.nonzero(scores >= self.limit[rows, None])
                self.found.append(pa.table({"query": rows[query], "score": scores[query, at], "ids": ids.take(pa.array(at))}))
                self.waiting += len(at)
                if self.waiting > 2 * self.keep * len(self.limit) + ROWS * COLUMNS // 4:
                    self.sift()

    def sift(self) -> None:
        """Drop what is no longer among the best; ties go to the entry with the smaller id."""
        found = pa.concat_tables(self.found).combine_chunks()
        query, score = found.column("query").to_numpy(), found.column("score").to_numpy()
        entry = pc.list_element(found.column("ids"), 0).to_numpy()
        # Trees may lead to one entry twice.
        order = np.lexsort((entry, query))
        again = (query[order[1:]] == query[order[:-1]]) & (entry[order[1:]] == entry[order[:-1]])
        order = np.delete(order, np.flatnonzero(again) + 1)
        order = order[np.lexsort((entry[order], -score[order], query[order]))]
        ranked = query[order]
        place = np.arange(len(ranked)) - np.searchsorted(ranked, ranked)
        last = order[place == self.keep - 1]
        self.limit[query[last]] = score[last]
        self.found, self.waiting = [found.take(pa.array(order[place < self.keep]))], 0

    def best(self) -> Iterator[pa.RecordBatch]:
        if self.found:
            self.sift()
            for batch in self.found[0].to_batches(max_chunksize=ROWS):
                ids = batch.column("ids")
                row = pc.list_parent_indices(ids)
                yield pa.RecordBatch.from_arrays(
                    [self.heads.take(batch.column("query").take(row)), ids.flatten(), batch.column("score").take(row)], ["head", "vec_id", "score"]
                )


def _rank(width: int, keep: int):
    """The best entries of each group for its queries, which come first in it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, asking, search = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            groups, leaves = batch.column("group").to_numpy(), batch.column("leaf").to_numpy()
            new = (groups[1:] != groups[:-1]) | (leaves[1:] != leaves[:-1])
            bounds = [0, *(np.flatnonzero(new) + 1), len(groups)]
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                part = batch.slice(start, end - start)
                if groups[start] != group:
                    if search:
                        yield from search.best()
                    group, asking, search = groups[start], [], None
                if leaves[start] < 0:
                    asking.append(part)
                elif asking:
                    search = search or _Search(pa.Table.from_batches(asking), width, keep)
                    search.meet(leaves[start], part)
        if search:
            yield from search.best()

    return rows


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 2, share: float = 1.2, sample: int = 20_000) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own row excluded.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, computed in double precision;
    ties go to the smaller id.  Vectors that are null, zero, or hold a null or
    a non-finite component take no part, nor do rows without an id or whose
    length differs from most vectors'.  A query with fewer than ``k`` others in
    the table gets all that its search meets.  Other columns are ignored.

    The planes are set on about ``sample`` vectors; every vector is indexed.
    A query visits ``share`` times as many leaves as one tree has.  That many are
    needed for a high recall where neighbours are hardly nearer than the rest;
    tables with more structure do with a small part of it.  Of equal vectors only the ``k`` + 1
    smallest ids are searched, as no query can return more.
    """

    def clean(table: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        table = table.select("vec_id", values.alias("v")).filter("vec_id is not null and v is not null and size(v) > 0")
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
        return table.filter(fine).dropDuplicates(["vec_id"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = clean(vectors)
    sizes = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").head(1)
    out = f"query_id {kind}, rank int, vec_id {kind}, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], out)
    width, total = sizes[0]
    rows, asked = rows.filter(F.size("v") == width), clean(queries).filter(F.size("v") == width)

    # Equal vectors share one entry: the running ids of its smallest rows.
    salted = rows.groupBy("v", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("salt"))
    few = lambda ids: F.slice(F.sort_array(ids), 1, k + 1)
    entries = salted.agg(few(F.collect_list("vec_id")).alias("ids")).groupBy("v").agg(few(F.flatten(F.collect_list("ids"))).alias("ids"))
    entries = saved(entries, "vectors")
    place = F.pmod(F.xxhash64("v"), F.lit(1_000_000)) < F.lit(int(min(1.0, sample / total) * 1_000_000) + 1)
    points = np.array([r["v"] for r in entries.select("v").filter(place).collect()]).reshape(-1, width)
    depth = min(DEPTH, max(0, round(math.log2(max(1, entries.count() / LEAF)))))
    rng = np.random.default_rng(2)
    forest = [grow_tree(points, depth, rng) for _ in range(trees)]
    visits = min(trees << depth, math.ceil(share * (1 << depth)))

    # Equal queries are searched once, under the smallest of their ids.
    heads = asked.groupBy("v").agg(F.min("vec_id").alias("head"))
    heads = saved(heads, "queries")
    lots = max(1, math.ceil(heads.count() / LOT))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector under its leaf of each tree, for each lot of queries."""
        for batch in batches:
            points = _matrix(batch.column("v"), width)
            for number, tree in enumerate(forest):
                leaf = pa.array((number << depth) + leaves_of(points, tree), pa.int32())
                for lot in range(lots):
                    group = pa.array(batch.column("share").to_numpy() + lot * SHARES, pa.int32())
                    none = pa.nulls(batch.num_rows, pa.binary())
                    yield pa.RecordBatch.from_arrays([group, leaf, batch.column("v"), batch.column("ids"), none], names)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every query with the leaves that it visits, for each share of the vectors."""
        for batch in batches:
            seen = np.zeros((batch.num_rows, trees << depth), bool)
            for number, query in enumerate(_matrix(batch.column("v"), width)):
                tree, leaf = np.array(search_order(query, forest, visits)).T
                seen[number, (tree << depth) + leaf] = True
            leaves = pa.array([row.tobytes() for row in np.packbits(seen, axis=1)], pa.binary())
            first = pa.array(np.full(batch.num_rows, -1), pa.int32())
            for share in range(SHARES):
                group = pa.array(batch.column("lot").to_numpy() * SHARES + share, pa.int32())
                yield pa.RecordBatch.from_arrays([group, first, batch.column("v"), batch.column("ids"), leaves], names)

    names = ["group", "leaf", "v", "ids", "visits"]
    shape = f"group int, leaf int, v array<double>, ids array<{kind}>, visits binary"
    dealt = lambda parts: F.pmod(F.xxhash64("v"), F.lit(parts)).cast("int")
    meetings = entries.select("v", "ids", dealt(SHARES).alias("share")).mapInArrow(index, shape)
    meetings = meetings.union(heads.select("v", F.array("head").alias("ids"), dealt(lots).alias("lot")).mapInArrow(visit, shape))
    meetings = meetings.repartitionById(lots * SHARES, F.col("group")).sortWithinPartitions("group", "leaf")
    found = meetings.mapInArrow(_rank(width, k + 1), f"head {kind}, vec_id {kind}, score double")
    best = Window.partitionBy("head").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k + 1).drop("rank")

    asked = asked.join(heads, "v").select(F.col("vec_id").alias("query_id"), "head")
    pairs = asked.join(found, "head").filter("query_id != vec_id")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
