"""Near-duplicate documents: a chosen-path similarity join over word shingles.

1. Each document becomes the set of its distinct word shingles.  Documents
   with equal sets are folded into one node, so exact copies cost nothing
   further, however many there are.
2. Every node carries a sketch: one byte of the minimum of each of 64 hash
   functions over its set.  In each of several independent trees, nodes branch
   down by selected sketch values.  Similar sets keep meeting on some path,
   others part; crowded tree nodes branch further, and whatever then shares a
   tree node is compared by sketch.
3. Sets that the sketches call alike form clusters.  Within a cluster the full
   sets are compared, so every link of the result is exact.

Tree nodes and clusters too large for one task are dealt into blocks that share a
few pivot documents; whatever those leave unlinked is compared with every block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxsky.llm.common import byte_texts, saved, small_batches, whole_groups
from voxsky.llm.components import connected_components

SKETCH = 64
# Share of equal sketch bytes that makes two sets candidates: 3.5 standard
# deviations below what sets at a similarity of 0.8 show.
CANDIDATE_SHARE = 0.62
# A tree node branches on one sketch value, and on a second in a quarter of cases.
SECOND_BRANCH = 4
LEAF = 48
# Rows of a tree node compared at once if it stays crowded.
CROWD = 256
BLOCK = 96
PIVOTS = 4

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.random.default_rng(7).integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """Hashes of words, remembered within a task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words, A-Z lower-cased.

    A text of fewer words is one shingle; without words the set is empty.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(ids))
    rolled = np.zeros(len(ids) - size + 1, np.uint64)
    for k in range(size):
        rolled = _mixed(rolled * _MIX + ids[k : len(ids) - size + 1 + k])
    return np.unique(rolled)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096, None] * _ODD[None, :]
        least = np.minimum(least, part.min(axis=0))
    return (_mixed(least) & np.uint64(255)).astype(np.uint8)


def _signatures(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in small_batches(batches, 4 << 20):
            counts, digests, sketches = [], [], []
            for text in byte_texts(batch.column(1)):
                shingles = shingle_set(text, size, hashes)
                counts.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                sketches.append(_sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "digest", "sketch"],
            )

    return rows


def _branch(keys: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Child path of each row, and the index of the row; some rows have two children."""
    pick = _mixed(keys + np.uint64(1))
    first = (pick % np.uint64(SKETCH)).astype(np.int64)
    rows = np.arange(len(keys))
    twice = rows[(pick >> np.uint64(32)) % np.uint64(SECOND_BRANCH) == 0]
    shift = 1 + ((pick[twice] >> np.uint64(40)) % np.uint64(SKETCH - 1)).astype(np.int64)
    rows = np.concatenate([rows, twice])
    at = np.concatenate([first, (first[twice] + shift) % SKETCH])
    return _mixed(keys[rows] * _MIX + (at * 256 + sketches[rows, at]).astype(np.uint64)), rows


def _descend(trees: int, levels: int):
    """Rows of tree nodes ``levels`` further down; ``trees`` roots for rows that have no path yet."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketches = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, SKETCH)
            if trees:
                roots = [np.full(batch.num_rows, t * 2 + 1, np.uint64) for t in range(trees)]
            else:
                roots = [batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)]
            for keys in roots:
                index = np.arange(batch.num_rows)
                for _ in range(levels):
                    keys, at = _branch(keys, sketches[index])
                    index = index[at]
                take = pa.array(index)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), pa.array(keys.view(np.int64))], ["node", "sketch", "path"]
                )

    return rows


def _compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the rows of each tree node whose sketches are alike."""
    for table in whole_groups(batches, "path"):
        nodes = table.column("node").combine_chunks()
        path = table.column("path").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
        label = np.arange(len(path))
        ones, others = [], []
        low = np.arange(len(path))
        for step in range(1, len(path)):
            low = low[low + step < len(path)]
            low = low[path[low] == path[low + step]]
            if not len(low):
                break
            # Rows that earlier links already join need no further one.
            open_ = low[label[low] != label[low + step]]
            for start in range(0, len(open_), 1 << 18):
                i = open_[start : start + (1 << 18)]
                i = i[(sketches[i] == sketches[i + step]).mean(axis=1) >= CANDIDATE_SHARE]
                ones.append(i)
                others.append(i + step)
                least = np.minimum(label[i], label[i + step])
                np.minimum.at(label, i, least)
                np.minimum.at(label, i + step, least)
        if ones:
            # One link a row is enough: to the first row that these pairs lead to.
            one, other = np.concatenate(ones), np.concatenate(others)
            while (label[one] != label[other]).any():
                least = np.minimum(label[one], label[other])
                np.minimum.at(label, one, least)
                np.minimum.at(label, other, least)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)), nodes.take(pa.array(label[linked]))], ["a", "b"])


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    shared = np.zeros((len(sets), len(sets)), np.float64)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
    width = 4096
    edges = np.searchsorted(column, np.arange(0, column[-1] + width + 1, width))
    for k, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if start < end:
            present = np.zeros((len(sets), width), np.float32)
            present[owner[start:end], column[start:end] - k * width] = 1
            shared += present @ present.T
    return shared


def _link_blocks(size: int, percent: int):
    """Exact components of each block: a row (doc, smallest index's doc) per document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for table in whole_groups(batches, "block"):
            block = table.column("block").to_numpy()
            texts, nodes = table.column("text"), table.column("node").combine_chunks()
            bounds = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1), len(block)]
            ones, others = [], []
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                sets = [shingle_set(t, size, hashes) for t in byte_texts(texts.slice(start, end - start).combine_chunks())]
                shared = _common(sets)
                count = np.array([len(s) for s in sets], np.float64)
                alike = 100 * shared >= percent * (count[:, None] + count[None, :] - shared)
                label = np.arange(len(sets))
                while True:
                    least = np.where(alike, label[None, :], len(sets)).min(axis=1)
                    if (least == label).all():
                        break
                    label = least
                ones.extend(range(start, end))
                others.extend(start + label)
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(ones)), nodes.take(pa.array(others))], ["a", "b"])

    return rows


def _depth(nodes: int) -> int:
    """Levels after which unrelated documents rarely share a path.

    Unrelated documents agree in about one sketch value in twenty.
    """
    return max(2, math.ceil(math.log(max(nodes, 2) / 8) / math.log(20)))


def _trees(depth: int, recall: float, similarity: float) -> int:
    """Independent trees after which a pair at ``similarity`` has met with probability ``recall``."""
    meets = 1.0
    for _ in range(depth):
        apart = 1 - similarity * meets
        meets = 1 - (1 - 1 / SECOND_BRANCH) * apart - apart**2 / SECOND_BRANCH
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - meets)))


def _candidates(nodes: DataFrame, recall: float, similarity: float) -> DataFrame:
    """Links between nodes with similar sketches, from all trees."""
    kind = nodes.schema["node"].dataType.simpleString()
    shape = f"node {kind}, sketch binary, path bigint"
    depth = _depth(nodes.count())
    level = nodes.select("node", "sketch").mapInArrow(_descend(_trees(depth, recall, similarity), depth), shape)

    def linked(rows: DataFrame) -> DataFrame:
        return rows.repartition("path").sortWithinPartitions("path").mapInArrow(_compare_sketches, f"a {kind}, b {kind}")

    links = None
    for _ in range(2):
        crowded = saved(level.groupBy("path").count().filter(F.col("count") > LEAF), "crowded")
        if crowded.isEmpty():
            found = linked(level)
            return found if links is None else links.union(found)
        small = linked(level.join(crowded, "path", "left_anti").select("node", "sketch", "path"))
        links = small if links is None else links.union(small)
        inside = level.join(crowded, "path", "left_semi").select("node", "sketch", "path")
        level = saved(inside.mapInArrow(_descend(0, 2), shape), "paths")
    # Rows that stay together this far down resemble each other.
    groups = level.select("node", F.col("path").alias("cluster"))
    return links.union(_links_within(groups, nodes.select("node", "sketch"), CROWD, lambda rows: linked(rows.withColumnRenamed("block", "path"))))


def _links_within(groups: DataFrame, content: DataFrame, size: int, linked: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that join all that comparing every pair of each group would join.

    ``groups`` has ``node`` and ``cluster``, ``content`` has ``node`` and what
    ``linked`` compares: it takes both and a ``block``, and returns links ``a``
    and ``b`` within each block.  A group of more than ``size`` nodes is dealt
    into blocks.  The result may repeat links.
    """
    pivots = [F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(PIVOTS)]
    sizes = groups.groupBy("cluster").agg(F.count("*").alias("n"), F.array(*pivots).alias("pivots"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("n") / size))
    own = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    every = F.when(F.array_contains("pivots", F.col("node")), F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    dealt = saved(groups.join(sizes, "cluster").select("node", "cluster", "blocks", F.coalesce(every, own).alias("at")), "clusters")

    def compared(cells: DataFrame, block: Column) -> DataFrame:
        return linked(cells.select(*content.columns, block.alias("block")))

    first = saved(compared(content.join(dealt, "node").withColumn("k", F.explode("at")), F.xxhash64("cluster", "k")), "links")
    wide = dealt.filter("blocks > 1").select("node", "cluster", "blocks")
    if wide.isEmpty():
        return first
    # In groups of several blocks, all but the largest component still have
    # to be held against every block.
    joined = connected_components(first.join(wide, first.a == wide.node, "left_semi"))
    wide = wide.join(joined, wide.node == joined.id, "left").select(
        "node", "cluster", "blocks", F.coalesce("component", "node").alias("part")
    )
    wide = saved(wide, "parts")
    parts = wide.groupBy("cluster", "part").count()
    main = parts.groupBy("cluster").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    rest = wide.join(main, "cluster").filter("part != main").select("node", "cluster", "blocks")
    lots = rest.groupBy("cluster").agg(F.ceil(F.count("*") / size).alias("lots"))
    rest = rest.join(lots, "cluster").withColumn("lot", F.pmod(F.xxhash64("node", F.lit("lot")), "lots"))
    rest = saved(rest, "rest")
    if rest.isEmpty():
        return first
    block, upto = F.pmod(F.xxhash64("node"), "blocks"), lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
    all_ = wide.join(lots, "cluster").select("node", "cluster", block.alias("k"), F.explode(upto("lots")).alias("lot"))
    again = rest.select("node", "cluster", F.explode(upto("blocks")).alias("k"), "lot")
    cells = all_.union(again).distinct()
    few = content.join(wide.select("node"), "node", "left_semi")
    return first.union(compared(few.join(cells, "node"), F.xxhash64("cluster", "k", "lot")))


def _exact_links(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that hold on the full sets and join all that such links join.

    ``clusters`` has ``node`` and ``cluster``.  The result may repeat links
    and holds links of nodes to themselves.
    """
    kind = clusters.schema["node"].dataType.simpleString()

    def linked(rows: DataFrame) -> DataFrame:
        return rows.repartition("block").sortWithinPartitions("block").mapInArrow(_link_blocks(size, percent), f"a {kind}, b {kind}")

    return _links_within(clusters, docs.select(F.col("doc_id").alias("node"), "text"), BLOCK, linked)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, recall: float = 0.9999) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` percent.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id``
    (smallest id reachable over links, the document's own included) and
    ``kept`` (whether that is its own id), a row per input row.  Links are
    exact; ``recall`` is the probability that the search finds a pair just at
    the threshold, and more similar pairs are likelier still.

    A null or wordless text has no shingles and is linked with nothing.  Rows
    without an id are kept and have no component.  Rows that repeat an id are
    all returned, each grouped by its own text.  Other columns of ``docs`` are
    ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, n_shingles bigint, digest binary, sketch binary"
    signed = saved(docs.mapInArrow(_signatures(shingle_words), shape), "signatures")
    known = signed.filter("doc_id is not null and digest is not null")
    nodes = known.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"))
    nodes = saved(nodes, "nodes")
    grouped = connected_components(_candidates(nodes, recall, percent / 100))
    clusters = grouped.select(F.col("id").alias("node"), F.col("component").alias("cluster"))
    clusters = clusters.union(grouped.select("component", "component").distinct())
    links = _exact_links(docs, clusters, shingle_words, percent)
    joined = connected_components(links)
    labels = nodes.join(joined, nodes.node == joined.id, "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    return out.select("doc_id", "n_shingles", component).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
