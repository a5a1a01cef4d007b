"""Packing tokenized documents into training sequences of a fixed length.

How well documents fill sequences depends on their lengths alone, and there
are no more lengths than a sequence has places.  So the packing is planned once
from the count of pieces of each length: a plan of fixed size, however many
documents there are.  Every piece then finds its place from its rank among the
pieces of its length.
"""

from __future__ import annotations

import base64
import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxsky.llm.common import saved, small_batches

END = b"\0\0\0\0"
PIECE = "piece int, start bigint, length bigint, ids binary"


# How this vocabulary parts a text before merging bytes, as its publishers state it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space that no visible character follows.
LOOSE_SPACE = r" (?:[\s\x0b\x1c-\x1f\x85\p{Z}]|$)"


class _Encoder:
    """Token ids of many texts at once.

    The tokenizer starts a new token at every space that a visible character
    follows, so each distinct word of a batch is encoded once, with the space
    before it, and texts are put together from the ids of their words.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        loose = pc.match_substring_regex(texts, LOOSE_SPACE)
        split = pc.split_pattern(pc.if_else(loose, "", texts), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct), " ")
        ids = self.encode(" " + joined[0].as_py())
        ends = np.cumsum(pc.binary_length(distinct).to_numpy() + 1)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="right")
        starts = np.concatenate([[0], ends[:-1]])
        index, bounds = words.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py()
        for text, whole, start, end in zip(texts, loose.to_pylist(), bounds[:-1], bounds[1:], strict=True):
            text = text.as_py()
            first = self.encode(text if whole else text.partition(" ")[0])
            each = index[start + 1 : end]
            size = ends[each] - starts[each]
            at = np.repeat(starts[each] - np.cumsum(size) + size, size) + np.arange(size.sum())
            yield np.concatenate([first, ids[at]])


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 2048) -> DataFrame:
    """Token ids of every document and the end id 0, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    Only documents longer than ``capacity`` are cut; all their pieces but the
    first are full.  A null or empty text is the end id alone.  Repeated rows
    are repeated documents.  Other columns are ignored.  ``ranks_path``
    must exist on every executor.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(ranks_path)
        for batch in small_batches(batches, 4 << 20):
            owner, piece, start, length, ids = [], [], [], [], []
            for row, tokens in enumerate(encoder.encode_all(batch.column(1).fill_null(""))):
                tokens = tokens.tobytes() + END
                total, at, k = len(tokens) // 4, 0, 0
                while at < total:
                    size = (total - at) % capacity or min(capacity, total - at)
                    owner.append(row)
                    piece.append(k)
                    start.append(at)
                    length.append(size)
                    ids.append(tokens[at * 4 : (at + size) * 4])
                    at, k = at + size, k + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(rows, f"doc_id {kind}, {PIECE}")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Pieces above a third of the capacity fit at most twice: taken from the
    longest down, each pairs with the longest one that still fits beside it.
    Shorter pieces, again from the longest down, go where the least room is
    left, and into new sequences when none has room.

    Returns rows ``(length, first rank, first sequence, pieces per sequence,
    offset)``: pieces of that length from that rank on fill that many places
    in each sequence from the first one on, starting at the offset.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    rank = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, count)
    used = 0

    def put(length: int, first: int, each: int, offset: int, n: int) -> None:
        plan.append((length, rank[length], first, each, offset))
        rank[length] += n
        left[length] -= n

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            room.setdefault(gap, []).append((first, n))

    large = sorted(x for x in left if 3 * x > capacity)
    for long in reversed(large):
        at = bisect.bisect_right(large, min(long, capacity - long)) - 1
        while left[long] and at >= 0:
            other = large[at]
            n = left[long] // 2 if other == long else min(left[long], left[other])
            if n and other == long:
                put(long, used, 2, 0, 2 * n)
            elif n:
                put(long, used, 1, 0, n)
                put(other, used, 1, long, n)
            leave(capacity - long - other, used, n)
            used += n
            at -= 1
        if n := left[long]:
            put(long, used, 1, 0, n)
            leave(capacity - long, used, n)
            used += n

    for short in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        for gap in sorted(g for g in room if g >= short):
            while left[short] and room[gap]:
                first, n = room[gap].pop()
                each = gap // short
                full = min(n, left[short] // each)
                if full:
                    put(short, first, each, capacity - gap, full * each)
                    leave(gap - each * short, first, full)
                if full < n and (some := min(left[short], each)):
                    put(short, first + full, some, capacity - gap, some)
                    leave(gap - some * short, first + full, 1)
                    full += 1
                leave(gap, first + full, n - full)
            if not room[gap]:
                del room[gap]
            if not left[short]:
                break
        each = capacity // short
        if full := left[short] // each:
            put(short, used, each, 0, full * each)
            leave(capacity - each * short, used, full)
            used += full
        if some := left[short]:
            put(short, used, some, 0, some)
            leave(capacity - some * short, used, 1)
            used += 1
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence and a place in it, filling sequences without gaps.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and
    any other columns but ``sequence_id`` and ``offset``, which this adds.  It
    should be cheap to read twice, like a saved table.

    Ranks within a length are counted in many small groups, so that a length
    that a large share of all pieces has is spread over tasks.
    """
    spark = pieces.sparkSession
    groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = saved(pieces.groupBy("length", "_group").agg(F.count("*").alias("_n")), "lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(counts, capacity)) or [(0, 0, 0, 1, 0)], np.int64)

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_rank", F.row_number().over(within)).join(sizes, ["length", "_group"])
    place = ranked.withColumn("_rank", F.col("_rank") + F.col("_before") - 1)

    key = plan[:, 0] << 48 | plan[:, 1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            _, low, first, each, offset = plan[np.searchsorted(key, length << 48 | rank, side="right") - 1].T
            arrays = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "_rank"]
            names = [name for name in batch.schema.names if name != "_rank"]
            arrays += [pa.array(first + (rank - low) // each), pa.array(offset + (rank - low) % each * length)]
            yield pa.RecordBatch.from_arrays(arrays, [*names, "sequence_id", "offset"])

    place = place.drop("_group", "_before")
    shape = place.drop("_rank").schema.add("sequence_id", T.LongType()).add("offset", T.LongType())
    return place.mapInArrow(rows, shape)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenize and pack whole documents: the pieces with their ids, sequence and place."""
    return pack(saved(token_pieces(docs, ranks_path, capacity), "pieces"), capacity)
