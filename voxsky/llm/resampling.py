"""Drawing documents that read like a target text collection.

Texts are compared by how often runs of one and two words fall into each of a
fixed number of hash buckets.  A document weighs as much as its runs are, on
average, more frequent in the target than in the corpus, and documents are drawn
without replacement by weight plus a random term (the Gumbel top-k rule).

The hash is CRC-32.  It is linear: every byte of a run contributes a value that
depends only on the byte and its distance from the end, so whole batches are
hashed with table look-ups and one XOR reduction.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxsky.llm.common import byte_texts, running_totals, saved, small_batches

BLOCK = 64
ONES = np.uint32(0xFFFFFFFF)
# CRC-32 of so many zero bytes, and what a byte adds to that at each distance from the end.
_ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
_PLACE = np.array([[zlib.crc32(bytes([b]) + bytes(d)) for b in range(256)] for d in range(BLOCK)], np.uint32) ^ _ZEROS[1:, None]
_FLAT = _PLACE.ravel()
_FROM_END = np.arange(BLOCK)[::-1]

# Small letters, digits and all bytes of other alphabets make words; anything else is a space.
_LETTERS = np.full(256, 0x20, np.uint8)
for _byte in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _LETTERS[_byte] = _byte
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B]

_SLOTS = 64


def _short_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of spans of 1 to ``BLOCK`` bytes."""
    first = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum()))
    place = np.repeat(first + lengths - 1, lengths) - at
    at += np.repeat(starts - first, lengths)
    return np.bitwise_xor.reduceat(_FLAT[place * 256 + data[at]], first) ^ _ZEROS[lengths]


def _long_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of spans of more than ``BLOCK`` bytes, folded a block at a time."""
    head = (lengths - 1) % BLOCK + 1
    register = _short_crcs(data, starts, head) ^ ONES
    blocks, at, left = (lengths - head) // BLOCK, starts + head, np.arange(len(starts))
    done = 0
    while len(left := left[blocks[left] > done]):
        state = register[left]
        # The register's four bytes act like four more message bytes at the block's start.
        moved = np.zeros_like(state)
        for k in range(4):
            moved ^= _PLACE[BLOCK - 1 - k][(state >> np.uint32(8 * k)) & np.uint32(255)]
        body = data[(at[left] + done * BLOCK)[:, None] + np.arange(BLOCK)]
        register[left] = moved ^ np.bitwise_xor.reduce(_PLACE[_FROM_END, body], axis=1)
        done += 1
    return register ^ ONES


def span_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, limit: int = 1 << 18) -> np.ndarray:
    """CRC-32 of each span of ``data`` (at least one byte long), with about ``limit`` bytes expanded at a time."""
    out = np.empty(len(starts), np.uint32)
    for rows, crcs in ((np.flatnonzero(lengths <= BLOCK), _short_crcs), (np.flatnonzero(lengths > BLOCK), _long_crcs)):
        taken = np.cumsum(np.minimum(lengths[rows], BLOCK))
        cuts = np.searchsorted(taken, np.arange(limit, taken[-1], limit)) if len(rows) else []
        for part in np.split(rows, cuts):
            if len(part):
                out[part] = crcs(data, starts[part], lengths[part])
    return out


def word_runs(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and for every run of one or two words its text's number and its bucket."""
    raw = np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8)
    data = _LETTERS[raw]
    used = data != 0x20
    kept = used.copy()
    kept[1:] |= used[:-1]  # one space after each word
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    begin = np.cumsum(sizes) - sizes
    opens = used.copy()
    opens[1:] &= ~used[:-1]
    words = np.add.reduceat(opens, begin, dtype=np.int64)
    data, used = data[kept], used[kept]
    ends = np.flatnonzero(~used)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64) if len(ends) else ends
    owner = np.repeat(np.arange(len(texts)), words)
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    crcs = span_crcs(data, np.concatenate([starts, starts[pairs]]), np.concatenate([ends - starts, ends[pairs + 1] - starts[pairs]]))
    return words, np.concatenate([owner, owner[pairs]]), crcs % np.uint32(buckets)


def _texts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in small_batches(batches, 4 << 20):
        if batch.num_rows:
            yield batch, byte_texts(batch.column(batch.schema.get_field_index(column)))


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket.

    Every task sends one array; these are added up on the executors into a fixed
    number of arrays, which the driver adds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros(buckets, np.int64)
        for _, texts in _texts(batches, "text"):
            total += np.bincount(word_runs(texts, buckets)[2], minlength=buckets)
        yield pa.RecordBatch.from_pydict({"slot": pa.array([TaskContext.get().partitionId() % _SLOTS], pa.int32()), "counts": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_py(), np.int64)
        if total.any():
            yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "slot int, counts binary")
    sums = parts.repartition(_SLOTS, "slot").mapInArrow(add, "counts binary").collect()
    return sum((np.frombuffer(r["counts"], np.int64) for r in sums), np.zeros(buckets, np.int64))


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much more frequent it is in the target, smoothed by one, rounded down."""
    n = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + n, int(target.sum()) + n
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those whose wording is like ``target``.

    Returns ``doc_id``, ``n_words``, ``n_features`` (runs of one or two words),
    ``weight`` (the mean gain of the runs, rounded down), ``score`` (weight plus
    the random term, which only ``seed`` and ``doc_id`` set) and ``rank``: 1 for
    the first document drawn, null for those not drawn.  Only documents of
    ``min_words`` words or more are counted and drawn; equal scores go by ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` only ``text``; other columns
    are ignored.  Null and empty texts have no words and weigh 0.  Rows that
    repeat an id are documents of their own with the same random term.  A null id
    has the random term of the empty string and comes first among equals.  With an
    empty target all documents are weighed against equal counts; an empty ``docs``
    gives no rows.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(texts, buckets), bucket_counts(target, buckets))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bodies in _texts(batches, "text"):
            words, owner, bucket = word_runs(bodies, buckets)
            n = np.maximum(2 * words - 1, 0)
            total = np.bincount(owner, gains[bucket], len(bodies)).astype(np.int64)
            weight = total // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, n, weight))], ["doc_id", "n_words", "n_features", "weight"])

    weighed = texts.mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = saved(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(place))).cast("bigint")), "scored")

    able = scored.filter(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    ranked = running_totals(able, F.lit(1), [F.desc("score"), F.asc("doc_id")], name="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("bigint")))
