"""Finding benchmark passages in a corpus with a positional inverted index.

The index is split by document: each task holds the postings (word, position)
of its own documents, for the words that the benchmark uses.  Passages are
looked up by their rarest words, whose few postings, shifted by the word's
offset in the passage, say where the whole passage would have to lie; the words
around decide.  Nothing is shuffled, and every document is read once for each
block of benchmark items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxsky.llm.common import byte_texts, saved, small_batches

# A-Z to a-z; ASCII characters that are neither letters nor digits to a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or c >= 97 and c <= 122 or c >= 128 else 32 for c in range(256))


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


class _Passages:
    """Benchmark items as word numbers, and the words by which to find each window."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        texts = [(name, words(text)) for name, text in items]
        texts = [(name, found) for name, found in texts if found]
        self.names = [name for name, _ in texts]
        ids = [[self.vocabulary.setdefault(w, len(self.vocabulary)) for w in found] for _, found in texts]
        self.window = np.array([min(window, len(x)) for x in ids], np.int64)
        # All items in one row of words, set apart by numbers that no document has.
        self.pad = window
        gap = [-2] * window
        self.start, row = [], gap.copy()
        for x in ids:
            self.start.append(len(row))
            row += x + gap
        self.words = np.array(row, np.int64)
        self.ids = ids

    def anchors(self, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and offset of the rarest word of every window, given how often documents use each word."""
        item, offset = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for k, ids in enumerate(self.ids):
            counts = frequency[ids]
            size = self.window[k]
            windows = np.lib.stride_tricks.sliding_window_view(counts, size)
            at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
            at = at[counts[at] > 0]
            item.append(np.full(len(at), k))
            offset.append(at)
        return np.concatenate(item), np.concatenate(offset)


def _search(passages: _Passages, near: int):
    window = passages.pad

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = passages.vocabulary.get
        names = np.array(passages.names, object)
        for batch in small_batches(batches, 4 << 20):
            found = [words(t) for t in byte_texts(batch.column(1))]
            length = np.array([len(f) for f in found], np.int64)
            # One row of word numbers; a window's width of -1 parts documents.
            start = window + np.concatenate([[0], np.cumsum(length + window)[:-1]]).astype(np.int64)
            text = np.full(int(length.sum()) + window * (len(found) + 1), -1, np.int64)
            for s, f in zip(start, found, strict=True):
                text[s : s + len(f)] = [get(w, -1) for w in f]
            # Postings: positions of each word, in order of the words.
            at = np.flatnonzero(text >= 0)
            at = at[np.argsort(text[at], kind="stable")]
            frequency = np.bincount(text[at], minlength=len(passages.vocabulary))
            first = np.concatenate([[0], np.cumsum(frequency)])
            hit = np.zeros(len(text) + 1, np.int64)
            item, offset = passages.anchors(frequency)
            item_hits, doc_hits, near_docs = [], [], []
            word = passages.words[np.array(passages.start, np.int64)[item] + offset]
            n = frequency[word]
            for lot in np.array_split(np.arange(len(item)), max(1, int(n.sum()) >> 18)):
                each = n[lot]
                rank = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                position = at[np.repeat(first[word[lot]], each) + rank]
                k = np.repeat(item[lot], each)
                centre = np.array(passages.start, np.int64)[k] + np.repeat(offset[lot], each)
                span = np.arange(-window + 1, window)
                same = passages.words[centre[:, None] + span] == text[position[:, None] + span]
                # Words in a row that agree, to the left and right of the posting.
                left = np.cumprod(same[:, window - 1 :: -1], axis=1).sum(axis=1)
                right = np.cumprod(same[:, window - 1 :], axis=1).sum(axis=1)
                size = passages.window[k]
                exact = left + right - 1 >= size
                np.add.at(hit, position[exact] - left[exact] + 1, 1)
                np.add.at(hit, position[exact] + right[exact], -1)
                doc = np.searchsorted(start, position, side="right") - 1
                item_hits.append(k[exact])
                doc_hits.append(doc[exact])
                # Near matches: most words of some window agree where they stand.
                sums = np.cumsum(np.pad(same, ((0, 0), (1, 0))), axis=1)
                best = (sums[:, window:] - sums[:, :-window]).max(axis=1)
                near_docs.append(doc[(best >= np.minimum(near, size)) & ~exact])
            covered = np.concatenate([[0], np.cumsum(np.cumsum(hit[:-1]) > 0)])
            pairs = np.unique(np.stack([np.concatenate(doc_hits), np.concatenate(item_hits)]), axis=1)
            items = np.split(pairs[1], np.searchsorted(pairs[0], np.arange(1, len(found)))) if found else []
            close = np.zeros(len(found), bool)
            close[np.concatenate(near_docs)] = True
            covers = np.cumsum(hit[:-1]) > 0
            spans = []
            for s, m, total in zip(start, length, covered[start + length] - covered[start], strict=True):
                inside = np.flatnonzero(np.diff(covers[s - 1 : s + m + 1].astype(np.int8))) if total else []
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(inside[::2], inside[1::2], strict=True)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(length),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array([sorted(set(names[x])) for x in items], pa.list_(pa.string())),
                    pa.array(close),
                ],
                ["doc_id", "n_words", "spans", "items", "near"],
            )

    return rows


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, near: int = 8, block: int = 100_000) -> DataFrame:
    """Find where documents repeat ``window`` consecutive words of a benchmark item.

    Returns a row per document: ``doc_id``; ``n_words``; ``spans``, the
    stretches of words that such repeats cover (``start`` inclusive, ``end``
    exclusive, counted in words); ``items``, the sorted ids of the repeated items
    as strings; and ``near``, whether a window with a rare word in place agrees in
    ``near`` of its words without agreeing in all.  An item of fewer words is
    one window.

    Null or empty texts have no words; items without words or without an id
    are never found.  Items that repeat an id are one item.  Other columns are
    ignored.  Documents that repeat an id or have none are reported one by one.

    The benchmark is the query set: it is sent to the tasks in blocks of at
    most ``block`` items, and a larger benchmark takes a pass for each block.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.filter("item_id is not null and text is not null").distinct()
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    blocks = max(1, -(-items.count() // block))
    if blocks > 1:
        # Each row gets a key of its own, saved so that every pass sees the same.
        docs = saved(docs.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("doc_id"), "text"), "keyed-documents")
    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, n_words bigint, spans array<struct<start:int,end:int>>, items array<string>, near boolean"
    whole = None
    for k in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        found = docs.mapInArrow(_search(_Passages([(r[0], r[1].encode()) for r in part], window), near), shape)
        whole = found if whole is None else whole.union(found)
    if blocks > 1:
        # Spans of several blocks may overlap; a sweep over their ends joins them.
        merged = F.aggregate(
            F.array_sort(F.flatten(F.collect_list("spans"))),
            F.array().cast("array<struct<start:int,end:int>>"),
            lambda done, s: F.when(
                (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["end"]),
                F.concat(
                    F.slice(done, 1, F.size(done) - 1),
                    F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))),
                ),
            ).otherwise(F.concat(done, F.array(s))),
        )
        names = F.array_sort(F.array_distinct(F.flatten(F.collect_list("items"))))
        whole = whole.groupBy("doc_id").agg(F.first("n_words").alias("n_words"), merged.alias("spans"), names.alias("items"), F.max("near").alias("near"))
        whole = whole.withColumn("doc_id", F.col("doc_id.doc_id"))
    return whole
