"""Removing passages that a corpus repeats, found by sliding runs of sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxsky.llm.common import UNSPACED, small_batches

# A sentence, or a clause of one, with the punctuation and white space after it.
_SENTENCE = re.compile(r"[^.!?,;:\n。！？]*[.!?,;:\n。！？]+\s*|[^.!?,;:\n。！？]+")
_DENSE = re.compile(rf"[{UNSPACED}]|\S{{41}}")
_WORD = re.compile(rf"\s*(?:[{UNSPACED}]|[^\s{UNSPACED}]{{1,40}})")

# Sentences of more words are cut further, into parts of at most ``PART`` words.
LONGEST = 14
PART = 12


def _cut_long(words: list[str]) -> list[list[str]]:
    """The words of a long sentence in parts, cut where a word's own hash says so: equal passages are cut alike."""
    out, start = [], 0
    for at, word in enumerate(words, 1):
        if at - start == PART or not crc32(word.strip().lower().encode("utf-8", "replace")) & 7:
            out.append(words[start:at])
            start = at
    return [*out, words[start:]] if start < len(words) else out


def _pieces(text: str) -> tuple[list[str], list[int]]:
    """``sentences`` of a text and their numbers of words.

    A character of a script without spaces is a word, and so are 40 characters of a longer word.
    """
    pieces = _SENTENCE.findall(text)
    dense = _DENSE.search(text)
    counts = [len(_WORD.findall(p)) for p in pieces] if dense else [len(p.split()) for p in pieces]
    if max(counts, default=0) <= LONGEST:
        return pieces, counts
    out, sizes = [], []
    for piece, count in zip(pieces, counts, strict=True):
        if count <= LONGEST:
            out.append(piece)
            sizes.append(count)
            continue
        parts = _cut_long(_WORD.findall(piece))
        out += map("".join, parts)
        sizes += map(len, parts)
        out[-1] += piece[len(piece.rstrip()) :]
    return out, sizes


def sentences(text: str) -> list[str]:
    """``text`` in pieces that end at sentence or clause punctuation or a line's end; joined, they give ``text``.

    Where more than ``LONGEST`` words have no such mark, the pieces are parts of a sentence.
    """
    return _pieces(text)[0]


def _windows(counts: list[int], least: int) -> Iterator[tuple[int, int]]:
    """The shortest runs of two or more sentences with ``least`` words, from every start and up to every end.

    Together they cover any passage that long to its last sentence.
    """
    end, total = 0, 0
    for start, count in enumerate(counts):
        while end < len(counts) and (total < least or end < start + 2):
            total += counts[end]
            end += 1
        if total < least or end < start + 2:
            break
        if count:
            yield start, end
        total -= count
    start, total = 0, sum(counts[:2])
    for end in range(3, len(counts) + 1):
        total += counts[end - 1]
        while start < end - 2 and total - counts[start] >= least:
            total -= counts[start]
            start += 1
        # Otherwise it is the shortest from its start too, and known.
        if start < end - 2 and total - counts[end - 1] >= least:
            yield start, end


def _runs(least_words: int):
    """A row per run of sentences by which passages are compared."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in small_batches(batches, 4 << 20):
            owner, first, last, keys = [], [], [], []
            for row, text in enumerate(batch.column(1).fill_null("").to_pylist()):
                pieces, counts = _pieces(text)
                plain = [" ".join(s.lower().split()) for s in pieces]
                for start, end in _windows(counts, least_words):
                    owner.append(row)
                    first.append(start)
                    last.append(end)
                    keys.append(digest(" ".join(plain[start:end])))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owner, pa.int32())),
                    pa.array(first, pa.int32()),
                    pa.array(last, pa.int32()),
                    pa.array(keys, pa.uint64()).view(pa.int64()),
                ],
                ["doc_id", "first", "last", "run"],
            )

    return rows


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the sentences that their runs cover."""
    for batch in small_batches(batches):
        texts, total, gone = batch.column("text").to_pylist(), [], []
        for row, runs in enumerate(batch.column("runs").to_pylist()):
            parts = sentences(texts[row] or "")
            total.append(len(parts))
            covered = 0
            if runs:
                keep, at = [], 0
                for run in sorted(runs, key=lambda r: r["first"]):
                    keep += parts[at : max(at, run["first"])]
                    covered += max(0, run["last"] - max(at, run["first"]))
                    at = max(at, run["last"])
                texts[row] = "".join(keep + parts[at:])
            gone.append(covered)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
            ["doc_id", "text", "n_sentences", "n_removed"],
        )


def drop_repeated_passages(docs: DataFrame, least_words: int = 15) -> DataFrame:
    """Remove sentences covered by a run of sentences that the corpus has earlier.

    A run starts or ends at any sentence and takes in as many as give
    ``least_words`` words, two at least; case and white space don't count.  Sentences of more
    than ``LONGEST`` words are cut into parts first, so a passage needs no
    punctuation to be found.  In scripts without spaces characters are counted.
    Of equal runs the one with the smallest ``doc_id``, then the first in the
    text, stays; runs repeated within one document count too, unless they
    overlap the one that stays.

    Returns ``doc_id``, ``text`` (cleaned), ``n_sentences`` (clauses and parts count) and
    ``n_removed``, a row per input row.  A null text stays null.  Documents
    without an id are returned as they are.  Rows that repeat an id are one
    document and are cleaned alike.  Other columns are ignored.

    Runs are told apart by 64-bit hashes: among 10^12 of them, about one in
    40 million is taken for another.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.filter("doc_id is not null").mapInArrow(_runs(least_words), f"doc_id {kind}, first int, last int, run bigint")
    # Sorted by place, equal runs follow the one that stays: one shuffle, and no group is held in memory.
    earlier = Window.partitionBy("run").orderBy("doc_id", "first", "last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = runs.withColumn("kept", F.first(F.struct("doc_id", "last")).over(earlier))
    extra = placed.filter((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("first") >= F.col("kept.last")))
    extra = extra.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    marked = docs.join(extra, "doc_id", "left").select("doc_id", "text", "runs")
    return marked.mapInArrow(_cut, f"doc_id {kind}, text string, n_sentences bigint, n_removed bigint")
