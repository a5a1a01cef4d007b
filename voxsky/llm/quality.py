"""Scoring the quality of texts from random-indexing word vectors and a small network.

Every word has a fixed random index vector with a few marks of +1 or -1.  Its word
vector is the sum of the index vectors of the words that stand next to it, over the
whole corpus.  A document is the mean of its words' vectors beside its length and how
often it repeats words.  A two-layer network learns from labelled documents, and a
temperature fitted on rows it did not see makes its outputs probabilities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxsky.llm.common import UNSPACED, sample_labels, small_batches

# Words share a table of fixed size by their hash, so that it fits into every task.
SLOTS = 1 << 17
WIDTH = 48
MARKS = 4
REACH = 2
# Slots whose sums travel in one row, in the smallest type that holds them.
CHUNK = 16
FEATURES = WIDTH + 4
# Bytes of text that are split into words together.
BATCH = 4 << 20

_random = np.random.default_rng(11)
_PLACE = _random.integers(0, WIDTH, (SLOTS, MARKS))
_SIGN = _random.choice(np.array([-1, 1], np.int32), (SLOTS, MARKS))

# Scripts without spaces give a word a character; marks such as || are words too.
_WORD = re.compile(rf"[{UNSPACED}]|[^\W\d{UNSPACED}]{{1,24}}|\d{{1,24}}|[^\w\s]{{1,8}}")


class _Slots(dict):
    """Place of a word in the table.  Numbers count by their length alone."""

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        plain = "0" * len(word) if word.isdigit() else word
        value = self[word] = xxhash.xxh3_64_intdigest(plain.encode("utf-8", "replace")) % SLOTS
        return value

    def of(self, text: str) -> np.ndarray:
        """Slots of all words of a text."""
        words = _WORD.findall(text)
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the index vectors of every word's neighbours, over a task."""
    slots, total = _Slots(), np.zeros(SLOTS * WIDTH, np.int32)
    for batch in small_batches(batches, BATCH):
        for text in batch.column(0).fill_null("").to_pylist():
            words = slots.of(text)
            for apart in range(1, REACH + 1):
                left, right = words[:-apart], words[apart:]
                for k in range(MARKS):
                    np.add.at(total, left * WIDTH + _PLACE[right, k], _SIGN[right, k])
                    np.add.at(total, right * WIDTH + _PLACE[left, k], _SIGN[left, k])
    chunks = total.reshape(-1, CHUNK * WIDTH)
    most = np.abs(chunks).max(axis=1)
    yield from _chunks({n: chunks[n].astype(np.min_scalar_type(-1 - int(most[n]))) for n in np.flatnonzero(most).tolist()})


def _chunks(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], ["chunk", "sums"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word vectors from the sums of all tasks; logarithms keep frequent neighbours from drowning the others."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            total[chunk] = total.get(chunk, 0) + np.frombuffer(sums.as_buffer(), f"i{len(sums.as_buffer()) // (CHUNK * WIDTH)}").astype(np.int64)
    yield from _chunks({n: (np.sign(c) * np.log1p(np.abs(c))).astype(np.float32) for n, c in total.items()})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Random-indexing vectors of all words, from every text of ``docs``.

    The table has ``SLOTS`` rows whatever the corpus, so what reaches the driver has
    a fixed size; words beyond that number share rows.
    """
    sums = docs.select(F.col("text").cast("string")).mapInArrow(_company, "chunk int, sums binary")
    table = np.zeros((SLOTS // CHUNK, CHUNK * WIDTH), np.float32)
    for row in sums.repartition("chunk").mapInArrow(_added, "chunk int, sums binary").toLocalIterator():
        table[row["chunk"]] = np.frombuffer(row["sums"], np.float32)
    table = table.reshape(SLOTS, WIDTH)
    used = table.any(axis=1)
    if used.any():
        table[used] -= table[used].mean(axis=0)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def _document_vector(text: str, slots: _Slots, vectors: np.ndarray) -> np.ndarray:
    words = slots.of(text)
    out = np.zeros(FEATURES, np.float32)
    if len(words):
        at, n = np.unique(words, return_counts=True)
        out[:WIDTH] = n @ vectors[at] / len(words)
        out[-4:] = math.log(len(words)), len(text) / len(words) / 10, len(at) / len(words), np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0
    return out


@dataclass
class Network:
    """Two layers with a tanh between them, and the temperature of the output."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.inner + self.inner_bias) @ self.outer + self.outer_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""
    grid = np.geomspace(0.25, 8, 60)
    scaled = logits[None, :] / grid[:, None]
    return float(grid[np.argmin((np.logaddexp(0, scaled) - labels * scaled).mean(axis=1))])


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, decay: float = 1e-3) -> Network:
    """Fit by Adam in mini-batches on four fifths of the rows; the rest sets the temperature."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(x))
    held, seen = order[: len(x) // 5], order[len(x) // 5 :]
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    net = Network(
        x.mean(axis=0), x.std(axis=0) + 1e-3, rng.normal(0, 1 / math.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), math.log(share / (1 - share))
    )
    net.outer = rng.normal(0, 0.1, hidden)
    z = (x - net.mean) / net.scale
    weights = [net.inner, net.inner_bias, net.outer, np.array([net.outer_bias])]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        rng.shuffle(seen)
        for start in range(0, len(seen), 128):
            rows = seen[start : start + 128]
            inner = np.tanh(z[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -40, 40))) - y[rows]) / len(rows)
            back = error[:, None] * weights[2] * (1 - inner**2)
            slopes = [z[rows].T @ back + decay * weights[0], back.sum(axis=0), inner.T @ error + decay * weights[2], np.array([error.sum()])]
            step += 1
            for w, g, a, b in zip(weights, slopes, first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= 0.003 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    net.inner, net.inner_bias, net.outer, net.outer_bias = *weights[:3], float(weights[3][0])
    if len(held):
        net.temperature = best_temperature(net.logits(x[held]), y[held])
    return net


def score_quality(docs: DataFrame, training: DataFrame, labels: DataFrame, sample: int = 8000) -> DataFrame:
    """Probability that each text of ``docs`` is of good quality.

    ``training`` holds the texts that ``labels`` (``doc_id``, ``quality`` 0 or 1)
    speaks of; it gives the word vectors too.  The network learns from about
    ``sample`` labelled rows of either label at most, none of them of the fifth
    that is held out; everything else covers all rows.

    Returns ``doc_id`` and ``score`` (0 to 1), a row per input row.  A null text
    is scored like an empty one.  Without labels of both kinds every score is
    their share (0.5 without any).  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chosen = sample_labels(labels, "quality", sample)
    vectors = word_vectors(training)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots()
        for batch in small_batches(batches, BATCH):
            rows = [_document_vector(t, slots, vectors).tobytes() for t in batch.column(1).fill_null("").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "x"])

    known = training.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = known.select(F.col("label").cast("double"), "text").mapInArrow(examples, "label double, x binary").collect()
    rows.sort()
    y = np.array([r["label"] for r in rows])
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(-1, FEATURES).astype(np.float64)
    net = train_network(x, y) if len(set(y)) > 1 else None
    fixed = float(y.mean()) if len(y) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots()
        for batch in small_batches(batches, BATCH):
            texts = batch.column(1).fill_null("").to_pylist()
            x = np.array([_document_vector(t, slots, vectors) for t in texts]).reshape(-1, FEATURES)
            result = net.probability(x) if net else np.full(len(texts), fixed)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(result.astype(np.float64))], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, f"doc_id {kind}, score double")
