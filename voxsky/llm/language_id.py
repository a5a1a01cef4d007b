"""Language identification by sparse logistic regression over character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxsky.llm.common import held_out, sample_labels, small_batches

BITS = 15
LONGEST = 3
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """For every character its small letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            small = char.lower()
            table[code] = ord(small) if len(small) == 1 else code
    return table


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of one to three characters with their counts.

    Anything between words counts as one space.  Long texts are counted in
    parts, so memory stays bounded.
    """
    table = _letters()
    total = np.zeros(1 << BITS, np.int64)
    for start in range(0, len(text), 1 << 20):
        codes = table[np.frombuffer(text[start : start + (1 << 20)].encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]]).astype(np.uint32)
        space = codes == 32
        codes = codes[~(space & np.concatenate([[False], space[:-1]]))]
        if len(codes) < 3:
            continue
        key = np.zeros(len(codes), np.uint32)
        for n in range(1, LONGEST + 1):
            key = (key[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1) + np.uint32(n)
            total += np.bincount((key ^ (key >> np.uint32(15))) & np.uint32((1 << BITS) - 1), minlength=1 << BITS)
    at = np.flatnonzero(total)
    return at, total[at]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a task each n-gram occurs."""
    seen, documents = np.zeros(1 << BITS, np.int64), 0
    for batch in small_batches(batches):
        for text in batch.column(0).fill_null("").to_pylist():
            seen[ngram_counts(text)[0]] += 1
            documents += 1
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array([*at.tolist(), -1]), pa.array([*seen[at].tolist(), documents])], ["gram", "n"])


def _weights(text: str, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF vector of a text, scaled to length one."""
    at, count = ngram_counts(text)
    value = (1 + np.log(count)) * rarity[at]
    return at, value / max(float(np.sqrt(value @ value)), 1e-12)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1
) -> np.ndarray:
    """Multinomial logistic regression by follow-the-regularised-leader with elastic-net penalties.

    ``l1`` keeps the weights of n-grams that tell languages apart too little at zero.
    """
    z, n = np.zeros((1 << BITS, classes)), np.zeros((1 << BITS, classes))

    def weights(at):
        pull = z[at]
        return np.where(np.abs(pull) <= l1, 0.0, -(pull - np.sign(pull) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rng = np.random.default_rng(3)
    for _ in range(epochs):
        for row in rng.permutation(len(rows)):
            at, value = rows[row]
            w = weights(at)
            logits = value @ w
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[row]] -= 1
            slope = value[:, None] * error
            square = slope * slope
            z[at] += slope - (np.sqrt(n[at] + square) - np.sqrt(n[at])) / alpha * w
            n[at] += square
    return weights(np.arange(1 << BITS))


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    grid = np.geomspace(0.05, 8, 80)
    scaled = logits[None] / grid[:, None, None]
    top = scaled.max(axis=2, keepdims=True)
    spread = np.log(np.exp(scaled - top).sum(axis=2)) + top[..., 0]
    return float(grid[np.argmin((spread - scaled[:, np.arange(len(labels)), labels]).mean(axis=1))])


def identify_language(docs: DataFrame, training: DataFrame, sample: int = 600) -> DataFrame:
    """Predict the language of each text of ``docs``.

    ``training`` has ``doc_id``, ``text`` and ``lang``; rows of the held-out
    fifth and rows without a language are not learned from.  N-gram rarity comes
    from all other rows; the weights from about ``sample`` texts of each
    language at most.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (the calibrated probability
    of that language), a row per input row.  Texts that are null or have no
    letter are ``und`` with score 0, as all are if there is nothing to learn
    from.  Only the text is looked at; other columns of ``docs`` are ignored.
    """
    learn = training.select("doc_id", F.col("text").cast("string").alias("text"), "lang").filter(~held_out() & F.col("lang").isNotNull())
    found = learn.select("text").mapInArrow(_frequencies, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    seen = {r["gram"]: r["n"] for r in found.collect()}
    documents = seen.pop(-1, 0)
    rarity = np.full(1 << BITS, np.log(1.0 + documents))
    for gram, n in seen.items():
        rarity[gram] = np.log((1.0 + documents) / (1.0 + n)) + 0.1

    chosen = sample_labels(learn.select("doc_id", "lang"), "lang", sample)
    rows = learn.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            vectors = [_weights(t, rarity) for t in batch.column(2).fill_null("").to_pylist()]
            at = pa.array([v[0].astype(np.int32).tobytes() for v in vectors], pa.binary())
            value = pa.array([v[1].astype(np.float32).tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), at, value], ["doc_id", "label", "at", "value"])

    kind = learn.schema["doc_id"].dataType.simpleString()
    known = sorted(rows.mapInArrow(examples, f"doc_id {kind}, label string, at binary, value binary").collect())
    known = [r for r in known if r["at"]]
    names = sorted({r["label"] for r in known})
    weights, temperature = np.zeros((1 << BITS, max(1, len(names)))), 1.0
    if names:
        vectors = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["value"], np.float32).astype(np.float64)) for r in known]
        labels = np.array([names.index(r["label"]) for r in known])
        # Every eighth row is kept back to set the temperature.
        fit = np.arange(len(known)) % 8 != 7
        weights = train_ftrl([v for v, f in zip(vectors, fit, strict=True) if f], labels[fit], len(names))
        if (~fit).any():
            logits = np.array([v @ weights[at] for (at, v), f in zip(vectors, fit, strict=True) if not f])
            temperature = _temperature(logits, labels[~fit])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            languages, scores = [], []
            for text in batch.column(1).fill_null("").to_pylist():
                at, value = _weights(text, rarity)
                if not len(at) or not names:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                logits = value @ weights[at] / temperature
                best = int(logits.argmax())
                languages.append(names[best])
                scores.append(float(1 / np.exp(logits - logits[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
