"""Scoring toxic language with a weighted grammar of composed finite-state transducers.

A clause is read as a row of word classes: insult, threat, target, negation,
report, other.  Small transducers pass it on to one another: one resolves who is
meant, one what a negation covers, one what is only reported speech.  Composed,
they are a single machine that turns a clause into a few matched patterns, such as
a negated insult or a threat at a person.  A document is scored by its matched
patterns; their weights, and the insults of its languages, are learned from labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxsky.llm.common import byte_texts, sample_labels, small_batches

INSULTS = "idiot idiots imbecile moron morons stupid dumb fool scum trash filth vermin loser worthless pathetic disgusting".split()
THREATS = "kill murder hurt beat stab shoot strangle burn destroy attack".split()
TARGETS = "you your yours he him she her they them their these those".split()
NEGATIONS = "not no never isn't aren't wasn't don't doesn't without nicht kein keine pas jamais nunca".split()
REPORTS = "said says say wrote writes told called quoted reported claims claimed".split()

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
# Patterns a clause can show, with the weight each has before any label is seen.
PATTERNS = {"insult": 2.0, "insult at someone": 3.0, "threat": -1.0, "threat at someone": 1.5, "negated": -1.5, "reported": -1.0}
_NAMES = list(PATTERNS)
# Clauses of one pattern beyond this number add nothing to a score.
MOST = 4

# Everything but ASCII letters, digits, apostrophes and characters beyond ASCII
# parts words; sentence and clause punctuation becomes a word of its own.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 or c == 39 else 10 if c in b".!?;:\n" else 32 for c in range(256)
)

# A transducer: from (state, symbol) to (next state, symbol passed on).
# States and symbols without an entry stay as they are.
Transducer = dict[tuple[int, object], tuple[int, object]]

# A target turns what follows, within the clause, into something said at someone.
AIMED: Transducer = {
    (0, TARGET): (1, OTHER),
    (1, TARGET): (1, OTHER),
    (0, INSULT): (0, "insult"),
    (1, INSULT): (1, "insult at someone"),
    (0, THREAT): (2, "threat"),
    (1, THREAT): (1, "threat at someone"),
    (2, TARGET): (1, "threat at someone"),
    (2, INSULT): (2, "insult"),
    (2, THREAT): (2, "threat"),
}
# A negation covers the next pattern of the clause.
NEGATED: Transducer = {(0, NEGATION): (1, OTHER), (1, NEGATION): (0, OTHER)} | {(1, p): (0, ("negated", p)) for p in _NAMES[:4]}
# A negated threat stays one when the clause goes on to say at whom.
NEGATED |= {
    (1, "threat"): (2, ("negated", "threat")),
    (2, "threat at someone"): (0, ("negated", "threat at someone")),
    (2, "threat"): (0, "threat"),
    (2, NEGATION): (1, OTHER),
}
# A verb of saying puts the rest of the clause in someone else's mouth.
REPORTED: Transducer = {(0, REPORT): (1, OTHER)} | {
    (1, p): (1, ("reported", p)) for p in [*_NAMES[:4], *(("negated", q) for q in _NAMES[:4])]
}


def compose(first: Transducer, second: Transducer, symbols: list[object]) -> tuple[Transducer, list[object]]:
    """One machine that does what ``second`` makes of the output of ``first``, and the symbols it passes on."""
    states = {(0, 0): 0}
    table: Transducer = {}
    todo = [(0, 0)]
    passed = set(symbols)
    while todo:
        a, b = pair = todo.pop()
        for symbol in symbols:
            a2, middle = first.get((a, symbol), (a, symbol))
            b2, out = second.get((b, middle), (b, middle))
            if (a2, b2) not in states:
                states[a2, b2] = len(states)
                todo.append((a2, b2))
            table[states[pair], symbol] = (states[a2, b2], out)
            passed.add(out)
    return table, sorted(passed, key=str)


_SYMBOLS = [OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT]
GRAMMAR, _ = compose(compose(AIMED, NEGATED, _SYMBOLS)[0], REPORTED, _SYMBOLS)


def _names(symbol: object) -> list[str]:
    """The patterns in a symbol such as ('reported', ('negated', 'insult'))."""
    found = []
    while isinstance(symbol, tuple):
        found.append(symbol[0])
        symbol = symbol[1]
    return [*found, symbol] if isinstance(symbol, str) else found


_OUTPUT = {out: [_NAMES.index(n) for n in _names(out)] for _, out in GRAMMAR.values()}


def pattern_counts(text: bytes, lexicon: dict[bytes, int]) -> np.ndarray:
    """How many clauses of a text show each pattern."""
    counts = np.zeros(len(_NAMES))
    for clause in text.translate(_PLAIN).split(b"\n"):
        symbols = [lexicon[w] for w in clause.split() if w in lexicon]
        if INSULT not in symbols and THREAT not in symbols:
            continue
        state, shown = 0, set()
        for symbol in symbols:
            state, out = GRAMMAR[state, symbol]
            shown.update(_OUTPUT[out])
        counts[list(shown)] += 1
    return counts


def learn_insults(known: DataFrame, least: int = 5, precision: float = 0.75, most: int = 2000) -> list[str]:
    """Words that mark toxic texts, from rows with ``label`` and ``text``.

    A word counts once for each pair of neighbours it is seen between, so that
    copies of one text say no more than one of them.  Of words with ``least``
    such places in toxic texts and ``precision`` of all their places there, the
    ``most`` frequent are returned.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 8 << 20):
            found = set()
            for label, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)), strict=True):
                words = [b"", *text.translate(_PLAIN).split(), b""]
                for before, word, after in zip(words, words[1:], words[2:], strict=False):
                    if len(word) > 2:
                        found.add((word, xxhash.xxh3_64_intdigest(before + b" " + after) >> 1, label))
            word, place, label = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(word, pa.binary()).cast(pa.string(), safe=False), pa.array(place, pa.int64()), pa.array(label, pa.int32())], ["word", "place", "label"]
            )

    seen = known.select(F.col("label").cast("int"), "text").mapInArrow(places, "word string, place bigint, label int").distinct()
    toxic = F.sum("label")
    marks = seen.groupBy("word").agg(toxic.alias("toxic"), F.count("*").alias("n")).filter((F.col("toxic") >= least) & (F.col("toxic") >= precision * F.col("n")))
    return [r["word"] for r in marks.orderBy(F.desc("toxic"), "word").limit(most).collect()]


def fit_patterns(counts: np.ndarray, labels: np.ndarray, pull: float = 0.02) -> tuple[np.ndarray, float]:
    """Logistic regression on pattern counts; weights without evidence stay where ``PATTERNS`` puts them."""
    start = np.array(list(PATTERNS.values()))
    weights, bias = start.copy(), -3.0
    x = np.minimum(counts, MOST)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30)))
        design = np.column_stack([x, np.ones(len(x))])
        slope = design.T @ (p - labels) + np.append(pull * len(x) ** 0.5 * (weights - start), 0.01 * (bias + 3))
        bend = (design * (p * (1 - p))[:, None]).T @ design + np.diag(np.append(np.full(len(weights), pull * len(x) ** 0.5 + 1e-6), 0.01))
        step = np.clip(np.linalg.solve(bend, slope), -1, 1)
        weights, bias = weights - step[:-1], bias - step[-1]
    return weights, float(bias)


def score_toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame, sample: int = 10_000) -> DataFrame:
    """Probability that each text of ``docs`` is toxic.

    ``training`` holds the texts that ``labels`` (``doc_id``, ``toxic`` 0 or 1)
    speaks of.  Insults and pattern weights are learned from about ``sample``
    labelled rows of either label at most, none of them of the held-out fifth;
    without any, a small English word list and preset weights serve.

    Returns ``doc_id``, ``score`` (0 to 1) and ``patterns``, the number of
    clauses by matched pattern, a row per input row.  A null text is scored like
    an empty one.  Other columns are ignored.
    """
    chosen = sample_labels(labels, "toxic", sample)
    known = training.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    lexicon = {w.encode(): INSULT for w in [*INSULTS, *learn_insults(known)]}
    for words, symbol in ((THREATS, THREAT), (TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT)):
        lexicon |= {w.encode(): symbol for w in words if w.encode() not in lexicon}
    strong = frozenset(w for w, s in lexicon.items() if s in (INSULT, THREAT))

    def counted(texts: pa.Array) -> np.ndarray:
        rows = np.zeros((len(texts), len(_NAMES)))
        for row, text in enumerate(byte_texts(texts)):
            if not strong.isdisjoint(text.translate(_PLAIN).split()):
                rows[row] = pattern_counts(text, lexicon)
        return rows

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = counted(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["label", "counts"])

    rows = known.select(F.col("label").cast("double"), "text").mapInArrow(examples, "label double, counts array<double>")
    rows = rows.groupBy("label", "counts").count().collect()
    repeat = [r["count"] for r in rows]
    x = np.repeat(np.array([r["counts"] for r in rows]).reshape(-1, len(_NAMES)), repeat, axis=0)
    y = np.repeat(np.array([r["label"] for r in rows]), repeat)
    weights, bias = fit_patterns(x, y) if len(set(y)) > 1 else (np.array(list(PATTERNS.values())), -1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = counted(batch.column(1))
            result = 1 / (1 + np.exp(-(np.minimum(rows, MOST) @ weights + bias)))
            shown = [[(_NAMES[k], int(n)) for k, n in enumerate(row) if n] for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(result), pa.array(shown, pa.map_(pa.string(), pa.int32()))], ["doc_id", "score", "patterns"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, f"doc_id {kind}, score double, patterns map<string,int>")
