"""Classifiers by their accuracy on the fifth of the rows that they do not learn from."""

from __future__ import annotations

import os
import random

import pytest

from voxsky.llm import queries
from voxsky.llm.language_id import identify_language
from voxsky.llm.quality import score_quality
from voxsky.llm.toxicity import GRAMMAR, NEGATION, PATTERNS, TARGET, THREAT, pattern_counts, score_toxicity


@pytest.fixture(scope="module")
def root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_of_held_out_documents(spark, root):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = [r for r in queries.document_languages(spark, root).collect() if r.held_out]
    assert len(rows) > 100 and sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.97 * len(rows)


@pytest.mark.parametrize(("query", "label", "least"), [(queries.document_quality, "quality", 0.9), (queries.document_toxicity, "toxic", 0.85)])
def test_scores_of_held_out_documents(spark, root, query, label, least):
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in query(spark, root).collect() if r.held_out and r.doc_id in truth]
    assert len(rows) > 40 and sum(r.predicted == truth[r.doc_id] for r in rows) >= least * len(rows)


def test_odd_texts_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 !?", None), (None, "Wörter und Sätze", None)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert {(r.lang_pred, r.score) for r in identify_language(docs, docs).collect()} == {("und", 0.0)}
    assert [r.score for r in score_quality(docs, docs, labels).collect()] == [0.5] * 4
    scores = [r.score for r in score_toxicity(docs, docs, labels).collect()]
    assert len(scores) == 4 and max(scores) < 0.5


def test_quality_of_texts_without_spaces(spark):
    # Made-up strings of Chinese characters: same start and length, other characters after it.
    rng = random.Random(3)
    start = "".join(chr(0x4E00 + k) for k in range(70))
    texts = [start + "".join(chr(0x5000 + 40 * (i % 2) + rng.randrange(40)) for _ in range(60)) + "\u4e00\u4e01" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, docs, labels).collect()}
    assert sum((scores[i] > 0.5) == (i % 2 == 1) for i in range(300, 400)) >= 95


def test_quality_that_shows_in_vocabulary_alone(spark):
    # Made-up words of one shape.  The few labelled texts use half of the words of their kind, the scored ones the other half; the rest use all.
    rng = random.Random(4)
    words = [["".join(rng.choice("abdegilmnorstu") for _ in range(6)) for _ in range(120)] for _ in range(2)]

    def text(kind: int, first: int, last: int) -> str:
        return " ".join(rng.choice(words[kind][first:last]) for _ in range(80))

    labelled, scored, rest = ([text(i % 2, *part) for i in range(n)] for n, part in ((200, (0, 60)), (100, (60, 120)), (2000, (0, 120))))
    docs = spark.createDataFrame(list(enumerate(labelled + scored + rest)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, docs, labels).collect()}
    assert sum((scores[i] > 0.5) == (i % 2 == 1) for i in range(200, 300)) >= 95


def test_negation_and_reports_soften_a_clause(spark):
    docs = spark.createDataFrame([(0, "You are an idiot."), (1, "He is not an idiot."), (2, "A fine day.")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(docs, docs, labels).collect()}
    assert score[0] > 0.5 and score[0] > score[1] > score[2]


def test_negated_threats_are_none():
    lexicon = {b"not": NEGATION, b"hurt": THREAT, b"kill": THREAT, b"you": TARGET}
    shown = lambda text: {name for name, n in zip(PATTERNS, pattern_counts(text, lexicon), strict=True) if n}
    assert shown(b"I will hurt you.") == {"threat", "threat at someone"}
    assert shown(b"I will not hurt you.") == {"negated", "threat", "threat at someone"}
    # The second threat of a clause is not negated, so it counts as plainly as the first is denied.
    states = [0]
    passed = []
    for symbol in (NEGATION, THREAT, THREAT, TARGET):
        state, out = GRAMMAR[states[-1], symbol]
        states.append(state)
        passed.append(out)
    assert passed[1:] == [("negated", "threat"), "threat", "threat at someone"]
    assert GRAMMAR[GRAMMAR[GRAMMAR[0, NEGATION][0], THREAT][0], TARGET][1] == ("negated", "threat at someone")
