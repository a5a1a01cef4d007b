"""Resampling and mixing against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from voxsky.llm.mixing import mix_sources
from voxsky.llm.resampling import resample_to_target, span_crcs, word_runs

# Invented texts with odd cases: null, empty, no words, other alphabets, one very long word, repeats.
ODD = [None, "", " .,! ", "Straße ÉTÉ 12x", "漢字。" * 200, "a" * 1000 + " B", "one One ONE one", "\x00a\x7fb"]


def texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "delta", "épsilon", "zeta", "eta", "theta"]
    return [*ODD, *("  ".join(rng.choices(words, k=rng.randrange(60))) + "." for _ in range(n))]


def runs(text: str | None) -> tuple[list[str], list[str]]:
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def test_spans_of_every_length_have_the_checksums_of_zlib():
    data = np.random.default_rng(1).integers(0, 256, 5000, np.uint8)
    lengths = np.array([*range(1, 400), 1, 4096, 64, 65, 128, 129])
    starts = np.random.default_rng(2).integers(0, 900, len(lengths))
    expected = [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths, strict=True)]
    assert span_crcs(data, starts, lengths).tolist() == expected
    assert span_crcs(data, starts, lengths, limit=100).tolist() == expected


def test_word_runs_of_a_batch():
    bodies = texts(1, 30)
    words, owner, bucket = word_runs([(t or "").encode() for t in bodies], 1000)
    assert words.tolist() == [len(runs(t)[0]) for t in bodies]
    found = defaultdict(Counter)
    for o, b in zip(owner.tolist(), bucket.tolist(), strict=True):
        found[o][b] += 1
    for n, text in enumerate(bodies):
        assert found[n] == Counter(zlib.crc32(r.encode()) % 1000 for r in runs(text)[1])


def resampled(docs: list[tuple[int | None, str | None]], target: list[str | None], percent: int, least: int, buckets: int) -> list[tuple]:
    count = lambda bodies: Counter(zlib.crc32(r.encode()) % buckets for t in bodies for r in runs(t)[1])
    s, t = count(x for _, x in docs), count(target)
    n_s, n_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        words, features = runs(text)
        weight = sum(gain[zlib.crc32(r.encode()) % buckets] for r in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(words), len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is not None, r[0]))
    ranks = {id(r): n for n, r in enumerate(able[: len(able) * percent // 100], 1)}
    return [(*r, ranks.get(id(r))) for r in rows]


def test_resampling_equals_a_plain_version(spark):
    docs, target = list(enumerate(texts(2, 300))), ["gamma delta gamma", None, *texts(3, 5)]
    docs += [(None, "alpha " * 30), (20, docs[20][1])]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id bigint, text string, rank int, score string").repartition(5)
    out = resample_to_target(frame, spark.createDataFrame([(t,) for t in target], "text string"), buckets=500)
    assert out.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted((tuple(r) for r in out.collect()), key=key) == sorted(resampled(docs, target, 25, 20, 500), key=key)


def test_resampling_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample_to_target(none, none).collect() == []
    some = spark.createDataFrame([(1, "a b"), (2, None)], none.schema)
    assert {(r.doc_id, r.n_features, r["rank"]) for r in resample_to_target(some, none, 100, 1).collect()} == {(1, 3, 1), (2, 0, None)}


def shared_out(sizes: dict[str | None, int], percent: int = 150) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[n % 3] for n, s in enumerate(names)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) * percent / 100 - sum(2 * sizes[s] for s in full)
        each = rest / (sum(weight[s] for s in names if s not in full) or 1)
        over = {s for s in names if s not in full and each * weight[s] > 2 * sizes[s]}
        if not over:
            return {s: 2.0 * sizes[s] if s in full else each * weight[s] for s in names}
        full |= over


@pytest.fixture(scope="module")
def mix_input(spark):
    # Invented documents: a source with most of the words, tiny ones, an empty and a null name.
    rng = random.Random(5)
    names = ["big"] * 300 + ["b"] * 60 + ["a"] * 20 + ["é"] * 30 + [""] * 10 + ["z"] * 3 + [None] * 9
    rows = [(i, " w x" * rng.randrange(80) if i % 17 else None, s) for i, s in enumerate(names)]
    rows += [(5, rows[5][1], "big"), (None, "q r s", "b"), (900, "", "nothing")]
    return spark.createDataFrame([(*r, 1, 2.0) for r in rows], "doc_id bigint, text string, source string, size int, target double").repartition(7)


def test_mix_meets_its_targets(spark, mix_input):
    rows = mix_sources(mix_input).collect()
    assert len(rows) == mix_input.count() and Counter(rows) == Counter(mix_sources(mix_input).collect())
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    assert sizes == Counter(
        {s: n for s, n in ((s, sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in mix_input.collect() if r.source == s)) for s in {r.source for r in rows})}
    )
    targets = shared_out(dict(sizes))
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source], abs=1e-6)
        assert abs(taken[r.source] - r.target) <= 0.5
        # Whole passes come first: nobody is taken twice while another has not been taken once.
        assert r.taken >= r.size * int(r.target // max(1, r.source_size))


def test_better_documents_are_drawn_more_often(spark):
    rows = [(i, "some plain words here" if i % 2 else "1 2 3 4", "s") for i in range(2000)]
    rows += [(5000 + i, "more words", "t") for i in range(20000)]
    out = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), percent=20, weights=(1, 4))
    drawn = Counter(r.doc_id % 2 for r in out.filter("source = 's' and taken > 0").collect())
    assert drawn[1] > 2 * drawn[0] > 0


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).collect() == []
    assert [r.taken for r in mix_sources(spark.createDataFrame([(1, None, None)], "doc_id bigint, text string, source string")).collect()] == [0]
