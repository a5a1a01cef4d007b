"""Packing, benchmark passages, personal data and nearest vectors.  Personal data here is made up."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from voxsky.llm.decontaminate import find_passages, words
from voxsky.llm.nearest import _rank, nearest
from voxsky.llm.packing import pack, plan_sequences, token_pieces
from voxsky.llm.private_data import KINDS, find_private_data
from voxsky.llm.queries import ranks_file

DOCS = "doc_id bigint, text string, length string, ids string"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [None, "", "a  b \n c", " x ", "it's <|endoftext|>", "é" * 700, "word " * 9000]
    texts += [" ".join(rng.choice(["the", "of", "Thing,", "über", "x1.\n"]) for _ in range(rng.randint(1, 3000))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS)
    rows = pack(token_pieces(docs, ranks_file())).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 2048 for r in pieces[1:]) and [r.start for r in pieces] == list(np.cumsum([0, *(r.length for r in pieces)])[:-1])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_plan_places_every_piece_once():
    rng = random.Random(6)
    for _ in range(30):
        counts = {rng.randint(1, 30): rng.randint(1, 40) for _ in range(12)}
        plan, fill = sorted(plan_sequences(counts, 30)), defaultdict(list)
        for length, n in counts.items():
            own = [p for p in plan if p[0] == length]
            for rank in range(n):
                _, low, first, each, offset = [p for p in own if p[1] <= rank][-1]
                fill[first + (rank - low) // each].append((offset + (rank - low) % each * length, length))
        for places in fill.values():
            ends = [a + b for a, b in sorted(places)]
            assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 30
        # Piece by piece, longest first, each into the fullest sequence with room.
        room: list[int] = []
        for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
            fit = min((g, i) for i, g in enumerate([*room, 30]) if g >= length)[1]
            room[fit : fit + 1] = [([*room, 30])[fit] - length]
        assert len(fill) <= 1.02 * len(room) + 1


def test_passages_match_brute_force(spark):
    rng = random.Random(7)
    vocabulary = [f"w{k}" for k in range(40)]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([4, 12, 25])))) for k in range(12)] + [(90, None), (91, "..."), (None, "w1 w2")]
    texts = [None, "", "!!", "w1"]
    for k in range(60):
        body = [rng.choice(vocabulary) for _ in range(30)]
        inner = (items[k % 12][1].split() * 2)[rng.randint(0, 4) :]
        texts.append(" ".join(body[:9] + inner[: rng.randint(3, 30)] + body[9:]).upper().replace(" W3 ", "--w3, "))
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = defaultdict(set)
    for name, text in items:
        if name is not None and text:
            found = [w.decode() for w in words(text.encode())]
            n = min(10, len(found))
            for k in range(len(found) - n + 1 if n else 0):
                windows[tuple(found[k : k + n])].add(str(name))
    for block in (100, 5):
        for row in find_passages(docs, benchmark, block=block).collect():
            text, hit, names = re.findall(r"[a-z0-9]+", (texts[row.doc_id] or "").lower()), set(), set()
            for window, owners in windows.items():
                for k in range(len(text) - len(window) + 1):
                    if tuple(text[k : k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        names |= owners
            assert row.n_words == len(text) and set(row["items"]) == names
            assert {k for s in row.spans for k in range(s["start"], s["end"])} == hit


def test_passes_over_a_large_benchmark_change_nothing(spark):
    items = [(k, " ".join(f"i{k}w{n}" for n in range(10))) for k in range(30)]
    texts = [(1, " ".join(t for _, t in reversed(items))), (1, items[3][1]), (None, "x " + items[4][1]), (None, "none"), (2, None)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in texts], DOCS)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    one, many = (sorted(map(repr, find_passages(docs, benchmark, block=block).collect())) for block in (100, 7))
    assert len(one) == len(texts) and one == many


def test_personal_data_spans(spark):
    card = "4111111111111111"
    texts = {
        0: None,
        1: "",
        2: "é mail a.b@c.example.org, or 1.2.3.4 and 300.1.1.1",
        3: f"ü {card} x 4111111111111112",
        4: "call +49 (30) 123-4567 now, not +1 2",
        5: "9" * 40_000,
        6: f"{card} 5500005555555559",
    }
    texts |= {10 + k: f"pay {card} to x" for k in range(100)}
    rows = spark.createDataFrame([(i, t, "", "") for i, t in texts.items()], DOCS)
    found = {r.doc_id: r for r in find_private_data(rows).collect()}
    bodies = {i: [(KINDS[s["kind"]], (texts[i] or "")[s["start"] : s["end"]]) for s in r.checked] for i, r in found.items()}
    assert bodies[0] == bodies[1] == bodies[5] == bodies[6] == []
    assert bodies[2] == [("email", "a.b@c.example.org"), ("ip", "1.2.3.4")]
    assert bodies[3] == [("card", card)] and bodies[4] == [("phone", "+49 (30) 123-4567")]
    # Two card numbers in a row pass no strict pattern; the trees add them.
    assert [texts[6][s["start"] : s["end"]] for s in found[6].added] == texts[6].split()


def test_nearest_vectors_reach_their_recall(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(3000, 16)).round(3)
    points[100:400] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in nearest(vectors, vectors.filter("vec_id % 50 = 0")).collect():
        found[r.query_id].append((r.rank, r.vec_id))
    assert set(found) == set(range(0, 3000, 50))
    hits = 0
    for query, got in found.items():
        score = points @ points[query]
        score[query] = -np.inf
        assert sorted(r for r, _ in got) == list(range(1, 21))
        hits += len({v for _, v in got} & set(np.lexsort((np.arange(3000), -score))[:20]))
    assert hits >= 0.9 * 20 * len(found)
    assert nearest(vectors.limit(0), vectors).count() == 0


def test_queries_take_only_their_best_along():
    rng = np.random.default_rng(9)
    points, queries = rng.integers(-3, 4, (4000, 8)).astype(float), rng.normal(size=(30, 8)).round()
    shape = pa.schema([("group", pa.int32()), ("leaf", pa.int32()), ("v", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64())), ("visits", pa.binary())])
    asked = [{"group": 0, "leaf": -1, "v": q, "ids": [n], "visits": b"\xff" * 16} for n, q in enumerate(queries)]
    # Two trees lead to every vector, a few at a time.
    leaves = [{"group": 0, "leaf": tree * 64 + n % 64, "v": points[n], "ids": [n], "visits": None} for tree in (0, 1) for n in range(4000)]
    rows = asked + sorted(leaves, key=lambda row: row["leaf"])
    batches = (pa.RecordBatch.from_pylist(rows[k : k + 50], shape) for k in range(0, len(rows), 50))
    found = defaultdict(list)
    for batch in _rank(8, 21)(batches):
        for row in batch.to_pylist():
            found[row["head"]].append(row["vec_id"])
    for n, query in enumerate(queries):
        assert sorted(found[n]) == sorted(np.lexsort((np.arange(4000), -(points @ query)))[:21])
