"""De-duplication operators against brute force and on odd rows.  All texts are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from voxsky.llm import near_dedup
from voxsky.llm.components import connected_components
from voxsky.llm.line_dedup import drop_repeated_chunks
from voxsky.llm.near_dedup import near_duplicates
from voxsky.llm.substring_dedup import drop_repeated_passages, sentences

# A column that clashes with names the operators use inside.
SCHEMA = "doc_id bigint, text string, run string, removed string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA)


def prose(rng, words):
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) + str(rng.randint(0, 60)) for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    texts = {}
    for i in range(0, 240, 4):
        words = prose(rng, rng.choice([3, 40, 90])).split()
        texts[i] = " ".join(words)
        for k in (1, 2, 3):
            edited = list(words)
            for _ in range(k):
                edited[rng.randrange(len(edited))] = f"new{rng.randint(0, 9999)}"
            texts[i + k] = texts[i] if i % 12 == 0 else " ".join(edited)
    return texts | {1000: None, 1001: "", 1002: " \n\t", 1003: "One", 1004: "one", 1005: "one two " * 20_000}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(spark, corpus, size):
    rows = near_duplicates(frame(spark, [*corpus.items(), (None, "one")]), size).collect()
    sets = {}
    for i, text in corpus.items():
        words = (text or "").lower().split()
        n = min(size, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if group[b] < group[a] and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    group[a], changed = group[b], True
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(corpus) + 1 and found[None].kept and found[None].component_id is None
    for i in corpus:
        assert (found[i].n_shingles, found[i].component_id, found[i].kept) == (len(sets[i]), group[i], group[i] == i)


def test_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(1)
    words = prose(rng, 120).split()
    texts = []
    for i in range(400):
        copy = list(words)
        copy[rng.randrange(120)] = f"own{i}"
        texts.append((i, " ".join(copy)))
    found = near_duplicates(frame(spark, texts), 2).collect()
    assert {r.component_id for r in found} == {0}


def test_pairs_in_crowded_tree_nodes_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEAF", 2)
    monkeypatch.setattr(near_dedup, "CROWD", 3)
    rng = np.random.default_rng(3)
    common = rng.integers(0, 256, 64, dtype=np.uint8)
    # All sketches have much in common, but only those of a pair are alike.
    sketches = [np.where(rng.random(64) < 0.63, common, rng.integers(0, 256, 64, dtype=np.uint8)).tobytes() for _ in range(600)]
    nodes = spark.createDataFrame([(i, sketches[i // 2]) for i in range(1200)], "node bigint, sketch binary")
    group = {r.id: r.component for r in connected_components(near_dedup._candidates(nodes, 0.5, 0.8)).collect()}
    assert [i for i in range(0, 1200, 2) if group.get(i, i) != group.get(i + 1, i + 1)] == []


def test_repeated_chunks_go_and_the_rest_stays(spark):
    rng = random.Random(2)
    shared = [prose(rng, 8) for _ in range(30)]
    texts = {i: "\n".join([prose(rng, 6) for _ in range(i + 3)] + shared + [prose(rng, 6)]) for i in range(4)}
    odd = {10: None, 11: "", 12: "\n" * 50, 13: "one line", 14: "\n" * 50, 15: "one line"}
    found = {r.doc_id: r for r in drop_repeated_chunks(frame(spark, [*(texts | odd).items(), (None, texts[0])])).collect()}
    assert found[0].text == texts[0] and found[None].text == texts[0]
    assert all(found[i].text == odd[i] for i in odd)
    for i in (1, 2, 3):
        gone = {k for r in found[i].removed for k in range(r["first"], r["first"] + r["lines"])}
        lines = texts[i].split("\n")
        assert found[i].text == "\n".join(x for k, x in enumerate(lines) if k not in gone)
        assert len(gone) >= 15 and {lines[k] for k in gone} <= set(shared)


def test_every_repeated_run_of_lines_goes(spark):
    rng = random.Random(9)
    lines = [prose(rng, 5) for _ in range(40)] + ["", "", ""]
    texts = {i: [rng.choice(lines) if rng.random() < 0.3 else prose(rng, 5) for _ in range(rng.randint(2, 9))] for i in range(80)}
    for i in range(80, 160):
        start, source = rng.randint(0, 3), texts[rng.randint(0, 79)]
        texts[i] = [prose(rng, 4), *source[start : start + rng.randint(2, 4)], prose(rng, 4)]
    texts |= {200: texts[3], 201: ["a"] * 5, 202: ["x", "", "", "", "", "y"], 203: ["x", "", "", "", "", "y"]}
    seen, expected = {}, {}
    for i, own in texts.items():
        gone = set()
        for k in range(len(own) - 1):
            if any(own[k : k + 2]) and seen.setdefault(tuple(own[k : k + 2]), (i, k)) not in ((i, k), (i, k - 1)):
                gone |= {k, k + 1}
        gone |= {k for k, x in enumerate(own) if not x and {k - 1, k + 1} <= gone}
        expected[i] = "\n".join(x for k, x in enumerate(own) if k not in gone)
    expected[203] = ""
    found = {r.doc_id: r.text for r in drop_repeated_chunks(frame(spark, [(i, "\n".join(t)) for i, t in texts.items()])).collect()}
    assert found == expected and found[200] == "" and found[201] == "a\na"


def test_repeated_passage_is_removed_from_later_documents(spark):
    rng = random.Random(3)
    passage = ". ".join(prose(rng, 9) for _ in range(7)) + ". "
    texts = {i: prose(rng, 20) + ". " + passage + prose(rng, 20) + "." for i in range(3)}
    odd = {10: None, 11: "", 12: "Yes. No. Yes. No.", 13: "Yes. No. Yes. No."}
    found = {r.doc_id: r for r in drop_repeated_passages(frame(spark, [*(texts | odd).items(), (None, texts[1])])).collect()}
    assert found[0].text == texts[0] and found[None].text == texts[1]
    assert all(found[i].text == odd[i] and found[i].n_removed == 0 for i in odd)
    for i in (1, 2):
        assert found[i].text == texts[i].replace(passage, "") and found[i].n_removed == 7


def test_passages_without_punctuation_or_spaces_are_removed(spark):
    rng = random.Random(12)
    passage = prose(rng, 80)
    chinese = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(60))
    texts = {0: passage, 1: passage, 2: f"{prose(rng, 30)} {passage} {prose(rng, 30)}", 3: chinese, 4: chinese, 5: "word " * 400}
    found = {r.doc_id: r.text for r in drop_repeated_passages(frame(spark, texts.items())).collect()}
    assert found[0] == passage and found[3] == chinese and found[1] == found[4] == ""
    assert 60 <= len(found[2].split()) <= 60 + 16
    # One run of two parts stays, and the shorter part at the end.
    assert 15 <= len(found[5].split()) < 36


def test_sentences_join_to_the_text():
    for text in ("", "a", "A b. C, d!\n\n e?? f", "...", "x\r\ny。z", " a b" * 50 + " \t", "語" * 90 + " x", "q" * 999 + ". "):
        assert "".join(sentences(text)) == text


def test_empty_table(spark):
    none = frame(spark, [])
    assert near_duplicates(none).count() == drop_repeated_chunks(none).count() == drop_repeated_passages(none).count() == 0
