"""The prefix tree against a plain Python version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from voxsky.llm import prefix_trie as trie


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes from their definition: a node is a tuple of turns."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = lambda node: [n for n in members if n[: len(node)] == node]
    children = lambda node: [n for n in below(node) if len(n) == len(node) + 1]
    out = set()
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node))
        out.add(
            (
                min(found),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(found),
                len(children(node)),
                sum(not children(n) for n in below(node)),
                sum((len(members[n]) - 1) * len(n[-1][1]) for n in below(node) if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return out


def test_nodes_equal_a_plain_version(spark):
    # Made-up chat turns from a small stock, so that many conversations begin alike; a third are one conversation.
    rng = random.Random(7)
    stock = [("user", "hi"), ("user", "é😀"), ("assistant", "hi"), ("", ""), ("assistant", "well then")]
    talks = {c: [stock[0]] * 3 if c % 3 == 0 else rng.choices(stock, k=rng.randrange(7)) for c in range(200)}
    rows = [(c, t, role or None, text or None, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth string").repartition(5)
    paths = trie.conversation_paths(turns)
    absent = spark.createDataFrame([(c, [], []) for c, t in talks.items() if not t], paths.schema)
    assert {tuple(r) for r in trie.prefix_trie(paths.unionByName(absent)).collect()} == plain(talks)


@pytest.mark.parametrize("size", [1, 2, 5, 50])
def test_shards_of_any_size_merge_alike(size):
    rng = random.Random(size)
    talks = {c: [(t, "ab"[: t % 3]) for t in rng.choices("abc", k=rng.randrange(6)) for t in [ord(t)]] for c in range(60)}
    rows = sorted(([bytes([t]) for t, _ in turns], c, [len(x) for _, x in turns]) for c, turns in talks.items())
    parts = [p for n in range(0, len(rows), size) for p in trie._shard_nodes(n, [(c, path, chars) for path, c, chars in rows[n : n + size]])]
    schema = trie._schema(trie._PART)
    edge = [b for b in trie._batches([p for p in parts if "item" in p], schema, 3)]
    merged = [r for b in trie._merge(iter(edge)) for r in b.to_pylist()]
    above = {(p["shard"], p["item"]): r["conv_id"] for r in merged for p in r["parts"]}
    names = [c.split(" ")[0] for c in trie.NODE.split(", ")]
    for p in parts:
        if p.get("parent_item") is not None:
            p["parent_conv_id"] = above[p["shard"], p["parent_item"]]
    found = {tuple(r[n] for n in names) for r in [*merged, *(p for p in parts if "item" not in p)]}
    assert found == plain(talks)


def test_turns_without_order_and_no_turns(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    assert trie.prefix_trie(trie.conversation_paths(spark.createDataFrame([], schema))).collect() == []
    # Turn null comes first; a repeated turn counts twice.
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (1, 2, "user", "b"), (2, 0, "user", "a"), (2, 1, "user", "c" * 100_000)]
    nodes = trie.prefix_trie(trie.conversation_paths(spark.createDataFrame(rows, schema))).collect()
    assert {(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in nodes} == {(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0), (1, 3, 1, 0), (2, 2, 1, 0)}


def test_long_conversations(spark):
    path = [bytes([n % 251, n // 251]) for n in range(20_000)]
    rows = [(c, path[: 20_000 - c], [1] * (20_000 - c)) for c in range(3)]
    out = trie.prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turns array<binary>, chars array<bigint>"))
    assert out.count() == 20_001 and out.filter("depth = 0").first().saved_tokens == 2 * 19_998 + 1
