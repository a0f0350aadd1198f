"""The conversation prefix tree against a plain walk over all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from reelscope.llm import prefix_trie


def expected(conversations):
    """``conversations``: id -> list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        gain = (len(convs) - 1) * len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += gain
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    return sorted((min(c), len(n), min(members[n[:-1]]) if n else None, len(c), children[n], leaves[n], saved[n], digest(n))
                  for n, c in members.items())


def made_up(rng, wide):
    """Made-up chats: shared openings, copies, prefixes of others, a long one and ids without turns."""
    texts = [f"say {i} " + "word " * (i % 4) for i in range(wide)] + [""]
    turn = lambda: (rng.choice(("user", "assistant", "")), rng.choice(texts))
    opening = [turn() for _ in range(5)]
    chats = {i: opening[: rng.randrange(6)] + [turn() for _ in range(rng.randrange(4))] for i in range(0, 600, 2)}
    chats |= {601: [], 603: [], 605: [turn() for _ in range(700)], 607: chats[4] + [turn()]}
    return chats


@pytest.mark.parametrize("block_turns,wide", [(1, 3), (60, 90), (100_000, 400)])
def test_equals_plain_walk(spark, monkeypatch, block_turns, wide):
    chats = made_up(random.Random(wide), wide)
    rows = [(c, None if t == 0 else t, role or None, text or None, 0) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 0)], "conv_id bigint, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    build = prefix_trie.build_prefix_tree
    monkeypatch.setattr(prefix_trie, "build_prefix_tree", lambda s, t, c: build(s, t, c, block_turns))
    got = sorted((tuple(r)[:8] for r in prefix_trie.prefix_nodes(turns, ids).collect()), key=repr)
    assert got == sorted(expected(chats), key=repr)


def test_layouts_keep_all_children():
    for size in (3, 4, 5, 16, 17, 48, 49, 256):
        paths = [bytes([b, 7]) for b in range(size)]
        random.Random(size).shuffle(paths)
        tree = prefix_trie.RadixTree(paths)
        assert [paths[node.path] for node in tree.root.children] == sorted(paths)


def test_nothing(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefix_trie.prefix_nodes(turns).count() == 0
