"""The trie of shared openings against one built turn by turn; all conversations are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from shoplens.llm import prefix_trie as trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def built(chats: dict[int, list[tuple[str, str]]]) -> dict:
    """Nodes by (smallest member, depth), from every prefix of every conversation."""
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(chats):
        for depth in range(len(chats[conv]) + 1):
            members[tuple(chats[conv][:depth])].append(conv)
            if depth:
                children[tuple(chats[conv][:depth - 1])].add(tuple(chats[conv][:depth]))
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].split()) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) if children[path] else 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
    return {(m[0], len(p)): (members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p])
            for p, m in members.items()}


def found(spark, rows):
    table = spark.createDataFrame(rows, TURNS)
    nodes, ends = trie.prefix_trie(trie.number_turns(table.where("turn is null or turn >= 0")), table)
    return {(r[0], r[1]): tuple(r)[2:] for r in nodes.collect()}, {r.member: (r.conv_id, r.depth) for r in ends.collect()}


def test_trie_matches_every_prefix(spark, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 7)                    # so that long conversations span several windows
    pick = random.Random(2)
    chats = {i: [("user", f"say {pick.randrange(2)}") for _ in range(pick.randrange(1, 7))] for i in range(60)}
    chats |= {100 + i: [("user", "say 0")] + [("bot", f"step {k}") for k in range(40 + i)] for i in range(3)}
    chats |= {200: chats[3], 201: chats[3]}
    rows = [(c, t, role, text, "clash") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    nodes, ends = found(spark, rows)
    assert nodes == built(chats)
    assert ends[200] == ends[201] == ends[3] and ends[3][1] == len(chats[3])


def test_odd_conversations(spark):
    rows = [(1, None, None, None, ""), (1, 0, "user", "two words", ""), (2, 0, "", "", ""), (2, 1, "user", "two words", ""),
            (3, -1, "none", "left out", ""), (None, 0, "user", "nobody's", ""), (4, 5, "user", "same", ""), (4, 5, "user", "same", "")]
    nodes, ends = found(spark, rows)
    assert nodes == built({1: [("", ""), ("user", "two words")], 2: [("", ""), ("user", "two words")], 3: [],
                           4: [("user", "same"), ("user", "same")]})
    assert ends == {1: (1, 2), 2: (1, 2), 3: (1, 0), 4: (4, 2)}
    assert found(spark, []) == ({}, {})
