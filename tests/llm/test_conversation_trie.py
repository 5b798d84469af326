"""The conversation trie against a brute-force trie of Python dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from retailscope.llm.conversation_trie import trie_report


def brute_force(conversations):
    """conversations: id -> list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for node, ids in members.items():
        children = [x for x in members if len(x) == len(node) + 1 and x[: len(node)] == node]
        subtree = [x for x in members if x[: len(node)] == node]
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in subtree) for x in subtree)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in subtree if x)
        digest = sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), leaves, saved, digest))
    return out


def test_trie_matches_brute_force(spark):
    # Made-up turns; null roles and texts, null and repeated turn numbers, conversations without turns.
    draw = random.Random(5)
    texts = ["hi", "", None, "é" * 40, "x" * 5000]
    conversations, rows = {}, []
    for c in [*range(-3, 40), 10_000, 1 << 40]:
        n = draw.choice([0, 1, 2, 3, 4, 60 if c % 9 == 0 else 2])
        turns = [(draw.choice(["user", "assistant", None]) if c % 4 else "user", draw.choice(texts[:3]) if i < 3 else texts[3]) for i in range(n)]
        rows += [(c, None if i == 0 and c % 2 else i, *t, 0) for i, t in enumerate(turns)]
        conversations[c] = [(r or "", t or "") for r, t in turns]
    rows.append((50, 1, "b", "x", 0))
    rows += [(50, 1, "a", "y", 0), (50, None, "z", "", 0), (None, 1, "user", "lost", 0)]
    conversations[50] = [("z", ""), ("a", "y"), ("b", "x")]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int").repartition(5)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long").repartition(3)
    found = trie_report(turns, members).collect()
    want = brute_force(conversations)
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert trie_report(turns.limit(0)).count() == 0
