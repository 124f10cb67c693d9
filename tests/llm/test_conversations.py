"""The trie of conversations against a plain version."""

from __future__ import annotations

import hashlib
import random

from engagekit.llm.conversations import ordered_turns, trie_report

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(convs) if tuple(conversations[c]) == node)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(bool(m) and m[:-1] == node for m in members), len(childless),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(conversations):
    return [tuple(r) for r in trie_report(conversations).select(*COLUMNS).collect()]


def test_trie_equals_the_plain_version(spark):
    draw = random.Random(5)             # invented turns, few enough that many conversations begin alike
    told = {c: [(draw.choice(["user", ""]), draw.choice(["", "é", "yes"])) for _ in range(draw.randrange(1, 6))]
            for c in draw.sample(range(-5, 90_000), 120)}
    told |= {90_000 + c: [("user", "copied"), ("", "often")] for c in range(50)}
    rows = [(c, None if k == 0 else k, role or None, text or None, "x") for c, turns in told.items()
            for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(draw.sample(rows, len(rows)),
                                  "conv_id long, turn long, role string, text string, node string")
    assert sorted(found(ordered_turns(table)), key=str) == sorted(plain_trie(told), key=str)


def test_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert found(ordered_turns(spark.createDataFrame([], schema))) == []
    rows = [(None, 1, "user", "no conversation"), (1, 1, "a", "bc"), (2, 1, "ab", "c"), (3, 1, "a", "bc"), (3, 1, "a", "bc")]
    turns = ordered_turns(spark.createDataFrame(rows, schema))
    told = {1: [("a", "bc")], 2: [("ab", "c")], 3: [("a", "bc")] * 2}
    assert sorted(found(turns), key=str) == sorted(plain_trie(told), key=str)
    without_turns = turns.withColumn("turns", turns["turns"]).selectExpr("conv_id", "slice(turns, 1, 0) as turns")
    assert sorted(found(without_turns), key=str) == sorted(plain_trie({c: [] for c in told}), key=str)
