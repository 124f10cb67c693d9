"""Lexical search against scores computed for every pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from engagekit.llm import lexical_search
from engagekit.llm.lexical_search import pairs_in_reach, search, tree
from engagekit.llm.words import BETWEEN_SPACES, split_words

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def plain_search(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_words = sum(c.total() for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in having.items()}
    rows = []
    for item_id, text in set(items):
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * c.total() * n_docs // max(1, n_words)
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_search_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_SHARE", 2)
    draw = random.Random(8)             # invented words
    words = [w + str(i) for i in range(40) for w in ("Ab", "é", "c")]
    docs = [(d, draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randrange(60)))) for d in range(1_500)]
    docs += [(2_000 + d, docs[7][1]) for d in range(30)] + [(3_000, None), (3_001, ""), (3_002, "ab1 " * 20_000)]
    items = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 30)))) for i in range(150)]
    items += [items[0], (900, None), (901, ""), (902, "unknown"), (903, docs[7][1])]
    got = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                 spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(tuple(r) for r in got.select("item_id", "rank", "doc_id", "score").collect()) \
        == sorted(plain_search(docs, items, 5))


def test_bounds_leave_out_no_pair_in_reach():
    draw = np.random.default_rng(1)
    items, docs = draw.integers(0, 9, (70, 30)) * (draw.random((70, 30)) < .2), draw.integers(0, 9, (130, 30))
    scores = items @ docs.T
    weakest = np.sort(scores, axis=1)[:, -3]
    item, doc, score = pairs_in_reach(tree(items), tree(docs), weakest)
    assert set(zip(item, doc)) == set(zip(*np.nonzero((scores > 0) & (scores >= weakest[:, None]))))
    assert (score == scores[item, doc]).all()


def test_odd_tables(spark, odd_docs, no_docs):
    items = odd_docs.selectExpr("doc_id as item_id", "text", "lang as score")
    assert search(no_docs, items).count() == 0 and search(odd_docs, items.limit(0)).count() == 0
    found = search(odd_docs, items, k=3).collect()
    assert {r["score"] > 0 for r in found} == {True} and any(r["doc_id"] is None for r in found)


def test_words_that_differ_in_a_regular_pattern_hash_apart():
    signs = "".join("ab"[i.bit_count() % 2] for i in range(2_048))
    hashes = split_words(pa.array([signs, signs.translate({97: 98, 98: 97}), "x" * 300_000, "x" * 300_001]), BETWEEN_SPACES).hashes()
    assert len(set(hashes.tolist())) == 4
