"""Staged ranking against scores added up one by one."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from riskbeam.llm import ranked_search

TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = ["amber", "Birch", "cedar", "ÉTÉ", "été", "x9", "the", "THE", "of", "naïve", "日本", "ß"]
SCHEMA = "doc_id long, text string, score string, item_id int, chunk int"


def made_up(rng, n: int) -> str:
    return "".join(w + s for w, s in zip(rng.choice(WORDS, n, p=np.arange(12, 0, -1) / 78), rng.choice([" ", ", ", "\n", "_", "\x7f"], n)))


def terms(text: str | None) -> list[str]:
    return TERMS.findall((text or "").translate(LOWER))


def plain_ranking(documents: list[tuple], items: dict, k: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    result = []
    for item, wanted in items.items():
        scores = []
        for doc_id, c in counts:
            damping = 50 + (50 * c.total() * n) // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * damping)) for t in wanted if c[t])
            scores += [(-score, -1 if doc_id is None else doc_id)] if score > 0 else []
        result += [(item, rank, None if i < 0 else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result, key=repr)


def ranked(spark, documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    rows = spark.createDataFrame([(*d, "x", 1, 1) for d in documents], SCHEMA).repartition(3)
    asked = spark.createDataFrame([(*i, 5) for i in items], "item_id long, text string, doc_id int")
    return sorted(map(tuple, ranked_search.search(rows, asked, k).collect()), key=repr)


def test_ranking_equals_plain_scores(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUNDLE", 4)
    rng = np.random.default_rng(8)
    documents = [(i, made_up(rng, 1 + i % 30)) for i in range(400)]
    # Ties, repeated rows, a long text, texts without terms, and a null id.
    documents += [(500 + i, documents[7][1]) for i in range(20)] + [documents[3]] * 2
    documents += [(600, made_up(rng, 30_000)), (601, None), (602, ""), (603, " ,;"), (None, "amber cedar")]
    items = [(i, made_up(rng, 3)) for i in range(9)] + [(20, None), (21, "absent"), (None, "cedar"), (3, "amber"), (3, "amber")]
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    assert ranked(spark, documents, items, 7) == plain_ranking(documents, wanted, 7)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 2)
    documents, items = [(1, "amber birch"), (2, "birch"), (3, "cedar")], [(i, w) for i, w in enumerate(WORDS[:5])]
    assert ranked(spark, documents, items, 5) == plain_ranking(documents, {i: set(terms(t)) for i, t in items}, 5)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "amber")], 5) == [] and ranked(spark, [(1, "amber")], [], 5) == []
