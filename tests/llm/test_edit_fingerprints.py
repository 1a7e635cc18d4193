"""Edited texts and next documents against a plain loop over made-up documents."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from riskbeam.llm import queries

WORDS = [f"w{i}" for i in range(900)]


def made_up(i: int) -> str:
    return " ".join(np.random.default_rng(i).choice(WORDS, 40 + i % 90))


#: Gaps between ids, equal texts, a repeated row, null and empty texts, a null id, one very long text.
DOCUMENTS = [(i * i, made_up(i)) for i in range(1, 120)]
DOCUMENTS += [(20_000, made_up(5)), (20_001, made_up(5)), (20_001, made_up(5)), (20_002, None), (20_003, ""), (None, "Ünïcode 日本")]
DOCUMENTS += [(-5, " ".join(WORDS * 40))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = spark.createDataFrame([(*d, "x", 1, 2) for d in DOCUMENTS], "doc_id long, text string, hash string, range int, next_id int")
    rows.repartition(4).write.parquet(f"{folder}/documents.parquet")
    rows.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    return str(folder)


def plain_order() -> list[tuple]:
    return sorted({(d, t or "") for d, t in DOCUMENTS}, key=lambda r: float("inf") if r[0] is None else -r[0])


@pytest.mark.parametrize("per_range", [1, 7, 2048])
def test_next_texts(spark, per_range):
    order = [(-(2**63) if d is None else d, t) for d, t in plain_order()]
    rows = spark.createDataFrame([(i, hash(t) >> 1, t) for i, t in order * 2], "id long, hash long, text string")
    found = queries.with_next_text(rows, per_range).collect()
    assert {(r.id, r.text): (r.next_id, r.next_text) for r in found} == dict(zip(order, order[1:] + order[:1]))
    assert len(found) == len(order)


def test_edited_texts_and_likeness(spark, tables):
    found = queries.edit_fingerprints(spark, tables).collect()
    assert len(found) == len(DOCUMENTS)
    order = plain_order()
    expected = {}
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        third = len(text) // 3
        expected[doc_id] = len(text), hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == expected
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[20_000] == prints[20_001] == prints[25] and len(set(prints.values())) == len({t or "" for _, t in DOCUMENTS})
    usual = [r for r in found if r.doc_id and 0 < r.doc_id < 20_000]
    assert np.mean([r.near_edited for r in usual]) > 0.3 > 0.1 > np.mean([r.near_next for r in usual])
    assert all(0 <= v <= 1 for r in found for v in (r.near_edited, r.near_next))


def test_no_documents(spark, tables):
    assert queries.edit_fingerprints(spark, f"{tables}/none").count() == 0
