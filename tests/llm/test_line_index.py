"""Repeated lines against brute force, and an index that forgets what it is told to."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from riskbeam.llm import line_index

SCHEMA = "doc_id long, text string, hash string, last int"
LINES = [f"made-up licence line number {i} of some length" for i in range(12)]
#: Lines differing in case and outer white space, short and non-ASCII ones, repeated, null and empty texts, a null id.
TEXTS = [
    (1, f"{LINES[0]}\n{LINES[1]}\nshort\n"),
    (2, f"  {LINES[0].upper()}\t\nshort\n\n{LINES[0]}"),
    (3, f"{LINES[0]}\nshort\n{LINES[1]}"),
    (4, None),
    (5, ""),
    (6, f"{LINES[1]}\n{LINES[1]}\r\nÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜ"),
    (7, "üüüüüüüüüüüüüüüüüüüü"),
    (8, "ÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜ\n" + "\n".join(LINES[2:5] * 400)),
    (8, "ÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜÜ\n" + "\n".join(LINES[2:5] * 400)),
    (None, f"{LINES[1]}\n{LINES[9]}"),
]


def plain_result(documents: list[tuple]) -> Counter:
    white = " \t\n\x0b\x0c\r"
    lower = str.maketrans(line_index.UPPER, line_index.UPPER.lower())
    holders, result = defaultdict(list), Counter()
    for doc_id, text in documents:
        for key in {line.strip(white).translate(lower) for line in (text or "").split("\n")}:
            holders[key].append(doc_id)
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = line.strip(white).translate(lower)
            known = [i for i in holders[key] if i is not None]
            if len(key) < 20 or len(holders[key]) < 3 or doc_id == (max(known) if known else None):
                kept.append(line)
        result[(doc_id, "\n".join(kept), len(lines), len(lines) - len(kept))] += 1
    return result


def frame(spark, documents):
    return spark.createDataFrame([(*d, "x", 1) for d in documents], SCHEMA)


def cleaned(rows, index) -> Counter:
    return Counter(map(tuple, line_index.drop_repeated_lines(rows, index).collect()))


def filter_answers(index, keys: np.ndarray) -> list[bool]:
    return line_index.ShardedFilters({r.shard: bytes(r.slots) for r in index.filters.collect()}).may_hold(keys).tolist()


def test_repeated_lines_stay_in_the_last_document_only(spark):
    rows = frame(spark, TEXTS)
    assert cleaned(rows, line_index.insert_documents(line_index.empty_index(spark), rows)) == plain_result(TEXTS)


def test_deleting_documents_undoes_their_insertion(spark):
    rng = np.random.default_rng(1)
    made_up = lambda i: (i, "\n".join(rng.choice(LINES, 3)))
    first, second = [made_up(i) for i in range(100, 104)] + TEXTS, [made_up(i) for i in range(200, 215)]
    before = line_index.insert_documents(line_index.empty_index(spark), frame(spark, first))
    grown = line_index.insert_documents(before, frame(spark, second))
    assert cleaned(frame(spark, first + second), grown) == plain_result(first + second)
    back = line_index.delete_documents(grown, frame(spark, second))
    assert cleaned(frame(spark, first), back) == plain_result(first)
    same = lambda index: sorted(map(tuple, index.repeated.collect()))
    assert same(back) == same(before) and len(same(grown)) > len(same(before))
    keys = np.array([r.a for r in grown.repeated.orderBy("a").collect()])
    still = {r.a for r in before.repeated.collect()}
    assert all(filter_answers(grown, keys)) and filter_answers(back, keys) == [k in still for k in keys.tolist()]
    empty = line_index.delete_documents(back, frame(spark, first))
    assert empty.references.count() == 0 and not any(filter_answers(empty, keys))


def test_lines_are_looked_up_directly_when_filters_are_too_large(spark, monkeypatch):
    rows = frame(spark, TEXTS)
    index = line_index.insert_documents(line_index.empty_index(spark), rows)
    monkeypatch.setattr(line_index, "LARGEST_FILTERS", 0)
    assert cleaned(rows, index) == plain_result(TEXTS)


def test_no_documents(spark):
    rows = frame(spark, [])
    index = line_index.insert_documents(line_index.empty_index(spark), rows)
    assert line_index.drop_repeated_lines(rows, index).count() == 0
    assert cleaned(frame(spark, TEXTS[:2]), index) == Counter({(i, t, t.count("\n") + 1, 0): 1 for i, t in TEXTS[:2]})


@pytest.mark.parametrize("n", [3, 5000])
def test_filter_holds_added_keys_until_removed(n):
    keys = np.random.default_rng(n).integers(-(2**63), 2**63 - 1, 2 * n) & ~(line_index.SHARDS - 1)
    filters = line_index.CuckooFilter(2 * n)
    assert filters.add(keys)
    filters.remove(keys[:n])
    held = line_index.ShardedFilters({0: filters.slots.tobytes()}).may_hold(keys)
    assert held[n:].all() and held[:n].mean() < 0.01
    filters.remove(keys[n:])
    assert not filters.slots.any()
