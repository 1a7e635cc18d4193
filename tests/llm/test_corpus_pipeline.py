"""Each stage of corpus preparation on made-up documents whose extra columns have clashing names."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "label string, copies long, size string, source_size long, target string, toxic long, labelled long"
)
EXTRA = ("mine", 77, "large", 88, "aim", 99, 66)
WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean pearl quarry ridge".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels marking every third document, whose texts hold made-up insults, as toxic."""
    folder = tmp_path_factory.mktemp("tables")
    rng, rows, labels = np.random.default_rng(2), [], []
    for i in range(300):
        words = rng.choice(WORDS, 60)
        if i % 3 == 0:
            words[rng.integers(0, 60, 8)] = "zwickelpox"
        rows.append((i, " ".join(words), "en", "ab"[i % 2], 1, *EXTRA))
        labels.append((i, 1, int(i % 3 == 0)))
    rows += [rows[1], (900, None, None, None, None, *EXTRA), (901, "", "en", "a", 0, *EXTRA)]
    rows += [(902, "write to jo@mail.example.org " + rows[2][1], "en", "b", 1, *EXTRA)]  # a made-up address
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def documents(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def of_stage(spark, documents, tables, name: str) -> list:
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, tables)
    if name != "sequence_packing":
        assert result.columns == documents.columns
        rows = result.collect()
        assert all(tuple(r)[5:] == EXTRA for r in rows)
        return rows
    return result.collect()


def test_toxic_documents_go(spark, documents, tables):
    kept = {r.doc_id for r in of_stage(spark, documents, tables, "toxicity")}
    assert {900, 901, 902} < kept and sum(i % 3 == 0 for i in kept if i < 300) <= 3 and len(kept) >= 200


def test_one_of_each_group_of_copies_stays(spark, documents, tables):
    ids = [r.doc_id for r in of_stage(spark, documents, tables, "near_duplicates")]
    assert ids.count(1) == 1 and len(set(ids)) == len(ids) and len(ids) > 290


def test_personal_data_is_replaced(spark, documents, tables):
    texts = {r.doc_id: r.text for r in of_stage(spark, documents, tables, "personal_data")}
    assert texts[902].startswith("write to [EMAIL] ") and texts[900] is None and texts[5] == documents.where("doc_id = 5").first().text


def test_sources_are_mixed(spark, documents, tables):
    rows = of_stage(spark, documents, tables, "source_mixing")
    words = {s: sum(len((r.text or "").split()) for r in rows if r.source == s) for s in "ab"}
    assert abs(words["b"] / words["a"] - 2) < 0.1


def test_all_documents_are_packed(spark, documents, tables):
    rows = of_stage(spark, documents, tables, "sequence_packing")
    assert len({r.doc_id for r in rows}) == 303 and len(rows) == 304


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_no_documents(spark, documents, tables, name):
    assert of_stage(spark, documents.limit(0), tables, name) == []
