"""Operators on small made-up documents, against brute force, round trips and odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskbeam.llm import hash_tree, lexicon_fingerprints, mixing, neighbours, packing, personal_data, range_coding, simhash
from riskbeam.llm import token_files, toxicity
from riskbeam.llm.components import connected_components
from riskbeam.llm.labels import isotonic
from riskbeam.llm.tables import numbered
from riskbeam.llm.tokens import END_ID, WordEncoder, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string"
WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean pearl quarry ridge".split()


def made_up(n: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


#: Null and empty texts, repeated rows and ids, a long text, a null id and source, and a column whose name clashes.
ROWS = [
    (1, made_up(60, 1), "en", "a", 1, "x"),
    (2, made_up(60, 1), "en", "b", 1, "x"),
    (2, made_up(60, 1), "en", "b", 1, "x"),
    (3, made_up(60, 2), None, None, None, None),
    (4, None, "en", "a", None, "x"),
    (5, "", "en", "a", 0, "x"),
    (6, " \n", "en", "a", 2, "x"),
    (None, made_up(9000, 3), "en", "b", 1, "x"),
    (7, "Ünïcode <|endoftext|> don't İstanbul 12,5% ...", "de", "c", 1, "x"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = [int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in seeds for a, b in rng.integers(0, 63, (6, 2))]
    values = np.array(sorted({*values, *(int(s) for s in seeds)}), np.uint64)
    labels = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    while (lower := np.array([labels[row].min() for row in near])).tolist() != labels.tolist():
        labels = lower
    links = simhash.fingerprint_links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "f long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    groups = {}
    for value, label in zip(values.view(np.int64).tolist(), labels.tolist()):
        groups.setdefault(label, set()).add(found.get(value, value))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set().union(*groups.values())) == len(groups)


def test_one_row_of_each_group_stays(documents):
    kept = simhash.one_of_each_group(documents)
    assert kept.columns == documents.columns
    ids = sorted((r.doc_id or 0) for r in kept.collect())
    assert ids == [0, 1, 3, 4, 7]
    assert simhash.one_of_each_group(documents.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = connected_components(chain).collect()
    assert len(found) == 199 and {r.component for r in found} == {0}


def test_numbering_is_gapless_within_groups(spark):
    rows = spark.range(500).select("id", (F.col("id") % 3).alias("part"), (F.col("id") * 7 % 11).alias("value")).repartition(9)
    found = numbered(rows, [F.col("value"), F.col("id")], "at", within=["part"]).toPandas()
    for _, group in found.groupby("part"):
        assert group.sort_values(["value", "id"])["at"].tolist() == list(range(len(group)))


def test_mix_meets_targets_and_limits(spark, documents):
    texts = [(i, made_up(1 + i % 50, i), "ab"[i % 10 == 0]) for i in range(2000)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1), ("b", 9)], "source string, weight int")
    mix = mixing.mix_sources(rows, weights).toPandas()
    taken = (mix["size"] * mix.copies).groupby(mix.source).sum()
    targets = mix.groupby("source").target.first()
    assert targets.b == 3 * mix[mix.source == "b"]["size"].sum()
    assert abs(targets.sum() - mix["size"].sum()) < 1e-6 and (abs(taken / targets - 1) < 0.02).all()
    odd = documents.select("source").distinct().withColumn("weight", F.lit(1))
    result = mixing.mix_sources(documents, odd)
    assert result.count() == len(ROWS) and result.agg(F.max("copies")).first()[0] <= 3
    assert mixing.mix_sources(documents.limit(0), odd).count() == 0


def test_word_wise_ids_equal_whole_text_ids():
    encoder = WordEncoder(vocabulary_path())
    texts = [r[1] for r in ROWS] + ["A<|ENDOFTEXT|>b", "éa b\x1cc", "it's O'NEIL'S", "ΟΔΟΣ. ΣΑΣ", "a,b. c! straße"]
    expected = [e.ids + [END_ID] for e in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.documents(pa.array(texts))] == expected


@pytest.mark.parametrize("n, top", [(1, 1), (63, 5), (100_000, 40_000), (5000, 2)])
def test_range_coding_round_trip(n, top):
    ids = (np.random.default_rng(n).pareto(1.0, n) % top).astype(np.uint32)
    table = range_coding.unpack_table(range_coding.pack_table(range_coding.frequencies(ids)))
    assert (range_coding.decode(range_coding.encode(ids, table), n, table) == ids).all()


def test_token_files_round_trip(spark, documents, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents, path, vocabulary_path())
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 2, 2, 3, 4, 5, 6, 7]
    assert found[-1].ids == next(WordEncoder(vocabulary_path()).documents(pa.array([ROWS[-1][1]]))).tobytes()
    assert [r.start for r in found][1:] == np.cumsum([r.n_tokens for r in found])[:-1].tolist()


def test_packing_fills_sequences_without_gaps(documents):
    packed = packing.pack_documents(documents, vocabulary_path(), capacity=128).toPandas()
    assert (packed.ids_crc32 == packed.ids.map(zlib.crc32)).all() and (packed.length == packed.ids.map(len) // 4).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist() and sequence.length.sum() <= 128


def test_best_fit_takes_the_tightest_bin():
    lengths = np.array([60, 50, 45, 40, 5])
    bins, offsets = packing.best_fit_decreasing(lengths, 100)
    assert bins.tolist() == [0, 1, 1, 0, 1] and offsets.tolist() == [0, 0, 50, 60, 95]


def test_new_shard_takes_rows_only_into_itself(spark):
    tree = lambda n: [hash_tree.Shard(f"region{i // 4}", f"rack{i // 2}", i) for i in range(n)]
    rows = hash_tree.assign_shards(spark.range(20_000), "id", tree(8))
    moved = hash_tree.assign_shards(rows, "id", tree(9), "grown").where("shard != grown").toPandas()
    assert set(moved.grown) == {8} and abs(len(moved) - 20_000 / 9) < 200
    assert rows.groupBy("shard").count().agg(F.min("count")).first()[0] > 2200


@pytest.mark.parametrize(
    "text, kind, covered",
    [  # made-up identifiers in the forms that people use to hide them
        ("write to jo.doe (at) mail [dot] example.org now", "email", "jo.doe (at) mail [dot] example.org"),
        ("ask ann at example dot com please", "email", "ann at example dot com"),
        ("mail jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
        ("call +one two zero two five five five zero one four seven today", "phone", "+one two zero two five five five zero one four seven"),
        ("call +1 two zero two 555 0147 today", "phone", "+1 two zero two 555 0147"),
        ("host 10 dot two dot 3 dot 4 is down", "ip", "10 dot two dot 3 dot 4"),
        ("ask john dot doe at example dot com please", "email", "john dot doe at example dot com"),
        ("ask ann dot b dot lee (at) example dot com please", "email", "ann dot b dot lee (at) example dot com"),
        ("host １０.2.3.４ is down", "ip", "１０.2.3.４"),
    ],
)
def test_disguised_identifiers_map_back_to_the_source(text, kind, covered):
    spans = [s for s in personal_data.personal_spans(text) if personal_data.KINDS[s.kind] == kind]
    assert any(text[s.start : s.end] == covered for s in spans), spans


def test_long_white_space_is_read_once():
    assert personal_data.personal_spans(" " * 300_000 + "bob [at] site [dot] org")[0][:3] == (300_000, 0, 300_023)


def test_clean_text_has_no_personal_data_and_redaction_keeps_the_rest():
    assert not personal_data.personal_spans("Meet me at noon, one two three, version 1.2.3 of 300.1.1.1 costs 12.")
    assert personal_data.redact("a x@y.zz b") == "a [EMAIL] b" and personal_data.redact(None) is None


def test_number_words_after_a_phone_number_stay():
    assert personal_data.redact("+1 202 555 0147 one of us") == "[PHONE] one of us"  # made-up number


def test_fingerprints_follow_shared_terms(spark):
    texts = [(i, " ".join(f"w{k}" for k in np.random.default_rng(i).choice(4000, 200))) for i in range(300)]
    texts += [(1000 + i, t + " extra") for i, t in texts[:20]] + [(2000, ""), (2001, "")]
    rows = spark.createDataFrame(texts, "id long, text string")
    marks = lexicon_fingerprints.fingerprints(rows, lexicon_fingerprints.band_lexicon(rows), ["id"])
    assert marks.count() == len(texts)
    near = marks.alias("a").join(marks.alias("b"), F.expr("b.id = a.id + 1000")).select(lexicon_fingerprints.likeness("a.marks", "b.marks"))
    far = marks.alias("a").join(marks.alias("b"), F.expr("b.id = a.id + 1")).select(lexicon_fingerprints.likeness("a.marks", "b.marks"))
    assert min(r[0] for r in near.where("a.id < 20").collect()) > 0.8 and max(r[0] for r in far.where("a.id < 299").collect()) < 0.3


@pytest.mark.parametrize("ending", ["", " {}"])
def test_edits_in_a_large_group_of_copies_leave_a_likeness(spark, ending):
    text = lambda i: " ".join(f"w{k}" for k in np.random.default_rng(i).choice(4000, 200))
    texts = [(i, text(i)) for i in range(200)] + [(1000 + i, text(999) + ending.format(f"x{i}" * 3)) for i in range(100)]
    rows = spark.createDataFrame(texts, "id long, text string")
    lexicon = lexicon_fingerprints.band_lexicon(rows)
    edited = F.concat(F.substring_index("text", " ", 140), F.lit(" " + " ".join(text(5).split()[:60])))
    marks = lambda of: lexicon_fingerprints.fingerprints(of.where("id >= 1000"), lexicon, ["id"])
    pairs = marks(rows).alias("a").join(marks(rows.withColumn("text", edited)).alias("b"), "id")
    likenesses = [r[0] for r in pairs.select(lexicon_fingerprints.likeness("a.marks", "b.marks")).collect()]
    assert len(likenesses) == 100 and min(likenesses) > 0.25


def test_a_short_text_is_like_a_longer_one_that_holds_most_of_it(spark):
    term = lambda i: f"w{i % 3000}"
    texts = [(i, " ".join(term(i * 37 + k * k) for k in range(150))) for i in range(400)]
    short = [(1000 + i, " ".join(term(i * 101 + k) for k in range(29))) for i in range(40)]
    long = [(2000 + i - 1000, text + " " + " ".join(term(i * 977 + 5 * k) for k in range(47))) for i, text in short]
    rows = spark.createDataFrame(texts + short + long, "id long, text string")
    marks = lexicon_fingerprints.fingerprints(rows, lexicon_fingerprints.band_lexicon(rows), ["id"])
    pairs = marks.alias("a").join(marks.alias("b"), F.expr("b.id = a.id + 1000 AND a.id BETWEEN 1000 AND 1999"))
    found = [r[0] for r in pairs.select(lexicon_fingerprints.likeness("a.marks", "b.marks")).collect()]
    assert len(found) == 40 and min(found) > 0


def test_toxic_words_are_learnt_from_labels(spark):
    rng = np.random.default_rng(5)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice(list("aeinorst"), 5)) for _ in range(80)]
        if i % 3 == 0:  # made-up insults at random places
            for at in rng.integers(0, 80, 6):
                words[at] = ("blargfink", "zwickelpox", "grumblewart")[at % 3]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    long = [(9003, " ".join([rows[0][1]] * 500)), (9004, " ".join([rows[1][1]] * 500))]
    odd = [(9001, None), (9002, ""), *long, rows[7]]
    documents = spark.createDataFrame([*rows, *odd], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (9003, 1), (9004, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    scores = {r.doc_id: r.s for r in documents.select("doc_id", toxicity.toxicity_column("text", model).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 == 0) for i in range(600)]) > 0.97
    assert scores[9001] == scores[9002] < 0.5 and scores[9004] < 0.5 <= scores[9003]
    assert toxicity.fit_toxicity(documents, labels.limit(0)) is None


def test_each_class_gets_a_dictionary_of_its_own_words():
    texts = [f"{a} gloomp {b}" for a in ("one", "two") for b in ("three", "four")] * 2  # "gloomp" is made up for the test
    assert toxicity.dictionary(texts) == b" gloomp "
    assert toxicity.dictionary(texts[:3] * 9) == b""  # copies add nothing
    assert toxicity.dictionary([]) == b""


def test_isotonic_curve_rises():
    x, y = isotonic(np.arange(6.0), np.array([0, 5, 2, 6, 9, 10.0]), np.full(6, 10.0))
    assert (np.diff(x) > 0).all() and (np.diff(y) > 0).all() and 0 < y.min() and y.max() < 1


def test_each_class_gets_a_dictionary_of_its_own_words():
    texts = [f"{a} gloomp {b}" for a in ("one", "two") for b in ("three", "four")] * 2  # "gloomp" is made up for the test
    assert toxicity.dictionary(texts) == b" gloomp "
    assert toxicity.dictionary(texts[:3] * 9) == b""  # copies add nothing
    assert toxicity.dictionary([]) == b""


def test_isotonic_curve_rises_through_pools_of_any_size():
    _, y = isotonic(np.arange(3.0), np.array([0.0, 1, 1]), np.array([1.0, 1000, 1]))
    assert (np.diff(y) > 0).all() and y[0] < 0.01
    assert (np.diff(isotonic(np.arange(500.0), np.arange(500) % 2.0, np.arange(500) % 7 + 1.0)[1]) > 0).all()


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] + [1.0] * 15)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        expected = np.lexsort((np.arange(600), -scores))[:5]
        hits += len(set(expected) & set(group.vec_id))
    assert found.query_id.nunique() == 12 and hits >= 0.9 * 60
    assert sorted(found[found.query_id == 100].vec_id) == [101, 102, 103, 104, 105]


def recall(spark, vectors, queries) -> float:
    """Share of the true 5 nearest found; vectors that agree in 14 places are equally near."""
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, F.col("vec_id").isin(queries)).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query in queries:
        scores = np.round(unit @ unit[query], 14)
        scores[query] = -2
        expected = np.lexsort((np.arange(len(unit)), -scores))[:5]
        hits += len(set(expected) & set(found[found.query_id == query].vec_id))
    return hits / (5 * len(queries))


def test_nearest_among_many_noisy_and_rescaled_copies(spark):
    rng = np.random.default_rng(4)
    one, other = rng.standard_normal((2, 64))
    noisy = one + 1e-3 * rng.standard_normal((1000, 64))
    rescaled = other * rng.uniform(0.1, 9, (1000, 1))
    vectors = np.concatenate([noisy, rescaled, rng.standard_normal((500, 64))]).astype(np.float32)
    assert recall(spark, vectors, list(range(0, 1000, 50))) >= 0.95
    assert recall(spark, vectors, list(range(1000, 2000, 50))) >= 0.95


def test_vectors_far_from_a_dominant_cluster_have_neighbours(spark):
    rng = np.random.default_rng(6)
    centre = rng.standard_normal(32)
    cluster = centre + 0.05 * rng.standard_normal((6000, 32))
    opposite = -centre + 0.3 * rng.standard_normal((3, 32))
    vectors = np.concatenate([cluster, opposite, rng.standard_normal((60, 32))]).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, F.col("vec_id") >= 6000).toPandas()
    assert (found.groupby("query_id").size() == 5).all() and found.query_id.nunique() == 63
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    scores = np.round(unit[6000:] @ unit.T, 14)
    scores[np.arange(63), np.arange(6000, 6063)] = -2
    hits = [len(set(np.argsort(-row, kind="stable")[:5]) & set(found[found.query_id == 6000 + i].vec_id)) for i, row in enumerate(scores)]
    assert sum(hits) >= 0.9 * 5 * 63


def test_needs_only_a_vocabulary_folder():
    assert os.path.basename(vocabulary_path("/any")) == "word_bpe_49k.json"
