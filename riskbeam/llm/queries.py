"""The operators applied to whole tables, with production parameters.

Each function takes ``(spark, tables_dir)`` and returns a digest of the
operator's result, one row per document, piece or neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.llm import (
    centroids,
    hash_tree,
    lexicon_fingerprints,
    line_index,
    mixing,
    neighbours,
    packing,
    quality,
    ranked_search,
    simhash,
    token_files,
    toxicity,
)
from riskbeam.llm import personal_data as pii
from riskbeam.llm.labels import is_held_out
from riskbeam.llm.tables import numbered, stored
from riskbeam.llm.tokens import vocabulary_path
from riskbeam.session import job_dir
from riskbeam.sources.tables import read_table


#: Stands for a null id, which sorts first.
NO_ID = -(2**63)


def documents_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's 3-word SimHash and the smallest id it is linked to by steps of at most 3 bits."""
    groups = simhash.near_duplicate_groups(documents_of(spark, tables_dir), words=3, distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mix_weights(documents: DataFrame) -> DataFrame:
    """Sources in code point order, null last, weigh 1, 2, 3 and again from 1."""
    sources = documents.select("source").distinct()
    order = [F.col("source").isNull(), F.col("source")]
    return numbered(sources, order, "position").select("source", (F.col("position") % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, none over 3 times."""
    documents = documents_of(spark, tables_dir).select("doc_id", "text", "source")
    mix = mixing.mix_sources(documents, mix_weights(documents), most_repeats=3.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to a file set, read it back and check-sum each document."""
    path = job_dir(spark, "token-files")
    token_files.write_token_files(documents_of(spark, tables_dir), path, vocabulary_path())
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shard_tree(shards: int) -> list[hash_tree.Shard]:
    """Racks of two shards, regions of two racks; a ninth shard opens a region of its own."""
    return [hash_tree.Shard(f"region{i // 4}", f"rack{i // 2}", i) for i in range(shards)]


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 8 shards, and its shard if there were 9."""
    documents = documents_of(spark, tables_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = hash_tree.assign_shards(documents, "doc_id", shard_tree(8))
    placed = hash_tree.assign_shards(placed, "doc_id", shard_tree(9), "grown_shard")
    slots = numbered(placed, [F.col("doc_id"), F.col("text_crc32")], "slot", within=["shard"])
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    return packing.pack_documents(documents_of(spark, tables_dir), vocabulary_path(), 4096, with_ids=False).drop("ids")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good; 0.3 and more counts as good."""
    scores = quality.score_quality(documents_of(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return scores.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic; 0.5 and more counts as toxic."""
    documents = documents_of(spark, tables_dir)
    model = toxicity.fit_toxicity(documents, read_table(spark, tables_dir, "labels"))
    scores = documents.select("doc_id", toxicity.toxicity_column("text", model).alias("score"))
    return scores.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's plain identifiers, a hash of where they stand, and all spans found."""
    found = documents_of(spark, tables_dir).select("doc_id", pii.spans_column("text").alias("spans"))
    plain = F.filter("spans", lambda s: s.plain)
    count = lambda kind: F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long")
    place = lambda s: F.concat_ws(":", s.kind, s.start, s.end)
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(F.array_join(F.transform(plain, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
    )


def with_next_text(texts: DataFrame, per_range: int = 2048) -> DataFrame:
    """Each text with the next one in descending id order; the first follows the last.

    Ids are cut into ranges, and texts are shuffled once, by range. Only the
    last text of a range has its next one elsewhere: in the table of each
    range's first text.

    Args:
        texts: ``id``, ``hash`` and ``text``; rows with equal id and hash count once.
        per_range: how many texts a range should hold; uneven ids make uneven ranges.

    Returns:
        The rows with ``range``, ``next_id``, ``next_hash`` and ``next_text``.
    """
    known = F.col("id") > NO_ID
    low, high, n = texts.agg(F.min(F.when(known, F.col("id"))), F.max("id"), F.count_if(known)).first()
    width = max(1.0, (high - low + 1) * per_range / n) if n else 1.0
    texts = texts.withColumn("range", F.floor(F.col("id") / F.lit(width)))

    first = F.max(F.struct("id", F.bitwise_not("hash").alias("not_hash"))).alias("first")  # ties go to the smaller hash
    down = Window.partitionBy().orderBy(F.desc("range"))  # over one row for each range
    following = F.coalesce(F.lead("first").over(down), F.first("first").over(down)).alias("next")
    edges = stored(texts.groupBy("range").agg(first).select("range", following), "range-edges").select(
        F.col("range").alias("of"), F.col("next.id").alias("id"), F.bitwise_not("next.not_hash").alias("hash")
    )
    edges = stored(
        texts.join(edges, ["id", "hash"]).groupBy("of").agg(F.first(F.struct("id", "hash", "text")).alias("edge")), "range-edges"
    ).withColumnRenamed("of", "range")

    order = Window.partitionBy("range").orderBy(F.desc("id"), "hash")
    again = (F.lag("id").over(order) == F.col("id")) & (F.lag("hash").over(order) == F.col("hash"))
    once = texts.withColumn("again", F.coalesce(again, F.lit(False))).where(~F.col("again")).drop("again")
    within = once.withColumn("next", F.lead(F.struct("id", "hash", "text")).over(order))
    nearest = within.join(edges, "range").withColumn("next", F.coalesce("next", "edge"))
    return nearest.select("range", "id", "hash", "text", *[F.col(f"next.{c}").alias(f"next_{c}") for c in ("id", "hash", "text")])


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document as it is and with its last third replaced, and how alike they are.

    The new ending is the beginning of the next document in descending id order.
    Rows with equal id and text are one document here; each gets its result.
    """
    no_id = F.lit(NO_ID)  # nulls would not meet in a join
    rows = documents_of(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.select(F.coalesce("doc_id", no_id).alias("id"), F.xxhash64("text").alias("hash"), "text")
    lexicon = stored(lexicon_fingerprints.band_lexicon(texts), "lexicon")

    length = F.length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.left("text", length - third), F.left("next_text", third))
    document, following = ["range", "id", "hash"], ["next_id", "next_hash"]
    versions = with_next_text(texts).select(*document, *following, F.posexplode(F.array("text", edited)).alias("version", "text"))
    versions = versions.withColumns({"n_chars": F.length("text").cast("long"), "sha256": F.sha2("text", 256)})
    of = lambda version, column: F.max(F.when(F.col("version") == version, F.col(column)))
    marked = stored(
        lexicon_fingerprints.fingerprints(versions, lexicon, [*document, "version"], [*following, "n_chars", "sha256"])
        .groupBy(*document)
        .agg(
            *[F.first(c).alias(c) for c in following],
            of(0, "n_chars").alias("n_chars"),
            of(1, "sha256").alias("edited_sha256"),
            of(0, "marks").alias("marks"),
            of(1, "marks").alias("edited_marks"),
        ),
        "text-marks",
    )
    next_marks = marked.select(F.col("id").alias("next_id"), F.col("hash").alias("next_hash"), F.col("marks").alias("next_marks"))
    compared = marked.join(next_marks, ["next_id", "next_hash"]).select(
        "id",
        "hash",
        "n_chars",
        "edited_sha256",
        F.array_join("marks", "").alias("fingerprint"),
        F.array_join("edited_marks", "").alias("edited_fingerprint"),
        lexicon_fingerprints.likeness("marks", "edited_marks").alias("near_edited"),
        lexicon_fingerprints.likeness("marks", "next_marks").alias("near_next"),
    )
    every = rows.select("doc_id", F.coalesce("doc_id", no_id).alias("id"), F.xxhash64("text").alias("hash"))
    return every.join(compared, ["id", "hash"]).drop("id", "hash")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other vectors by cosine of every vector whose id is divisible by 50."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 64-component vector's cluster among 16 after 3 rounds, with inertia and a hash of its centroid."""
    clustering = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"), dimensions=64, k=16, rounds=3)
    components = F.array_join(F.col("components").cast("array<string>"), ",")
    hashes = clustering.centroids.select("cluster", F.sha2(components, 256).alias("centroid_sha256"))
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return centroids.with_inertia(clustering).join(hashes, "cluster").select(*columns)


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because 3 documents or more hold them, and a hash of what stays."""
    documents = documents_of(spark, tables_dir)
    index = line_index.insert_documents(line_index.empty_index(spark), documents, least=3, shortest=20)
    kept = line_index.drop_repeated_lines(documents, index, shortest=20)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def passage_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark passage."""
    return ranked_search.search(documents_of(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), k=50)
