"""Prepare a corpus for training: filter, deduplicate, redact, mix and pack its documents.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and
works on all that the step before kept; all but the last return the columns of
``documents``. ``run`` applies them, storing each result before the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm import mixing, packing, personal_data, simhash, toxicity
from riskbeam.llm.queries import documents_of, mix_weights
from riskbeam.llm.tables import stored
from riskbeam.llm.tokens import vocabulary_path
from riskbeam.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose probability of being toxic is below 0.5."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_column("text", model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group within 3 bits of 3-word SimHash."""
    return simhash.one_of_each_group(docs, words=3, distance=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return personal_data.redact_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin documents so that sources meet their weights, none over 3 times."""
    whole = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    return mixing.repeated(mixing.mix_sources(whole, mix_weights(docs), most_repeats=3.0)).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed into sequences of 4096 tokens."""
    return packing.pack_documents(docs, vocabulary_path(), capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = documents_of(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
