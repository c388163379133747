"""Prepares a training corpus: documents in, packed token sequences out.

Each stage takes the documents that its predecessor kept and returns the ones that it keeps,
with unchanged columns; the last returns their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.llm.exact_dedup import drop_exact_duplicates
from grouprisk.llm.mixing import mix_sources, take
from grouprisk.llm.near_dedup import drop_near_duplicates
from grouprisk.llm.packing import pack_documents
from grouprisk.llm.tables import read_table, stored
from grouprisk.llm.toxicity import toxicity, train


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half, by a model of all labelled ones."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity(model, F.col("text")) < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal apart from white space."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in their target proportions: documents are left out or repeated."""
    return take(docs, mix_sources(docs)[1])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their sequence and offset."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result but the last is written to the
    shared checkpoint folder before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
