"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last return them with
their columns unchanged. A stage's result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.llm import decontamination, language, packing, simhash, toxicity
from stationlake.llm.storage import table, written


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    identify = language.language_of(language.document_model(docs))
    return docs.where(~identify("text").getField("rejected"))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxic threshold."""
    score = toxicity.toxicity_of(toxicity.document_model(docs, table(spark, sf_dir, "labels")))
    return docs.where(score("text") < toxicity.TOXIC_FROM)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.without_passages(docs, table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", in_known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return written(STAGES[-1][1](spark, docs, sf_dir), "packed")
