"""Pipeline that makes a training corpus of raw documents.

Each stage takes what its predecessor kept, written as Parquet: toxic documents go, one of
each group of near duplicates stays, documents with benchmark passages go, secrets are
replaced in the texts, and what remains is encoded into tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigflow.llm import decontaminate, near_duplicates, piece_tokens, secrets, toxicity
from rigflow.llm.tables import written
from rigflow.sources.tables import read_table


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network accepts."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced by their kind."""
    return secrets.redact_secrets(docs, secrets.new_ledger(spark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return piece_tokens.encode_documents(docs).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline")
    return docs
