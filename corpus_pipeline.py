"""From raw documents to packed training sequences, in stages that are written one by one.

Every stage takes (spark, docs, folder) and returns the rows for the next one;
``run`` applies them to the documents of a table folder. A stage that is written
is never computed again, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.llm import mixing, near_duplicates, packing, quality_rules, secrets
from campusflow.session import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove bad lines, and the documents that fail or lose too much."""
    return quality_rules.clean_documents(docs)


def near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def secret(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secrets.redact_secrets(docs, secrets.train(secrets.labelled_strings(docs)))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source up to its target, repeating small sources."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality_rules", quality),
    ("simhash_near_dedup", near_duplicate),
    ("secret_scan", secret),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder; returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, folder)
