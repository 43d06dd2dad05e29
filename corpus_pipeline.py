"""Turns raw documents into packed training sequences.

Stages run in this order, each on all that the one before kept: quality rules drop poor documents,
repeated lines are taken out, one document of each group of near copies stays, secrets are masked,
and what is left is packed into sequences. All stages but the last return the columns of
``documents``; the last returns which tokens of which document stand where in which sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_search.llm import fuzzy_lines, jobs, quality_rules, secret_scans, simhash
from corpus_search.sources.storage import store_stage
from corpus_search.sources.tables import read_table


def _measured_again(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _measured_again(fuzzy_lines.drop_repeated_lines(docs).select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    copies = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = secret_scans.train(secret_scans.labelled_samples(docs))
    return _measured_again(docs.withColumn("text", secret_scans.redact(F.col("text"), model)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jobs.pack_texts(spark, docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's rows are stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store_stage(stage(spark, docs, sf_dir), "pipeline")
    return docs
