"""Stored indexes: published versions and a staged rebuild that resumes.

Layout under a root folder (any Hadoop file system):

``published/<version>/``
    complete versions; a version is written under ``staging/`` first and then moved here with
    one folder rename, so readers never see half an index. The latest name is the current one.
``stages/term_frequency/<attempt>/``
    the stored first stage of a rebuild; an attempt counts only once its ``_STAGE_COMPLETE``
    marker exists, which is written after all of its tables are.

Indexes are stored sorted by (corpus_id, term, doc_id), so the Parquet row-group statistics
let a term lookup skip most of the file.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_search.functions.weights import log_tf
from corpus_search.operators import tokenize as tok
from corpus_search.operators import weights as w
from corpus_search.sources import storage

BY = ("corpus_id",)
DOC = "doc_id"
STAGE_MARKER = "_STAGE_COMPLETE"


def version_name() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def write_sorted(frame: DataFrame, dest: str, keys=("corpus_id", "term", DOC)) -> None:
    """Write ``frame`` as Parquet range-partitioned and sorted by ``keys``.

    Ranges are cut by all keys, so the postings of a very common term spread over several files.
    """
    spark = frame.sparkSession
    keys = [k for k in keys if k in frame.columns]
    if not keys:
        frame.write.mode("errorifexists").parquet(dest)
        return
    (frame.repartitionByRange(_partitions(spark), *keys).sortWithinPartitions(*keys)
     .write.mode("errorifexists").parquet(dest))


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            keys=("corpus_id", "term", DOC)) -> str:
    """Write ``tables`` (name -> DataFrame) as one new version and make it current atomically.

    Tables are stored sorted by ``keys`` for lookups.
    """
    version = version_name()
    staged = f"{root}/staging/{version}"
    for name, frame in tables.items():
        write_sorted(frame, f"{staged}/{name}", keys)
    storage.write_marker(spark, f"{staged}/{STAGE_MARKER}", version)
    target = f"{root}/published/{version}"
    if not storage.rename(spark, staged, target):
        raise RuntimeError(f"could not publish {staged}")
    return target


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the latest complete published version, or None."""
    for name in reversed(storage.list_names(spark, f"{root}/published")):
        folder = f"{root}/published/{name}"
        if storage.exists(spark, f"{folder}/{STAGE_MARKER}"):
            return folder
    return None


def read_current(spark: SparkSession, root: str, table: str = "index") -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published index under {root}")
    return spark.read.parquet(f"{version}/{table}")


# ---- a stored index searched later ----------------------------------------------------------

def store_index(index: DataFrame, root: str) -> str:
    """Store a weighted index (``corpus_id, term, doc_id, tfidf``) as a new published version."""
    return publish(index.sparkSession, root, {"index": index})


# ---- staged rebuild -------------------------------------------------------------------------

def _complete_stage(spark: SparkSession, folder: str) -> str | None:
    for name in reversed(storage.list_names(spark, folder)):
        attempt = f"{folder}/{name}"
        if storage.exists(spark, f"{attempt}/{STAGE_MARKER}"):
            return attempt
    return None


def store_term_frequency_stage(texts: DataFrame, root: str) -> str:
    """Stage 1: term counts and frequencies plus the list of documents (for N), stored."""
    spark = texts.sparkSession
    attempt = f"{_stage_folder(texts, root)}/{version_name()}"
    counts = w.term_counts(tok.tokens(texts, [*BY, DOC], "content"), DOC, BY)
    write_sorted(counts.select(*BY, "term", DOC, "cnt", log_tf(F.col("cnt")).alias("tf")), f"{attempt}/tf")
    write_sorted(texts.select(*BY, DOC).distinct(), f"{attempt}/documents", keys=(*BY, DOC))
    storage.write_marker(spark, f"{attempt}/{STAGE_MARKER}", "complete")
    return attempt


def _stage_folder(texts: DataFrame, root: str) -> str:
    """Where stage 1 of exactly these documents is kept, so that changed texts are counted anew."""
    rows = texts.select(F.xxhash64(*BY, DOC, "content").cast("decimal(20,0)").alias("h"))
    number, total = rows.agg(F.count("h"), F.sum("h")).first()
    return f"{root}/stages/term_frequency/{number}-{total or 0}"


def rebuild_index(texts: DataFrame, corpora: DataFrame | None, root: str,
                  stop_after_term_frequency: bool = False) -> str | None:
    """Rebuild the index in two stored stages and publish it; safe to start again.

    A complete stored term-frequency stage of the same documents is reused; an attempt without its marker (an
    interrupted write) is ignored and the stage is written again. With
    ``stop_after_term_frequency`` the run ends after stage 1, as an interrupted run would.
    Returns the published version, or None when stopped early.
    """
    spark = texts.sparkSession
    stage = _complete_stage(spark, _stage_folder(texts, root))
    if stage is None:
        stage = store_term_frequency_stage(texts, root)
    if stop_after_term_frequency:
        return None
    tf = spark.read.parquet(f"{stage}/tf")
    documents = spark.read.parquet(f"{stage}/documents")
    sizes = w.corpus_size(documents, DOC, BY, corpora)
    idf = w.idf_table(w.document_frequency(tf, BY), sizes, BY)
    index = (w.join_terms(tf, idf.select(*BY, "term", "idf"), BY)
             .select(*BY, "term", DOC, (F.col("tf") * F.col("idf")).alias("tfidf")))
    return publish(spark, root, {"index": index})
