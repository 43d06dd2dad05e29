"""Corpora stored as text files: one file is one document, named by its base name.

Paths may be folders, globs or lists of either. Files whose names start with '.' or '_' are
skipped by Spark's listing (hidden files, job markers). Files sharing a base name under
different folders form one document. Compressed files (for example ``.gz``) are decompressed;
the name keeps its extension. Empty files have no lines but are still documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_search.sources.listing import is_hidden


def base_name(path: Column) -> Column:
    """The last segment of a plain path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def encoded_base_name(uri: Column) -> Column:
    """The last segment of a percent-encoded file URI, decoded ('+' stays a plus sign)."""
    return F.url_decode(F.regexp_replace(base_name(uri), r"\+", "%2B"))


def _corpus_id(path: Column, pattern: str | None) -> list[Column]:
    return [F.regexp_extract(path, pattern, 1).cast("long").alias("corpus_id")] if pattern else []


def read_corpus_lines(spark: SparkSession, paths: str | list[str], corpus_pattern: str | None = None) -> DataFrame:
    """``doc_id, text``: one row per line of every file (line breaks CR, LF or CRLF).

    A byte-order mark at the start of a file is dropped, elsewhere it stays. Large files are split
    across tasks. With ``corpus_pattern``, whose first group finds a number in a file's path, that
    number comes first as ``corpus_id``.
    """
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("_uri"))
    named = lines.select(*_corpus_id(F.col("_uri"), corpus_pattern), encoded_base_name(F.col("_uri")).alias("doc_id"),
                         F.col("value").alias("text"))
    return named.where(~is_hidden(F.col("doc_id")))


def read_corpus_documents(spark: SparkSession, paths: str | list[str], corpus_pattern: str | None = None) -> DataFrame:
    """``doc_id``: every listed file's document, empty files included (``corpus_id`` as for the lines).

    Spark's scans skip zero-byte files, so the names come from the file listing that the driver holds
    for the scan anyway; file contents are not read.
    """
    listed = spark.createDataFrame([(uri,) for uri in spark.read.text(paths).inputFiles()], "_uri string")
    named = listed.select(*_corpus_id(F.col("_uri"), corpus_pattern), encoded_base_name(F.col("_uri")).alias("doc_id"))
    return named.where(~is_hidden(F.col("doc_id"))).distinct()
