"""Posting lists gathered per term, for serving term lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def posting_lists(index: DataFrame, doc: str = "doc_id", by: Sequence[str] = ("corpus_id",)) -> DataFrame:
    """``by..., term, df, postings``: every (doc, tfidf) of a term in document-id order.

    A list holds every document of its term, never truncated, so a term found in almost every
    document yields a row as long as the corpus; the rows are meant to be stored sorted by term
    (``write_posting_lists``) and read one term at a time.
    """
    gathered = index.groupBy(*by, "term").agg(
        F.sort_array(F.collect_list(F.struct(F.col(doc).alias(doc), F.col("tfidf").alias("tfidf")))).alias("postings"))
    return gathered.select(*by, "term", F.size("postings").cast("long").alias("df"), "postings")


def write_posting_lists(lists: DataFrame, dest: str, by: Sequence[str] = ("corpus_id",)) -> None:
    """Store posting lists range-partitioned and sorted by term, so lookups skip row groups."""
    spark = lists.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (lists.repartitionByRange(n, *by, "term").sortWithinPartitions(*by, "term")
     .write.mode("errorifexists").parquet(dest))
