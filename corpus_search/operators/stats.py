"""Corpus and vocabulary statistics derived from term counts and the index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_search.operators.rank import top_k


def vocabulary(counts: DataFrame, idf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., term, cf, df, idf``: total occurrences, document frequency and idf per term."""
    cf = counts.groupBy(*by, "term").agg(F.sum("cnt").cast("long").alias("cf"))
    return cf.join(idf.select(*by, "term", "df", "idf"), [*by, "term"]).select(*by, "term", "cf", "df", "idf")


def corpus_summary(counts: DataFrame, sizes: DataFrame, doc: str = "doc_id",
                   by: Sequence[str] = ("corpus_id",)) -> DataFrame:
    """One row per corpus of ``sizes``: n_docs, n_docs_with_tokens, n_tokens, n_postings, n_terms.

    The distinct counts come from two small aggregates (documents per corpus, terms per
    corpus) over the postings rather than one aggregate with several distinct columns.
    """
    per_doc = counts.groupBy(*by, doc).agg(F.sum("cnt").alias("_tokens"), F.count(F.lit(1)).alias("_postings"))
    docs = per_doc.groupBy(*by).agg(F.count(F.lit(1)).alias("n_docs_with_tokens"),
                                    F.sum("_tokens").cast("long").alias("n_tokens"),
                                    F.sum("_postings").cast("long").alias("n_postings"))
    terms = counts.select(*by, "term").distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("n_terms"))
    zero = F.lit(0).cast("long")
    return (sizes.select(*by, "n_docs").join(docs, list(by), "left").join(terms, list(by), "left")
            .select(*by, "n_docs",
                    *[F.coalesce(c, zero).cast("long").alias(c)
                      for c in ("n_docs_with_tokens", "n_tokens", "n_postings", "n_terms")]))


def saturated(idf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Terms in more than half of a corpus's documents (N div df = 1, so idf = log10(2))."""
    return (idf.where(F.expr("n_docs div df") == 1)
            .select(*by, "term", "df", (F.col("df") / F.col("n_docs")).alias("share")))


def df_histogram(doc_freq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., df, n_terms``: how many terms occur in exactly df documents."""
    return doc_freq.groupBy(*by, "df").agg(F.count(F.lit(1)).alias("n_terms"))


def top_terms(index: DataFrame, k: int = 10, doc: str = "doc_id", by: Sequence[str] = ()) -> DataFrame:
    """Each document's k highest-weighted terms: ``by..., doc, position, term, tfidf``."""
    best = top_k(index, k, doc="term", by=[*by, doc], score="tfidf")
    return best.select(*by, doc, "position", "term", "tfidf")
