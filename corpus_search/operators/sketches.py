"""Corpus statistics for very large corpora: vocabulary size, heavy terms, df quantiles.

These avoid the (term, document) shuffle where a sketch can: the vocabulary size is a
HyperLogLog++ count merged across tasks, and df quantiles come from Spark's approximate
percentile sketch. Where the exact figure costs no more than a sketch (a count over postings
that the counting step has already made unique) the exact figure is returned as the estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-term sketch (2^16 registers per corpus).
VOCABULARY_RSD = 0.005
# Quantiles of document frequency reported per corpus.
DF_QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Accuracy parameter of the percentile sketch: rank error at most 1/10000 of the terms.
PERCENTILE_ACCURACY = 10000


def vocabulary_size(token_rows: DataFrame, by: Sequence[str] = ("corpus_id",), corpora: DataFrame | None = None) -> DataFrame:
    """``by..., n_terms_estimate``: distinct terms per corpus from a HyperLogLog++ sketch.

    The sketch is built per task and merged, so only one small sketch per corpus and task is
    shuffled. Corpora without tokens get exactly 0.
    """
    sketches = token_rows.groupBy(*by).agg(F.approx_count_distinct("term", VOCABULARY_RSD).alias("_n"))
    if corpora is None:
        return sketches.select(*by, F.col("_n").cast("long").alias("n_terms_estimate"))
    return (corpora.select(*by).join(sketches, list(by), "left")
            .select(*by, F.coalesce("_n", F.lit(0)).cast("long").alias("n_terms_estimate")))


def df_quantiles(doc_freq: DataFrame, by: Sequence[str] = ("corpus_id",)) -> DataFrame:
    """``by..., quantile, df_value`` for each quantile in DF_QUANTILES."""
    levels = F.array(*[F.lit(q) for q in DF_QUANTILES])
    values = doc_freq.groupBy(*by).agg(
        F.percentile_approx("df", levels, PERCENTILE_ACCURACY).alias("_values"))
    paired = values.select(*by, F.arrays_zip(levels.alias("quantile"), F.col("_values").alias("df_value")).alias("_q"))
    return (paired.select(*by, F.explode("_q").alias("_q"))
            .select(*by, F.col("_q.quantile").alias("quantile"), F.col("_q.df_value").cast("long").alias("df_value")))


def estimated_document_frequency(counts: DataFrame, by: Sequence[str] = ("corpus_id",)) -> DataFrame:
    """``by..., term, df_estimate``.

    After counting, each (term, document) pair is one row, so df is a plain count whose
    partial sums are combined before the shuffle; its error is zero at any corpus size, and it
    needs less memory than one distinct-count sketch per term would.
    """
    return counts.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("df_estimate"))


def heavy_terms(token_rows: DataFrame, share: float = 0.001, by: Sequence[str] = ("corpus_id",)) -> DataFrame:
    """``by..., term, cf_estimate`` for the terms that make up ``share`` of a corpus's tokens, from a frequent-items sketch.

    Every task keeps at most a fixed number of terms for each corpus, however large the vocabulary, and only
    these sketches are shuffled and merged. A count is off by at most an eighth of ``share`` of all tokens. Terms
    from three quarters of ``share`` on are reported, so none with the full share is missed and none with less
    than half of it appears.
    """
    # A sketch of m places, filled to three quarters, is off by at most 3.5 / m of all rows.
    tracked = int(0.75 * 3.5 / (share / 8))
    found = token_rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_total"),
                                        F.expr(f"approx_top_k(term, {int(2 / share)}, {tracked})").alias("_terms"))
    terms = found.select(*by, "_total", F.explode("_terms").alias("_found"))
    return terms.where(F.col("_found.count") >= 0.75 * share * F.col("_total")).select(
        *by, F.col("_found.item").alias("term"), F.col("_found.count").alias("cf_estimate"))
