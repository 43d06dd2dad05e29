"""Term counts, document frequency, corpus size and TF-IDF weights.

Per document and term: cnt = occurrences, tf = 1 + log10(cnt). Per corpus: N = documents
(empty ones included, or an operator's override), df(term) = documents containing the term,
idf = log10(1 + (N div df)) with truncating division, and tfidf = tf * idf.

``by`` names the columns that separate corpora (empty for a single corpus) and ``doc`` the
document id column. Postings are plain rows ``by..., term, doc``; nothing is gathered into
per-term arrays, so a term found in every document costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_search.functions.weights import integer_idf, log_tf, real_idf


def term_counts(token_rows: DataFrame, doc: str = "doc_id", by: Sequence[str] = ()) -> DataFrame:
    """``by..., term, doc, cnt``: occurrences of each term in each document (partial counts are
    combined before the shuffle)."""
    return token_rows.groupBy(*by, "term", doc).agg(F.count(F.lit(1)).alias("cnt"))


def term_frequency(counts: DataFrame, doc: str = "doc_id", by: Sequence[str] = ()) -> DataFrame:
    """``by..., term, doc, tf`` with tf = 1 + log10(cnt)."""
    return counts.select(*by, "term", doc, log_tf(F.col("cnt")).alias("tf"))


def document_frequency(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., term, df``: documents containing each term.

    Counts rows with ``cnt > 0`` rather than all rows: the aggregate then reads the same
    columns as the weighting join, so Spark shuffles the counts once and reuses the exchange.
    """
    return counts.groupBy(*by, "term").agg(F.count_if(F.col("cnt") > 0).alias("df"))


def corpus_size(documents: DataFrame, doc: str = "doc_id", by: Sequence[str] = (),
                corpora: DataFrame | None = None, override: str = "n_docs_override") -> DataFrame:
    """``by..., n_docs_found, n_docs``: documents per corpus, empty documents included.

    With ``corpora`` (one row per registered corpus, keyed by ``by``) every corpus gets a row,
    0 when it has no documents, and ``n_docs`` takes the corpus's override when set.
    """
    found = documents.groupBy(*by).agg(F.count_distinct(doc).alias("n_docs_found"))
    if corpora is None:
        if not by:
            return found.select("n_docs_found", F.col("n_docs_found").alias("n_docs"))
        return found.withColumn("n_docs", F.col("n_docs_found"))
    registry = corpora.select(*by, override)
    sized = registry.join(found, list(by), "left")
    n_found = F.coalesce(F.col("n_docs_found"), F.lit(0)).cast("long")
    return sized.select(*by, n_found.alias("n_docs_found"),
                        F.coalesce(F.col(override), n_found).cast("long").alias("n_docs"))


def _attach_sizes(frame: DataFrame, sizes: DataFrame, by: Sequence[str], bounded: bool = True) -> DataFrame:
    # One row per corpus. When corpora come from a registry their number is bounded, so the
    # table is broadcast outright; otherwise adaptive execution decides from its real size.
    small = sizes.select(*by, "n_docs")
    if not by:
        return frame.crossJoin(F.broadcast(small))
    return frame.join(F.broadcast(small) if bounded else small, list(by))


def idf_table(doc_freq: DataFrame, sizes: DataFrame, by: Sequence[str] = (),
              real_division: bool = False, bounded_corpora: bool = True) -> DataFrame:
    """``by..., term, df, n_docs, idf``."""
    idf = real_idf("n_docs", "df") if real_division else integer_idf("n_docs", "df")
    return _attach_sizes(doc_freq, sizes, by, bounded_corpora).select(*by, "term", "df", "n_docs", idf.alias("idf"))


def join_terms(postings: DataFrame, terms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Postings with the columns of their term's row.

    Rows per term come from an aggregate. Joined directly, its partitioning would be kept, and adaptive
    execution only splits the partitions of very common terms where both sides were shuffled for the
    join. The added key asks for that shuffle of the far smaller side.
    """
    key = F.xxhash64(*by, "term")
    keyed = postings.withColumn("_key", key).join(terms.withColumn("_key", key), ["_key", *by, "term"])
    return keyed.drop("_key")


def weight_postings(counts: DataFrame, idf: DataFrame, doc: str = "doc_id",
                    by: Sequence[str] = ()) -> DataFrame:
    """``by..., term, doc, tfidf``: each posting's tf times its term's idf.

    An equi-join on the term: adaptive execution broadcasts the idf side when its measured size
    is small and otherwise splits the partitions of very common terms.
    """
    joined = join_terms(counts, idf.select(*by, "term", "idf"), by)
    return joined.select(*by, "term", doc, (log_tf(F.col("cnt")) * F.col("idf")).alias("tfidf"))


def tfidf_index(token_rows: DataFrame, documents: DataFrame, doc: str = "doc_id",
                by: Sequence[str] = (), corpora: DataFrame | None = None,
                real_division: bool = False) -> DataFrame:
    """The weighted index ``by..., term, doc, tfidf`` of tokenized documents.

    ``documents`` lists every document (``by..., doc``), including those without tokens, so
    that N counts them.
    """
    counts = term_counts(token_rows, doc, by)
    sizes = corpus_size(documents, doc, by, corpora)
    return weigh_counts(counts, document_frequency(counts, by), sizes, doc, by, real_division)


def weigh_counts(counts: DataFrame, doc_freq: DataFrame, sizes: DataFrame, doc: str = "doc_id",
                 by: Sequence[str] = (), real_division: bool = False, bounded_corpora: bool = True) -> DataFrame:
    """``by..., term, doc, tfidf`` from counts, document frequencies and corpus sizes.

    Postings meet df on the term first (an aggregate's output, whose measured size lets
    adaptive execution broadcast it when small and shuffle-join otherwise), and N afterwards
    through the one-row-per-corpus table.
    """
    with_df = join_terms(counts, doc_freq.select(*by, "term", "df"), by)
    with_n = _attach_sizes(with_df, sizes, by, bounded_corpora)
    idf = real_idf("n_docs", "df") if real_division else integer_idf("n_docs", "df")
    return with_n.select(*by, "term", doc, (log_tf(F.col("cnt")) * idf).alias("tfidf"))


def tfidf_from_frequencies(tf_rows: DataFrame, doc: str = "doc_id", by: Sequence[str] = (),
                           sizes: DataFrame | None = None) -> DataFrame:
    """Weight already computed term frequencies (``by..., term, doc, tf``).

    N comes from ``sizes`` (see :func:`corpus_size`). Without it, N is the number of distinct documents
    among the postings, as when an index is rebuilt from a stored term-frequency stage alone.
    """
    counts = tf_rows.select(*by, "term", doc, "tf")
    doc_freq = counts.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("df"))
    if sizes is None:
        sizes = corpus_size(counts.select(*by, doc), doc, by)
    idf = idf_table(doc_freq, sizes, by, bounded_corpora=False)
    joined = join_terms(counts, idf.select(*by, "term", "idf"), by)
    return joined.select(*by, "term", doc, (F.col("tf") * F.col("idf")).alias("tfidf"))
