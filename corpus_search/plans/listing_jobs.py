"""Jobs over corpus folders described by a listing log (tables ``corpus_files``, ``corpora``).

Each corpus is indexed on its own: a document is all kept files of one base name in one corpus,
N counts every such document (empty and unreadable files included) unless the corpus registry
fixes N with an override, and weights never mix corpora.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_search.functions.text import line_array, text_token_array
from corpus_search.operators import search as search_ops
from corpus_search.operators import duplicates, postings, similarity, sketches, stats
from corpus_search.operators import tokenize as tok
from corpus_search.operators import weights as w
from corpus_search.operators.rank import rank, top_k
from corpus_search.sources import listing as lst
from corpus_search.sources.tables import read_table

BY = ("corpus_id",)
DOC = "doc_id"
# The flagship query used by the search jobs below.
FLAGSHIP_QUERY = "the license"


# ---- building blocks over DataFrames -------------------------------------------------------

def corpus_texts(listing: DataFrame) -> DataFrame:
    """``corpus_id, path, doc_id, content`` of every kept file."""
    files = lst.kept_files(listing.select("corpus_id", "path", "file_name", "content", "change_kind",
                                          "modified_at", "version_id"))
    return files.select("corpus_id", "path", F.col("file_name").alias(DOC), "content")


def corpus_documents(texts: DataFrame) -> DataFrame:
    """``corpus_id, doc_id``: every document, with or without tokens."""
    return texts.select(*BY, DOC).distinct()


def corpus_tokens(texts: DataFrame) -> DataFrame:
    """``corpus_id, doc_id, term``: one row per token occurrence."""
    return tok.tokens(texts, [*BY, DOC], "content")


def corpus_counts(texts: DataFrame) -> DataFrame:
    return w.term_counts(corpus_tokens(texts), DOC, BY)


def corpus_sizes(texts: DataFrame, corpora: DataFrame | None) -> DataFrame:
    return w.corpus_size(corpus_documents(texts), DOC, BY, corpora)


def corpus_index(texts: DataFrame, corpora: DataFrame | None, real_division: bool = False) -> DataFrame:
    """``corpus_id, term, doc_id, tfidf`` for every corpus."""
    counts = corpus_counts(texts)
    return w.weigh_counts(counts, w.document_frequency(counts, BY), corpus_sizes(texts, corpora), DOC, BY,
                          real_division)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "corpus_files"), read_table(spark, folder, "corpora")


# ---- jobs of (spark, folder) ----------------------------------------------------------------

def snapshot_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every corpus folder: latest version per path, deletes and hidden files
    removed; content_missing marks unreadable files (kept as empty documents)."""
    return lst.snapshot(read_table(spark, folder, "corpus_files"))


def lines_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept file as lines tagged with their document: corpus_id, path, line_no, doc_id, line."""
    texts = corpus_texts(read_table(spark, folder, "corpus_files"))
    return tok.lines(texts, [*BY, "path", DOC], "content").select(*BY, "path", "line_no", DOC, "line")


def tokens_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence: corpus_id, path, line_no, token_no, doc_id, term."""
    texts = corpus_texts(read_table(spark, folder, "corpus_files"))
    line_rows = tok.lines(texts, [*BY, "path", DOC], "content")
    return (tok.line_tokens(line_rows, [*BY, "path", "line_no", DOC])
            .select(*BY, "path", "line_no", "token_no", DOC, "term"))


def documents_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document with its file, line, token and distinct-term counts."""
    texts = corpus_texts(read_table(spark, folder, "corpus_files"))
    per_file = texts.select(*BY, DOC, F.size(line_array(F.col("content"))).alias("_lines"),
                            F.coalesce(F.size(text_token_array(F.col("content"))), F.lit(0)).cast("long").alias("_tokens"))
    files = per_file.groupBy(*BY, DOC).agg(F.count(F.lit(1)).alias("n_files"),
                                           F.sum("_lines").cast("long").alias("n_lines"),
                                           F.sum("_tokens").cast("long").alias("n_tokens"))
    terms = corpus_counts(texts).groupBy(*BY, DOC).agg(F.count(F.lit(1)).alias("n_terms"))
    return (files.join(terms, [*BY, DOC], "left")
            .select(*BY, DOC, "n_files", "n_lines", "n_tokens",
                    F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms")))


def word_counts_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, term, doc_id, cnt: occurrences of each term in each document."""
    return corpus_counts(corpus_texts(read_table(spark, folder, "corpus_files"))).select(*BY, "term", DOC, "cnt")


def term_frequencies_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, term, doc_id, tf with tf = 1 + log10(cnt)."""
    counts = corpus_counts(corpus_texts(read_table(spark, folder, "corpus_files")))
    return w.term_frequency(counts, DOC, BY)


def sizes_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, n_docs_found, n_docs for every registered corpus."""
    listing, corpora = _inputs(spark, folder)
    return corpus_sizes(corpus_texts(listing), corpora)


def document_frequencies_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, term, df."""
    counts = corpus_counts(corpus_texts(read_table(spark, folder, "corpus_files")))
    return w.document_frequency(counts, BY)


def idf_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, term, df, n_docs, idf with truncating division."""
    listing, corpora = _inputs(spark, folder)
    texts = corpus_texts(listing)
    return w.idf_table(w.document_frequency(corpus_counts(texts), BY), corpus_sizes(texts, corpora), BY)


def tfidf_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted index of every corpus: corpus_id, term, doc_id, tfidf."""
    listing, corpora = _inputs(spark, folder)
    return corpus_index(corpus_texts(listing), corpora)


def real_division_tfidf_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """The index with idf = log10(1 + N / df) using real division, for comparison."""
    listing, corpora = _inputs(spark, folder)
    return corpus_index(corpus_texts(listing), corpora, real_division=True)


def search_corpora(spark: SparkSession, folder: str, query: str = FLAGSHIP_QUERY) -> DataFrame:
    """corpus_id, doc_id, score for every document matching the query in each corpus."""
    return search_ops.search(tfidf_of_corpora(spark, folder), query, DOC, BY)


def search_corpora_repeated_word(spark: SparkSession, folder: str) -> DataFrame:
    """Search for 'the the license': the repeated word adds its weight twice."""
    return search_corpora(spark, folder, "the the license")


def search_corpora_mixed_case(spark: SparkSession, folder: str) -> DataFrame:
    """Search for ' The  LICENSE ': case and extra spaces make no difference."""
    return search_corpora(spark, folder, " The  LICENSE ")


def ranked_search_of_corpora(spark: SparkSession, folder: str, query: str = FLAGSHIP_QUERY) -> DataFrame:
    """corpus_id, position, doc_id, score: each corpus's matches ranked best first."""
    ranked = rank(search_corpora(spark, folder, query), DOC, BY)
    return ranked.select(*BY, "position", DOC, "score")


def top_ten_search_of_corpora(spark: SparkSession, folder: str, query: str = FLAGSHIP_QUERY) -> DataFrame:
    """The ten best documents per corpus with their positions."""
    best = top_k(search_corpora(spark, folder, query), 10, DOC, BY)
    return best.select(*BY, "position", DOC, "score")


def explained_search_of_corpora(spark: SparkSession, folder: str, query: str = FLAGSHIP_QUERY) -> DataFrame:
    """Each matching document's score split into per-word contributions."""
    return search_ops.explain_search(tfidf_of_corpora(spark, folder), query, DOC, BY)


def union_of_corpora_index(spark: SparkSession, folder: str, corpus_ids=(2, 3)) -> DataFrame:
    """Several corpus folders indexed together as one corpus: equal names merge across them."""
    # A path belongs to one corpus, so the other corpora are dropped before versions are compared.
    texts = corpus_texts(read_table(spark, folder, "corpus_files").where(F.col("corpus_id").isin(*corpus_ids)))
    counts = w.term_counts(tok.tokens(texts, [DOC], "content"), DOC)
    sizes = w.corpus_size(texts.select(DOC), DOC)
    return w.weigh_counts(counts, w.document_frequency(counts), sizes, DOC)


def duplicate_names_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """File names shared by several kept paths of a corpus (merged into one document)."""
    listing = read_table(spark, folder, "corpus_files")
    files = lst.kept_files(listing.select("corpus_id", "path", "file_name", "size_bytes", "change_kind",
                                          "modified_at", "version_id"))
    return lst.duplicate_names(files)


def excluded_files_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Listed paths the index skips or reads as empty, with the reason."""
    return lst.excluded_files(read_table(spark, folder, "corpus_files"))


def vocabulary_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, term, cf, df, idf for every term of every corpus."""
    listing, corpora = _inputs(spark, folder)
    texts = corpus_texts(listing)
    counts = corpus_counts(texts)
    idf = w.idf_table(w.document_frequency(counts, BY), corpus_sizes(texts, corpora), BY)
    return stats.vocabulary(counts, idf, BY)


def summary_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """One row per registered corpus: documents, documents with tokens, tokens, postings, terms."""
    listing, corpora = _inputs(spark, folder)
    texts = corpus_texts(listing)
    return stats.corpus_summary(corpus_counts(texts), corpus_sizes(texts, corpora), DOC, BY)


def saturated_terms_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Terms present in more than half of a corpus's documents, with their share."""
    return stats.saturated(idf_of_corpora(spark, folder), BY)


def df_histogram_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, df, n_terms: the distribution of document frequency."""
    return stats.df_histogram(document_frequencies_of_corpora(spark, folder), BY)


def top_terms_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ten highest-weighted terms."""
    return stats.top_terms(tfidf_of_corpora(spark, folder), 10, DOC, BY)


def vocabulary_size_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, n_terms_estimate: distinct terms per registered corpus from a sketch."""
    listing, corpora = _inputs(spark, folder)
    return sketches.vocabulary_size(corpus_tokens(corpus_texts(listing)), BY, corpora)


def df_quantile_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, quantile, df_value: approximate quantiles of document frequency."""
    return sketches.df_quantiles(document_frequencies_of_corpora(spark, folder), BY)


def document_frequency_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, term, df_estimate."""
    counts = corpus_counts(corpus_texts(read_table(spark, folder, "corpus_files")))
    return sketches.estimated_document_frequency(counts, BY)


def heavy_terms_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, term, cf_estimate for terms holding at least 0.1% of a corpus's tokens."""
    return sketches.heavy_terms(corpus_tokens(corpus_texts(read_table(spark, folder, "corpus_files"))), 0.001, BY)


def exact_duplicates_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a corpus with identical term counts, grouped."""
    counts = corpus_counts(corpus_texts(read_table(spark, folder, "corpus_files")))
    return duplicates.exact_duplicates(counts, DOC, BY)


def posting_lists_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, term, df, postings: each term's documents and weights in one row."""
    return postings.posting_lists(tfidf_of_corpora(spark, folder), DOC, BY)


def near_duplicate_groups_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by term-set Jaccard similarity of at least 0.8, chains included."""
    counts = corpus_counts(corpus_texts(read_table(spark, folder, "corpus_files")))
    return duplicates.near_duplicate_groups(counts, 0.8, DOC, BY)


def near_duplicate_pairs_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents whose term sets have Jaccard similarity of at least 0.9."""
    counts = corpus_counts(corpus_texts(read_table(spark, folder, "corpus_files")))
    return duplicates.near_duplicate_pairs(counts, 0.9, DOC, BY)


def similar_documents_of_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_id, doc_id, position, other_doc_id, cosine: the five most similar documents of each document."""
    best = similarity.most_similar(tfidf_of_corpora(spark, folder), 5, DOC, BY)
    return best.withColumnRenamed("other", "other_doc_id")


def unknown_change_kinds_of_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows whose change kind is not add, modify or delete (a validation report).

    Such rows are not deletes, so they are kept like modifications when they are a path's latest.
    """
    return lst.unknown_change_kinds(read_table(spark, folder, "corpus_files"))
