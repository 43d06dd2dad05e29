"""Jobs over corpora stored as text files (see sources.files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_search.operators import tokenize as tok
from corpus_search.operators import weights as w
from corpus_search.sources import files


def _whole_line_tokens(lines: DataFrame, keys: list[str]) -> DataFrame:
    # The reader has dropped the byte-order mark at the start of each file. Marks at the start of later
    # lines are ordinary characters, so no line may look like the start of a text.
    return tok.tokens(lines.withColumn("text", F.concat(F.lit("\n"), "text")), keys, "text")


def file_tokens(spark: SparkSession, paths) -> DataFrame:
    """doc_id, term: one row per token of every file."""
    return _whole_line_tokens(files.read_corpus_lines(spark, paths), ["doc_id"])


def file_term_counts(spark: SparkSession, paths) -> DataFrame:
    """term, doc_id, cnt over every file under ``paths``."""
    return w.term_counts(file_tokens(spark, paths), "doc_id")


def file_term_frequencies(spark: SparkSession, paths) -> DataFrame:
    """term, doc_id, tf."""
    return w.term_frequency(file_term_counts(spark, paths), "doc_id")


def file_index(spark: SparkSession, paths, n_docs: int | None = None, frequencies: DataFrame | None = None) -> DataFrame:
    """term, doc_id, tfidf for a corpus of text files; N counts every listed file's name.

    ``n_docs`` overrides N, as an operator may fix the corpus size used for idf. Stored ``frequencies``
    (term, doc_id, tf) of the same files are weighted without reading the texts again.
    """
    sizes = w.corpus_size(files.read_corpus_documents(spark, paths), "doc_id")
    if n_docs is not None:
        sizes = spark.createDataFrame([(n_docs, n_docs)], "n_docs_found long, n_docs long")
    if frequencies is None:
        frequencies = file_term_frequencies(spark, paths)
    return w.tfidf_from_frequencies(frequencies, "doc_id", sizes=sizes)


def index_of_file_corpora(spark: SparkSession, paths: list[str], corpus_pattern: str, frequencies_out: str) -> DataFrame:
    """corpus_id, term, doc_id, tfidf for several corpora of text files under ``paths``.

    The first group of ``corpus_pattern`` finds a file's corpus number in its path. Term frequencies are
    written to the new folder ``frequencies_out`` and weighted from there, so texts are read once. N counts
    the files' names, so empty files count.
    """
    by = ["corpus_id"]
    tokens = _whole_line_tokens(files.read_corpus_lines(spark, paths, corpus_pattern), [*by, "doc_id"])
    w.term_frequency(w.term_counts(tokens, "doc_id", by), "doc_id", by).write.parquet(frequencies_out)
    sizes = w.corpus_size(files.read_corpus_documents(spark, paths, corpus_pattern), "doc_id", by)
    return w.tfidf_from_frequencies(spark.read.parquet(frequencies_out), "doc_id", by, sizes)
