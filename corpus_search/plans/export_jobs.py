"""Writing the corpus jobs' results as text folders, one folder per corpus (or search run).

Every writer refuses an existing destination, and corpora without any line still get an
(empty) folder, so a missing folder always means a failed run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_search.operators import postings
from corpus_search.operators.rank import rank
from corpus_search.operators.search import search
from corpus_search.plans import interchange_jobs as ij
from corpus_search.plans import listing_jobs as lj
from corpus_search.sources import text_export as te
from corpus_search.sources import text_import as ti
from corpus_search.sources.storage import store_stage
from corpus_search.sources.tables import read_table


def _corpus_ids(spark: SparkSession, folder: str) -> list:
    # The corpus registry: one row per corpus, small by nature.
    return [r.corpus_id for r in read_table(spark, folder, "corpora").select("corpus_id").collect()]


def write_counts(spark: SparkSession, folder: str, dest: str) -> None:
    """Term counts of every corpus as ``term#####doc<TAB>cnt`` lines in (term, doc) order."""
    te.write_lines(ij.count_lines_of_corpora(spark, folder), dest, all_groups=_corpus_ids(spark, folder))


def write_index(spark: SparkSession, folder: str, dest: str) -> None:
    """The weighted index of every corpus as posting lines in (term, doc) order."""
    te.write_lines(ij.index_lines_of_corpora(spark, folder), dest, all_groups=_corpus_ids(spark, folder))


def write_search(spark: SparkSession, folder: str, dest: str, query: str = lj.FLAGSHIP_QUERY,
                 index: DataFrame | None = None) -> None:
    """Scores (document-name order) under ``dest/scores``, then the ranking under ``dest/ranking``.

    The index is built from the tables unless a stored one is given; it is searched once.
    """
    corpora = _corpus_ids(spark, folder)
    index = lj.tfidf_of_corpora(spark, folder) if index is None else index
    scores = store_stage(search(index, query, lj.DOC, lj.BY), "scores")
    te.write_lines(te.score_lines(scores), f"{dest}/scores", all_groups=corpora)
    ranked = rank(scores, lj.DOC, lj.BY)
    lines = ranked.select("corpus_id", F.col("position").alias("line_no"),
                          F.concat(F.col("doc_id"), F.lit("\t"), F.col("score").cast("string")).alias("line"))
    te.write_lines(lines, f"{dest}/ranking", all_groups=corpora)


def write_run_rankings(spark: SparkSession, folder: str, dest: str) -> None:
    """Each stored search run ranked, one folder per run, and its invalid lines quarantined."""
    lines = read_table(spark, folder, "score_export_lines")
    ti.score_rejects(lines).write.mode("errorifexists").parquet(f"{dest}/quarantine")
    ranked = ij.ranked_score_runs(spark, folder)
    out = ranked.select("run_id", F.col("position").alias("line_no"),
                        F.concat(F.col("doc_id"), F.lit("\t"), F.col("score").cast("string")).alias("line"))
    te.write_lines(out, f"{dest}/rankings", by=("run_id",))


def store_imported_term_frequencies(spark: SparkSession, folder: str, dest: str) -> None:
    """Typed postings under ``dest/postings`` (sorted by run and term), bad lines under
    ``dest/quarantine`` with their line_id and reason."""
    lines = read_table(spark, folder, "tf_export_lines")
    ti.posting_rejects(lines).write.mode("errorifexists").parquet(f"{dest}/quarantine")
    postings = ti.import_term_frequencies(lines)
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (postings.repartitionByRange(n, "export_id", "term", "doc_id").sortWithinPartitions("export_id", "term", "doc_id")
     .write.mode("errorifexists").parquet(f"{dest}/postings"))


def store_imported_scores(spark: SparkSession, folder: str, dest: str) -> None:
    """Typed scores under ``dest/scores``, bad lines under ``dest/quarantine``."""
    lines = read_table(spark, folder, "score_export_lines")
    ti.score_rejects(lines).write.mode("errorifexists").parquet(f"{dest}/quarantine")
    ij.imported_scores(spark, folder).write.mode("errorifexists").parquet(f"{dest}/scores")


def store_posting_lists(spark: SparkSession, folder: str, dest: str) -> None:
    """Posting lists of every corpus stored sorted by (corpus, term) for range lookups."""
    postings.write_posting_lists(lj.posting_lists_of_corpora(spark, folder), dest)
