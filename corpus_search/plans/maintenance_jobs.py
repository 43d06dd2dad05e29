"""Jobs that keep a stored index: store then search, resumable rebuilds, incremental merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_search.operators import search as search_ops
from corpus_search.plans import index_store as store
from corpus_search.plans import listing_jobs as lj
from corpus_search.plans import live_index
from corpus_search.session import work_dir
from corpus_search.sources.tables import read_table

# Listing rows at or after this instant arrive in the second, incremental run.
INCREMENTAL_CUTOFF = dt.datetime(2026, 6, 1, 0, 0, 0)


def search_stored_index(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Answer a query from the current stored index only (the filter reaches the Parquet scan)."""
    return search_ops.search(store.read_current(spark, root), query, "doc_id", ["corpus_id"])


def stored_index_search(spark: SparkSession, folder: str, query: str = lj.FLAGSHIP_QUERY) -> DataFrame:
    """Build the index of every corpus, store it ordered by term, then search the stored copy."""
    root = work_dir(spark, "stored-index")
    store.store_index(lj.tfidf_of_corpora(spark, folder), root)
    return search_stored_index(spark, root, query)


def rebuild_after_interruption(spark: SparkSession, folder: str) -> DataFrame:
    """A full rebuild stopped after its stored term-frequency stage, then started again."""
    listing, corpora = read_table(spark, folder, "corpus_files"), read_table(spark, folder, "corpora")
    texts = lj.corpus_texts(listing)
    root = work_dir(spark, "rebuild")
    store.rebuild_index(texts, corpora, root, stop_after_term_frequency=True)
    store.rebuild_index(texts, corpora, root)
    return store.read_current(spark, root)


def incremental_upsert(spark: SparkSession, folder: str, cutoff: dt.datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """The stored index after a first build from rows listed before ``cutoff`` and a merge of
    the rows listed from ``cutoff`` on (late rows included)."""
    listing, corpora = read_table(spark, folder, "corpus_files"), read_table(spark, folder, "corpora")
    root = work_dir(spark, "incremental")
    moment = F.lit(cutoff).cast("timestamp")
    live_index.merge_listing(listing.where(F.col("listed_at") < moment), root)
    live_index.merge_listing(listing.where(F.col("listed_at") >= moment), root)
    return live_index.read_index(spark, root, corpora)
