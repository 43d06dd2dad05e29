"""Stored indexes: store-then-search, resumable rebuilds and incremental merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from corpus_search.plans import index_store as store
from corpus_search.plans import listing_jobs as lj
from corpus_search.plans import live_index
from corpus_search.plans import maintenance_jobs as jobs
from corpus_search.sources import listing as lst
from corpus_search.sources import storage
from corpus_search.sources.tables import read_table


def same_index(a, b) -> bool:
    joined = a.alias("a").join(b.alias("b"), ["corpus_id", "term", "doc_id"], "full")
    bad = joined.where(F.col("a.tfidf").isNull() | F.col("b.tfidf").isNull()
                       | (F.abs(F.col("a.tfidf") - F.col("b.tfidf")) > 1e-9))
    return bad.count() == 0


def test_stored_index_search_equals_search(spark, small_tables):
    stored = {(r.corpus_id, r.doc_id): r.score for r in jobs.stored_index_search(spark, small_tables).collect()}
    direct = {(r.corpus_id, r.doc_id): r.score for r in lj.search_corpora(spark, small_tables).collect()}
    assert stored.keys() == direct.keys()
    assert all(abs(stored[k] - direct[k]) < 1e-12 for k in stored)


def test_stored_search_pushes_term_filter_to_scan(spark, small_tables, scratch):
    root = os.path.join(scratch, "idx")
    store.store_index(lj.tfidf_of_corpora(spark, small_tables), root)
    plan = jobs.search_stored_index(spark, root, "the license")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(term" in plan.replace("[", " ").replace("(", "(")


def test_rebuild_redoes_a_partial_stage(spark, small_tables, scratch):
    listing, corpora = read_table(spark, small_tables, "corpus_files"), read_table(spark, small_tables, "corpora")
    texts = lj.corpus_texts(listing)
    root = os.path.join(scratch, "rebuild")
    # An interrupted first stage: data files but no completion marker.
    partial = f"{root}/stages/term_frequency/000000000000001-partial"
    spark.createDataFrame([(1, "bogus", "x", 1, 1.0)], "corpus_id long, term string, doc_id string, cnt long, tf double") \
        .write.parquet(f"{partial}/tf")
    assert store.rebuild_index(texts, corpora, root, stop_after_term_frequency=True) is None
    attempts = storage.list_names(spark, f"{root}/stages/term_frequency")
    assert len(attempts) == 2
    store.rebuild_index(texts, corpora, root)
    assert storage.list_names(spark, f"{root}/stages/term_frequency") == attempts
    assert same_index(store.read_current(spark, root), lj.tfidf_of_corpora(spark, small_tables))


def test_incremental_merge_equals_full_build_and_is_idempotent(spark, tables, scratch):
    listing, corpora = read_table(spark, tables, "corpus_files"), read_table(spark, tables, "corpora")
    root = os.path.join(scratch, "inc")
    cut = F.lit(jobs.INCREMENTAL_CUTOFF).cast("timestamp")
    live_index.merge_listing(listing.where(F.col("listed_at") < cut), root)
    second = live_index.merge_listing(listing.where(F.col("listed_at") >= cut), root)
    full = lj.tfidf_of_corpora(spark, tables)
    assert same_index(live_index.read_index(spark, root, corpora), full)
    assert live_index.merge_listing(listing.where(F.col("listed_at") >= cut), root) == second
    assert live_index.merge_listing(listing, root) == second


def test_a_changed_file_rewrites_only_its_bucket(spark, small_tables, scratch):
    listing, corpora = read_table(spark, small_tables, "corpus_files"), read_table(spark, small_tables, "corpora")
    root = os.path.join(scratch, "one-file")
    live_index.merge_listing(listing, root, buckets=16)
    before = live_index.current_manifest(spark, root)
    one = lst.kept_files(listing).where("content is not null").orderBy("path").limit(1)
    edited = one.withColumn("content", F.lit("brand new words")).withColumn("modified_at", F.col("modified_at") + F.expr("interval 1 day"))
    version = live_index.merge_listing(edited, root)
    after = live_index.current_manifest(spark, root)
    for table in ("files", "counts"):
        assert sum(v == version for v in after[table].values()) == 1
        assert {b: v for b, v in after[table].items() if v != version}.items() <= before[table].items()
    assert same_index(live_index.read_index(spark, root, corpora), lj.corpus_index(lj.corpus_texts(listing.unionByName(edited)), corpora))
    gone = edited.withColumn("change_kind", F.lit("delete")).withColumn("modified_at", F.col("modified_at") + F.expr("interval 1 day"))
    live_index.merge_listing(gone, root)
    assert live_index.read_counts(spark, root).where("term = 'brand'").isEmpty()


def test_merges_store_no_texts(spark, small_tables, scratch, monkeypatch):
    stages, write = {}, storage.store_stage
    monkeypatch.setattr(storage, "store_stage", lambda frame, name: stages.update({name: frame.columns}) or write(frame, name))
    live_index.merge_listing(read_table(spark, small_tables, "corpus_files"), os.path.join(scratch, "slim"))
    assert stages and not [name for name, columns in stages.items() if "content" in columns]


def test_rebuild_counts_changed_texts_anew(spark, scratch):
    root = os.path.join(scratch, "changed")
    for text in ("old words", "fresh text"):
        texts = spark.createDataFrame([(1, "a.txt", text), (1, "b.txt", None)], "corpus_id long, doc_id string, content string")
        store.rebuild_index(texts, None, root)
        assert {r.term for r in store.read_current(spark, root).collect()} == set(text.split())
