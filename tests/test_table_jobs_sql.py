"""Jobs over the documents, pages, conversations and benchmark tables agree with DuckDB."""

from __future__ import annotations

import pytest

from corpus_search.plans import table_jobs as jobs

CASES = [
    ("documents_tfidf_index", jobs.documents_index),
    ("pages_tfidf_index", jobs.pages_index),
    ("conversations_tfidf_index", jobs.conversations_index),
    ("documents_ranked_search", jobs.documents_ranked_search),
    ("documents_search_repeated_case", jobs.documents_search_repeated_case),
    ("benchmark_item_search", jobs.benchmark_item_search),
]


def test_flagship_values_on_smallest_tables(spark, small_tables):
    ranked = jobs.documents_ranked_search(spark, small_tables).orderBy("position").collect()
    assert len(ranked) == 122
    assert (ranked[0].doc_id, round(ranked[0].score, 6)) == (37, 2.766372)
    assert (ranked[1].doc_id, round(ranked[1].score, 6)) == (128, 2.305351)
    assert (ranked[2].doc_id, round(ranked[2].score, 6)) == (130, 0.968559)


def test_scores_of_items_are_summed_before_they_are_shuffled(spark):
    index = spark.createDataFrame([("a", d, 1.0 + d % 3) for d in range(30)] + [("b", 7, 5.0)], "term string, doc_id long, tfidf double")
    items = spark.createDataFrame([(1, "a B a"), (2, "c"), (3, None)], "item_id long, text string")
    found = jobs.item_queries_top_documents(index, items, k=3)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 7, 9.0), (1, 2, 2, 6.0), (1, 3, 5, 6.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning(item_id" in line and "doc_id" in line.split("hashpartitioning(")[1]]
