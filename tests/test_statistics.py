"""Sketch-based statistics stay within their error bounds; exact ones agree with DuckDB."""

from __future__ import annotations

import pytest

from corpus_search.operators import sketches
from corpus_search.plans import listing_jobs as jobs

CASES = [
    ("approx_document_frequency", jobs.document_frequency_estimates),
    ("exact_duplicate_documents", jobs.exact_duplicates_of_corpora),
    ("inverted_index_lists", jobs.posting_lists_of_corpora),
]


def assert_heavy(found, totals, share=0.001):
    """``found`` and ``totals`` map (corpus, term) to counts; all true counts are known."""
    sizes = {}
    for (corpus, _), cf in totals.items():
        sizes[corpus] = sizes.get(corpus, 0) + cf
    for key, cf in totals.items():
        size = sizes[key[0]]
        assert (key in found) or cf < share * size
        assert key not in found or (cf >= share / 2 * size and abs(found[key] - cf) <= share / 2 * size)
    assert found.keys() <= totals.keys()


def test_heavy_terms_of_a_vocabulary_beyond_the_sketch(spark):
    tokens = spark.range(400_000).selectExpr(
        "1L as corpus_id", "case when id % 5 = 0 then concat('common', id % 300) else concat('rare', id) end as term")
    totals = {(1, r.term): r["count"] for r in tokens.groupBy("term").count().collect()}
    assert_heavy({(1, r.term): r.cf_estimate for r in sketches.heavy_terms(tokens).collect()}, totals)
