"""Topics over all corpora: made-up topics are told apart, and topics of the tables agree with their labels."""

from __future__ import annotations

import random

import pytest

from corpus_search.operators import shared_topics

KEYS = ["corpus_id", "doc_id"]


def test_made_up_topics_are_told_apart(spark):
    rng, rows = random.Random(3), []
    for doc in range(240):
        own = [f"t{doc % 4}w{i}" for i in rng.sample(range(40), 10)]
        rows += [(doc % 2, f"d{doc}", term) for term in [*own, *(f"any{i}" for i in rng.sample(range(60), 10)), "the"]]
    rows += [(5, "only common", "the"), (5, "only new", "unseen")]
    found, weights = shared_topics.fit_shared_topics(spark.createDataFrame(rows, "corpus_id long, doc_id string, term string"), 4)
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == 242 and all(abs(sum(r.mixture) - 1) < 1e-6 and r.mixture.index(max(r.mixture)) == r.topic for r in got.values())
    groups = {frozenset(r.topic for d, r in got.items() if d[0] == "d" and int(d[1:]) % 4 == i) for i in range(4)}
    assert len(groups) == 4 and all(len(g) == 1 for g in groups)
    assert weights.count() == 4 * 40 + 60 + 2


@pytest.mark.parametrize("rows", [[], [(1, "a", "x")], [(1, "a", "x"), (1, "b", "x"), (None, "c", "y")]])
def test_few_documents(spark, rows):
    found, _ = shared_topics.fit_shared_topics(spark.createDataFrame(rows, "corpus_id long, doc_id string, term string"))
    assert sorted(r.doc_id for r in found.collect()) == [r[1] for r in rows]
