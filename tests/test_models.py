"""Topic classifier: label resolution, a made-up separable corpus and accuracy on the tables."""

from __future__ import annotations

import datetime as dt

from corpus_search.operators import classify
from corpus_search.operators import tokenize as tok
from corpus_search.operators import weights as w


def test_latest_label_wins(spark):
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1)
    labels = spark.createDataFrame(
        [(1, 1, "a.txt", "cooking", t0), (2, 1, "a.txt", "football", t1), (3, 1, "b.txt", "cooking", t1),
         (4, 1, "b.txt", "gardening", t1)],
        "label_id long, corpus_id long, file_name string, topic string, labeled_at timestamp")
    got = {r.file_name: r.topic for r in classify.resolve_labels(labels).collect()}
    assert got == {"a.txt": "football", "b.txt": "gardening"}


def test_separable_corpus_is_learned(spark):
    # Made-up documents: each topic has its own words plus shared filler.
    topics = {"cooking": "pan oven salt", "football": "goal pitch keeper", "astronomy": "orbit comet star"}
    rows, labels = [], []
    for topic, words in topics.items():
        for i in range(6):
            rows.append((1, f"{topic}{i}", f"the a {words.split()[i % 3]} {words.split()[(i + 1) % 3]} of"))
            labels.append((1, f"{topic}{i}", topic))
    # A document of unknown words, and one more label that makes its topic the most frequent.
    rows += [(1, "cooking6", "pan salt"), (1, "cooking", "nothing known")]
    labels.append((1, "cooking6", "cooking"))
    corpus = spark.createDataFrame(rows, "corpus_id long, doc_id string, text string")
    counts = w.term_counts(tok.tokens(corpus, ["corpus_id", "doc_id"], "text"), "doc_id", ["corpus_id"])
    labelled = spark.createDataFrame(labels, "corpus_id long, doc_id string, topic string")
    model, priors = classify.train(counts, labelled, list(topics))
    predictions = classify.predict(counts, model, priors)
    got = {r.doc_id: (r.topic, r.probability) for r in predictions.collect()}
    assert len(got) == len(rows) and all(got[d][0] == d.rstrip("0123456789") for d in got)
    assert all(0.0 <= p <= 1.0 for _, p in got.values())
