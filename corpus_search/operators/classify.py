"""Topic classification with a multinomial naive Bayes model kept as a table.

The model is one row per (topic, term) of the training vocabulary with log P(term | topic),
Laplace-smoothed, plus one row per topic with its log prior. Scoring a document joins its
postings to the model on the term and sums count * log-probability per topic, so training and
prediction are ordinary aggregations and joins that scale with the postings; no document
vector is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Additive smoothing of term counts per topic.
SMOOTHING = 1.0


def resolve_labels(labels: DataFrame, keys: Sequence[str] = ("corpus_id", "file_name"),
                   label: str = "topic", order: Sequence[str] = ("labeled_at", "label_id")) -> DataFrame:
    """One label per document: the latest by ``order`` (later time, then larger id) wins."""
    return labels.groupBy(*keys).agg(F.max_by(label, F.struct(*order)).alias(label))


def holdout_flag(*keys: str, folds: int = 5) -> F.Column:
    """True for about one document in ``folds``, chosen by a hash of its key, not its label."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(folds)) == 0


def train(postings: DataFrame, labelled_docs: DataFrame, topics: Sequence[str],
          doc_keys: Sequence[str] = ("corpus_id", "doc_id"), label: str = "topic") -> tuple[DataFrame, DataFrame]:
    """Fit the model from ``postings`` (doc_keys, term, cnt) of documents with a ``label``.

    Returns (term_model: topic, term, log_prob; priors: topic, log_prior). ``topics`` is the
    closed list of topic names.
    """
    rows = postings.join(labelled_docs.select(*doc_keys, label), list(doc_keys))
    per_topic_term = rows.groupBy(label, "term").agg(F.sum("cnt").alias("_n"))
    vocabulary = rows.select("term").distinct()
    n_vocab = vocabulary.agg(F.count(F.lit(1)).alias("_v"))
    topic_totals = per_topic_term.groupBy(label).agg(F.sum("_n").alias("_total"))
    grid = vocabulary.select("term", F.explode(F.array(*[F.lit(t) for t in topics])).alias(label))
    # One row per topic (a closed, short list): safe to broadcast.
    totals = F.broadcast(topic_totals.crossJoin(n_vocab))
    model = (grid.join(per_topic_term, [label, "term"], "left").join(totals, label, "left")
             .select(label, "term",
                     (F.log(F.coalesce("_n", F.lit(0)) + SMOOTHING)
                      - F.log(F.coalesce("_total", F.lit(0)) + SMOOTHING * F.col("_v"))).alias("log_prob")))
    docs_per_topic = labelled_docs.groupBy(label).agg(F.count(F.lit(1)).alias("_docs"))
    all_docs = docs_per_topic.agg(F.sum("_docs").alias("_all"))
    priors = docs_per_topic.crossJoin(F.broadcast(all_docs)).select(
        label, (F.log("_docs") - F.log("_all")).alias("log_prior"))
    return model, priors


def predict(postings: DataFrame, model: DataFrame, priors: DataFrame,
            doc_keys: Sequence[str] = ("corpus_id", "doc_id"), label: str = "topic") -> DataFrame:
    """``doc_keys..., topic, probability`` for every document with postings.

    Terms outside the training vocabulary are ignored; a document with no other terms gets the most
    frequent topic. The probability is the model's
    posterior of the chosen topic (softmax of the per-topic log scores).
    """
    likelihood = (postings.join(model, "term")
                  .groupBy(*doc_keys, label).agg(F.sum(F.col("cnt") * F.col("log_prob")).alias("_ll")))
    every = postings.select(*doc_keys).distinct().crossJoin(F.broadcast(priors))
    scored = every.join(likelihood, [*doc_keys, label], "left").select(
        *doc_keys, label, (F.coalesce("_ll", F.lit(0.0)) + F.col("log_prior")).alias("_score"))
    per_doc = scored.groupBy(*doc_keys).agg(
        F.max_by(label, "_score").alias(label), F.max("_score").alias("_best"),
        F.collect_list("_score").alias("_scores"))
    total = F.aggregate(F.col("_scores"), F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("_best")))
    return per_doc.select(*doc_keys, label, (F.lit(1.0) / total).alias("probability"))


def accuracy(predictions: DataFrame, labelled_docs: DataFrame, doc_keys: Sequence[str] = ("corpus_id", "doc_id"),
             label: str = "topic", split: str = "held_out") -> DataFrame:
    """``held_out, n_docs, accuracy``: share of labelled documents predicted right, per split."""
    truth = labelled_docs.select(*doc_keys, F.col(label).alias("_truth"), split)
    joined = predictions.join(truth, list(doc_keys))
    return joined.groupBy(split).agg(F.count(F.lit(1)).alias("n_docs"),
                                     F.avg((F.col(label) == F.col("_truth")).cast("double")).alias("accuracy"))
