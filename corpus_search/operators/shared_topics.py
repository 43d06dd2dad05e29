"""Topics over the documents of all corpora together, found from which terms stand in which documents.

Documents on one topic share terms that others lack. These patterns are the leading singular vectors of the
matrix of documents and weighted terms. They are found by multiplying a few columns with the matrix and its
transpose in turn: each step is a join and an aggregate over the postings, and only sums over pairs of columns
reach the driver. In the space of the leading vectors the topics are compact, and k-means parts them. Each
term's weight in a topic is the share of the topic's documents that hold it, and a document's mixture is the
average of its terms' shares, where rare terms count more.

Terms of a single document, or of more than half of all documents, tell nothing about topics. They don't shape
the topics, but they have weights in them, so every document with a term gets a mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_search.operators.weights import join_terms
from corpus_search.sources.storage import store_stage

ROUNDS = 5
EXTRA_COLUMNS = 6
SEEDS = (1, 2, 3, 4)


def _sums(values: Sequence[Column]) -> Column:
    return F.array(*[F.sum(value) for value in values])


def informative_vectors(postings: DataFrame, terms: DataFrame, n_docs: int, keys: Sequence[str]) -> DataFrame:
    """``keys..., term, w``: unit vectors of rarity weights over the terms that tell documents apart."""
    telling = terms.where((F.col("df") >= 2) & (2 * F.col("df") <= n_docs))
    weighed = join_terms(postings, telling.select("term", F.log(n_docs / F.col("df")).alias("_rarity")), [])
    lengths = weighed.groupBy(*keys).agg(F.sqrt(F.sum(F.col("_rarity") * F.col("_rarity"))).alias("_length"))
    return weighed.join(lengths, list(keys)).select(*keys, "term", (F.col("_rarity") / F.col("_length")).alias("w"))


def _orthogonal(rows: DataFrame, keys: Sequence[str], size: int, wanted: int) -> DataFrame:
    """``rows`` (``keys..., x``) turned so that their columns are orthogonal and of length 1, the leading ones first."""
    products = rows.agg(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(size)]).first()
    strength, turn = np.linalg.eigh(np.array([p or 0.0 for p in products]).reshape(size, size))
    leading = np.argsort(-strength)[:wanted]
    # Columns beyond the rank of the matrix are only noise of rounding.
    used = [i for i in leading if strength[i] > 1e-12 * max(strength.max(), 1e-300)]
    columns = turn[:, used] / np.sqrt(strength[used])
    x = [sum((F.col("x")[i] * float(columns[i, k]) for i in range(size)), F.lit(0.0)) for k in range(len(used))]
    return rows.select(*keys, F.array(*x, *[F.lit(0.0)] * (wanted - len(used))).alias("x"))


def leading_patterns(vectors: DataFrame, k: int, keys: Sequence[str], rounds: int = ROUNDS) -> DataFrame:
    """``keys..., x``: each document's place along the ``k`` strongest patterns of shared terms."""
    size = k + EXTRA_COLUMNS
    start = F.array(*[F.xxhash64(*keys, F.lit(i)) / 2.0**63 for i in range(size)])
    rows = store_stage(vectors.select(*keys).distinct().select(*keys, start.alias("x")), "patterns")
    products = [F.col("w") * F.col("x")[i] for i in range(size)]
    for _ in range(rounds):
        by_term = vectors.join(_orthogonal(rows, keys, size, size), list(keys)).groupBy("term").agg(_sums(products).alias("x"))
        rows = store_stage(join_terms(vectors, by_term, []).groupBy(*keys).agg(_sums(products).alias("x")), "patterns")
    return _orthogonal(rows, keys, size, k)


def cluster_documents(places: DataFrame, k: int, keys: Sequence[str]) -> DataFrame:
    """``keys..., topic``: the best of several runs of k-means by the angle between places."""
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, value: total + value * value))
    rows = store_stage(places.where(length > 0).select(*keys, array_to_vector("x").alias("features")), "places")
    if rows.isEmpty():
        return rows.select(*keys, F.lit(0).alias("topic"))
    models = [KMeans(k=k, seed=seed, distanceMeasure="cosine", maxIter=50, predictionCol="topic").fit(rows) for seed in SEEDS]
    return min(models, key=lambda model: model.summary.trainingCost).transform(rows).select(*keys, "topic")


def topic_weights(postings: DataFrame, clusters: DataFrame, terms: DataFrame, n_docs: int, k: int, keys: Sequence[str]) -> DataFrame:
    """``term, rarity, weights``: for each topic the share of its documents that hold the term."""
    known = postings.join(clusters, list(keys)).groupBy("term").agg(
        F.array(*[F.count_if(F.col("topic") == i) for i in range(k)]).alias("held"))
    found = {row.topic: row["count"] for row in clusters.groupBy("topic").count().collect()}  # one row a topic
    shares = F.array(*[F.coalesce(F.col("held")[i], F.lit(0)) / max(found.get(i, 0), 1) for i in range(k)])
    return terms.join(known, "term", "left").select("term", F.log(1 + n_docs / F.col("df")).alias("rarity"), shares.alias("weights"))


def mixtures(postings: DataFrame, weights: DataFrame, k: int, keys: Sequence[str]) -> DataFrame:
    """``keys..., topic, mixture`` for every document with a term."""
    total = F.aggregate("weights", F.lit(0.0), lambda sum_, weight: sum_ + weight)
    even = F.array(*[F.lit(1.0 / k)] * k)
    shares = F.when(total > 0, F.transform("weights", lambda weight: weight / total)).otherwise(even)
    known = join_terms(postings, weights.select("term", "rarity", shares.alias("shares")), [])
    summed = known.groupBy(*keys).agg(_sums([F.col("rarity") * F.col("shares")[i] for i in range(k)]).alias("sums"))
    whole = F.aggregate("sums", F.lit(0.0), lambda sum_, part: sum_ + part)
    mixed = summed.select(*keys, F.transform("sums", lambda part: part / whole).alias("mixture"))
    return mixed.select(*keys, (F.array_position("mixture", F.array_max("mixture")) - 1).cast("long").alias("topic"), "mixture")


def fit_shared_topics(postings: DataFrame, k: int = 6, keys: Sequence[str] = ("corpus_id", "doc_id")) -> tuple[DataFrame, DataFrame]:
    """Fit ``k`` topics to ``postings`` (one row for each term of a document); returns mixtures and term weights."""
    postings = store_stage(postings.select(*keys, "term"), "topic-postings")
    terms = store_stage(postings.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "topic-terms")
    n_docs = postings.select(*keys).distinct().count()
    vectors = store_stage(informative_vectors(postings, terms, n_docs, keys), "topic-vectors")
    clusters = store_stage(cluster_documents(leading_patterns(vectors, k, keys), k, keys), "topic-clusters")
    weights = store_stage(topic_weights(postings, clusters, terms, n_docs, k, keys), "topic-weights")
    return mixtures(postings, weights, k, keys), weights


def agreement(found: DataFrame, labels: DataFrame, keys: Sequence[str] = ("corpus_id", "doc_id"), label: str = "label") -> DataFrame:
    """``topic, label, n_docs, n_labelled``: each topic's commonest label and how many of its labelled documents have it."""
    counted = found.join(labels, list(keys)).groupBy("topic", label).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("topic").agg(F.max(F.struct("n", label))[label].alias("label"), F.max("n").alias("n_docs"),
                                        F.sum("n").alias("n_labelled"))
