"""Latent topics per corpus with Spark ML's LDA over term-count vectors.

Every document gets a vector of all its terms, whose places come from a hash, so no vocabulary is
chosen or gathered. Counts are weighted by rarity: a term found in every document says nothing about
topics and weighs nothing. A document without terms belongs to all topics alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_search.operators.rank import top_k

# Places of a vector. Terms that share a place count as one in the model. Every step of the fit
# evaluates all places of all topics on the driver, so the time grows with this number.
PLACES = 1 << 15


def document_vectors(counts: DataFrame, documents: DataFrame, doc: str = "doc_id", by: str = "corpus_id",
                     places: int = PLACES) -> DataFrame:
    """``by, doc, counted``: a sparse count vector for each of ``documents``."""
    repeated = F.array_repeat("term", F.col("cnt").cast("int"))
    terms = counts.groupBy(by, doc).agg(F.flatten(F.collect_list(repeated)).alias("_terms"))
    every = documents.select(by, doc).distinct().join(terms, [by, doc], "left").withColumn(
        "_terms", F.coalesce("_terms", F.array().cast("array<string>")))
    return HashingTF(numFeatures=places, inputCol="_terms", outputCol="counted").transform(every).drop("_terms")


def fit_topics(vectors: DataFrame, k: int, seed: int = 7, max_iterations: int = 20) -> PipelineModel:
    """Fit rarity weights and one LDA model (online variational Bayes) to ``vectors``."""
    weights = IDF(inputCol="counted", outputCol="features")
    return Pipeline(stages=[weights, LDA(k=k, seed=seed, maxIter=max_iterations, optimizer="online")]).fit(vectors)


def topic_mixtures(model: PipelineModel, vectors: DataFrame, doc: str = "doc_id", by: str = "corpus_id") -> DataFrame:
    """``by, doc, topic_distribution, top_topic`` for every vector."""
    mixed = model.transform(vectors).withColumn("_found", vector_to_array("topicDistribution"))
    even = F.transform("_found", lambda _: 1.0 / F.size("_found"))
    known = F.aggregate("_found", F.lit(0.0), lambda total, share: total + share) > 0
    mixed = mixed.withColumn("topic_distribution", F.when(known, F.col("_found")).otherwise(even))
    top = F.array_position(F.col("topic_distribution"), F.array_max("topic_distribution")) - 1
    return mixed.select(by, doc, "topic_distribution", top.cast("long").alias("top_topic"))


def topic_terms(counts: DataFrame, mixtures: DataFrame, k: int, terms_per_topic: int = 10, doc: str = "doc_id",
                by: str = "corpus_id") -> DataFrame:
    """``by, topic, position, term, weight``: the leading terms of each topic.

    A term's weight is its count in each document times the topic's share there, times its rarity.
    """
    sums = F.array(*[F.sum(F.col("cnt") * F.col("topic_distribution")[i]) for i in range(k)])
    per_term = counts.join(mixtures, [by, doc]).groupBy(by, "term").agg(F.count(F.lit(1)).alias("_df"), sums.alias("_sums"))
    sizes = mixtures.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    rarity = F.log((F.col("_n") + 1) / (F.col("_df") + 1))
    weighted = per_term.join(sizes, by).select(by, "term", rarity.alias("_rarity"), F.posexplode("_sums").alias("topic", "_sum"))
    scored = weighted.select(by, "topic", "term", (F.col("_sum") * F.col("_rarity")).alias("weight"))
    return top_k(scored, terms_per_topic, "term", [by, "topic"], score="weight").select(by, "topic", "position", "term", "weight")
