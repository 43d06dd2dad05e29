"""Keyword search over a weighted index.

A query is lower-cased and split on single spaces; empty pieces are dropped and repeats kept.
Query words are not tokenized like documents, so ``apple.`` matches only the term ``apple.``.
A document's score is the sum, over query words, of its weight for that word: any one word is
enough to match, a repeated word adds its weight again, and documents without a match are
absent rather than scored zero. Scores are not normalized for document length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_search.functions.text import query_word_array, split_query


def query_term_table(spark: SparkSession, query: str | None) -> DataFrame:
    """``term, times``: the distinct words of one query and how often each occurs."""
    pieces = split_query(query)
    words = spark.createDataFrame([(p,) for p in pieces], "word string")
    return words.groupBy(F.lower("word").alias("term")).agg(F.count(F.lit(1)).alias("times"))


def _matching_postings(index: DataFrame, query: str | None) -> DataFrame:
    pieces = split_query(query)
    spark = index.sparkSession
    if not pieces:
        return index.where(F.lit(False)).withColumn("times", F.lit(0).cast("long"))
    # A literal term list lets the filter reach the scan (and a stored index's row-group
    # statistics); the query table is bounded by the query's length, so broadcasting it is safe.
    wanted = index.where(F.col("term").isin(*[F.lower(F.lit(p)) for p in dict.fromkeys(pieces)]))
    return wanted.join(F.broadcast(query_term_table(spark, query)), "term")


def search(index: DataFrame, query: str | None, doc: str = "doc_id", by: Sequence[str] = (),
           weight: str = "tfidf") -> DataFrame:
    """``by..., doc, score`` for every document matching at least one query word."""
    hits = _matching_postings(index, query)
    return hits.groupBy(*by, doc).agg(F.sum(F.col(weight) * F.col("times")).alias("score"))


def explain_search(index: DataFrame, query: str | None, doc: str = "doc_id",
                   by: Sequence[str] = (), weight: str = "tfidf") -> DataFrame:
    """Each matching document's score split by query word.

    ``by..., doc, term, times_in_query, tfidf, contribution``; contributions of a document sum
    to its search score.
    """
    hits = _matching_postings(index, query)
    return hits.select(*by, doc, "term", F.col("times").alias("times_in_query"),
                       F.col(weight).alias("tfidf"),
                       (F.col("times") * F.col(weight)).alias("contribution"))


def distinct_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; redelivered copies are identical, so any one is kept."""
    return requests.dropDuplicates([key])


def request_words(requests: DataFrame, key: str = "request_id", text: str = "query_text") -> DataFrame:
    """``key, word_no, term``: each request's query words in order, repeats kept."""
    return (requests.select(key, F.posexplode(query_word_array(F.col(text))).alias("_pos", "term"))
            .select(key, (F.col("_pos") + 1).cast("long").alias("word_no"), "term"))


def query_word_array_col(text: str = "query_text"):
    """The query words of a text column as an array."""
    return query_word_array(F.col(text))


def normalized_query(text: str = "query_text"):
    """The query as the search sees it: its words joined by single spaces (null if none)."""
    words = query_word_array(F.col(text))
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def query_key(text: str = "query_text") -> list:
    """Two 64-bit hashes of the normalized query, used as its key while scoring.

    Fixed-size keys keep long queries out of the shuffled rows; with 128 bits two distinct
    queries collide with negligible probability even among billions.
    """
    normal = normalized_query(text)
    return [F.xxhash64(F.lit(1), normal).alias("_q1"), F.xxhash64(F.lit(2), normal).alias("_q2")]


QUERY_KEY = ["_q1", "_q2"]


def batch_search(index: DataFrame, requests: DataFrame, doc: str = "doc_id",
                 by: Sequence[str] = ("corpus_id",), key: str = "request_id",
                 text: str = "query_text", weight: str = "tfidf") -> DataFrame:
    """Score every request against the index of its own corpus.

    Returns ``key, by..., doc, score``. Equal normalized queries in one corpus give equal
    results, so each distinct (corpus, query) is scored once and the scores are joined back to
    the requests; a popular query costs the same as a rare one until that final join.
    """
    scored = score_distinct_queries(index, requests, doc, by, text, weight)
    return keyed_requests(requests, by, key, text).join(scored, [*by, *QUERY_KEY]).select(key, *by, doc, "score")


def keyed_requests(requests: DataFrame, by: Sequence[str] = ("corpus_id",), key: str = "request_id",
                   text: str = "query_text") -> DataFrame:
    """Distinct requests with at least one query word, with their query key."""
    return (distinct_requests(requests, key)
            .where(normalized_query(text).isNotNull())
            .select(key, *by, *query_key(text)))


def query_words(requests: DataFrame, by: Sequence[str] = ("corpus_id",), text: str = "query_text") -> DataFrame:
    """``by..., _q1, _q2, term, times``: the words of each distinct normalized query of each corpus."""
    queries = (requests.where(normalized_query(text).isNotNull())
               .select(*by, *query_key(text), query_word_array(F.col(text)).alias("_words"))
               .dropDuplicates([*by, *QUERY_KEY]))
    return (queries.select(*by, *QUERY_KEY, F.explode("_words").alias("term"))
            .groupBy(*by, *QUERY_KEY, "term").agg(F.count(F.lit(1)).alias("times")))


def score_distinct_queries(index: DataFrame, requests: DataFrame, doc: str = "doc_id",
                           by: Sequence[str] = ("corpus_id",), text: str = "query_text",
                           weight: str = "tfidf") -> DataFrame:
    """``by..., _q1, _q2, doc, score`` for each distinct normalized query of each corpus."""
    hits = query_words(requests, by, text).join(index.select(*by, "term", doc, weight), [*by, "term"])
    return hits.groupBy(*by, *QUERY_KEY, doc).agg(F.sum(F.col(weight) * F.col("times")).alias("score"))
