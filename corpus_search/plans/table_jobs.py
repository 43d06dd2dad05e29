"""Jobs over text held in tables, one corpus per table.

``documents`` (doc_id, text), ``pages`` (page_id, html, markup tokenized like any text) and
``conversations`` (conv_id, text; every row of a conversation belongs to one document). A null
text is an empty document that still counts in N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_search.functions.text import query_word_array
from corpus_search.operators import search as search_ops
from corpus_search.operators import tokenize as tok
from corpus_search.operators import weights as w
from corpus_search.operators.rank import rank, top_k
from corpus_search.sources.tables import read_table


def table_index(corpus: DataFrame, doc: str, text: str) -> DataFrame:
    """``term, doc, tfidf`` for a table whose rows are (parts of) documents."""
    token_rows = tok.tokens(tok.spread(corpus.where(F.col(doc).isNotNull())), [doc], text)
    return w.tfidf_index(token_rows, corpus.select(doc).where(F.col(doc).isNotNull()), doc)


def documents_index(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted index of the documents table: term, doc_id, tfidf."""
    return table_index(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id", "text")


def pages_index(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted index of raw web pages (markup kept as text): term, page_id, tfidf."""
    return table_index(read_table(spark, folder, "pages").select("page_id", "html"), "page_id", "html")


def conversations_index(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted index of conversations, all turns of one conversation being one document."""
    return table_index(read_table(spark, folder, "conversations").select("conv_id", "text"), "conv_id", "text")


def documents_ranked_search(spark: SparkSession, folder: str, query: str = "the license") -> DataFrame:
    """position, doc_id, score: documents ranked for the query, ids ordered as numbers on ties."""
    scores = search_ops.search(documents_index(spark, folder), query, "doc_id")
    return rank(scores, "doc_id").select("position", "doc_id", "score")


def documents_search_repeated_case(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, score for 'The THE und': case is ignored and the repeated word counts twice."""
    return search_ops.search(documents_index(spark, folder), "The THE und", "doc_id")


def item_queries_top_documents(index: DataFrame, items: DataFrame, k: int = 10, item: str = "item_id",
                               text: str = "text", doc: str = "doc_id") -> DataFrame:
    """Use each item's text as a keyword query and keep its k best documents.

    ``item, position, doc, score``. Query words come from splitting on single spaces only. Every item meets nearly
    every document in some common word, so postings are brought together by document first: all scores of a
    document are then summed in one task, and only each task's k best of an item are shuffled.
    """
    words = (items.select(item, F.explode(query_word_array(F.col(text))).alias("term"))
             .groupBy(item, "term").agg(F.count(F.lit(1)).alias("times")))
    asked = index.select("term", doc, "tfidf").join(words.select("term").distinct(), "term", "left_semi")
    hits = asked.repartition(doc).join(F.broadcast(words), "term")
    scores = hits.groupBy(item, doc).agg(F.sum(F.col("tfidf") * F.col("times")).alias("score"))
    return top_k(scores, k, doc, [item]).select(item, "position", doc, "score")


def benchmark_item_search(spark: SparkSession, folder: str) -> DataFrame:
    """item_id, position, doc_id, score: ten best documents per benchmark item used as a query."""
    items = read_table(spark, folder, "benchmark")
    return item_queries_top_documents(documents_index(spark, folder), items)
