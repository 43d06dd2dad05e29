"""Small hand-built corpora: tokenizer cases, weights, query rules and the saved rankings."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from corpus_search.functions.text import line_array, token_array
from corpus_search.operators import search as search_ops
from corpus_search.operators import tokenize as tok
from corpus_search.operators import weights as w

TOKEN_CASES = [
    ("Hello, World!", ["hello", ",", "world", "!"]),
    ("don't stop", ["don", "'", "t", "stop"]),
    ("e-mail 3.14 a_b", ["e", "-", "mail", "3", ".", "14", "a_b"]),
    ('he said, "go"', ["he", "said", ', "', "go", '"']),
    ('  "Hi"  ', ['  "', "hi", '"  ']),
    ("  a  b  ", ["a", "b"]),
    ("   ", ["   "]),
    ("", []),
    ("--- ***", ["--- ***"]),
    ("Café ÜBER straße", ["café", "über", "straße"]),
    ("a,\t;b", ["a", ",\t;", "b"]),
    ("c# code", ["c", "#", "code"]),
    ("##### title", ["#####", "title"]),
    ("<p>Hi</p>", ["<", "p", ">", "hi", "</", "p", ">"]),
    ("a b", ["a", " ", "b"]),
]


def test_tokenizer_cases(spark):
    frame = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(TOKEN_CASES)], "i int, line string")
    got = {r.i: r.t for r in frame.select("i", token_array(F.col("line")).alias("t")).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i]


def test_line_splitting(spark):
    texts = ["﻿one\r\ntwo\rthree\n", "", None, "\n", "a\n\nb", "x\r\r\n", "no break"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.l for r in frame.select("i", line_array(F.col("t")).alias("l")).collect()}
    assert got == {0: ["one", "two", "three"], 1: [], 2: [], 3: [""], 4: ["a", "", "b"],
                   5: ["x", ""], 6: ["no break"]}


SMALL = {"d1": "Apple banana apple.", "d2": "banana, Cherry", "d3": "banana\ncherry cherry", "d4": "", "d5": "date"}


def small_index(spark):
    corpus = spark.createDataFrame(list(SMALL.items()), "doc_id string, text string")
    token_rows = tok.tokens(corpus, ["doc_id"], "text")
    return w.tfidf_index(token_rows, corpus.select("doc_id"), "doc_id")


def test_small_corpus_weights(spark):
    got = {(r.term, r.doc_id): round(r.tfidf, 6) for r in small_index(spark).collect()}
    assert got == {
        (",", "d2"): 0.778151, (".", "d1"): 0.778151, ("apple", "d1"): 1.012398,
        ("banana", "d1"): 0.30103, ("banana", "d2"): 0.30103, ("banana", "d3"): 0.30103,
        ("cherry", "d2"): 0.477121, ("cherry", "d3"): 0.620749, ("date", "d5"): 0.778151,
    }


def golden_corpus(spark):
    def words(**counts):
        return " ".join(w for w, n in counts.items() for _ in range(n))
    docs = [("cp.html", words(alpha=1, beta=1, gamma=2, delta=4)),
            ("lcet10.txt", words(alpha=37, beta=42, gamma=44, delta=54)),
            ("plrabn12.txt", words(alpha=1, beta=1))]
    docs += [(f"f{i}.txt", "filler") for i in range(1, 6)]
    return spark.createDataFrame(docs, "doc_id string, text string")


def test_idf_truncates_and_override_can_zero_it(spark):
    frame = spark.createDataFrame([(8, 3), (8, 2), (5, 3), (2, 3)], "n_docs long, df long")
    got = [r.idf for r in frame.select(w.integer_idf("n_docs", "df").alias("idf")).collect()]
    assert got == pytest.approx([math.log10(3), math.log10(5), math.log10(2), 0.0])


def test_search_score_is_additive_over_words(spark):
    index = small_index(spark)
    both = {r.doc_id: r.score for r in search_ops.search(index, "banana cherry", "doc_id").collect()}
    one = {r.doc_id: r.score for r in search_ops.search(index, "banana", "doc_id").collect()}
    two = {r.doc_id: r.score for r in search_ops.search(index, "cherry", "doc_id").collect()}
    for doc, score in both.items():
        assert score == pytest.approx(one.get(doc, 0.0) + two.get(doc, 0.0))


def test_counts_sum_to_tokens_and_df_bounded(spark):
    corpus = golden_corpus(spark)
    token_rows = tok.tokens(corpus, ["doc_id"], "text")
    counts = w.term_counts(token_rows, "doc_id")
    assert counts.agg(F.sum("cnt")).first()[0] == token_rows.count()
    doc_freq = w.document_frequency(counts)
    assert doc_freq.where((F.col("df") < 1) | (F.col("df") > 8)).count() == 0


def test_whole_text_tokens_equal_line_by_line_tokens(spark):
    # Made-up texts mixing line ends, edge whitespace, punctuation runs and a leading mark.
    texts = ["﻿  \"Hi\"  \r\n  a  b  \r   \n\n--- ***\nend.", "x\r\r\ny ,\t;z  ", "", None,
             "\ta\t\n\t\n.\r\n", "one line", "é́té ü_x\n" * 3]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    from corpus_search.functions.text import text_token_array
    per_line = F.flatten(F.transform(line_array(F.col("t")), lambda line: token_array(line)))
    rows = frame.select(F.coalesce(text_token_array(F.col("t")), F.array().cast("array<string>")).alias("a"),
                        per_line.alias("b")).collect()
    for r in rows:
        assert r.a == r.b


def test_explained_contributions_sum_to_scores(spark):
    index = small_index(spark)
    query = "cherry Cherry banana zzz"
    parts = search_ops.explain_search(index, query, "doc_id")
    summed = {r.doc_id: r.total for r in parts.groupBy("doc_id").agg(F.sum("contribution").alias("total")).collect()}
    scores = {r.doc_id: r.score for r in search_ops.search(index, query, "doc_id").collect()}
    assert summed.keys() == scores.keys() == {"d1", "d2", "d3"}
    assert all(abs(summed[d] - scores[d]) < 1e-12 for d in scores)
    times = {r.term: r.times_in_query for r in parts.select("term", "times_in_query").distinct().collect()}
    assert times == {"cherry": 2, "banana": 1}
