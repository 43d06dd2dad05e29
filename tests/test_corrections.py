"""Corrections of unknown words equal a comparison of every word with every term."""

from __future__ import annotations

import re

from corpus_search.operators.corrections import closest_terms


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def by_comparing_all(words, terms):
    found = {}
    for word in words:
        near = [(edits(word, t), -df, t.encode(), t) for t, df in terms.items()
                if abs(len(t) - len(word)) <= 2 and re.search(r"[^\W_]", t)]
        near = [n for n in near if n[0] <= 2 and n[0] < len(word)]
        if word not in terms and near:
            distance, rare, _, term = min(near)
            found[word] = (term, distance, -rare)
    return found


def test_short_accented_and_distant_words(spark):
    # Made-up words and terms.
    terms = {"license": 5, "licence": 5, "the": 9, "to": 7, "a": 3, "é": 1, "café": 2, "cafe": 2, "...": 9, "x1": 1, "𝒳yz": 1,
             "strasse": 1, "straße": 4}
    words = ["licens", "lisence", "teh", "tha", "b", "ab", "cafè", "", "..", "x2", "yz", "𝒳y", "strase", "elephant", "the", "ltcensf"]
    found = closest_terms(spark.createDataFrame([(x,) for x in words], "word string"),
                          spark.createDataFrame(list(terms.items()), "term string, df long"))
    assert {r.word: (r.suggestion, r.distance, r.df) for r in found.collect()} == by_comparing_all(words, terms)
