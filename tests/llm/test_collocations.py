"""Mined phrases equal those of counting every phrase in memory."""

import random
import re
from collections import Counter, defaultdict

import pytest

from corpus_search.llm import collocations

COLUMNS = "text string, lang string, phrase string, found int, route int"


def counted_in_memory(rows, longest=3):
    found = defaultdict(Counter)
    for text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und"].update(" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return found


def best_in_memory(counts, sizes, least=10, best=2000):
    expected = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if a >= least and " " in p}
        around = Counter()
        for phrase, a in phrases.items():
            words = phrase.split(" ")
            for length in range(2, len(words)):
                for i in range(len(words) - length + 1):
                    inner = " ".join(words[i:i + length])
                    around[inner] = max(around[inner], a)
        ranked = []
        for phrase, a in phrases.items():
            words = phrase.split(" ")
            parts = [(found[" ".join(words[:k])], found[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((1_000_000 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(parts))
            if 100 * around[phrase] < 50 * a:
                ranked.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(expected)


@pytest.mark.parametrize("per_route", [300, 2_000_000])
def test_phrases_match_counting_in_memory(spark, monkeypatch, per_route):
    monkeypatch.setattr(collocations, "PER_ROUTE", per_route)
    rng = random.Random(4)
    vocabulary = ["the", "of", "Sea", "été", "été́", "a\x01b", "x" * 40 + "1", "x" * 40 + "2", "new", "york"]
    rows = [(None, "en"), ("", "en"), (" \t\n", None), ("..", "fr"), ("the sea " * 400, "en"), ("new york city, " * 30, None)]
    for i in range(150):
        marks = rng.choices([" ", " ", " ", "\t", ". ", ",", "\r\n"], k=60)
        rows.append(("".join(w + m for w, m in zip(rng.choices(vocabulary, range(10, 0, -1), k=60), marks)), ["en", "fr", None][i % 3]))
    table = spark.createDataFrame([(*row, "p", 1, 2) for row in [*rows, *rows[-5:]]], COLUMNS)
    counts = counted_in_memory([*rows, *rows[-5:]])
    sizes = {lang: sum(a for p, a in found.items() if " " not in p) for lang, found in counts.items()}
    got = collocations.collocations(collocations.phrase_counts(table))
    assert sorted(tuple(row) for row in got.collect()) == best_in_memory(counts, sizes)


def test_no_texts(spark):
    assert collocations.collocations(collocations.phrase_counts(spark.createDataFrame([], COLUMNS))).count() == 0
