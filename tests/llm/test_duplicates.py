"""Duplicate operators against brute force on made-up rows, and all operators on empty tables."""

import random
from collections import Counter

import numpy as np
import pytest

from corpus_search.llm import fuzzy_lines, quality_rules, repeated_passages, simhash, spherical_caps

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, bits string, line string"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None, None, "r", "b", "l") for i, t in enumerate(texts)], DOCUMENTS)


def words(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(n))


@pytest.mark.parametrize("per_shard", [1, 4000])
def test_repeated_passages_match_brute_force(spark, monkeypatch, per_shard):
    monkeypatch.setattr(repeated_passages, "PER_SHARD", per_shard)
    rng = random.Random(1)
    shared, edge = words(rng, 90), words(rng, 60)[:199]
    texts = [None, "", "é" * 150, "a" * 450, shared, shared, words(rng, 50) + shared[20:260] + words(rng, 40),
             words(rng, 10) + edge + "x" + words(rng, 30), words(rng, 20) + edge + "y", words(rng, 400) + shared[:201], words(rng, 300)]
    texts.append(texts[-1][:700] + "é" + texts[-1][701:])
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for row in repeated_passages.remove_repeats(documents(spark, texts)).collect():
        d = data[row.doc_id]
        gone = {j for i in range(len(d) - 199) if seen[d[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert row.n_bytes == len(d) and sum(r.end - r.start for r in row.removed) == len(gone)


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(3)
    long = words(rng, 800)
    texts = [None, "", " \n", "one", "two words", long, long.upper(), long + " end", "new " + long, words(rng, 800), "é " * 30]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    bits = {i: simhash.fingerprint(t or "") for i, t in enumerate(texts)}
    assert {i: r.bits % 2**64 for i, r in rows.items()} == bits and bits[0] == bits[1] == bits[2] == 0
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 2) for i in bits}
    assert {i: r.component_id for i, r in rows.items()} == group


def test_lines_keep_their_first_occurrence(spark):
    rng = random.Random(6)
    line = words(rng, 120)
    near = line.rsplit(" ", 1)[0] + " changed"
    other, marks = words(rng, 20), "* * *"
    texts = [f"{marks}\n{line}", f"{marks}\n{line.upper()}!\n{other}", other, None, "", f"{near}\r\n{words(rng, 9)}"]
    rows = documents(spark, texts)
    result = fuzzy_lines.drop_repeated_lines(rows)
    assert result.columns == [*rows.columns, "n_removed_lines"]
    got = {r.doc_id: r for r in result.collect()}
    assert got[0].text == texts[0] and got[1].text == f"{marks}\n{other}" and got[2].text == ""
    assert got[3].text is None and got[4].text == "" and got[1].n_removed_lines == 1
    assert got[5].text == texts[5].split("\n")[1]


def test_rows_that_share_an_id_lose_their_own_lines(spark):
    texts = ["first line\nsecond line", "third line\nfirst line", "third line\nfirst line"]
    rows = spark.createDataFrame([(1, t, -1) for t in texts] + [(None, texts[0], -1)], "doc_id long, text string, n_removed_lines int")
    result = fuzzy_lines.drop_repeated_lines(rows)
    assert result.columns == rows.columns
    got = [(r.doc_id, r.text, r.n_removed_lines) for r in result.collect()]
    assert got.count((None, texts[0], 0)) == 1 and len(got) == 4
    assert sum(n for _, _, n in got) in (1, 2)  # the repeated row loses what its twin loses


def test_lines_at_the_limit_are_linked_as_by_brute_force(spark):
    rng = random.Random(8)
    lines = []
    for size in [*range(8, 24), 30, 39, 40, 60, 150] * 6:
        line = [rng.choice(["the", "of", "and", *(words(rng, 1) for _ in range(4))]) for _ in range(size)]
        lines.append(line)
        for edits in (size // 10, size // 10 + 2):
            other = list(line)
            for at in rng.sample(range(size), edits):
                other[at] = rng.choice(["", "changed", "replaced", other[at] + " added"])
            lines.append(" ".join(other).split())
    texts = [" ".join(line) for line in lines]
    compared = [fuzzy_lines.normalised(t)[0] for t in texts]
    groups = list(range(len(lines)))
    for i, a in enumerate(compared):
        for j, b in enumerate(compared[:i]):
            if groups[i] != groups[j] and fuzzy_lines.are_similar(a, b):
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    got = {r.doc_id: r.n_removed_lines for r in fuzzy_lines.drop_repeated_lines(documents(spark, texts)).collect()}
    repeated = {i for i, g in enumerate(groups) if g != i}
    found = {i for i, n in got.items() if n}
    assert found <= repeated and len(repeated) > 100 and len(found) >= 0.95 * len(repeated)


def test_variants_that_are_too_far_apart_make_few_pairs(spark, monkeypatch):
    rng, compared, linked = random.Random(12), [], fuzzy_lines._linked

    def counted(pairs, *others):
        compared.append(pairs.count())
        return linked(pairs, *others)

    monkeypatch.setattr(fuzzy_lines, "_linked", counted)
    base = [f"word{i}" for i in range(100)]
    texts = []
    for v in range(150):
        line = base.copy()
        for at in rng.sample(range(100), 8):
            line[at] = f"other{v}x{at}"
        texts.append(" ".join(line))
    removed = fuzzy_lines.drop_repeated_lines(documents(spark, texts)).agg({"n_removed_lines": "sum"}).first()[0]
    assert removed <= 15 and sum(compared) < 10 * len(texts)


def test_copies_of_short_lines_and_of_lines_without_spaces_go(spark):
    chinese = "今天天气很好我们去公园散步"
    texts = ["All rights reserved.", "all rights reserved", "1,234,567.00", "7,654,321.00", "See also", "See also", "---", "---",
             chinese, chinese + "。", chinese.replace("公", "花")]
    got = {r.doc_id: r.n_removed_lines for r in fuzzy_lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [0, 1, 0, 0, 0, 1, 0, 0, 0, 1, 1]


def test_word_edit_similarity_matches_the_table():
    rng = random.Random(7)
    for _ in range(400):
        a = [rng.choice("abc") for _ in range(rng.randrange(12))]
        b = [x for x in a if rng.random() > 0.1] + [rng.choice("abc")] * rng.randrange(3)
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert fuzzy_lines.are_similar(a, b, 0.8) == (row[-1] <= int(0.2 * max(len(a), len(b)) + 1e-9))


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 64))
    near = base[:40] + rng.standard_normal((40, 64)) * 0.25
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), base[0].tolist()]
    rows = [(i, v, i % 60 % 2, "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 64, [float("nan")] * 64, [None] * 64, [], [1.0, 2.0]]
    rows += [(200 + i, v, 1, "x") for i, v in enumerate(odd)] + [(300, vectors[0], None, "x")]
    got = {r.vec_id: r for r in spherical_caps.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, name string")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:len(vectors)]])
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 0
    assert got[100].component_id == 0 and not got[100].kept and got[101].kept  # the last has another label
    assert all(got[i].n_links == 0 and got[i].kept for i in [*range(200, 206), 300])


def test_vectors_of_any_width_are_linked(spark):
    rng, rows, widths = np.random.default_rng(9), [], (4, 8, 16, 768)
    for label, width in enumerate(widths):
        a, b = rng.standard_normal((2, 40, width))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        near = 0.94 * a + np.sqrt(1 - 0.94**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
        # Each pair has a label of its own, so that other vectors of few dimensions do not join it.
        rows += [(len(rows) + i, v, f"{label}-{i // 2}") for i, v in enumerate(np.stack([a, near], axis=1).reshape(80, width).tolist())]
    got = spherical_caps.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    for at in range(len(widths)):
        assert sum(r.n_links for r in got if r.vec_id // 80 == at) >= 0.9 * 80


def test_empty_tables(spark):
    none = documents(spark, []).limit(0)
    assert repeated_passages.remove_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert fuzzy_lines.drop_repeated_lines(none).count() == 0
    assert quality_rules.keep_good(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert spherical_caps.near_vectors(vectors).count() == 0
