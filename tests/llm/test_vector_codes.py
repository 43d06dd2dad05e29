"""Vector codes equal those of comparing every part with every entry."""

import hashlib

import numpy as np
import pytest

from corpus_search.llm import vector_codes

COLUMNS = "vec_id long, embedding array<float>, label int, code string, error int, vector string"


def coded_in_memory(rows, rounds=4):
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    whole = np.floor(np.array([r[1] for r in rows], float) * 1024).astype(np.int64)
    parts = np.split(whole, 4, axis=1)
    books = [part[:256].copy() for part in parts]

    def nearest(part, book):
        distances = np.square(part[:, None] - book).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        for part, book in zip(parts, books):
            entry, _ = nearest(part, book)
            for e in np.unique(entry):
                book[e] = part[entry == e].sum(axis=0) // (entry == e).sum()
    found = [nearest(part, book) for part, book in zip(parts, books)]
    errors = sum(distance for _, distance in found)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    return [(r[0], "".join(f"{entry[i]:02x}" for entry, _ in found), int(errors[i]),
             int(sum(e for e, other in zip(errors, rows) if other[2] == r[2])), digest) for i, r in enumerate(rows)]


@pytest.mark.parametrize("remembered", [10, 200_000])
def test_codes_match_comparing_all(spark, monkeypatch, remembered):
    monkeypatch.setattr(vector_codes, "CELLS_AT_A_TIME", remembered)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16)) / 4
    vectors = np.float32(centres[rng.integers(0, 30, 700)] + rng.standard_normal((700, 16)) / 50).tolist()
    rows = [(i, v, [0, 1, None][i % 3]) for i, v in enumerate(vectors)] + [(5, vectors[5], 2), (900, vectors[0], None)]
    odd = [None, [], [0.5], [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1e30] * 16]
    table = spark.createDataFrame([(*r, "c", 1, "v") for r in rows + [(1000 + i, v, 1) for i, v in enumerate(odd)]], COLUMNS)
    got = [tuple(r) for r in vector_codes.compress(table).collect()]
    assert sorted(got) == sorted(coded_in_memory(rows))


@pytest.mark.parametrize("rows", [[], [(1, None, 2, "c", 1, "v")], [(1, [0.25] * 5, None, "c", 1, "v")]])
def test_few_vectors(spark, rows):
    got = vector_codes.compress(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [(r.code, r.error) for r in got] == [("00000000", 0) for r in rows if r[1]]
