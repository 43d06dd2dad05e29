"""Window classes against their formula, and likeness of made-up texts that share some of their bytes."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corpus_search.llm import byte_digests


def test_classes_follow_entropy():
    rng = random.Random(1)
    data = bytes(rng.choices(range(60), k=300)) + b"a" * 100 + bytes(rng.choices(range(3), k=200))
    classes = byte_digests.window_classes(np.frombuffer(data, np.uint8))
    for at, found in enumerate(classes):
        shares = [n / 64 for n in Counter(data[at:at + 64]).values()]
        assert abs(found + 1000 / 6 * sum(p * math.log2(p) for p in shares)) <= 1.001
    assert len(classes) == 600 - 63


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlucmfw", k=rng.randint(2, 9))) for _ in range(n))


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(9)
    base, other = prose(rng, 4000), prose(rng, 4000)
    size = len(base)
    texts = [None, "", "short é", "a" * 5000, base, base, base[:size // 2] + other[:size // 2], base[:size // 10] + other,
             other, "moved " + base, base[:300]]
    table = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, ranks string")
    ranks = byte_digests.rank_classes(table)
    prints = table.select("doc_id", byte_digests.fingerprint(F.col("text"), ranks).alias("print")).cache()
    found = {r.doc_id: bytes(r.print) for r in prints.collect()}
    assert found[0] == found[1] == b"" and all(found[i] for i in range(2, len(texts))) and found[4] == found[5]
    a, b = prints.alias("a"), prints.alias("b")
    pairs = a.join(b, F.col("a.doc_id") <= F.col("b.doc_id")).select(
        F.col("a.doc_id").alias("x"), F.col("b.doc_id").alias("y"), byte_digests.likeness(F.col("a.print"), F.col("b.print")).alias("near"))
    near = {(r.x, r.y): r.near for r in pairs.collect()}
    assert all(near[i, i] == 1 for i in range(len(texts))) and near[0, 1] == 1 and near[1, 2] == 0
    assert near[4, 5] == 1 and 0.4 < near[4, 6] < 0.6 and near[4, 7] < 0.2 and near[4, 8] < 0.05
    assert near[4, 9] > 0.8 and near[4, 10] > 0.9 and near[2, 4] < 0.05


def test_many_texts_together_equal_each_alone(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.choice([1, 8, 12, 30, 300])) for _ in range(200)]
    ranks = np.arange(byte_digests.CLASSES)[::-1].copy()
    together = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    apart = spark.createDataFrame([(t,) for t in texts], "text string").repartition(50)
    prints = [{r.text: bytes(r.print) for r in d.select("text", byte_digests.fingerprint(F.col("text"), ranks).alias("print")).collect()}
              for d in (together, apart)]
    assert prints[0] == prints[1]


def test_no_texts(spark):
    table = spark.createDataFrame([], "text string")
    ranks = byte_digests.rank_classes(table)
    assert table.select(byte_digests.fingerprint(F.col("text"), ranks)).count() == 0
