"""Row numbering over a global range sort equals row_number() within each group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from corpus_search.operators.numbering import number_rows


def test_numbering_matches_window(spark):
    rng = random.Random(3)
    # One large group, several small ones and ties in the score.
    rows = [(0 if i % 3 else rng.randrange(1, 20), f"d{i:05d}", float(rng.randrange(50))) for i in range(5000)]
    frame = spark.createDataFrame(rows, "g long, doc string, score double").repartition(7)
    order = [F.col("score").desc(), F.col("doc").asc()]
    got = number_rows(frame, ["g"], order, partitions=11)
    expected = frame.withColumn("expected", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    joined = got.join(expected, ["g", "doc"])
    assert joined.count() == 5000
    assert joined.where(F.col("position") != F.col("expected")).count() == 0
