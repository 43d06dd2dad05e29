"""Near-duplicate vectors by spherical-cap filters from a random product code.

A filter is a direction; a vector passes it when their cosine exceeds a limit, that is, when it
lies in the cap around the direction. Two close vectors pass common filters far more often than
two that are not. Directions come from a product code: the coordinates are cut into two halves,
each with its own random codewords, and every pair of codewords is a direction. A vector's list
of filters is decoded from its products with the few codewords, without visiting all pairs. Several
codes, each behind a random rotation, make up for vectors that lie badly to one of them. Vectors that
share a filter are compared exactly.

Only vectors with equal labels are compared. Equal vectors of a label are one entry, so copies cost
nothing more. With the parameters below, of random pairs of 64 dimensions at the limit itself 97 in
100 share a filter, and 99 in 100 at cosine 0.97.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_search.operators.components import connected_components
from corpus_search.sources.storage import store_stage

LEAST_COSINE = 0.93
CODES = 8
CODEWORDS = 40
# Cosine with a direction, times the square root of the dimensions, from which a vector passes.
CAP = 2.9
# With few dimensions that would leave caps too small for two vectors at the limit to share one.
NARROW_CAPS = {2: 0.9, 4: 0.92, 8: 0.82, 12: 0.72, 16: 0.65, 24: 0.59}


def cap_limit(dimensions: int, cap: float = CAP) -> float:
    """Cosine with a direction from which a vector passes its filter."""
    return min(cap / np.sqrt(dimensions), float(np.interp(dimensions, list(NARROW_CAPS), list(NARROW_CAPS.values()))))


@lru_cache(CODES)
def codewords(dimensions: int, count: int = CODEWORDS, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Random codewords for both halves, behind one random rotation, as columns.

    The sum of a column of each is a unit vector, and so a direction.
    """
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
    cut = dimensions // 2
    halves = []
    for part in (rotation[:, :cut], rotation[:, cut:]):
        words = random.standard_normal((part.shape[1], count))
        halves.append(part @ (words / np.linalg.norm(words, axis=0)) * np.sqrt(part.shape[1] / dimensions))
    return halves[0], halves[1]


def passed_filters(vectors: np.ndarray, code: tuple[np.ndarray, np.ndarray], cap: float = CAP) -> list[np.ndarray]:
    """Numbers of all filters of a code that each row of ``vectors`` (unit vectors) passes."""
    limit = cap_limit(vectors.shape[1], cap)
    found = []
    for a, b in zip(vectors @ code[0], vectors @ code[1]):
        order = np.argsort(-b)
        # Codeword i of the first half passes with the leading ones of the second, best first.
        passing = np.searchsorted(-b[order], a - limit, side="right")
        i = np.repeat(np.arange(len(a)), passing)
        rank = np.arange(len(i)) - np.repeat(np.cumsum(passing) - passing, passing)
        found.append(i * len(b) + order[rank])
    return found


def filters_of(vector: Column, dimensions: int, count: int, cap: float) -> Column:
    @F.arrow_udf(returnType="array<int>")
    def decoded(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        rows = np.array(vectors.to_pylist(), float)
        unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        lists = [passed_filters(unit, codewords(dimensions, count, seed), cap) for seed in range(CODES)]
        return pa.array([np.concatenate([own + n * count * count for n, own in enumerate(one)]) for one in zip(*lists)],
                        pa.list_(pa.int32()))

    return decoded(vector)


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda v: v != 0)


def _product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def near_vectors(embeddings: DataFrame, vec: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least_cosine: float = LEAST_COSINE, count: int = CODEWORDS, cap: float = CAP) -> DataFrame:
    """``vec, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other rows linked directly; ``component_id`` is the smallest ``vec``
    that links lead to; ``kept`` marks the row that has this id. Null and zero vectors, those with
    null or non-finite components, and rows without a label have no links, and vectors of different
    lengths are not linked. Other columns are ignored.
    """
    rows = embeddings.select(F.col(vec).alias("name"), F.col(label).alias("label"),
                             F.transform(vector, lambda v: v.cast("double") + F.lit(0.0)).alias("v"))
    usable = F.coalesce(_usable(F.col("v")) & F.col("label").isNotNull(), F.lit(False))
    rows = store_stage(rows.withColumn("usable", usable), "caps")
    entries = store_stage(rows.where("usable").groupBy("label", "v").agg(
        F.min("name").alias("name"), F.count(F.lit(1)).alias("copies")), "caps")
    links = None
    for size in sorted(r[0] for r in entries.select(F.size("v")).distinct().collect()):
        norm = F.sqrt(_product("v", "v"))
        own = entries.where(F.size("v") == size).withColumn("norm", norm)
        keyed = own.withColumn("filter", F.explode(filters_of(F.col("v"), size, count, cap)))
        a, b = keyed.alias("a"), keyed.alias("b")
        cosine = _product("a.v", "b.v") / (F.col("a.norm") * F.col("b.norm"))
        found = (a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.filter") == F.col("b.filter"))
                        & (F.col("a.name") < F.col("b.name")) & (cosine >= least_cosine))
                 .select(F.col("a.name").alias("a"), F.col("b.name").alias("b"),
                         F.col("a.copies").alias("a_copies"), F.col("b.copies").alias("b_copies")))
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select(F.col("name").alias(vec), F.lit(0).cast("long").alias("n_links"),
                           F.col("name").alias("component_id"), F.lit(True).alias("kept"))
    links = store_stage(links.distinct(), "caps")
    beside = (links.select(F.col("a").alias("name"), F.col("b_copies").alias("n"))
              .unionByName(links.select(F.col("b").alias("name"), F.col("a_copies").alias("n")))
              .groupBy("name").agg(F.sum("n").alias("beside")))
    linked = connected_components(links).withColumnRenamed("node", "name")
    summed = store_stage(
        entries.join(beside, "name", "left").join(linked, "name", "left")
        .select("label", "v", (F.coalesce("beside", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "name").alias("component")), "caps")
    result = rows.join(summed.withColumn("usable", F.lit(True)), ["label", "v", "usable"], "left")
    component = F.coalesce("component", "name")
    return result.select(F.col("name").alias(vec), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("name") == component).alias("kept"))
