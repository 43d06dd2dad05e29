"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components become whole numbers, so every distance and every codebook is exact and the same on any number of
executors. Codebooks start from the vectors with the smallest ids and move to the floored mean of their parts
in each round.

A part is not compared with all entries. Its coarse cell, a box of a fixed width, is looked up first. A cell
remembers the entries that can be nearest to some point of its box: an entry goes when even the box's nearest
point to it lies farther off than another entry does from the whole box. Parts in one cell share this list,
and only the entries on it are compared exactly, so the answer is that of comparing all.

Vectors are left out when they are null or empty, hold a component that is null, not finite or beyond
``LARGEST`` (its squares would not fit 64 bits), or differ in length from the vector with the smallest id.
Repeated rows each get a row and count every time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_search.sources.storage import store_stage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Components are kept in steps of 1 / STEPS.
STEPS = 1024
LARGEST = 16384.0
# Width of a cell, in steps. Wider cells are shared by more vectors but rule out fewer entries.
CELL_WIDTH = 32
# Cells that one task remembers for a codebook before it starts anew.
CELLS_AT_A_TIME = 200_000
# Vectors compared at a time, which bounds a task's memory.
ROWS_AT_A_TIME = 1024


def possible_entries(cells: np.ndarray, codebook: np.ndarray, width: int) -> np.ndarray:
    """For each cell a row that marks the entries nearest to some point of its box."""
    low = (cells * width)[:, None, :]
    below, above = low - codebook, codebook - (low + width - 1)
    nearest = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=2)
    farthest = np.square(np.maximum(np.abs(below), np.abs(above))).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


class Cells:
    """The codebook of one part with the entries that each cell met so far leaves to compare."""

    def __init__(self, codebook: np.ndarray, width: int = CELL_WIDTH):
        self.codebook, self.width = codebook, width
        self.remembered: dict[bytes, np.ndarray] = {}

    def entries(self, cells: np.ndarray) -> list[np.ndarray]:
        keys = [cell.tobytes() for cell in cells]
        new = [i for i, key in enumerate(keys) if key not in self.remembered]
        if len(self.remembered) + len(new) > CELLS_AT_A_TIME:
            self.remembered, new = {}, list(range(len(keys)))
        for i, possible in zip(new, possible_entries(cells[new], self.codebook, self.width)):
            self.remembered[keys[i]] = np.flatnonzero(possible)
        return [self.remembered[key] for key in keys]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part its nearest entry (the first of equals) and the squared distance to it."""
        cells, cell = np.unique(parts // self.width, axis=0, return_inverse=True)
        lists = self.entries(cells)
        sizes = np.array([len(entries) for entries in lists])[cell.ravel()]
        entry = np.concatenate([lists[i] for i in cell.ravel()])
        distance = np.square(np.repeat(parts, sizes, axis=0) - self.codebook[entry]).sum(axis=1)
        starts = np.cumsum(sizes) - sizes
        least = np.minimum.reduceat(distance, starts)
        at = np.flatnonzero(distance == np.repeat(least, sizes))
        return entry[at[np.searchsorted(at, starts)]], least


def cuts(length: int) -> list[slice]:
    edges = [length * i // PARTS for i in range(PARTS + 1)]
    return [slice(start, stop) for start, stop in zip(edges, edges[1:])]


def matrices(vectors: pa.Array, length: int) -> Iterator[np.ndarray]:
    """All vectors as rows of whole numbers, some at a time."""
    for start in range(0, len(vectors), ROWS_AT_A_TIME):
        yield vectors.slice(start, ROWS_AT_A_TIME).flatten().to_numpy().astype(np.int64).reshape(-1, length)


def moved_codebooks(vectors: DataFrame, codebooks: list[np.ndarray], length: int) -> list[np.ndarray]:
    """Every entry at the floored mean of the parts nearest to it; entries without parts stay."""

    def add_up(batches):
        cells = [Cells(codebook) for codebook in codebooks]
        sums = [np.zeros_like(codebook) for codebook in codebooks]
        counts = [np.zeros(len(codebook), np.int64) for codebook in codebooks]
        for batch in batches:
            for rows in matrices(batch["vector"], length):
                for number, part in enumerate(cuts(length)):
                    entry, _ = cells[number].nearest(rows[:, part])
                    np.add.at(sums[number], entry, rows[:, part])
                    counts[number] += np.bincount(entry, minlength=len(counts[number]))
        for number, (total, count) in enumerate(zip(sums, counts)):
            entry, place = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"part": np.full(total.size, number), "entry": entry, "place": place,
                                              "total": total.ravel(), "n": np.repeat(count, total.shape[1])})

    added = vectors.select("vector").mapInArrow(add_up, "part long, entry long, place long, total long, n long")
    means = added.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = [codebook.copy() for codebook in codebooks]
    # As many rows as all codebooks have components.
    for row in means.where(F.col("n") > 0).collect():
        moved[row.part][row.entry, row.place] = row.total // row.n
    return moved


def encoded(vector: Column, codebooks: list[np.ndarray], length: int) -> Column:
    """``code, error`` of each vector: the numbers of its parts' entries in hex, and its squared distance to them."""
    cells = [Cells(codebook) for codebook in codebooks]

    @F.arrow_udf(returnType="code string, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        codes, errors = [], []
        for rows in matrices(vectors, length):
            found = [part.nearest(rows[:, place]) for part, place in zip(cells, cuts(length))]
            entries = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            codes += [row.tobytes().hex() for row in entries]
            errors.append(sum(distance for _, distance in found))
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate(errors or [[]]), pa.int64())],
                                          ["code", "error"])

    return encode(vector)


def compress(table: DataFrame, name: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``name, code, error, label_error, codebooks_sha256`` for every vector that is kept.

    ``label_error`` adds up the errors of all vectors with the same label (null is a label too).
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = table.select(F.col(name).alias("name"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    whole = F.transform("vector", lambda x: F.floor(F.when(F.abs(x) < LARGEST, x * STEPS)).cast("int"))
    rows = store_stage(rows.where((F.size("vector") > 0) & usable).select("name", "label", whole.alias("vector")), "vectors")
    first = rows.orderBy("name", "vector").first()
    length = len(first.vector) if first else 0
    rows = rows.where(F.size("vector") == length)
    start = [row.vector for row in rows.orderBy("name", "vector").limit(ENTRIES).collect()]
    codebooks = [np.array(start, np.int64).reshape(len(start), length)[:, part] for part in cuts(length)]
    for _ in range(ROUNDS if first else 0):
        codebooks = moved_codebooks(rows, codebooks, length)
    digest = hashlib.sha256(",".join(str(x) for codebook in codebooks for x in codebook.ravel()).encode()).hexdigest()
    coded = store_stage(rows.select("name", "label", encoded(F.col("vector"), codebooks, length).alias("found"))
                        .select("name", "label", "found.*"), "vector-codes")
    totals = store_stage(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("name").alias(name), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
