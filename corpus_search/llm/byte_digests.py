"""Fingerprints that tell how much of their bytes two texts share.

A text is seen as all its windows of 64 bytes. The entropy of a window puts it in a class, and classes that
few windows of the corpus belong to rank first. In every run of 64 neighbouring windows the best-ranked one
gets a vote, and windows with enough votes are the text's features: improbable places that another text holds
only if it has the same bytes there. Features go into a chain of Bloom filters, a new one after every 160, so a
fingerprint grows with its text. To compare two fingerprints, each filter of the shorter one meets the filter
of the other that it shares most bits with; bits that chance explains do not count.

A null or empty text has an empty fingerprint. Any other text has at least one feature, if need be its whole
self. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WINDOW = 64
CLASSES = 1001
# Windows of nearly equal bytes, such as ruled lines, stand in unrelated texts and are no features.
LEAST_CLASS = 100
LEAST_VOTES = 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# Short texts are taken together up to this many bytes; a longer one is taken on its own.
BYTES_AT_A_TIME = 1 << 20

# What the n-th equal byte adds to a window's sum of n * log2(n), in whole numbers so that sums are exact.
_SUMS = np.array([0, *(round(n * np.log2(n) * 2**20) for n in range(1, WINDOW + 2))], np.int64)
_STEPS = np.diff(_SUMS)


def groups_of_texts(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """The texts' UTF-8 bytes one after another, and where each text starts and the last one ends."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // BYTES_AT_A_TIME
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(sizes)]):
        joined = b"".join(value or b"" for value in texts.slice(start, stop - start).cast(pa.binary()).to_pylist())
        yield joined, np.cumsum([0, *sizes[start:stop]])


def window_classes(data: np.ndarray) -> np.ndarray:
    """The class of each window by its entropy: 0 for equal bytes, 1000 for all different ones."""
    if len(data) < WINDOW:
        return np.empty(0, np.int64)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW + 1):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        before[distance:] += equal
        after[:len(equal)] += equal
    # A window gains the byte it moves onto and then loses the one it leaves.
    gained, lost = np.cumsum(_STEPS[before]), np.cumsum(_STEPS[after])
    sums = gained[WINDOW - 1:].copy()
    sums[1:] -= lost[:len(sums) - 1]
    return (CLASSES - 1) * (_SUMS[WINDOW] - sums) // _SUMS[WINDOW]


def inside_one_text(edges: np.ndarray, length: int) -> np.ndarray:
    """Marks the places from which ``length`` bytes lie within one text."""
    room = np.zeros(edges[-1] + 1, np.int32)
    sizes = np.maximum(np.diff(edges) - length + 1, 0)
    np.add.at(room, edges[:-1], sizes > 0)
    np.add.at(room, edges[:-1] + sizes, -(sizes > 0).astype(np.int32))
    return np.cumsum(room)[:max(edges[-1] - length + 1, 0)] > 0


def rank_classes(documents: DataFrame, text: str = "text") -> np.ndarray:
    """The rank of every entropy class, from a count of all windows in the corpus: rare classes first."""

    def count(batches):
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for data, edges in groups_of_texts(batch["text"]):
                classes = window_classes(np.frombuffer(data, np.uint8))
                total += np.bincount(classes[inside_one_text(edges, WINDOW)], minlength=CLASSES)
        yield pa.RecordBatch.from_pydict({"class": np.arange(CLASSES), "n": total})

    counted = documents.select(F.col(text).alias("text")).mapInArrow(count, "class long, n long")
    found = np.zeros(CLASSES, np.int64)
    for row in counted.groupBy("class").agg(F.sum("n").alias("n")).collect():  # one row a class
        found[row["class"]] = row.n
    ranks = np.empty(CLASSES, np.int64)
    ranks[np.argsort(found, kind="stable")] = np.arange(CLASSES)
    ranks[:LEAST_CLASS] = CLASSES
    return ranks


def features(data: bytes, edges: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' features in order, and the number of the text that each belongs to."""
    rank = ranks[window_classes(np.frombuffer(data, np.uint8))]
    best = (rank << 40) + np.arange(len(rank))
    for reach in (1, 2, 4, 8, 16, 32):
        best = np.minimum(best[:-reach], best[reach:])
    run = inside_one_text(edges, 2 * WINDOW - 1)
    best = best[:len(run)][run]
    best = best[best < CLASSES << 40] & (1 << 40) - 1
    place, votes = np.unique(best, return_counts=True)
    place = place[votes >= LEAST_VOTES]
    owner = np.searchsorted(edges, place, side="right") - 1
    hashes = [xxh64_intdigest(data[at:at + WINDOW]) for at in place.tolist()]
    # Short texts, and those whose windows are all alike, give their best window or their whole self.
    bare = np.flatnonzero((np.bincount(owner, minlength=len(edges) - 1) == 0) & (np.diff(edges) > 0))
    for text in bare.tolist():
        start, stop = int(edges[text]), int(edges[text + 1])
        at = start + int(np.argmin(rank[start:stop - WINDOW + 1])) if stop - start >= WINDOW else start
        hashes.append(xxh64_intdigest(data[at:min(at + WINDOW, stop)]))
    owner = np.concatenate([owner, bare])
    order = np.argsort(owner, kind="stable")
    return np.array(hashes, np.uint64)[order], owner[order]


def chained_filters(hashes: np.ndarray, owner: np.ndarray, n_texts: int) -> list[bytes]:
    """Each text's Bloom filters, one after another."""
    counts = np.bincount(owner, minlength=n_texts)
    n_filters = -(-counts // FEATURES_PER_FILTER)
    first_feature, first_filter = np.cumsum(counts) - counts, np.cumsum(n_filters) - n_filters
    place = first_filter[owner] + (np.arange(len(owner)) - first_feature[owner]) // FEATURES_PER_FILTER
    bits = np.zeros((n_filters.sum(), FILTER_BITS), bool)
    for k in range(BITS_PER_FEATURE):
        bits[place, (hashes >> np.uint64(11 * k)) % FILTER_BITS] = True
    packed, size = np.packbits(bits, axis=1).tobytes(), FILTER_BITS // 8
    return [packed[a * size:(a + n) * size] for a, n in zip(first_filter.tolist(), n_filters.tolist())]


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """``binary``: the fingerprint of each text. ``ranks`` come from :func:`rank_classes`."""

    @F.arrow_udf(returnType="binary")
    def digest(texts: pa.Array) -> pa.Array:
        found = []
        for data, edges in groups_of_texts(texts):
            found += chained_filters(*features(data, edges, ranks), len(edges) - 1)
        return pa.array(found, pa.binary())

    return digest(text)


def shared_part(a: bytes | None, b: bytes | None) -> float:
    """How much of the shorter fingerprint the other one holds, from 0 to 1."""
    if not a or not b:
        return float(not a and not b)
    if a == b:
        return 1.0
    short, long = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in sorted((a, b), key=lambda x: (len(x), x)))
    bits, others = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (short, long))
    likeness = 0.0
    for row, size in zip(short, bits):
        shared = np.bitwise_count(row & long).sum(axis=1, dtype=np.int64)
        most, chance = np.minimum(size, others), size * others / FILTER_BITS
        expected = np.minimum(chance + 3 * np.sqrt(chance), most - 1)
        likeness += size * max(0.0, float(((shared - expected) / (most - expected)).max()))
    return likeness / float(bits.sum())


def likeness(a: Column, b: Column) -> Column:
    """``double``: :func:`shared_part` of two columns of fingerprints."""

    @F.arrow_udf(returnType="double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([shared_part(x, y) for x, y in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    return compare(a, b)
