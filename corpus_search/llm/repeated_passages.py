"""Removes every passage of 200 bytes or more that also stands elsewhere in the corpus.

Sorting all suffixes of a corpus would need many times its size, so suffixes are sorted only where
a repeat can be. Of each window of 200 bytes the 96-byte string with the smallest hash is its
anchor: equal windows have equal anchors at the same place. Anchors that occur once cannot lie in a
repeat. Where the whole surroundings of an anchor (all windows it can stand for) occur twice, all of
them repeats. What remains, the edges of repeats and near copies, goes into shards of bounded size that
hold all surroundings of an anchor. There induced sorting with queues on disk puts all suffixes in order
with the lengths that neighbours share, and neighbours that share 200 bytes are repeats.

Texts are UTF-8 bytes; a null text is empty. Repeats never cross texts, may lie in one text, and are
judged on the input, so no occurrence of a repeated passage stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_search.llm.induced_sorting import suffixes_from_last
from corpus_search.sources.storage import store_stage

LENGTH = 200
ANCHOR = 96
# Surroundings ranked together by one task; each has at most 2 * LENGTH - ANCHOR bytes.
PER_SHARD = 4000
RANGE = 25
# Stands between texts; UTF-8 has no such byte.
BETWEEN = b"\xff"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_VALUE = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(length: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < length:
        for i, base in enumerate((_BASE, _INVERSE)):
            _POWERS[i] = np.cumprod(np.append(np.ones(1, np.uint64), np.full(2 * length, base, np.uint64)))
    return _POWERS


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over each window of ``width`` values."""
    reached = 1
    out = values
    while reached < width:
        step = min(reached, width - reached)
        out = choose(out[:-step], out[step:])
        reached += step
    return out


def anchors(data: bytes, length: int = LENGTH, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of a text's anchors, their hashes and the hashes of their surroundings."""
    if len(data) < length:
        return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    powers, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[np.frombuffer(data, np.uint8)] * powers[:len(data)], out=total[1:])
    own = (total[size:] - total[:-size]) * inverse[:len(total) - size]
    own = (own ^ (own >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    width = length - size + 1
    smallest = _sliding(own, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, smallest, edge]), width, np.maximum) == own)
    start, end = np.maximum(at - (length - size), 0), np.minimum(at + length, len(data))
    around = (total[end] - total[start]) * inverse[start] + ((end - at) * 1000 + at - start).astype(np.uint64) * np.uint64(_BASE)
    return at.astype(np.int32), own[at].view(np.int64), around.view(np.int64)


def anchor_rows(text: Column) -> Column:
    @F.arrow_udf(returnType="array<struct<at:int,anchor:long,around:long>>")
    def found(texts: pa.Array) -> pa.Array:
        parts = [anchors((t.as_py() or "").encode("utf-8", "replace")) for t in texts]
        ends = np.cumsum([0, *(len(p[0]) for p in parts)])
        columns = [np.concatenate([p[i] for p in parts]) if parts else [] for i in range(3)]
        rows = pa.StructArray.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.int64())], ["at", "anchor", "around"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return found(text)


def repeated_starts(texts: list[bytes], origins: list[tuple[int, int]], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, where strings of ``length`` bytes start that also start elsewhere.

    ``origins`` tells each text's document and where it starts there: texts may overlap, and what two
    of them have in common at the same place counts once.
    """
    joined = np.frombuffer(b"".join(t + BETWEEN for t in texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    group, groups = np.empty(len(joined), np.int32), 0
    for at, shared in suffixes_from_last(joined):
        group[at] = groups + np.cumsum(shared < length)
        groups = int(group[at[-1]])
    at = np.flatnonzero(np.arange(len(joined)) + length <= np.repeat(starts + sizes, sizes + 1))
    at = at[np.bincount(group[at], minlength=groups + 1)[group[at]] > 1]
    text = np.searchsorted(starts, at, side="right") - 1
    documents, begins = np.array(origins, np.int64).reshape(-1, 2).T
    places = pd.DataFrame({"group": group[at], "document": documents[text], "place": begins[text] + at - starts[text]})
    different = np.bincount(places.drop_duplicates()["group"], minlength=groups + 1)
    found = at[different[group[at]] > 1]
    cuts = np.searchsorted(found, [*starts, len(joined)])
    return [found[a:b] - start for a, b, start in zip(cuts, cuts[1:], starts)]


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs covered by intervals; runs that touch are one."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    return list(zip(starts[first].tolist(), reach[last].tolist()))


def _windows(data: bytes, at: int, anchor: int, crowded: bool) -> list[dict]:
    """The bytes of all windows that an anchor stands for, with a key that equal windows share.

    A short passage in very many surroundings would gather all of them under one anchor. Such a crowded
    anchor is split by how far its windows reach to the left: those of one range have all but
    ``RANGE`` bytes in common, and these are their key.
    """
    reach = LENGTH - ANCHOR
    if not crowded:
        start = max(0, at - reach)
        return [{"start": start, "data": data[start:at + LENGTH], "key": anchor}]
    found = []
    for near in range(0, reach + 1, RANGE + 1):
        far = min(near + RANGE, reach)
        if at >= near and at - far + LENGTH <= len(data):
            start, key = max(0, at - far), xxhash.xxh64_digest(data[at - near:at - far + LENGTH])
            found.append({"start": start, "data": data[start:at - near + LENGTH], "key": int.from_bytes(key, signed=True)})
    return found


def _surroundings(text: Column, places: Column) -> Column:
    """The bytes around each anchor position, with where they start in the text."""

    @F.arrow_udf(returnType="array<struct<start:int,data:binary,key:long>>")
    def taken(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, lists.to_pylist()):
            data = (text.as_py() or "").encode("utf-8", "replace")
            rows.append([w for p in found for w in _windows(data, p["at"], p["anchor"], p["crowded"])])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("data", pa.binary()), ("key", pa.int64())])))

    return taken(text, places)


def _ranked(shards: DataFrame) -> DataFrame:
    def ranked(table: pa.Table) -> pa.Table:
        origins = list(zip(table["row"].to_pylist(), table["start"].to_pylist()))
        starts = repeated_starts(table["data"].to_pylist(), origins)
        rows = [(row, begin + a, begin + b) for (row, begin), s in zip(origins, starts)
                for a, b in merged(s, s + LENGTH)]
        row, start, end = zip(*rows) if rows else ((), (), ())
        return pa.table({"row": pa.array(row, pa.int64()), "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32())})

    return shards.groupBy("shard").applyInArrow(ranked, "row long, start int, end int")


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``row, start, end`` (bytes, overlapping) of repeats in ``rows`` of ``row, text``."""
    found = rows.select("row", F.explode(anchor_rows(F.col("text"))).alias("a")).select("row", "a.*")
    repeated = store_stage(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("low"),
                                                       F.max("around").alias("high"))
                           .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "repeats")
    places = store_stage(found.join(repeated, "anchor"), "repeats")
    mixed = store_stage(places.where("mixed").groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "at")).alias("first")), "repeats")
    whole = places.join(mixed.where("n = 1").select("anchor", "around"), ["anchor", "around"], "left_anti").select(
        "row", F.greatest(F.col("at") - (LENGTH - ANCHOR), F.lit(0)).alias("start"), (F.col("at") + LENGTH).alias("end"))
    crowded = mixed.groupBy("anchor").agg((F.count(F.lit(1)) > PER_SHARD).alias("crowded"))
    wanted = mixed.join(crowded, "anchor").groupBy("first.row").agg(
        F.collect_list(F.struct(F.col("first.at").alias("at"), "anchor", "crowded")).alias("places"))
    shards = max(1, mixed.count() // PER_SHARD)
    around = rows.join(wanted, "row").select(
        "row", F.explode(_surroundings(F.col("text"), F.col("places"))).alias("s")).select("row", "s.*")
    edges = _ranked(around.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards))).drop("key"))
    return whole.unionByName(edges)


def _cut(text: Column, spans: Column) -> Column:
    @F.arrow_udf(returnType="struct<n_bytes:long,removed:array<struct<start:int,end:int>>,kept:binary>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, lists):
            data, at, kept = (text.as_py() or "").encode("utf-8", "replace"), 0, []
            spans = found.values if found.is_valid else None
            runs = merged(*(spans.field(i).to_numpy() for i in range(2))) if spans is not None else []
            runs = [(a, min(b, len(data))) for a, b in runs]
            for a, b in runs:
                kept.append(data[at:a])
                at = b
            rows.append({"n_bytes": len(data), "removed": [{"start": a, "end": b} for a, b in runs],
                         "kept": b"".join([*kept, data[at:]])})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())]))

    return cut(text, spans)


def remove_repeats(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, n_bytes, removed, kept`` for every row: the removed runs, and the bytes that are left.

    Repeated rows are copies of each other, so they lose all passages of 200 bytes. Other columns are
    ignored.
    """
    rows = documents.select(F.col(doc).alias("doc"), F.col(text).alias("text"), F.xxhash64(doc, text).alias("row"))
    spans = repeated_spans(rows.select("row", "text")).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return (rows.join(spans, "row", "left").select(F.col("doc").alias(doc), _cut(F.col("text"), F.col("spans")).alias("_c"))
            .select(doc, "_c.*"))
