"""Fuzzy line deduplication: keeps one occurrence of every group of nearly equal lines.

Lines are normalised (lower case, punctuation as spaces, letters of scripts written without spaces
as a word each). Lines that are then equal are one entry, whatever their length, so a line that
stands in a third of all documents costs one comparison, not one a copy.

Two entries are linked when their word edit distance is at most a tenth of the longer one's words.
They are found by SimHash, which sets a bit where most word hashes have it. A line has a fingerprint
of all its words and one block for each of several stretches of five words, taken from both ends
inwards. There are more stretches than edits that the limit allows, so by the pigeonhole principle
edits leave at least one block as it was, and counting from both ends keeps blocks in step on one side of
added and missing words. Entries that share a block are compared by their whole fingerprints and by which words
they hold an odd number of times: an edit changes that for two words at most, so this tells variants of one
line that are just too far apart without reading them. What is left is compared by edit distance. Only two or
more words added or missing near both ends can hide a link.

Of each connected group the occurrence in the smallest document id, and there the earliest line, stays.
Lines without letters or digits always stay.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from corpus_search.operators.components import connected_components
from corpus_search.sources.storage import store_stage

LEAST_SIMILARITY = 0.9
# Words a line has for each edit that LEAST_SIMILARITY allows.
WORDS_PER_EDIT = 10
BLOCK_WORDS = 5
# Lines at the limit differ in about 9 of the 64 bits of their fingerprints, unrelated ones in 32.
MOST_DIFFERING_BITS = 20
# Odd factors that make a word count as another one at each place of a block: a block that repeats a
# common word would otherwise have that word's bits alone.
PLACES = tuple(np.uint64(2 * 0x1E3779B97F4A7C15 * (i + 1) % 2**64 | 1) for i in range(BLOCK_WORDS))
# Lines of each block that others are compared with before all that are left are.
CENTRES = 4

# Documents, and words, that are handled together.
AT_ONCE = 64
WORDS_AT_ONCE = 2**15

_PLAIN = bytes(b if b > 127 or chr(b).isalnum() or b == 10 else 32 for b in range(256))
_WIDE_MARKS = re.compile("[\u3000-\u3003\u3008-\u3011\u3014-\u301f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
# Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")
# Columns of 64 bits, each of which tells whether the words that fall on it are odd in number.
ODD = ("odd_0", "odd_1", "odd_2", "odd_3")
PRINTS = [("line", pa.int32()), ("name", pa.binary()), ("size", pa.int32()), ("bits", pa.int64()), *((c, pa.int64()) for c in ODD),
          ("blocks", pa.list_(pa.int64()))]
LINES = f"array<struct<line:int,name:binary,size:int,bits:long,{','.join(f'{c}:long' for c in ODD)},blocks:array<long>>>"


def normalised(text: str) -> list[list[bytes]]:
    """The normalised words of each line."""
    text = text.lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", _WIDE_MARKS.sub(" ", text))
    return [line.split() for line in text.encode("utf-8", "replace").translate(_PLAIN).split(b"\n")]


def whole_fingerprints(hashes: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """SimHash of each line: bits set in more than half of its words' ``hashes``."""
    total = np.zeros((len(starts), 64), np.int32)
    for at in range(0, len(hashes), WORDS_AT_ONCE):  # keeps the unpacked bits of long lines small
        part = hashes[at:at + WORDS_AT_ONCE]
        first, last = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, at + len(part))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total[first:last] += np.add.reduceat(bits, np.maximum(starts[first:last] - at, 0), axis=0, dtype=np.int32)
    return np.packbits(2 * total > size[:, None], axis=1, bitorder="little").view(np.int64).ravel()


def odd_words(hashes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The columns ODD of each line. Two lines differ in at most two of these bits for each edit."""
    bit, column = np.uint64(1) << (hashes & np.uint64(63)), hashes >> np.uint64(6) & np.uint64(3)
    return [np.bitwise_xor.reduceat(np.where(column == i, bit, np.uint64(0)), starts).view(np.int64) for i in range(len(ODD))]


def block_fingerprints(hashes: np.ndarray, starts: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """SimHash of stretches of BLOCK_WORDS words from both ends of each line, and the number of
    these for each line: one more than its edits (a word that is missing in it may be one)."""
    edits = (size + 1) // WORDS_PER_EDIT
    a_side = np.where(edits > 0, edits // 2 + 1, 0)
    line = np.repeat(np.arange(len(size)), a_side)
    inwards = BLOCK_WORDS * (np.arange(len(line)) - np.repeat(np.cumsum(a_side) - a_side, a_side))
    begin = np.stack([starts[line] + inwards, starts[line] + size[line] - inwards - BLOCK_WORDS], axis=1).ravel()
    a, b, c, d, e = (hashes[begin + i] * PLACES[i] for i in range(BLOCK_WORDS))
    # Majority of five for all 64 bits at once: two sums of three bits, each with its carry.
    odd, carry = a ^ b ^ c, a & b | a & c | b & c
    last, more = odd ^ d ^ e, odd & d | odd & e | d & e
    return (carry & more | (carry ^ more) & last).view(np.int64), 2 * a_side


def print_lines(texts: list[str]) -> tuple[list[int], pa.StructArray]:
    """How many lines with words each text has, and PRINTS of them all."""
    found = [[(i, words) for i, words in enumerate(normalised(text)) if words] for text in texts]
    numbers = [i for lines in found for i, _ in lines]
    lines = [words for lines in found for _, words in lines]
    if not lines:
        return [0] * len(texts), pa.array([], pa.struct(PRINTS))
    hashes = np.array([xxh3_64_intdigest(w) for words in lines for w in words], np.uint64)
    size = np.array([len(words) for words in lines])
    starts = np.cumsum(size) - size
    blocks, count = block_fingerprints(hashes, starts, size)
    columns = [pa.array(numbers, pa.int32()), pa.array([xxh3_128_digest(b" ".join(words)) for words in lines], pa.binary()),
               pa.array(size, pa.int32()), pa.array(whole_fingerprints(hashes, starts, size)), *map(pa.array, odd_words(hashes, starts)),
               pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), pa.array(blocks))]
    return [len(lines) for lines in found], pa.StructArray.from_arrays(columns, fields=[pa.field(*f) for f in PRINTS])


def line_prints(text: Column) -> Column:
    """Number, digest and fingerprints of every line with words."""

    @F.arrow_udf(returnType=LINES)
    def printed(texts: pa.Array) -> pa.Array:
        parts = [print_lines([t.as_py() or "" for t in texts[at:at + AT_ONCE]]) for at in range(0, len(texts), AT_ONCE)]
        ends = np.cumsum([0, *(n for counts, _ in parts for n in counts)])
        rows = pa.concat_arrays([rows for _, rows in parts]) if parts else pa.array([], pa.struct(PRINTS))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return printed(text)


def are_similar(a: list[bytes], b: list[bytes], least: float = LEAST_SIMILARITY) -> bool:
    """Whether the word edit distance is at most ``1 - least`` of the longer line's length.

    Each word that one line has more often than the other takes an edit, which rules most pairs out.
    For others it follows, for a growing number of edits, how far each diagonal of the edit table gets;
    the time is that of reading the lines plus the square of the edits.
    """
    allowed = int((1 - least) * max(len(a), len(b)) + 1e-9)
    words, others = Counter(a), Counter(b)
    if max((words - others).total(), (others - words).total()) > allowed:
        return False
    reach = {1: -1}
    for edits in range(allowed + 1):
        further = {}
        for diagonal in range(-edits, edits + 1):
            i = max(reach.get(diagonal, -2) + 1, reach.get(diagonal - 1, -2) + 1, reach.get(diagonal + 1, -2)) if edits else 0
            i = min(i, len(a), len(b) + diagonal)
            if i < max(0, diagonal):
                continue
            while i < len(a) and i - diagonal < len(b) and a[i] == b[i - diagonal]:
                i += 1
            if i == len(a) and i - diagonal == len(b):
                return True
            further[diagonal] = i
        reach = further
    return False


def _similar(a: Column, b: Column) -> Column:
    @F.arrow_udf(returnType="boolean")
    def compared(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array([are_similar(normalised(x.as_py())[0], normalised(y.as_py())[0]) for x, y in zip(first, second)], pa.bool_())

    return compared(a, b)


def _may_be_similar() -> Column:
    """Whether the sizes and odd words of ``a`` and ``b`` allow so few edits and their fingerprints make them likely."""
    edits = F.floor(F.greatest("a.size", "b.size") / WORDS_PER_EDIT)
    added = F.abs(F.col("a.size") - F.col("b.size"))
    differing = [F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in ("bits", *ODD)]
    return (added <= edits) & (differing[0] <= MOST_DIFFERING_BITS) & (sum(differing[1:]) <= 2 * edits - added)


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b``: ids of those ``pairs`` of joined entries that are nearly equal."""
    pairs = store_stage(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct(), "lines")
    lines = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    return store_stage(lines.where(_similar(F.col("line_a"), F.col("line_b"))).select("a", "b"), "lines")


def _texts(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """``id, line``: the text of each of the ``entries`` (``id, first``), read from its first document."""
    # One short row for each document, so that whole texts move only where even these are many.
    wanted = store_stage(entries.groupBy("first.doc", "first.copy")
                         .agg(F.map_from_entries(F.collect_set(F.struct("first.line", "id"))).alias("wanted")), "lines")
    lines = documents.join(wanted, ["doc", "copy"]).select("wanted", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return store_stage(lines.select(F.col("wanted")[F.col("at")].alias("id"), "line").where("id is not null").dropDuplicates(["id"]), "lines")


def _links(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """``a, b``: ids of distinct lines that are nearly equal, enough of them to connect all that are.

    Each block's lines are first compared with one of them, and those that nothing is like yet with
    other ones that have links. Only lines that this leaves in different groups are compared with each
    other, so many variants of a line make few pairs.
    """
    blocks = entries.select(F.explode("blocks").alias("block"), "id")
    crowds = store_stage(blocks.groupBy("block").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                         .where("least < most").select("block"), "lines")
    crowded = store_stage(blocks.join(crowds, "block").distinct(), "lines")
    shared = store_stage(entries.join(crowded.select("id").distinct(), "id", "left_semi").drop("blocks"), "lines")
    texts = _texts(shared.select("id", "first"), documents)
    compared = ["id", "size", "bits", *ODD]
    rows = store_stage(crowded.join(shared.select(*compared), "id"), "lines")
    left, links = rows.withColumn("has_links", F.lit(False)), None
    for turn in range(CENTRES):
        centres = store_stage(left.groupBy("block").agg(F.max(F.struct("has_links", F.xxhash64("id", F.lit(turn)), *compared)).alias("a")), "lines")
        others = left.where("not has_links").select("block", F.struct(*compared).alias("b"))
        near = _linked(centres.join(others, "block").where((F.col("a.id") != F.col("b.id")) & _may_be_similar()), texts)
        links = near if links is None else links.unionByName(near)
        known = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("has_links", F.lit(True))
        left = rows.join(known, "id", "left").withColumn("has_links", F.coalesce("has_links", F.lit(False)))
    groups = connected_components(links).withColumnRenamed("node", "id")
    left = store_stage(rows.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "lines")
    a, b = left.alias("a"), left.alias("b")
    apart = (F.col("a.block") == F.col("b.block")) & (F.col("a.component") < F.col("b.component"))
    return links.unionByName(_linked(a.join(b, apart & _may_be_similar()), texts))


def drop_repeated_lines(documents: DataFrame, doc: str = "doc_id", text: str = "text",
                        removed: str = "n_removed_lines") -> DataFrame:
    """All rows and columns of ``documents``, repeated lines taken out of ``text``, with their number.

    Null and empty texts stay as they are, and so do rows without an id. Rows that share both id and
    text count as one document and lose the same lines; of rows that share only the id each loses its
    own. The number of lines takes the place of a column that is already named ``removed``.
    """
    keyed = documents.select(F.col(doc).alias("doc"), F.xxhash64(text).alias("copy"), F.col(text).alias("text")).where("doc is not null")
    lines = store_stage(keyed.select("doc", "copy", F.explode(line_prints(F.col("text"))).alias("l")).select("doc", "copy", "l.*"), "lines")
    entries = store_stage(
        lines.groupBy("name").agg(F.min(F.struct("doc", "copy", "line", "size", "bits", *ODD, "blocks")).alias("f"), F.count(F.lit(1)).alias("n"))
        .select(F.monotonically_increasing_id().alias("id"), "name", "n", F.struct("f.doc", "f.copy", "f.line").alias("first"),
                "f.size", "f.bits", *[f"f.{c}" for c in ODD], "f.blocks"), "lines")
    linked = connected_components(_links(entries, keyed)).withColumnRenamed("node", "id")
    grouped = store_stage(entries.select("id", "name", "n", "first").join(linked, "id", "left").where("n > 1 or component is not null")
                          .select("name", F.coalesce("component", "id").alias("component"), "first"), "lines")
    stay = store_stage(grouped.groupBy("component").agg(F.min("first").alias("stays")), "lines")
    named = store_stage(grouped.join(stay, "component").select("name", "stays"), "lines")
    gone = (lines.select("name", "doc", "copy", "line").join(named, "name").where(F.struct("doc", "copy", "line") != F.col("stays"))
            .groupBy("doc", "copy").agg(F.collect_set("line").alias("gone")))
    rows = documents.select(F.struct("*").alias("row"), F.col(doc).alias("doc"), F.xxhash64(text).alias("copy"))
    before = F.col("row")[text]
    kept = F.array_join(F.filter(F.split(before, "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    after = F.when(F.col("gone").isNull(), before).otherwise(kept)
    return rows.join(store_stage(gone, "lines"), ["doc", "copy"], "left").select(
        *[(after if c == text else F.col("row")[c]).alias(c) for c in documents.columns if c != removed],
        F.greatest(F.coalesce(F.size("gone"), F.lit(0)), F.lit(0)).cast("long").alias(removed))
