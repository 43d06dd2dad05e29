"""Near duplicates by SimHash, with tables of distances to reference fingerprints.

A document's fingerprint has a bit set where more than half of its shingles' hashes have it. Two
documents are linked when their fingerprints differ in few bits. Equal fingerprints are one entry
with one name, so any number of copies costs no more than one document. Entries that agree in all
but as many of their blocks as bits may differ are candidates, so no link is lost. Each entry
carries its distances to a set of reference fingerprints: by the triangle inequality two entries
can be no closer than their largest difference in these, which discards most candidates before
the bits themselves are compared.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corpus_search.operators.components import connected_components
from corpus_search.sources.storage import store_stage

SHINGLE_WORDS = 3
MOST_DIFFERING_BITS = 2
HASH_SEED = 42
REFERENCES = tuple(random.Random(64).getrandbits(64) - 2**63 for _ in range(8))


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in more than half of some unsigned 64-bit hashes."""
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):  # keeps the unpacked bits of long texts small
        part = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text, unsigned: A-Z lower-cased, words between ASCII white space. A text of
    fewer words is one shingle, and one without words has fingerprint zero."""
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    return majority_bits(np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8"))


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``bigint``: the bits of each text's fingerprint (null text: as empty)."""

    @F.arrow_udf(returnType="long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py() or "", words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def block_keys(bits: Column, differing: int) -> Column:
    """Keys of which two fingerprints share at least one if so few bits differ: the values of each
    choice of two blocks out of ``differing + 2``."""
    count = differing + 2
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << high - low) - 1)) for low, high in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(n), a, b) for n, (a, b) in enumerate(combinations(blocks, 2))])


def near_links(entries: DataFrame, differing: int = MOST_DIFFERING_BITS) -> DataFrame:
    """``a, b`` for all pairs of ``entries`` (``name, bits``, all bits distinct) this close."""
    distances = [F.bit_count(F.col("bits").bitwiseXOR(F.lit(r))).cast("byte").alias(f"d{i}") for i, r in enumerate(REFERENCES)]
    table = store_stage(entries.select("name", "bits", *distances), "simhash")
    keyed = table.select("*", F.explode(block_keys(F.col("bits"), differing)).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    apart = F.greatest(*[F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) for i in range(len(REFERENCES))])
    close = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= differing
    return a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.bits") < F.col("b.bits")) & (apart <= differing) & close) \
        .select(F.col("a.name").alias("a"), F.col("b.name").alias("b"))


def near_duplicates(documents: DataFrame, doc: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    differing: int = MOST_DIFFERING_BITS) -> DataFrame:
    """``doc, bits, component_id`` for every row: the smallest ``doc`` that links lead to, itself included.

    Rows without words share fingerprint zero and are linked like any others. Repeated rows each
    get a row. Other columns are ignored.
    """
    prints = store_stage(documents.select(F.col(doc).alias("name"), fingerprints(F.col(text), words).alias("bits")), "simhash")
    entries = store_stage(prints.groupBy("bits").agg(F.min("name").alias("name")), "simhash")
    linked = connected_components(near_links(entries, differing))
    named = entries.join(linked, entries["name"] == linked["node"], "left").select(
        "bits", F.coalesce("component", "name").alias("component_id"))
    return prints.join(store_stage(named, "simhash"), "bits").select(F.col("name").alias(doc), "bits", "component_id")
