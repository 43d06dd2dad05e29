"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut: whole sequences come off their front and the
rest is packed like any other document. Rests go, longest first, into the open sequence that
they fill best. Where none has room, a sequence is opened in the length whose cost per carried
token would be least, judged by what the documents still to come could add to it. At the end each
sequence shrinks to the shortest permitted length that holds its contents.

Packing needs only lengths, so texts never move. Rows are dealt into groups of a few thousand
whose number grows with the data; each group is packed on its own, which costs at most a partly
filled sequence a group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_search.sources.storage import store_stage

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
ROWS_PER_GROUP = 2048


def attention_cost(length: int) -> float:
    """Relative cost of training on a sequence: a part in proportion to its length and a part,
    for attention, that grows with its square (as much again at 32,768 tokens)."""
    return length * (1 + length / 32768)


def _planned_fill(gap: int, mask: int, waiting: dict[int, int]) -> int:
    """Tokens that waiting documents add to a gap when the longest that fits always goes first."""
    left = gap
    while left and (fits := mask & ((1 << left + 1) - 1)):
        longest = fits.bit_length() - 1
        left -= longest * min(waiting[longest], left // longest)
        mask = fits ^ (1 << longest)
    return gap - left


def pack(lengths: Sequence[int], permitted: Sequence[int] = SEQUENCE_LENGTHS,
         cost: Callable[[int], float] = attention_cost) -> tuple[list[int], list[int], list[int]]:
    """Pack documents of 1 to ``max(permitted)`` tokens.

    Returns each document's sequence and its offset there, and each sequence's length.
    """
    permitted = sorted(permitted)
    waiting: dict[int, int] = defaultdict(int)
    for length in lengths:
        waiting[length] += 1
    waiting_mask = sum(1 << length for length in waiting)
    with_room: dict[int, list[int]] = defaultdict(list)
    room_mask = 0
    opened: list[int] = []
    used: list[int] = []
    chosen, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[i]
        waiting[length] -= 1
        if not waiting[length]:
            waiting_mask ^= 1 << length
        if fitting := room_mask >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                room_mask ^= 1 << room
        else:
            room = min((size for size in permitted if size >= length),
                       key=lambda size: cost(size) / (length + _planned_fill(size - length, waiting_mask, waiting)))
            target = len(opened)
            opened.append(room)
            used.append(0)
        chosen[i], offsets[i] = target, used[target]
        used[target] += length
        if rest := room - length:
            with_room[rest].append(target)
            room_mask |= 1 << rest
    return chosen, offsets, [next(size for size in permitted if size >= n) for n in used]


def pack_documents(documents: DataFrame, length: Column, doc: str = "doc_id",
                   permitted: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """Place every document of ``documents`` by its ``length`` in tokens.

    Returns ``doc, start, n_tokens, sequence_id, sequence_length, position``: tokens ``start`` to
    ``start + n_tokens`` of the document stand at ``position`` of the sequence. A long document has
    several rows. A row of length null, 0 or less has one row with ``n_tokens`` 0 and no sequence.
    Repeated rows are packed once each; other columns are ignored.
    """
    longest = max(permitted)
    # Stored once, so that row numbers stay the same if executors are lost later.
    rows = store_stage(documents.select(F.col(doc).alias("doc"), F.greatest(F.coalesce(length, F.lit(0)), F.lit(0))
                                        .cast("long").alias("total"))
                       .withColumn("row", F.monotonically_increasing_id()), "packing")
    groups = max(1, -(-rows.count() // ROWS_PER_GROUP))
    cut = (F.col("total") / longest).cast("long") * longest
    whole = (rows.where(F.col("total") >= longest)
             .select("doc", "row", F.explode(F.sequence(F.lit(0).cast("long"), cut - longest, F.lit(longest).cast("long")))
                     .alias("start"))
             .select("doc", "start", F.lit(longest).cast("long").alias("n_tokens"),
                     F.concat_ws("-", F.lit("whole"), "row", "start").alias("sequence_id"),
                     F.lit(longest).alias("sequence_length"), F.lit(0).cast("long").alias("position")))
    rests = (rows.select("doc", "row", cut.alias("start"), (F.col("total") - cut).alias("n_tokens"))
             .where("n_tokens > 0").withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups))))
    schema = f"doc {documents.schema[doc].dataType.simpleString()}, start long, n_tokens long, " \
             "sequence_id string, sequence_length int, position long"

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        chosen, offsets, sizes = pack(table["n_tokens"].to_pylist(), permitted)
        part = table["part"][0].as_py()
        return pa.table({
            "doc": table["doc"], "start": table["start"], "n_tokens": table["n_tokens"],
            "sequence_id": pa.array([f"{part}-{n}" for n in chosen], pa.string()),
            "sequence_length": pa.array([sizes[n] for n in chosen], pa.int32()),
            "position": pa.array(offsets, pa.int64())})

    empty = rows.where("total = 0").select("doc", F.lit(0).cast("long").alias("start"), F.col("total").alias("n_tokens"),
                                           F.lit(None).cast("string").alias("sequence_id"),
                                           F.lit(None).cast("int").alias("sequence_length"),
                                           F.lit(None).cast("long").alias("position"))
    return (rests.groupBy("part").applyInArrow(packed, schema).unionByName(whole).unionByName(empty)
            .withColumnRenamed("doc", doc))
