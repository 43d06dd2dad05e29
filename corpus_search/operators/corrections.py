"""Spelling corrections: the indexed term closest to a word that the index doesn't know.

Two texts at most two edits apart share a whole piece when one of them is cut into three pieces, at
nearly the same place. Terms are therefore joined to words on such pieces, and only those pairs are
compared letter by letter. No pair within two edits is missed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most insertions, deletions and replacements of one character between a word and its correction.
MOST_EDITS = 2
_PIECES = MOST_EDITS + 1


def _piece_start(length: Column, piece: Column) -> Column:
    return F.floor(length * piece / _PIECES).cast("int")


def _pieces_of_terms(terms: DataFrame) -> DataFrame:
    """Each term once per piece: ``_length, _piece, _text``."""
    length = F.length("term")
    cut = terms.withColumn("_length", length).withColumn("_piece", F.explode(F.array(*map(F.lit, range(_PIECES)))))
    start, end = (_piece_start(F.col("_length"), F.col("_piece") + step) for step in (0, 1))
    return cut.withColumn("_text", F.substring("term", start + 1, end - start))


def _pieces_of_words(words: DataFrame) -> DataFrame:
    """Each word with every text that a term's piece may have: all term lengths and shifts in reach."""
    reach = F.array(*map(F.lit, range(-MOST_EDITS, MOST_EDITS + 1)))
    lengths = (words.withColumn("_length", F.explode(F.transform(reach, lambda by: F.length("word") + by)))
               .where("_length > 0").withColumn("_piece", F.explode(F.array(*map(F.lit, range(_PIECES))))))
    start, end = (_piece_start(F.col("_length"), F.col("_piece") + step) for step in (0, 1))
    shifted = lengths.withColumn("_size", end - start).withColumn("_start", F.explode(F.transform(reach, lambda by: start + by)))
    inside = shifted.where("_start >= 0 and _start + _size <= length(word)")
    return inside.withColumn("_text", F.substring("word", F.col("_start") + 1, F.col("_size"))).drop("_start", "_size").distinct()


def closest_terms(words: DataFrame, terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., word, suggestion, distance, df`` for every word that has a correction.

    ``words`` holds distinct ``by..., word``; ``terms`` holds ``by..., term, df``. Known words get no row.
    A correction has a letter or digit and is fewer edits away than the word is long. The closest term
    wins, then the one in most documents, then the first in binary order.
    """
    unknown = words.join(terms.select(*by, F.col("term").alias("word")), [*by, "word"], "left_anti")
    readable = terms.where(F.col("term").rlike(r"[\p{L}\p{Nd}]"))
    met = _pieces_of_words(unknown.select(*by, "word")).join(
        _pieces_of_terms(readable.select(*by, "term", "df")), [*by, "_length", "_piece", "_text"])
    distance = F.levenshtein("word", "term", MOST_EDITS).cast("long")
    near = met.withColumn("distance", distance).where("distance >= 0 and distance < length(word)")
    best = near.groupBy(*by, "word").agg(F.min(F.struct("distance", (-F.col("df")).alias("_rare"), "term")).alias("_best"))
    return best.select(*by, "word", F.col("_best.term").alias("suggestion"), "_best.distance",
                       (-F.col("_best._rare")).alias("df"))
