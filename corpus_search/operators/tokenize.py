"""Documents to lines and lines to tokens.

A corpus is any DataFrame with key columns and a text column; a document may span several rows
(files sharing a base name, turns of one conversation). No token crosses a row or a line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_search.functions.text import line_array, text_token_array, token_array


def lines(corpus: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """One row per line: ``keys..., line_no, line``; line_no counts from 1 within a row."""
    return (corpus.select(*keys, F.posexplode(line_array(F.col(text))).alias("_pos", "line"))
            .select(*keys, (F.col("_pos") + 1).cast("long").alias("line_no"), "line"))


def line_tokens(line_rows: DataFrame, keys: Sequence[str], line: str = "line") -> DataFrame:
    """One row per token occurrence with its place: ``keys..., token_no, term``."""
    return (line_rows.select(*keys, F.posexplode(token_array(F.col(line))).alias("_pos", "term"))
            .select(*keys, (F.col("_pos") + 1).cast("long").alias("token_no"), "term"))


def tokens(corpus: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """One row per token occurrence, ``keys..., term``, straight from the text.

    The whole text is cut in one pass with a line-aware pattern (the same tokens as cutting
    each line separately), which saves building and exploding the lines.
    """
    return corpus.select(*keys, F.explode(text_token_array(F.col(text))).alias("term"))


def spread(frame: DataFrame, per_core: int = 4) -> DataFrame:
    """Spread a scanned table over more tasks before tokenizing, only when it has too few.

    A small table stored as one row group arrives as one or two partitions, and a few very long
    documents then hold up a single task. Inputs with two partitions a core or more are left alone;
    others are shuffled once. The rows are the same either way.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() >= 2 * cores:
        return frame
    return frame.repartition(per_core * cores)
