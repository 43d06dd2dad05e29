"""Consecutive row numbers within groups, without sending a group to one task.

``row_number()`` over a window sends every row of a group to a single task, which stalls when
one group (a large corpus, a long search run) holds a big share of the data. Here the rows are
range-sorted across all partitions instead. A small table tells how many rows of a group lie in
earlier partitions; with it, a row's index inside its partition gives its number in the group.

Numbering is a barrier: the sorted rows are written once to the shared checkpoint folder when
the function is called. The small table is stored too: Spark then knows its size and broadcasts it
unless there are very many groups, so the sorted rows aren't shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_search.sources.storage import store_stage


def number_rows(frame: DataFrame, by: Sequence[str], order: Sequence[Column],
                name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``by`` group following ``order``.

    ``by`` plus ``order`` must identify each row, so that the order is total and every
    recomputation numbers the rows the same way. The sorted rows, tagged with their partition
    and place, are written once as a Parquet table under the shared checkpoint folder before
    they are read twice (for partition sizes and for the numbers): range boundaries come from
    sampling, so two separate evaluations could cut the partitions differently.
    """
    spark = frame.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sort_keys = [F.col(c).asc() for c in by] + list(order)
    placed = (frame.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row_id", F.monotonically_increasing_id()))
    # monotonically_increasing_id holds the partition index in its upper 31 bits.
    placed = placed.withColumn("_local", F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33))
    placed = store_stage(placed.drop("_row_id"), "numbering")
    groups = {c: f"_group_{i}" for i, c in enumerate(by)}
    pieces = placed.groupBy(F.col("_part").alias("_piece"), *[F.col(c).alias(g) for c, g in groups.items()]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*groups.values()).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = store_stage(pieces.select("_piece", *groups.values(), (
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")), "numbering")
    same = F.col("_part") == F.col("_piece")
    for column, group in groups.items():
        same &= F.col(column).eqNullSafe(F.col(group))
    numbered = placed.join(shifts, same).withColumn(name, F.col("_local") + F.col("_shift") + 1)
    return numbered.drop("_part", "_local", "_piece", "_shift", *groups.values())
