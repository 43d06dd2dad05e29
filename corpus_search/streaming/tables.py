"""Keyed tables kept current by micro-batches, each of which writes only the rows it changes.

``changes/batch_id=<n>/`` holds the rows of one batch; written again after a restart, they replace themselves.
The newest row of a key counts. ``snapshots/<n>/`` may hold all rows up to batch ``n``, so that reading does not
slow down with the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_search.sources import storage


def write_changes(batch: DataFrame, root: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")


def _latest_snapshot(spark: SparkSession, root: str) -> int | None:
    complete = [name for name in storage.list_names(spark, f"{root}/snapshots")
                if storage.exists(spark, f"{root}/snapshots/{name}/_SUCCESS")]
    return max(map(int, complete), default=None)


def read_keyed_table(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key."""
    rows = spark.read.parquet(f"{root}/changes").withColumn("batch_id", F.col("batch_id").cast("long"))
    snapshot = _latest_snapshot(spark, root)
    if snapshot is not None:
        old = spark.read.parquet(f"{root}/snapshots/{snapshot}").withColumn("batch_id", F.lit(snapshot).cast("long"))
        rows = rows.where(F.col("batch_id") > snapshot).unionByName(old)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_newest"))
    return newest.select(*keys, "_newest.*")


def take_snapshot(spark: SparkSession, root: str, keys: Sequence[str]) -> int:
    """Store the table as it is after its last batch; returns that batch's number. Run it between batches."""
    last = max(int(name.partition("=")[2]) for name in storage.list_names(spark, f"{root}/changes") if name.startswith("batch_id="))
    if last != _latest_snapshot(spark, root):
        read_keyed_table(spark, root, keys).write.mode("overwrite").parquet(f"{root}/snapshots/{last}")
    return last
