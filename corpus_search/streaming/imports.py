"""Streaming import of term-frequency export lines as new part files land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from corpus_search.sources import text_import as ti
from corpus_search.streaming.tables import write_changes

KEYS = ("export_id", "term", "doc_id")


def start_tf_import(stream: DataFrame, root: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep a table of postings current, keyed by ``KEYS`` (see :mod:`corpus_search.streaming.tables`).

    Spark's state store remembers the last line of every posting in (file, line number) order, whatever order
    lines arrive in. A batch writes only the postings whose last line it changes. Choose the RocksDB state
    store for exports that outgrow memory.
    """
    postings = ti.latest_postings(ti.parsed_postings(stream))
    return (postings.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_changes(batch, root, batch_id))
            .option("checkpointLocation", checkpoint_dir).start())


def start_tf_quarantine(stream: DataFrame, quarantine_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append every line that is no posting, with the reason, to a Parquet table exactly once."""
    return (ti.posting_rejects(stream).writeStream.format("parquet").outputMode("append")
            .option("path", quarantine_dir).option("checkpointLocation", checkpoint_dir).start())
