"""Keeping the index of every corpus current while directory listings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from corpus_search.plans import live_index


def start_corpus_index(stream: DataFrame, root: str, checkpoint_dir: str) -> StreamingQuery:
    """Merge each micro-batch of listing rows into the stored index (see live_index.merge_listing).

    A newer version of a path wins by modified_at whatever order rows arrive in, and merging a
    replayed batch again changes nothing, so restarts neither lose nor double rows.
    """
    return (stream.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: live_index.merge_listing(batch, root))
            .option("checkpointLocation", checkpoint_dir).start())
