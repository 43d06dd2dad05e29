"""Streaming jobs on small made-up file streams: order independence, dedup and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from corpus_search.streaming import imports
from corpus_search.streaming.tables import read_keyed_table, take_snapshot

LINE_SCHEMA = "line_id long, export_id long, file_path string, line_no long, line string"
REQUEST_SCHEMA = "request_id long, corpus_id long, query_text string, sent_at timestamp, received_at timestamp"


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.processAllAvailable()
    query.stop()


def test_tf_import_keeps_the_later_line_whatever_arrives_first(spark, scratch):
    source = os.path.join(scratch, "lines")
    # Made-up export lines: the later line of the posting (part-1, line 5) lands first.
    land(spark, [(1, 7, "run/part-1", 5, "a#####d.txt\t2.0"), (2, 7, "run/part-1", 6, "junk")], LINE_SCHEMA, source)
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    root, quarantine, checkpoint = (os.path.join(scratch, n) for n in ("table", "quarantine", "ckpt"))
    run(imports.start_tf_import(stream, root, checkpoint))
    run(imports.start_tf_quarantine(stream, quarantine, f"{checkpoint}-bad"))
    take_snapshot(spark, root, imports.KEYS)
    land(spark, [(3, 7, "run/part-0", 9, "a#####d.txt\t1.0"), (4, 7, "run/part-1", 7, "b#####d.txt\t1.0")],
         LINE_SCHEMA, source)
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    run(imports.start_tf_import(stream, root, checkpoint))
    run(imports.start_tf_quarantine(stream, quarantine, f"{checkpoint}-bad"))
    table = {(r.term, r.doc_id): (r.tf, r.line_id) for r in read_keyed_table(spark, root, imports.KEYS).collect()}
    assert table == {("a", "d.txt"): (2.0, 1), ("b", "d.txt"): (1.0, 4)}
    assert [r.line_id for r in spark.read.parquet(quarantine).collect()] == [2]
