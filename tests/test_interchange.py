"""Import and export jobs: DuckDB agreement, text layout, refusal to overwrite, round trips."""

from __future__ import annotations

import os

import pytest
from corpus_search.plans import cli, export_jobs


def test_unknown_change_kinds_are_reported(spark):
    from corpus_search.sources import listing
    rows = spark.createDataFrame([(1, "add"), (2, "rename"), (3, "delete")], "version_id long, change_kind string")
    assert [r.version_id for r in listing.unknown_change_kinds(rows).collect()] == [2]


def test_search_and_rank_uses_the_index_it_stores(spark, small_tables, scratch):
    built, stored = os.path.join(scratch, "built"), os.path.join(scratch, "stored")
    export_jobs.write_search(spark, small_tables, built)
    cli.search_and_rank(spark, small_tables, "the license", stored)
    for part in ("scores", "ranking"):
        texts = [sorted((r.corpus_id, r.value.split("\t")[0]) for r in spark.read.text(f"{out}/{part}").collect()) for out in (built, stored)]
        assert texts[0] == texts[1] and texts[0]
