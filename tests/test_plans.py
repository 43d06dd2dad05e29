"""Plan shape: one tokenizer pass, no Python evaluation, results independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_search.operators import weights
from corpus_search.operators.numbering import number_rows
from corpus_search.plans import listing_jobs, table_jobs


def final_plan(frame) -> str:
    execution = frame._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    text = execution.executedPlan().toString()
    if "== Final Plan ==" in text:
        text = text.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    return text


def test_index_tokenizes_once_and_runs_no_python(spark, small_tables):
    for frame in (listing_jobs.tfidf_of_corpora(spark, small_tables), table_jobs.documents_index(spark, small_tables)):
        plan = final_plan(frame)
        assert plan.count("regexp_extract_all") == 1, plan
        assert "ReusedExchange" in plan
        assert "EvalPython" not in plan


def test_index_does_not_depend_on_partitioning(spark, small_tables):
    original = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = listing_jobs.tfidf_of_corpora(spark, small_tables).select(
                "corpus_id", "term", "doc_id", F.round("tfidf", 9).alias("w")).collect()
            results.append(sorted(tuple(r) for r in rows))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)


def test_a_term_in_every_document_is_split_in_the_index_join(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tokens = spark.range(0, 60000, 1, 8).select(F.col("id").alias("doc_id"), F.explode(
            F.array(F.lit("the"), F.concat(F.lit("w"), F.col("id") % 500))).alias("term"))
        index = weights.tfidf_index(tokens, tokens.select("doc_id"))
        assert "skew=true" in final_plan(index)
        assert index.where("term = 'the'").count() == 60000
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_numbered_rows_are_not_shuffled_by_group(spark):
    rows = spark.createDataFrame([(i % 3 or None, i) for i in range(100)], "corpus_id long, doc_id long")
    numbered = number_rows(rows, ["corpus_id"], [F.col("doc_id").asc()])
    assert "hashpartitioning" not in final_plan(numbered)
    got = {(r.corpus_id, r.position, r.doc_id) for r in numbered.collect()}
    assert got == {(i % 3 or None, i // 3 + 1, i) for i in range(100)}
