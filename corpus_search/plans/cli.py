"""Command line: count words, build an index, search it and rank the results.

    python -m corpus_search.plans.cli count-words INPUT... --out DIR
    python -m corpus_search.plans.cli term-frequency INPUT... --out DIR
    python -m corpus_search.plans.cli build-index INPUT... --tf-out DIR --out DIR [--parquet-out DIR]
    python -m corpus_search.plans.cli build-tables-index --tables DIR --out ROOT
    python -m corpus_search.plans.cli search --index DIR --query "WORDS" --out DIR
    python -m corpus_search.plans.cli rank --scores DIR --out DIR
    python -m corpus_search.plans.cli search-and-rank --tables DIR --query "WORDS" --out DIR

INPUT is a folder, glob or file of text files (one document per base name). Text outputs use
``term#####doc<TAB>value`` and ``doc<TAB>score`` lines and refuse an existing destination.
Any failed stage raises, so the process exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from corpus_search.operators import search as search_ops
from corpus_search.operators.rank import rank
from corpus_search.plans import export_jobs, file_jobs, index_store, listing_jobs
from corpus_search.session import build_session
from corpus_search.sources import storage
from corpus_search.sources import text_export as te
from corpus_search.sources import text_import as ti
from corpus_search.sources.tables import read_table


def _posting_export(frame, value, out):
    te.write_lines(te.posting_lines(frame, value, by=()), out, by=())


def count_words(spark, inputs, out):
    _posting_export(file_jobs.file_term_counts(spark, inputs), "cnt", out)


def term_frequency(spark, inputs, out):
    _posting_export(file_jobs.file_term_frequencies(spark, inputs), "tf", out)


def build_index(spark, inputs, tf_out, out, parquet_out=None, n_docs=None):
    """Store term frequencies, then the weighted index (as text, and as sorted Parquet if asked)."""
    frequencies = storage.store_stage(file_jobs.file_term_frequencies(spark, inputs), "term-frequencies")
    _posting_export(frequencies, "tf", tf_out)
    index = file_jobs.file_index(spark, inputs, n_docs, frequencies)
    _posting_export(index, "tfidf", out)
    if parquet_out:
        index_store.store_index(index.withColumn("corpus_id", F.lit(0).cast("long")), parquet_out)


def build_tables_index(spark, tables, out):
    """Index every corpus of a listing table in two stored, resumable stages."""
    texts = listing_jobs.corpus_texts(read_table(spark, tables, "corpus_files"))
    index_store.rebuild_index(texts, read_table(spark, tables, "corpora"), out)


def _read_index(spark, path):
    if index_store.current_version(spark, path):
        return index_store.read_current(spark, path)
    if not any(name.endswith(".txt") for name in storage.list_names(spark, path)):
        return spark.read.parquet(path)
    lines = ti.read_text_lines(spark, path)
    rejects = ti.posting_rejects(lines).count()
    if rejects:
        print(f"ignored {rejects} index lines that are not postings; a Parquet index keeps all terms", file=sys.stderr)
    return ti.parsed_postings(lines, value="tfidf").select("term", "doc_id", "tfidf")


def search(spark, index_path, query, out):
    index = _read_index(spark, index_path)
    by = ["corpus_id"] if "corpus_id" in index.columns else []
    scores = search_ops.search(index, query, "doc_id", by)
    te.write_lines(te.score_lines(scores, by=by), out, by=by)


def rank_scores(spark, scores_path, out):
    lines = ti.read_text_lines(spark, scores_path)
    rejects = ti.score_rejects(lines)
    if not rejects.isEmpty():
        print(f"ignored {rejects.count()} malformed score lines", file=sys.stderr)
    scores = ti.import_scores(lines).select("doc_id", "score", "file_path", "line_order")
    ranked = rank(scores, "doc_id", tie_breakers=("file_path", "line_order"), name="line_no")
    te.write_lines(ranked.withColumn("line", F.concat("doc_id", F.lit("\t"), F.col("score").cast("string"))),
                   out, by=())


def search_and_rank(spark, tables, query, out):
    """Index every corpus (stored under ``out/index``), then write scores and the ranking."""
    build_tables_index(spark, tables, f"{out}/index")
    export_jobs.write_search(spark, tables, out, query, index_store.read_current(spark, f"{out}/index"))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="corpus-search")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("count-words", "term-frequency"):
        p = sub.add_parser(name)
        p.add_argument("inputs", nargs="+")
        p.add_argument("--out", required=True)
    p = sub.add_parser("build-index")
    p.add_argument("inputs", nargs="+")
    p.add_argument("--tf-out", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--parquet-out")
    p.add_argument("--n-docs", type=int)
    p = sub.add_parser("build-tables-index")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("search")
    p.add_argument("--index", required=True)
    p.add_argument("--query", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("rank")
    p.add_argument("--scores", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("search-and-rank")
    p.add_argument("--tables", required=True)
    p.add_argument("--query", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "count-words":
        count_words(spark, args.inputs, args.out)
    elif args.command == "term-frequency":
        term_frequency(spark, args.inputs, args.out)
    elif args.command == "build-index":
        build_index(spark, args.inputs, args.tf_out, args.out, args.parquet_out, args.n_docs)
    elif args.command == "build-tables-index":
        build_tables_index(spark, args.tables, args.out)
    elif args.command == "search":
        search(spark, args.index, args.query, args.out)
    elif args.command == "rank":
        rank_scores(spark, args.scores, args.out)
    elif args.command == "search-and-rank":
        search_and_rank(spark, args.tables, args.query, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
