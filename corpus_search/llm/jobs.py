"""Jobs of (spark, tables_folder) that run the operators of this package over stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_search.llm import (
    byte_pairs, collocations, fuzzy_lines, license_scans, packing, quality_rules, repeated_passages, secret_scans,
    simhash, spherical_caps, url_filters, vector_codes,
)
from corpus_search.sources.storage import store_stage
from corpus_search.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

# Which hosts and paths of the crawl are wanted whatever their words.
CRAWL_RULES = (
    url_filters.Rule("block", "net/"),
    url_filters.Rule("allow", "example.net/en/"),
    url_filters.Rule("block", "example.com/de/"),
    url_filters.Rule("allow", "org/fr/"),
)


def tokenizer(spark: SparkSession, folder: str | None = None) -> byte_pairs.Ranks:
    """The byte-pair ranks in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return byte_pairs.read_ranks(spark, f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{RANK_FILE}")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into training sequences by their length in tokens."""
    return pack_texts(spark, read_table(spark, tables, "documents"))


def pack_texts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    length = byte_pairs.count_tokens(F.col("text"), tokenizer(spark))
    return packing.pack_documents(documents, length)


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filters.judge_urls(read_table(spark, tables, "pages"), CRAWL_RULES)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document, decode it again, and digest both: equal digests elsewhere show that
    another tokenizer run gave the same ids and that no byte was lost."""
    digests = byte_pairs.round_trip_digests(F.col("text"), tokenizer(spark))
    return (read_table(spark, tables, "documents").select("doc_id", digests.alias("d"))
            .select("doc_id", "d.n_tokens", F.col("d.ids").alias("ids_sha256"), F.col("d.decoded").alias("decoded_sha256")))


def judged_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of every document with the verdict of the quality rules."""
    documents = read_table(spark, tables, "documents")
    measured = store_stage(documents.select("doc_id", "lang", "source", quality_rules.measure(F.col("text")).alias("m"))
                           .select("doc_id", "lang", "source", "m.*"), "quality")
    return quality_rules.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the fixed formats and all spans."""
    documents = read_table(spark, tables, "documents")
    model = secret_scans.train(secret_scans.labelled_samples(documents))
    found = documents.select("doc_id", secret_scans.find_secrets(F.col("text"), model).alias("found"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                        number("hex").alias("n_hex"),
                        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    return spherical_caps.near_vectors(read_table(spark, tables, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that others hold already."""
    found = fuzzy_lines.drop_repeated_lines(read_table(spark, tables, "documents"))
    return found.select("doc_id", "text", "n_removed_lines")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in all documents."""
    return license_scans.scan_licenses(read_table(spark, tables, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is removed from every document as repeated elsewhere, and a digest of what is left."""
    found = repeated_passages.remove_repeats(read_table(spark, tables, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda sum_, r: sum_ + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(collocations.phrase_counts(read_table(spark, tables, "documents")))


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """A four-byte code for every embedding, with what it loses."""
    return vector_codes.compress(read_table(spark, tables, "embeddings"))
