"""Corpus folders described by a listing log.

A listing log has one row per observed version of a file: ``corpus_id, path, file_name,
content, size_bytes, change_kind, modified_at, version_id``. A path's current state is its
version with the latest ``modified_at`` (ties: largest ``version_id``), whatever order the rows
were listed in; a delete ends the path. Hidden and marker files (names starting with '.' or
'_') are never part of a corpus. The kept files of a corpus are its documents' sources: files
sharing a base name form one document whose id is that name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Change kinds a listing may carry.
CHANGE_KINDS = ("add", "modify", "delete")
# A file whose name starts with one of these is hidden or a job marker, never a document.
HIDDEN_PREFIXES = (".", "_")


def is_hidden(file_name: Column) -> Column:
    return F.substring(file_name, 1, 1).isin(*HIDDEN_PREFIXES)


def latest_versions(listing: DataFrame) -> DataFrame:
    """One row per path: its latest version by modified_at, then version_id.

    Repeated listing rows are identical, so whichever copy wins is the same row. The filter on
    the row number lets Spark keep only each path's best row before the shuffle.
    """
    order = Window.partitionBy("path").orderBy(F.col("modified_at").desc(), F.col("version_id").desc())
    return (listing.withColumn("_version_rank", F.row_number().over(order))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def kept_files(listing: DataFrame) -> DataFrame:
    """Current, visible files: the latest version of each path unless deleted or hidden.

    A path's name never changes, so hidden files are dropped before versions, and their texts, are shuffled.
    """
    return latest_versions(listing.where(~is_hidden(F.col("file_name")))).where(F.col("change_kind") != "delete")


def unknown_change_kinds(listing: DataFrame) -> DataFrame:
    """Listing rows whose change_kind is not one of CHANGE_KINDS (flagged for operators)."""
    return listing.where(~F.col("change_kind").isin(*CHANGE_KINDS) | F.col("change_kind").isNull())


def snapshot(listing: DataFrame) -> DataFrame:
    """Current state of every corpus folder: one row per kept path.

    ``content_missing`` marks files that could not be read; they stay as empty documents.
    """
    slim = listing.select("corpus_id", "path", "file_name", "version_id", "size_bytes",
                          "modified_at", "change_kind", F.col("content").isNull().alias("content_missing"))
    return kept_files(slim).select("corpus_id", "path", "file_name", "version_id", "size_bytes",
                                   "modified_at", "content_missing")


def excluded_files(listing: DataFrame) -> DataFrame:
    """Listed paths the index skips or reads as empty, with the first reason that applies.

    deleted, hidden, unreadable (null content; still counted as an empty document) or empty.
    """
    slim = listing.select("corpus_id", "path", "file_name", "version_id", "modified_at", "change_kind",
                          F.col("content").isNull().alias("_missing"),
                          (F.col("content") == "").alias("_empty"))
    latest = latest_versions(slim)
    reason = (F.when(F.col("change_kind") == "delete", F.lit("deleted"))
              .when(is_hidden(F.col("file_name")), F.lit("hidden"))
              .when(F.col("_missing"), F.lit("unreadable"))
              .when(F.col("_empty"), F.lit("empty")))
    return (latest.select("corpus_id", "path", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def corpus_documents_of(files: DataFrame) -> DataFrame:
    """Document ids of kept files: (corpus_id, doc_id), one per base name."""
    return files.select("corpus_id", F.col("file_name").alias("doc_id")).distinct()


def duplicate_names(files: DataFrame) -> DataFrame:
    """Base names shared by two or more kept paths of a corpus (merged into one document)."""
    return (files.groupBy("corpus_id", "file_name")
            .agg(F.count("*").alias("n_paths"),
                 F.sum(F.coalesce(F.col("size_bytes"), F.lit(0))).cast("long").alias("total_bytes"))
            .where(F.col("n_paths") >= 2))
