"""An index that takes in newly listed files by rewriting only the buckets they belong to.

Weights change with every document, since N and df do, but the counts of a file change only with the file. So
the store holds counts, and weights are applied when the index is read. Layout under a root folder:

``files/<version>/bucket=<b>/``
    the latest version of every path ever seen in bucket ``b``, deleted ones included
``counts/<version>/bucket=<b>/``
    the term counts of each kept path, sorted by corpus and term so that lookups skip most of them
``manifests/<version>``
    which version of each bucket is current; written last, so readers see a merge as a whole or not at all

Paths are dealt over the buckets by hash, so files that share a name, and form one document, don't crowd one.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_search.operators import tokenize as tok
from corpus_search.operators import weights as w
from corpus_search.plans.index_store import version_name
from corpus_search.sources import listing as lst
from corpus_search.sources import storage

BY = ("corpus_id",)
DOC = "doc_id"
BUCKETS = 64
FILES = "corpus_id long, path string, file_name string, version_id long, modified_at timestamp, change_kind string"
COUNTS = "corpus_id long, term string, doc_id string, path string, cnt long"


def current_manifest(spark: SparkSession, root: str) -> dict | None:
    """``version``, ``buckets`` (how many), and for ``files`` and ``counts`` the current version of each bucket."""
    names = storage.list_names(spark, f"{root}/manifests")
    return json.loads(storage.read_marker(spark, f"{root}/manifests/{names[-1]}")) if names else None


def _read(spark: SparkSession, root: str, table: str, schema: str, manifest: dict | None, buckets: Iterable[int] | None = None) -> DataFrame:
    versions = manifest[table] if manifest else {}
    wanted = versions if buckets is None else [str(b) for b in buckets if str(b) in versions]
    folders = [f"{root}/{table}/{versions[b]}/bucket={b}" for b in wanted]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _write(frame: DataFrame, root: str, table: str, version: str, *order: str) -> set[str]:
    """Write one folder for each bucket with rows; returns the numbers of these buckets."""
    spark = frame.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (frame.repartitionByRange(partitions, "bucket", *order).sortWithinPartitions("bucket", *order)
     .write.option("compression", "zstd").partitionBy("bucket").parquet(f"{root}/{table}/{version}"))
    return {name.partition("=")[2] for name in storage.list_names(spark, f"{root}/{table}/{version}") if name.startswith("bucket=")}


def merge_listing(listing_rows: DataFrame, root: str, buckets: int = BUCKETS) -> str | None:
    """Take newly listed rows into the index; returns the version that is current afterwards.

    Only paths whose latest version changes are tokenized, and only their buckets are rewritten. Rows older than
    what is stored change nothing, so merging the same rows again leaves everything as it is. ``buckets`` counts
    for a new index only. One merge may run at a time.
    """
    spark = listing_rows.sparkSession
    manifest = current_manifest(spark, root)
    buckets = manifest["buckets"] if manifest else buckets
    bucket = F.pmod(F.xxhash64("path"), F.lit(buckets)).cast("int").alias("bucket")
    columns = ["corpus_id", "path", "file_name", "version_id", "modified_at", "change_kind"]
    incoming = lst.latest_versions(listing_rows.select(*columns, "content")).select("*", bucket)
    listed = storage.store_stage(incoming.drop("content"), "listed-files")
    met = [row.bucket for row in listed.select("bucket").distinct().collect()]
    stored = _read(spark, root, "files", FILES, manifest, met)
    old = stored.select("path", F.struct("modified_at", "version_id").alias("_old"))
    newer = F.col("_old").isNull() | (F.struct("modified_at", "version_id") > F.col("_old"))
    changed = storage.store_stage(listed.join(old, "path", "left").where(newer).drop("_old"), "changed-files")
    touched = [row.bucket for row in changed.select("bucket").distinct().collect()]
    if not touched:
        return manifest["version"] if manifest else None

    def unchanged(table: str, schema: str) -> DataFrame:
        return _read(spark, root, table, schema, manifest, touched).join(changed.select("path"), "path", "left_anti").select("*", bucket)

    version = version_name()
    files = unchanged("files", FILES).unionByName(changed)
    # Texts are shuffled by path to find the latest ones, and are counted where that brings them.
    kept = incoming.join(old, "path", "left").where(newer & (F.col("change_kind") != "delete") & ~lst.is_hidden(F.col("file_name")))
    texts = kept.select(*BY, "path", F.col("file_name").alias(DOC), "content")
    counted = storage.store_stage(w.term_counts(tok.tokens(texts, [*BY, "path", DOC], "content"), DOC, [*BY, "path"]), "changed-counts").select("*", bucket)
    written = {"files": _write(files, root, "files", version, "path"),
               "counts": _write(unchanged("counts", COUNTS).unionByName(counted), root, "counts", version, *BY, "term", DOC, "path")}
    new = {"version": version, "buckets": buckets}
    for table, filled in written.items():
        rest = {b: v for b, v in (manifest or {}).get(table, {}).items() if int(b) not in touched}
        new[table] = {**rest, **{b: version for b in filled}}
    storage.write_marker(spark, f"{root}/manifests/{version}", json.dumps(new))
    return version


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """``corpus_id, term, doc_id, cnt`` of all documents; files that share a name are added up."""
    counts = _read(spark, root, "counts", COUNTS, current_manifest(spark, root))
    return counts.groupBy(*BY, "term", DOC).agg(F.sum("cnt").alias("cnt"))


def read_index(spark: SparkSession, root: str, corpora: DataFrame | None) -> DataFrame:
    """``corpus_id, term, doc_id, tfidf`` as of the last merge. Filters on the term reach the stored counts."""
    files = _read(spark, root, "files", FILES, current_manifest(spark, root))
    documents = files.where((F.col("change_kind") != "delete") & ~lst.is_hidden(F.col("file_name"))).select(*BY, F.col("file_name").alias(DOC))
    counts = read_counts(spark, root)
    return w.weigh_counts(counts, w.document_frequency(counts, BY), w.corpus_size(documents, DOC, BY, corpora), DOC, BY)
