"""Quality rules: simple limits on word counts and repetition, then outliers among all statistics.

For each language and source, the minimum covariance determinant describes the bulk of the
documents: the mean and covariance of that three quarters of them which lie closest together.
It is found by concentration steps over all rows: measure every document's distance under the
present estimate, re-estimate from the closest three quarters, and go on while the determinant
falls. Documents far from their bulk by Mahalanobis distance are rejected. Steps only aggregate
sums, so a source that holds most documents costs no more than many small ones.

Sources with few documents of a language share one estimate, then languages do; where even all
of these together are few, only the simple limits apply. Null texts count as empty.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_search.sources.storage import store_stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
BULK = 0.75
FEWEST_FOR_ESTIMATE = 200
# Squared distance, in units of the bulk's median squared distance, from which a document is an outlier.
# Statistics of clean text have heavy tails, so the limit is far beyond that of normal ones.
FAR = 25.0
# Smallest standard deviation of each transformed statistic: differences below it mean nothing.
FLOOR = (0.05, 0.05, 0.05, 0.05)
P = len(FLOOR)

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_capitals long, n_stutters long")
_SPACE = " \t\n\r\x0b\x0c"


def text_statistics(text: str) -> tuple[int, ...]:
    """The values of STATISTICS for one text. Words are runs of anything but ASCII white space."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    spread = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(spread)) < len(spread):
        seen, twice = set(), set()
        for window in spread:
            (twice if window in seen else seen).add(window)
        covered = 0
        for at, window in enumerate(spread):
            if window in twice:
                repeated += at + 5 - max(at, covered)
                covered = at + 5
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return (len(words), len(text) - sum(map(text.count, _SPACE)), len(data) - len(data.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated,
            len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            sum(map(eq, words, words[1:])))


def measure(text: Column) -> Column:
    """A struct of STATISTICS for a text column."""
    names = [part.split()[0] for part in STATISTICS.split(", ")]

    @F.arrow_udf(returnType=STATISTICS)
    def measured(texts: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(t.as_py() or "") for t in texts], np.int64).reshape(-1, len(names))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names)

    return measured(text)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _vector() -> list[Column]:
    """Transformed statistics. Each is drawn towards a usual value as if by 100 more words, since
    rates over few words vary by chance."""
    words, letters = F.col("n_words") + 100, F.col("word_chars") + 500
    return [F.log((F.col("word_chars") + 500) / words), F.sqrt(F.col("n_symbols") / letters),
            F.sqrt(F.col("n_capitals") / letters), F.sqrt(F.col("n_stutters") / words)]


def _distance(centre: str = "centre", inverse: str = "inverse") -> Column:
    off = [F.col("x")[i] - F.col(centre)[i] for i in range(P)]
    return sum((F.col(inverse)[i * P + j] * off[i] * off[j] for i in range(P) for j in range(P)), F.lit(0.0))


def _estimates(sums: DataFrame) -> DataFrame:
    """``part, centre, inverse, log_det`` from each part's count, sums and sums of products."""

    def solved(batches):
        for batch in batches:
            n = np.array(batch["n"].to_pylist(), float)
            s = np.array(batch["s"].to_pylist(), float).reshape(-1, P)
            q = np.array(batch["q"].to_pylist(), float).reshape(-1, P, P)
            centre = s / n[:, None]
            spread = q / n[:, None, None] - centre[:, :, None] * centre[:, None, :] + np.diag(np.square(FLOOR))
            yield pa.record_batch({"part": batch["part"], "centre": pa.array(centre.tolist(), pa.list_(pa.float64())),
                                   "inverse": pa.array(np.linalg.inv(spread).reshape(-1, P * P).tolist(), pa.list_(pa.float64())),
                                   "log_det": pa.array(np.linalg.slogdet(spread)[1])})

    return sums.mapInArrow(solved, "part string, centre array<double>, inverse array<double>, log_det double")


def _sums(rows: DataFrame) -> DataFrame:
    x = [F.col("x")[i] for i in range(P)]
    return rows.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(v) for v in x]).alias("s"),
        F.array(*[F.sum(x[min(i, j)] * x[max(i, j)]) for i in range(P) for j in range(P)]).alias("q"))


def bulk_estimates(vectors: DataFrame) -> DataFrame:
    """Concentration steps from the medians of each ``part`` of ``part, x`` to a determinant that
    no longer falls: ``part, centre, inverse, log_det, typical`` (median squared distance)."""
    def quantile(value: Column, share: float) -> Column:
        return F.percentile_approx(value, share, 10000)

    medians = store_stage(vectors.groupBy("part").agg(F.array(*[quantile(F.col("x")[i], 0.5) for i in range(P)]).alias("centre")),
                          "quality")
    scale = vectors.join(medians, "part").groupBy("part").agg(
        F.first("centre").alias("centre"),
        F.array(*[F.greatest(1.5 * quantile(F.abs(F.col("x")[i] - F.col("centre")[i]), 0.5), F.lit(FLOOR[i]))
                  for i in range(P)]).alias("scale"))
    cells = [1 / (F.col("scale")[i] * F.col("scale")[i]) if i == j else F.lit(0.0) for i in range(P) for j in range(P)]
    now = store_stage(scale.select("part", "centre", F.array(*cells).alias("inverse"),
                                   F.lit(float("inf")).alias("log_det")), "quality")
    while True:
        measured = vectors.join(now, "part").select("part", "x", _distance().alias("d"))
        reach = store_stage(measured.groupBy("part").agg(quantile(F.col("d"), BULK).alias("reach"),
                                                         quantile(F.col("d"), 0.5).alias("typical")), "quality")
        closer = store_stage(_estimates(_sums(measured.join(reach, "part").where("d <= reach"))), "quality")
        falls = closer.join(now.select("part", F.col("log_det").alias("before")), "part").where("log_det < before - 0.001")
        if falls.isEmpty():
            return now.join(reach, "part")
        now = closer


def judge(statistics: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows that hold the columns of STATISTICS.

    ``distance`` is null where too few documents allow no estimate. The rows must be stored or
    cheap to read again, as each concentration step reads them.
    """
    passing = statistics.where(~base_failed())
    language, place = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source))
    sized = (passing.groupBy(language.alias("_language"), place.alias("_place")).agg(F.count(F.lit(1)).alias("_n")))
    pooled = sized.withColumn("_part", F.when(F.col("_n") >= FEWEST_FOR_ESTIMATE, F.to_json(F.array("_language", "_place")))
                              .otherwise(F.to_json(F.array("_language"))))
    by_part = pooled.groupBy("_part").agg(F.sum("_n").alias("_in_part"))
    parts = store_stage(pooled.join(by_part, "_part").select(
        "_language", "_place", F.when(F.col("_in_part") >= FEWEST_FOR_ESTIMATE, F.col("_part")).otherwise("[]").alias("part")), "quality")
    placed = (statistics.withColumn("_language", language).withColumn("_place", place)
              .join(parts, ["_language", "_place"], "left").drop("_language", "_place"))
    vectors = placed.where(~base_failed()).select("part", F.array(*_vector()).alias("x"))
    counted = vectors.groupBy("part").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= FEWEST_FOR_ESTIMATE)
    vectors = store_stage(vectors.join(store_stage(counted.select("part"), "quality"), "part", "left_semi"), "quality")
    judged = (placed.withColumn("x", F.array(*_vector())).join(bulk_estimates(vectors), "part", "left")
              .withColumn("base_failed", base_failed()).withColumn("distance", _distance() / F.col("typical")))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FAR)
    return judged.withColumn("kept", kept).drop("part", "x", "centre", "inverse", "log_det", "reach", "typical")


def keep_good(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``documents`` that all rules keep, with their columns and whatever names these have."""
    measured = store_stage(documents.select(
        F.struct("*").alias("_row"), F.col(lang).alias("_lang"), F.col(source).alias("_source"),
        measure(F.col(text)).alias("_m")).select("_row", "_lang", "_source", "_m.*"), "quality")
    return judge(measured, "_lang", "_source").where("kept").select("_row.*")
