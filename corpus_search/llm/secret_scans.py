"""Secret scans: fixed formats of credentials, and random-looking strings found by two Markov models.

One model learns which character follows which in random strings, the other in ordinary words and
identifiers; both are trained on labelled samples. A long run of credential characters counts as
a secret where the logarithm of the ratio of its two likelihoods, per character, exceeds a limit.
Runs that a fixed format has already reported are not reported twice.

Spans are in code points, their end exclusive. Null and empty texts have none. A text of any
length is scanned whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_WORDS = (b"passw", b"secret", b"token", b"api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WORD = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
# Logarithm of the likelihood ratio per character from which a run counts as random.
RANDOM_LIMIT = 1.0
# Documents whose words and credentials train the models: those with the smallest hashed ids.
TRAINING_DOCUMENTS = 4000

SPANS = "array<struct<kind:string,start:int,end:int>>"
_NUMBER = np.full(128, -1)
_NUMBER[[ord(c) for c in SYMBOLS]] = range(len(SYMBOLS))


def _numbers(run: str) -> np.ndarray:
    return _NUMBER[np.frombuffer(run.encode("ascii"), np.uint8)]


@dataclass(frozen=True)
class RandomnessModel:
    """``ratio[a][b]``: log-likelihood ratio (random against ordinary) of symbol b after a."""

    ratio: np.ndarray

    def score(self, run: str) -> float:
        at = _numbers(run)
        return float(self.ratio[at[:-1], at[1:]].mean()) if len(at) > 1 else 0.0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of credentials in fixed formats, in order."""
    found = []
    low = text.encode("utf-8", "replace").lower()
    if any(word in low for word in ASSIGNED_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(found)


def all_spans(text: str, model: RandomnessModel) -> list[tuple[int, int, int]]:
    found = fixed_spans(text)
    known = [(start, end) for start, _, end in found]
    more = [(m.start(), 3, m.end()) for m in RUN.finditer(text)
            if all(m.end() <= start or end <= m.start() for start, end in known) and model.score(m[0]) > RANDOM_LIMIT]
    return sorted(found + more)


def train(samples: DataFrame, text: str = "text", label: str = "is_random") -> RandomnessModel:
    """Fit both models to labelled strings (true: random, false: ordinary).

    Null texts and labels are ignored, as are characters that credentials don't use. Without
    samples of a label its model takes all symbols as equally likely.
    """
    size = len(SYMBOLS)

    def pairs(batches):
        for batch in batches:
            counts = np.zeros((2, size * size), np.int64)
            for run, is_random in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for part in WORD.findall(run):
                    at = _numbers(part)
                    np.add.at(counts[int(is_random)], at[:-1] * size + at[1:], 1)
            which, pair = counts.nonzero()
            yield pa.record_batch({"which": pa.array(which, pa.int32()), "pair": pa.array(pair, pa.int32()),
                                   "n": pa.array(counts[which, pair], pa.int64())})

    rows = (samples.select(text, label).where(F.col(text).isNotNull() & F.col(label).isNotNull())
            .mapInArrow(pairs, "which int, pair int, n long").groupBy("which", "pair").agg(F.sum("n").alias("n")))
    counts = np.zeros((2, size * size))
    for row in rows.collect():  # at most two counts for each pair of symbols
        counts[row.which, row.pair] = row.n
    # Pairs that samples lack are judged by how common the second symbol is: among ordinary strings
    # by its count, among random ones equally, as these use all symbols alike.
    counts = counts.reshape(2, size, size)
    common = (counts[0].sum(axis=0) + 0.5) / (counts[0].sum() + 0.5 * size)
    counts += np.array([5 * common, np.full(size, 20.0)])[:, None, :]
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return RandomnessModel(chance[1] - chance[0])


def labelled_samples(documents: DataFrame, doc: str = "doc_id", text: str = "text",
                     limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text, is_random`` from the ``limit`` documents with the smallest hashed ids: credentials
    in fixed formats are the random strings, what is left of the texts the ordinary ones."""
    chosen = documents.select(F.col(doc).alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(limit)

    @F.arrow_udf(returnType="array<struct<text:string,is_random:boolean>>")
    def labelled(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            at, found = 0, []
            for start, kind, end in fixed_spans(t or ""):
                secret = ASSIGNED.match(t, start)[2] if kind == 0 else t[start:end]
                found += [{"text": t[at:start], "is_random": False}, {"text": secret, "is_random": True}]
                at = max(at, end)
            rows.append([*found, {"text": (t or "")[at:], "is_random": False}])
        return pa.array(rows, pa.list_(pa.struct([("text", pa.string()), ("is_random", pa.bool_())])))

    texts = documents.select(F.col(doc).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    return texts.select(F.explode(labelled("_text")).alias("s")).select("s.*")


def find_secrets(text: Column, model: RandomnessModel) -> Column:
    """``array<struct<kind, start, end>>``: spans of secrets by start, then in the order of KINDS."""

    @F.arrow_udf(returnType=SPANS)
    def found(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in all_spans(t.as_py() or "", model)] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return found(text)


def redact(text: Column, model: RandomnessModel, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark`` (null stays null)."""

    @F.arrow_udf(returnType="string")
    def redacted(texts: pa.Array) -> pa.Array:
        rows = []
        for item in texts:
            t, parts, at = item.as_py(), [], 0
            for start, _, end in all_spans(t or "", model):
                if start >= at:
                    parts += [t[at:start], mark]
                at = max(at, end)
            rows.append("".join([*parts, t[at:]]) if parts else t)
        return pa.array(rows, pa.string())

    return redacted(text)
