"""Phrases whose words stand together more often than their parts suggest.

Every word of a text starts a suffix: the words from there to the end of its piece, up to the longest
phrase wanted. A three-way quicksort parts the suffixes of one route by their first word, those with an
equal first word by their second, and so on. The size of each equal part is the count of a phrase, and parts
that are too small are left unsorted. No phrase below the least count is ever held as a string.

Routes are ranges of suffixes in sorted order, cut by their leading words at a sample of the corpus. So a
common word, or a common pair, spreads over as many routes as it fills. Only the parts at the two ends of a
route can go on in the next one; these are always reported, and the counts of all routes are added up.

Texts: A-Z are lower-cased, pieces end at ``.,;:!?`` and line breaks, words lie between spaces and tabs. A
null or empty text has no words, and a null language counts as ``und``. Repeated rows count every time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpus_search.operators.numbering import number_rows
from corpus_search.sources.storage import store_stage

LONGEST = 3
LEAST = 10
# Suffixes that one task sorts at a time, about. The driver and each task hold the first suffix of every
# route, cut to EDGE_LETTERS a word: less than 0.0001 of the text.
PER_ROUTE = 1_000_000
SAMPLES_PER_ROUTE = 64
EDGE_LETTERS = 16
# Texts are cut into words this many bytes at a time; a longer text is cut on its own.
BYTES_AT_A_TIME = 1 << 23

PIECE_END = "."


def words_of(texts: pa.Array) -> pa.Array:
    """The words of all texts in order, with '.' (no word holds it) or '' where a piece or a text ends."""
    end, nothing = (pa.scalar(value, texts.type) for value in (PIECE_END, ""))
    closed = pc.binary_join_element_wise(pc.ascii_lower(texts), end, nothing)
    return pc.ascii_split_whitespace(pc.replace_substring_regex(closed, r"[.,;:!?\x0A-\x0D]+", " . ")).flatten()


def texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        texts = batch["text"].cast(pa.large_string())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // BYTES_AT_A_TIME
        starts = np.flatnonzero(np.diff(ends, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(ends)]):
            langs, part = batch["lang"].slice(start, stop - start), texts.slice(start, stop - start)
            for lang in pc.unique(langs):
                yield lang.as_py(), part.filter(pc.equal(langs, lang)).drop_null()


def suffixes(codes: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
    """One row for each word that is no end: its code and those of the words after it, -1 beyond the piece."""
    at = np.flatnonzero(~ends)
    found = np.full((len(at), longest), -1, np.int32)
    inside = np.ones(len(at), bool)
    for k in range(longest):
        following = np.minimum(at + k, len(codes) - 1)
        inside &= ~ends[following]
        found[inside, k] = codes[following[inside]]
    return found


def as_numbers(rows: np.ndarray, n_codes: int) -> np.ndarray:
    """A number for each row of codes such that numbers compare as the rows do."""
    number = rows[:, 0].astype(np.int64) + 1
    for k in range(1, rows.shape[1]):
        if int(number.max(initial=0)) * (n_codes + 1) >= 2**62:
            number = np.unique(number, return_inverse=True)[1]
        number = number * (n_codes + 1) + rows[:, k] + 1
    return number


def ranked(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order, and for each word its place there (null: -1)."""
    encoded = words.dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary)
    place = np.empty(len(order) + 1, np.int32)
    place[order.to_numpy()] = np.arange(len(order), dtype=np.int32)
    place[-1] = -1
    return encoded.dictionary.take(order), place[pc.fill_null(encoded.indices, -1).to_numpy(zero_copy_only=False)]


def routed_suffixes(lang: str, words: pa.Array, edges: list, longest: int) -> Iterator[dict]:
    """The distinct suffixes of these words with their counts, one row for each route they belong to."""
    known = pa.array([word for edge in edges for word in edge], pa.large_string())
    dictionary, codes = ranked(pa.concat_arrays([known, words]))
    edge_rows, codes = codes[:len(known)].reshape(-1, longest), codes[len(known):]
    ends = pc.is_in(words, pa.array(["", PIECE_END], pa.large_string())).to_numpy(zero_copy_only=False)
    rows = np.concatenate([edge_rows, suffixes(codes, ends, longest)])
    numbers = as_numbers(rows, len(dictionary))
    cuts, numbers = numbers[:len(edge_rows)], numbers[len(edge_rows):]
    distinct, first, counts = np.unique(numbers, return_index=True, return_counts=True)
    rows = rows[len(edge_rows):][first]
    bounds = [0, *np.searchsorted(distinct, cuts), len(distinct)]
    for route, (start, stop) in enumerate(zip(bounds, bounds[1:])):
        if start < stop:
            used, local = np.unique(rows[start:stop], return_inverse=True)
            shift = int(used[0] == -1)
            yield {"lang": lang, "route": route, "words": dictionary.take(pa.array(used[shift:])),
                   "codes": (local.astype(np.int32) - shift).tobytes(), "counts": counts[start:stop].tobytes()}


def equal_parts(rows: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Part ``rows`` of words by three-way quicksort; yields rows, a number of words, and how often each of
    these rows' first words begin a row.

    All parts of one depth are split at once, each by the word of its middle row. A part lighter than
    ``least`` is given up, unless it holds the first or the last row in sorted order.
    """
    outermost = []
    for choose in (np.min, np.max):
        left = np.arange(len(rows))
        for k in range(rows.shape[1]):
            column = rows[left, k]
            left = left[column == choose(column)]
        outermost.append(left[0])
    todo = [(0, np.arange(len(rows)), np.zeros(len(rows), np.int64))]
    while todo:
        depth, at, part = todo.pop()
        deeper = []
        while len(at):
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            part = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(at)))
            word = rows[at, depth]
            pivot = word[(starts + np.append(starts[1:], len(at))) // 2][part]
            side = 3 * part + np.sign(word - pivot) + 1
            weight = np.bincount(side, weights[at], 3 * len(starts)).astype(np.int64)
            kept = weight >= least
            kept[side[np.isin(at, outermost)]] = True
            middle = np.flatnonzero(kept[1::3])
            chosen = kept[side]
            at, side, word = at[chosen], side[chosen], word[chosen]
            same = side % 3 == 1
            if len(middle):
                inner, name = at[same], side[same] // 3
                leader = inner[np.flatnonzero(np.diff(name, prepend=-1))]
                real = rows[leader, depth] >= 0
                yield leader[real], depth + 1, weight[1::3][middle][real]
                inside = word[same] >= 0
                if depth + 1 < rows.shape[1]:
                    deeper.append((inner[inside], name[inside]))
            low, high = side % 3 == 0, side % 3 == 2
            at, part = np.concatenate([at[low], at[high]]), np.concatenate([side[low], side[high] + 3 * len(starts)])
        if deeper:
            shifts = np.cumsum([0, *(int(name[-1]) + 1 if len(name) else 0 for _, name in deeper)])
            todo.append((depth + 1, np.concatenate([inner for inner, _ in deeper]),
                         np.concatenate([name + shift for (_, name), shift in zip(deeper, shifts)])))


def phrases_of_route(group: pa.Table, longest: int, least: int) -> pa.Table:
    """``lang, n_words, phrase, found`` of one route; the phrase of no words counts all suffixes."""
    lists = group["words"].combine_chunks()
    dictionary, place = ranked(lists.flatten())
    place = np.append(place, np.int32(-1))
    offsets = np.cumsum([0, *pc.list_value_length(lists).to_pylist()])
    parts = [np.frombuffer(codes.as_py(), np.int32) for codes in group["codes"]]
    rows = np.concatenate([place[np.where(part < 0, -1, part + offset)] for part, offset in zip(parts, offsets)])
    rows = rows.reshape(-1, longest)
    weights = np.concatenate([np.frombuffer(counts.as_py(), np.int64) for counts in group["counts"]])
    lengths, phrases, found = [0], [pa.array([""], dictionary.type)], [int(weights.sum())]
    for leaders, n_words, counts in equal_parts(rows, weights, least):
        columns = [dictionary.take(pa.array(rows[leaders, k])) for k in range(n_words)]
        phrases.append(pc.binary_join_element_wise(*columns, pa.scalar(" ", dictionary.type)))
        lengths += [n_words] * len(leaders)
        found += counts.tolist()
    lang = pa.array([group["lang"][0].as_py()] * len(found))
    return pa.table({"lang": lang, "n_words": pa.array(lengths, pa.int32()),
                     "phrase": pa.concat_arrays(phrases).cast(pa.string()), "found": pa.array(found, pa.int64())})


def route_edges(texts: DataFrame, longest: int) -> dict[str, list]:
    """The first suffix of every route but the first, by language, from a sample of all suffixes."""
    names = [f"word_{k}" for k in range(longest)]
    share = SAMPLES_PER_ROUTE / PER_ROUTE

    def sample(batches):
        for lang, part in texts_by_language(batches):
            words = words_of(part)
            chance = np.random.default_rng(len(words))
            picked = chance.integers(0, max(len(words), 1), chance.binomial(len(words), share))
            rows = []
            for at in picked:
                row = words.slice(at, longest).to_pylist()
                length = next((k for k, word in enumerate(row) if word in ("", PIECE_END)), len(row))
                if length:
                    rows.append([lang, *(w.encode()[:EDGE_LETTERS].decode("utf-8", "ignore") for w in row[:length]),
                                 *[None] * (longest - length)])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], ["lang", *names])

    sampled = texts.mapInArrow(sample, ", ".join(f"{name} string" for name in ["lang", *names]))
    numbered = number_rows(sampled, ["lang"], [F.col(name).asc() for name in names])
    edges: dict[str, list] = {}
    for row in numbered.where(F.col("position") % SAMPLES_PER_ROUTE == 0).orderBy("lang", "position").collect():
        edges.setdefault(row.lang, []).append([row[name] for name in names])
    return edges


def phrase_counts(documents: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                  least: int = LEAST) -> DataFrame:
    """``lang, n_words, phrase, found``: every phrase of up to ``longest`` words found ``least`` times or more.

    The phrase of no words has one row a language and counts all its words. Overlaps count.
    """
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    edges = route_edges(texts, longest)

    def route(batches):
        for name, part in texts_by_language(batches):
            for row in routed_suffixes(name, words_of(part), edges.get(name, []), longest):
                yield pa.RecordBatch.from_pylist([{**row, "words": row["words"].to_pylist()}], ROUTED)

    def mine(group: pa.Table) -> pa.Table:
        return phrases_of_route(group, longest, least)

    n_routes = sum(len(found) + 1 for found in edges.values()) + 1
    routed = (texts.mapInArrow(route, "lang string, route int, words array<string>, codes binary, counts binary")
              .repartition(max(n_routes, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "lang", "route"))
    found = routed.groupBy("lang", "route").applyInArrow(mine, "lang string, n_words int, phrase string, found long")
    total = found.groupBy("lang", "n_words", "phrase").agg(F.sum("found").alias("found"))
    return total.where((F.col("found") >= least) | (F.col("n_words") == 0))


ROUTED = pa.schema([("lang", pa.string()), ("route", pa.int32()), ("words", pa.list_(pa.string())),
                    ("codes", pa.binary()), ("counts", pa.binary())])


def collocations(counts: DataFrame, best: int = 2000, held_percent: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of the ``best`` phrases of each language.

    ``counts`` come from :func:`phrase_counts`. A phrase found ``a`` times is cut in two where
    1000000 * a * a / (l * r) is lowest, with ``l`` and ``r`` the counts of its parts; that is its score. A
    phrase goes if a longer one around it is found at least ``held_percent`` percent as often.
    """
    counts = store_stage(counts, "phrase-counts")
    phrases = counts.where(F.col("n_words") >= 2).select("lang", "phrase", F.split("phrase", " ").alias("words"),
                                                         F.col("found").alias("a"))

    def words(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", words(F.lit(1), F.col("k")).alias("left"),
                       words(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.where(F.col("n_words") >= 1).select("lang", F.col("phrase").alias(side), F.col("found").alias(name))
        cuts = cuts.join(part, ["lang", side])
    # Decimals without fractions are exact up to 38 digits.
    whole = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}
    cuts = cuts.withColumn("_above", F.lit(1_000_000).cast("decimal(7,0)") * (whole["a"] * whole["a"])) \
        .withColumn("_below", whole["l"] * whole["r"]).withColumn("score", F.expr("_above div _below"))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    # Shorter phrases inside each phrase, with the count of the most common one around them.
    inner = phrases.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("first"))
    around = (inner.select("lang", "a", words(F.col("first"), F.col("length")).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    free = F.col("around").isNull() | (100 * F.col("around") < held_percent * F.col("cut.a"))
    left = scored.join(around, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "cut.*")

    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    top = left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    # One row a language.
    sizes = counts.where(F.col("n_words") == 0).select("lang", F.col("found").alias("n"))
    return top.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
