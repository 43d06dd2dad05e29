"""Byte-pair encoding by dynamic programming over prefixes, and its decoding.

For every prefix of a piece of text, exactly one token can come last in the prefix's encoding:
the one whose bytes end the prefix and which byte-pair merging would leave standing next to the
last token of the prefix before it. A table of those last tokens therefore holds the encoding
of every prefix at once. Appending bytes only adds entries, and an edit only recomputes entries
until they agree with the old ones over the length of the longest token.

A text is cut into pieces by a split pattern first, and each piece is encoded on its own, as the
public rank files expect. Null and empty texts encode to no tokens. A text of any length works;
the time grows with its length.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Distinct words remembered by a Python worker, and pairs of tokens checked; a full memory is
# emptied and filled anew, which changes nothing but speed.
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 1_000_000
# Characters of text whose new words are encoded together (a longer text on its own).
CHARACTERS_AT_ONCE = 4_000_000
# Bytes up to which a piece is encoded together with others.
SHORT_PIECE = 32


@dataclass(frozen=True)
class Ranks:
    """Token bytes with their merge ranks (which are also their ids), and the split pattern."""

    ranks: dict[bytes, int] = field(repr=False)
    pattern: str = SPLIT_PATTERN
    digest: str = ""


def read_ranks(spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN) -> Ranks:
    """Read a rank file: one line per token, its bytes in base64 and its rank.

    The driver reads the file (its size is that of a vocabulary) and ships it with the tasks.
    """
    if "://" in path:
        lines = bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]).splitlines()
    else:
        with open(path, "rb") as source:
            lines = source.read().splitlines()
    pairs = (line.split() for line in lines if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    missing = [b for b in range(256) if bytes([b]) not in ranks]
    if missing:
        raise ValueError(f"{path} lacks a token for {len(missing)} of the 256 single bytes")
    return Ranks(ranks, pattern, hashlib.sha256(b"\n".join(lines) + pattern.encode()).hexdigest())


class PrefixEncoder:
    """Encodes pieces of bytes through the last tokens of their prefixes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._lengths = np.zeros(max(self.token) + 1, np.int64)
        self._lengths[list(self.token)] = list(map(len, self.token.values()))
        self._edges: dict[bytes, tuple] = {}
        self._pairs: dict[int, bool] = {}
        # What the last bytes read can still become: the longest ending that starts some token.
        # Endings are numbered, 0 being the empty one, and steps between them are remembered.
        self._ending = [b"", *{token[:n] for token in ranks for n in range(1, len(token) + 1)}]
        self._number = {ending: number for number, ending in enumerate(self._ending)}
        self._steps: dict[int, int] = {}
        self._complete: dict[int, tuple] = {}
        # The same for all endings in one array: where the tokens that end each one begin, longest first.
        ending_tokens = [[ranks[part] for start in range(len(ending)) if (part := ending[start:]) in ranks]
                         for ending in self._ending]
        self._longest_choice = np.cumsum([0, *map(len, ending_tokens[:-1])])
        self._choices = np.fromiter(chain.from_iterable(ending_tokens), np.int64)

    def _step(self, ending: int, byte: int) -> int:
        longer = self._ending[ending] + bytes([byte])
        while longer not in self._number:
            longer = longer[1:]
        found = self._steps[ending << 8 | byte] = self._number[longer]
        if found not in self._complete:
            parts = (longer[start:] for start in range(len(longer)))
            self._complete[found] = tuple((len(x), self.ranks[x]) for x in parts if x in self.ranks)
        return found

    def _outer_parts(self, token: bytes) -> tuple[list, list]:
        """The parts that lie at the token's left and at its right end while it is merged
        together, each with the rank of the merge that uses it up."""
        known = self._edges.get(token)
        if known is None:
            left, right = [(token, math.inf)], [(token, math.inf)]
            rank = self.ranks[token]
            for cut in range(1, len(token)):
                a, b = token[:cut], token[cut:]
                if (self.ranks.get(a, rank) < rank and self.ranks.get(b, rank) < rank
                        and self._stay_apart(a, b, rank)):
                    left += [(part, min(until, rank)) for part, until in self._outer_parts(a)[0]]
                    right += [(part, min(until, rank)) for part, until in self._outer_parts(b)[1]]
                    break
            known = self._edges[token] = (left, right)
        return known

    def _stay_apart(self, a: bytes, b: bytes, before: float) -> bool:
        """Whether no merge of a rank under ``before`` joins the end of ``a`` to the start of ``b``."""
        ranks = self.ranks
        for x, x_until in self._outer_parts(a)[1]:
            for y, y_until in self._outer_parts(b)[0]:
                rank = ranks.get(x + y)
                # At equal ranks the merge further left comes first.
                if rank is not None and rank < before and rank < x_until and rank <= y_until:
                    return False
        return True

    def _may_follow(self, previous: int, token: int) -> bool:
        if len(self._pairs) >= REMEMBERED_PAIRS:
            self._pairs.clear()
        known = self._stay_apart(self.token[previous], self.token[token], math.inf)
        self._pairs[previous << 32 | token] = known
        return known

    def extend(self, last: list[int], data: bytes, until: int | None = None) -> None:
        """Add the last tokens of the prefixes of ``data`` longer than ``len(last)``, up to ``until``."""
        steps, complete, pairs, end, ending = self._steps, self._complete, self._pairs, len(last), 0
        for byte in data[max(0, end - self.longest):end]:
            ending = steps.get(ending << 8 | byte) or self._step(ending, byte)
        for byte in data[end:until]:
            end += 1
            ending = steps.get(ending << 8 | byte) or self._step(ending, byte)
            for length, token in complete[ending]:
                if length == end:
                    break
                previous = last[end - length - 1]
                fits = pairs.get(previous << 32 | token)
                if fits or fits is None and self._may_follow(previous, token):
                    break
            last.append(token)

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding of the longest prefix in the table."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.token[last[end - 1]])
        return found[::-1]

    def _known_pairs(self, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        keys, place = np.unique(previous << 32 | token, return_inverse=True)
        known = map(self._pairs.get, keys.tolist())
        return np.array([self._may_follow(key >> 32, key & 0xFFFFFFFF) if fits is None else fits
                         for key, fits in zip(keys.tolist(), list(known))], bool)[place]

    def encode_together(self, texts: Iterable[str]) -> dict[str, bytes]:
        """Encodings of many pieces as little-endian 32-bit ids.

        Fills the tables of all pieces at once, a byte further at each step. Pieces that start alike
        share their entries up to where they part: in sorted order, one piece of each run is worked on.
        """
        texts = sorted(texts)  # the order of code points is that of their UTF-8 bytes
        short = [text.encode("utf-8", "replace") for text in texts]
        size = np.fromiter(map(len, short), np.int64, len(short))
        found = {}
        if len(size) and size.max() > SHORT_PIECE:
            found = {texts[i]: np.array(self.encode(short[i]), "<i4").tobytes() for i in np.flatnonzero(size > SHORT_PIECE)}
            texts, short = ([x[i] for i in np.flatnonzero(size <= SHORT_PIECE)] for x in (texts, short))
            size = size[size <= SHORT_PIECE]
        if not short:
            return found
        data = np.ascontiguousarray(np.array(short, f"S{size.max()}").view(np.uint8).reshape(len(short), -1).T)
        last = np.zeros(data.shape, np.int32)
        ending = np.zeros(len(short), np.int64)
        parts = np.ones(len(short), bool)  # from the piece before, by now
        parts[1:] = False
        for at in range(len(data)):
            parts[1:] |= (data[at, 1:] != data[at, :-1]) | (size[:-1] == at)
            rows = np.flatnonzero(parts & (size > at))
            keys, place = np.unique(ending[rows] << 8 | data[at, rows], return_inverse=True)
            stepped = np.array([self._steps.get(key) or self._step(key >> 8, key & 255) for key in keys.tolist()])
            stepped = stepped[place]
            chosen, open_, choice = np.zeros(len(rows), np.int64), np.arange(len(rows)), self._longest_choice[stepped]
            while len(open_):
                token = self._choices[choice]
                length = self._lengths[token]
                fits = length == at + 1
                apart = np.flatnonzero(~fits)
                fits[apart] = self._known_pairs(last[at - length[apart], rows[open_[apart]]].astype(np.int64), token[apart])
                chosen[open_[fits]] = token[fits]
                open_, choice = open_[~fits], choice[~fits] + 1
            run = np.cumsum(np.bincount(rows, minlength=len(short))) - 1
            last[at], ending = chosen[run], stepped[run]
        return found | dict(zip(texts, self._read_back(last, size)))

    def _read_back(self, last: np.ndarray, size: np.ndarray) -> list[bytes]:
        width, n = last.shape
        ids, count, left, rows = np.zeros((n, width), "<i4"), np.zeros(n, np.int64), size.copy(), np.arange(n)
        while len(rows):
            count[rows] += 1
            token = ids[rows, width - count[rows]] = last[left[rows] - 1, rows]
            left[rows] -= self._lengths[token]
            rows = rows[left[rows] > 0]
        stored, ends = ids.tobytes(), 4 * width * np.arange(1, n + 1)
        return [stored[start:end] for start, end in zip((ends - 4 * count).tolist(), ends.tolist())]

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        last: list[int] = []
        self.extend(last, data)
        return self.tokens(last)


class EditablePiece:
    """One piece of bytes whose encoding follows appended bytes and edits."""

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data, self.last = encoder, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self.encoder.extend(self.last, self.data)

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in the place of bytes ``start`` to ``end``; returns the entries recomputed."""
        old, moved = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last, agreed = old[:start], 0
        while len(self.last) < len(self.data):
            at = len(self.last)
            if agreed >= self.encoder.longest:
                # What follows depends only on the bytes and these entries, all as before.
                self.last += old[at - moved:]
                return at - start
            self.encoder.extend(self.last, self.data, at + 1)
            after_edit = at >= start + len(new)
            agreed = agreed + 1 if after_edit and self.last[at] == old[at - moved] else 0
        return len(self.last) - start

    def tokens(self) -> list[int]:
        return self.encoder.tokens(self.last)


class _Words(dict):
    """Encoded words by their text: little-endian 32-bit ids, or None where a word's pieces
    depend on the white space around it. A word stands for itself with the space before it,
    except one that begins with a line feed."""

    def __init__(self, ranks: Ranks):
        self.encoder = PrefixEncoder(ranks.ranks)
        self.pieces = regex.compile(ranks.pattern).findall
        self.any_pattern = ranks.pattern != SPLIT_PATTERN

    def ids(self, text: str) -> bytes:
        encode = self.encoder.encode
        return np.array([i for piece in self.pieces(text) for i in encode(piece.encode("utf-8", "replace"))],
                        dtype="<i4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Remember how ``words`` are encoded; all new ones are encoded together."""
        new = words.difference(self)
        if len(self) + len(new) > REMEMBERED_WORDS:
            again = {word: self[word] for word in words - new}
            self.clear()
            self.update(again)
        apart = []
        for word in new:
            if not word or word[-1].isspace():
                self[word] = None
            else:
                apart.append(word)
        if not apart:
            return
        # Split as one text, in which each word begins with its space or line feed and no other piece does.
        pieces = self.pieces("".join([word if word[0] == "\n" else " " + word for word in apart]))
        encoded = self.encoder.encode_together(set(pieces))
        ids = list(map(encoded.__getitem__, pieces))
        starts = [i for i, piece in enumerate(pieces) if piece[0] in " \n"]
        for word, start, end in zip(apart, starts, [*starts[1:], len(pieces)], strict=True):
            self[word] = ids[start] if end == start + 1 else b"".join(ids[start:end])

    def encode_texts(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of whole texts. Words between single spaces or line feeds can't share a piece, so
        their encodings are remembered; other texts are split as a whole."""
        if self.any_pattern:
            yield from map(self.ids, texts)
            return
        waiting, size, texts = [], 0, iter(texts)
        while (text := next(texts, None)) is not None or waiting:
            if text is not None:
                waiting.append((text, text.replace("\n", " \n").split(" ")))
                size += len(text)
                if size < CHARACTERS_AT_ONCE:
                    continue
            self._learn(set().union(*(words[1:] for _, words in waiting)))
            for whole, (first, *others) in waiting:
                found = list(map(self.__getitem__, others))
                apart = first and not first[-1].isspace() and None not in found
                yield self.ids(first) + b"".join(found) if apart else self.ids(whole)
            waiting, size = [], 0


_WORDS: dict[str, _Words] = {}


def words_of(ranks: Ranks) -> _Words:
    """The worker's memory of encoded words, kept between the tasks it runs."""
    if ranks.digest not in _WORDS:
        _WORDS.clear()
        _WORDS[ranks.digest] = _Words(ranks)
    return _WORDS[ranks.digest]


def encode(text: Column, ranks: Ranks) -> Column:
    """``array<int>``: the token ids of a text column, without special tokens."""

    @F.arrow_udf(returnType=ArrayType(IntegerType(), containsNull=False))
    def encoded(texts: pa.Array) -> pa.Array:
        parts = list(words_of(ranks).encode_texts(t.as_py() or "" for t in texts))
        ends = np.cumsum([0, *map(len, parts)]) // 4
        ids = pa.array(np.frombuffer(b"".join(parts), dtype="<i4"), pa.int32())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    # Otherwise Spark would encode again for each later use of the column.
    return encoded.asNondeterministic()(text)


def count_tokens(text: Column, ranks: Ranks) -> Column:
    """``bigint``: how many tokens a text column encodes to."""

    @F.arrow_udf(returnType="long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) // 4 for ids in words_of(ranks).encode_texts(t.as_py() or "" for t in texts)], pa.int64())

    return counted(text)


def decode(ids: Column, ranks: Ranks) -> Column:
    """``binary``: the bytes that token ids stand for (null ids: no bytes)."""

    @F.arrow_udf(returnType=BinaryType())
    def decoded(lists: pa.Array) -> pa.Array:
        token = words_of(ranks).encoder.token.__getitem__
        return pa.array([b"".join(map(token, x.values.to_numpy().tolist() if x.is_valid else ())) for x in lists],
                        pa.binary())

    return decoded(ids)


def round_trip_digests(text: Column, ranks: Ranks) -> Column:
    """``struct<n_tokens, ids, decoded>``: the number of tokens, and SHA-256 digests of their decimal
    ids (joined by spaces) and of the bytes that they decode to.

    Ids of one text at a time are held, so this takes far less memory than columns of ids and bytes.
    """

    @F.arrow_udf(returnType="struct<n_tokens:long,ids:string,decoded:string>")
    def digested(texts: pa.Array) -> pa.Array:
        words = words_of(ranks)
        token, rows = words.encoder.token.__getitem__, []
        for encoded in words.encode_texts(t.as_py() or "" for t in texts):
            ids = np.frombuffer(encoded, "<i4").tolist()
            rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(b"".join(map(token, ids))).hexdigest()))
        counts, of_ids, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                           pa.array(decoded, pa.string())], ["n_tokens", "ids", "decoded"])

    return digested(text)
