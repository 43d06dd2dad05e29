"""License scans: finds known license notices in documents and how much of each is there.

Every template is cut into shingles of three words, of which winnowing keeps the smallest hash in
each window; the kept ones form an inverted index. Shingles of a document that the index knows
propose places for a template. There the template is aligned with the document word by word
within a band, which allows for changed, missing and added words. Matches report their span and
the share of the template that is present.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SHINGLE = 3
WINDOW = 2
LEAST_COVERAGE = 0.8

# Public license notices as they are customarily put into files, by identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                "subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                        "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                        "the License, or (at your option) any later version.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
MATCHES = "array<struct<license:string,start:int,end:int,coverage:double>>"


def _plain(text: str) -> bytes:
    return text.encode("utf-8", "replace").translate(_PLAIN)


class Templates:
    """Templates by name with the inverted index of their winnowed shingles."""

    def __init__(self, notices: Mapping[str, str]):
        self.words = {name: _plain(text).split() for name, text in notices.items()}
        self.index: dict[tuple, list[tuple[str, int]]] = {}
        for name, words in self.words.items():
            shingles = list(zip(words, words[1:], words[2:]))
            hashes = [xxh3_64_intdigest(b" ".join(s)) for s in shingles]
            chosen = {min(range(i, min(i + WINDOW, len(hashes))), key=lambda k: (hashes[k], -k))
                      for i in range(max(1, len(hashes) - WINDOW + 1)) if hashes}
            for at in chosen:
                self.index.setdefault(shingles[at], []).append((name, at))

    def find(self, text: str) -> list[tuple[int, int, str, float]]:
        """(start, end, name, coverage) of all matches, spans in code points."""
        plain = _plain(text)
        words, index = plain.split(), self.index
        hits = [at for at, shingle in enumerate(zip(words, words[1:], words[2:])) if shingle in index]
        if not hits:
            return []
        found, places = {}, [m.span() for m in _WORD.finditer(plain)]
        for name, begin in sorted({(name, at - own) for at in hits for name, own in index[words[at], words[at + 1], words[at + 2]]}):
            matched, first, last = align(self.words[name], words, begin)
            coverage = matched / len(self.words[name])
            if coverage >= LEAST_COVERAGE and coverage > found.get((name, first), (0,))[0]:
                found[name, first] = (coverage, last)
        best, data = [], text.encode("utf-8", "replace")
        for (name, first), (coverage, last) in sorted(found.items(), key=lambda x: (x[0][1] - x[1][1], -x[1][0], x[0])):
            if all(last < a or b < first for a, b, *_ in best):
                best.append((first, last, name, coverage))
        chars = [(len(data[:places[a][0]].decode("utf-8", "replace")), len(data[:places[b][1]].decode("utf-8", "replace")), n, c)
                 for a, b, n, c in best]
        return sorted(chars)


def align(template: list[bytes], words: list[bytes], begin: int) -> tuple[int, int, int]:
    """Longest common subsequence of a template and the words from about ``begin`` on, at most a
    tenth of its length (and two words) off the diagonal: words matched, and the first and last of them."""
    band = 2 + len(template) // 10
    row = {}
    for i, word in enumerate(template):
        new = {}
        for j in range(max(0, begin + i - band), min(len(words), begin + i + band + 1)):
            options = [row.get(j, (0, 0, 0)), new.get(j - 1, (0, 0, 0))]
            if words[j] == word:
                matched, first, _ = row.get(j - 1, (0, 0, 0))
                options.append((matched + 1, first if matched else -j, j))
            new[j] = max(options, key=lambda x: (x[0], x[1], -x[2]))
        row = new
    matched, first, last = max(row.values(), default=(0, 0, 0), key=lambda x: (x[0], x[1], -x[2]))
    return matched, -first, last


def find_licenses(text: Column, notices: Mapping[str, str] = NOTICES) -> Column:
    @F.arrow_udf(returnType=MATCHES)
    def found(texts: pa.Array) -> pa.Array:
        templates = Templates(notices)
        rows = [[{"license": n, "start": a, "end": b, "coverage": c} for a, b, n, c in templates.find(t.as_py() or "")]
                for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                                  ("coverage", pa.float64())])))

    return found(text)


def scan_licenses(documents: DataFrame, doc: str = "doc_id", text: str = "text",
                  notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``doc, license, start, end, coverage``: one row for each notice found in a document.

    Spans are in code points, their end exclusive. Null and empty texts have no rows, repeated
    rows have theirs each. Templates of fewer than three words are never found.
    """
    found = documents.select(F.col(doc).alias("_doc"), find_licenses(F.col(text), notices).alias("_found"))
    return found.select(F.col("_doc").alias(doc), F.explode("_found").alias("_m")).select(doc, "_m.*")
