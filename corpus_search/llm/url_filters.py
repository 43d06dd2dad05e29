"""URL filters: rules for hosts and paths, and a weighted vocabulary for what no rule covers.

A rule names a host and the start of a path and holds for the host's subdomains too; of the
rules that fit a URL the longest decides. Where none fits, an Aho-Corasick automaton finds all
terms of the vocabulary in one pass over host and path. A term counts where no letter stands
beside it. One strict term, or several different soft ones, block the URL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``prefix`` is a host and the start of a path, like ``example.org/shop/``."""

    verdict: str
    prefix: str


# Terms that block a URL by themselves.
STRICT_TERMS = ("camgirls", "hentai", "milf", "nsfw", "porn", "porno", "pornstar", "pornstars", "sexcam",
                "sexcams", "xxx")
# Terms that also stand in harmless addresses, so that one of them decides nothing.
SOFT_TERMS = ("adult", "babes", "bet", "betting", "bonus", "casino", "dating", "erotic", "escort", "escorts",
              "fetish", "gambling", "jackpot", "nude", "pills", "poker", "sex", "sexy", "slots", "viagra")
SOFT_TERMS_TO_BLOCK = 2

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RESULT = "rule string, verdict string, strict_terms array<string>, soft_terms array<string>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and where ``://`` is missing."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(found, parts, 1), UPPER, LOWER), F.regexp_extract(found, parts, 2)


class Vocabulary:
    """Finds strict and soft terms that have no letter beside them."""

    def __init__(self, strict: Sequence[str], soft: Sequence[str]):
        self.automaton = ahocorasick.Automaton()
        for kind, terms in ((1, soft), (0, strict)):
            for term in terms:
                self.automaton.add_word(term.lower(), (kind, term.lower()))
        if len(self.automaton):
            self.automaton.make_automaton()

    def find(self, text: str) -> tuple[list[str], list[str]]:
        text, found = text.lower(), (set(), set())
        for last, (kind, term) in self.automaton.iter(text) if len(self.automaton) else ():
            before, after = text[max(0, last - len(term)):last - len(term) + 1], text[last + 1:last + 2]
            if not before.isalpha() and not after.isalpha():
                found[kind].add(term)
        return sorted(found[0]), sorted(found[1])


def deciding_rule(host: str, path: str, rules: dict[str, list[tuple[str, Rule]]]) -> Rule | None:
    """The longest rule that fits; ``rules`` lists (start of path, rule) by host."""
    fitting, at = [], 0
    while True:
        fitting += [rule for start, rule in rules.get(host[at:], ()) if path.startswith(start)]
        at = host.find(".", at) + 1
        if not at:
            return max(fitting, key=lambda rule: len(rule.prefix), default=None)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", keep: Sequence[str] = ("page_id",),
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               soft_to_block: int = SOFT_TERMS_TO_BLOCK) -> DataFrame:
    """``keep..., host, path, rule, verdict, strict_terms, soft_terms`` for every row of ``pages``.

    ``verdict`` is ``allow`` or ``block``; ``rule`` is null where the vocabulary decided. Null and
    empty URLs, and those without ``://``, have an empty host and path and are allowed. Repeated
    rows are judged alike, one row each.
    """
    by_host: dict[str, list[tuple[str, Rule]]] = {}
    for rule in rules:
        host, _, start = rule.prefix.partition("/")
        by_host.setdefault(host.lower(), []).append(("/" + start, rule))

    @F.arrow_udf(returnType=RESULT)
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        vocabulary, rows = Vocabulary(strict, soft), []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
            hard, mild = vocabulary.find(f"{host}{path}")
            rule = deciding_rule(host, path, by_host)
            blocked = hard or len(mild) >= soft_to_block
            rows.append({"rule": rule and rule.prefix, "verdict": rule.verdict if rule else "block" if blocked else "allow",
                         "strict_terms": hard, "soft_terms": mild})
        terms = pa.list_(pa.string())
        return pa.array(rows, pa.struct([("rule", pa.string()), ("verdict", pa.string()),
                                         ("strict_terms", terms), ("soft_terms", terms)]))

    host, path = host_and_path(F.col(url))
    split = pages.select(*keep, host.alias("host"), path.alias("path"))
    return split.withColumn("_judged", judged("host", "path")).select(*keep, "host", "path", "_judged.*")
