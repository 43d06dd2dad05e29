"""Cutting text into lines, tokens and query words with Spark's built-in expressions.

Documents are tokenized one line at a time. A line is lower-cased and cut into tokens of two
kinds: runs of word characters (letters, decimal digits and '_', with combining marks
continuing a run), and the runs of other characters between them. Whitespace (space, tab,
vertical tab, form feed) is trimmed from a punctuation run only where it touches a word, so a
run at the edge of a line keeps its outer whitespace and a whitespace-only line is one token.
Queries are not tokenized this way: they are lower-cased and split on single spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks: CRLF, a lone CR, or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"

# The token pattern, applied with find() to one lower-cased line. Alternatives, in order:
#   a word run; a run of other characters (with leading whitespace only at the start of the
#   line and trailing whitespace only at its end); a line holding only whitespace.
TOKEN = (
    r"[\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{Mn}]*"
    r"|(?:^[ \t\x0B\f]*)?[^\p{L}\p{Nd}_ \t\x0B\f](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_ \t\x0B\f])?"
    r"(?:[ \t\x0B\f]+\z)?"
    r"|^[ \t\x0B\f]+\z"
)

# The same tokens found in a whole text at once: line starts and ends are positions next to a
# CR or LF (or the ends of the text), and no token contains a line break.
TEXT_TOKEN = (
    r"[\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{Mn}]*"
    r"|(?:(?<![^\r\n])[ \t\x0B\f]*)?[^\p{L}\p{Nd}_ \t\x0B\f\r\n]"
    r"(?:[^\p{L}\p{Nd}_\r\n]*[^\p{L}\p{Nd}_ \t\x0B\f\r\n])?(?:[ \t\x0B\f]+(?![^\r\n]))?"
    r"|(?<![^\r\n])[ \t\x0B\f]+(?![^\r\n])"
)

# A byte-order mark at the very start of a text is dropped before splitting into lines.
_LEADING_BOM = "^\ufeff"
_FINAL_BREAK = r"(?:\r\n|\r|\n)\z"


def line_array(text: Column) -> Column:
    """The lines of a text, without their breaks.

    A null or empty text has no lines; a final line break adds no empty last line; empty lines
    inside the text are kept.
    """
    body = F.regexp_replace(text, _LEADING_BOM, "")
    pieces = F.split(F.regexp_replace(body, _FINAL_BREAK, ""), LINE_BREAK, -1)
    return F.when(body.isNull() | (body == ""), F.array().cast("array<string>")).otherwise(pieces)


def token_array(line: Column) -> Column:
    """The tokens of one line, lower-cased, in order."""
    return F.regexp_extract_all(F.lower(line), F.lit(TOKEN), 0)


def text_token_array(text: Column) -> Column:
    """The tokens of a whole text, line by line, without building the lines first."""
    body = F.regexp_replace(text, _LEADING_BOM, "")
    return F.regexp_extract_all(F.lower(body), F.lit(TEXT_TOKEN), 0)


def query_word_array(query: Column) -> Column:
    """Query words: lower-cased, split on single spaces, empty pieces dropped, repeats kept."""
    return F.filter(F.split(F.lower(query), " ", -1), lambda w: w != "")


def split_query(query: str | None) -> list[str]:
    """The raw words of a literal query string, before lower-casing (see query_word_array)."""
    if query is None:
        return []
    return [piece for piece in query.split(" ") if piece]
