"""Tokens and highlighting for search over text fields, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of letters or digits, except that every Han character is a
# token on its own. Everything else separates tokens.
WORD_CHAR = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]"
TOKEN_PATTERN = r"\p{IsHan}|" + WORD_CHAR + "+"
# Pieces cover a text completely: tokens, and the runs of separators between them.
PIECE_PATTERN = TOKEN_PATTERN + r"|[^\p{L}\p{Nd}\p{IsHan}]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text column, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def query_tokens(query: str) -> Column:
    """Distinct tokens of a query string (a constant the optimizer folds)."""
    return F.array_distinct(tokens(F.lit(query)))


def has_any_token(text: Column, query: str) -> Column:
    return F.arrays_overlap(tokens(text), query_tokens(query))


def matched_tokens(text: Column, query: str) -> Column:
    """Number of distinct query tokens found in the text."""
    return F.size(F.array_intersect(query_tokens(query), tokens(text)))


def highlight(text: Column, query: str, pre: str, post: str) -> Column:
    """The text with each token equal (lower-cased) to a query token wrapped in ``pre``/``post``.

    The text is cut into pieces (tokens and separator runs) and re-joined, so case,
    blanks and punctuation stay as they were and partial words never match.
    """
    wanted = query_tokens(query)
    pieces = F.regexp_extract_all(text, F.lit(PIECE_PATTERN), 0)
    marked = F.transform(pieces, lambda p: F.when(F.array_contains(wanted, F.lower(p)),
                                                  F.concat(F.lit(pre), p, F.lit(post))).otherwise(p))
    return F.array_join(marked, "")
