"""Strict readers for JSON text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed base-10 integer with nothing around it.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """Text holding only an optionally signed integer, as a 64-bit value; else null.

    ``from_json`` with a string field yields a JSON integer as its digits and a JSON
    string without quotes, so both spellings of a whole number pass while decimals,
    exponents, blanks and out-of-range values give null.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """As :func:`strict_long`, within 32 bits."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def json_object(text: Column, fields: str) -> Column:
    """The named fields of a text that is exactly one JSON object, as a struct; else null.

    The reader alone would accept text behind the object. As the only element of a list, the object must
    be followed by the list's end; the list is read once, and single quotes are an option of the reader.
    """
    whole = text.rlike(r"\A[ \t\r\n]*\{") & text.rlike(r"\}[ \t\r\n]*\z")
    read = F.from_json(F.when(whole, F.concat(F.lit("["), text, F.lit("]"))), f"array<struct<{fields}>>",
                       {"allowSingleQuotes": "false"})
    # a function of the list, so that the reader is not run again for each use of it
    return F.get(F.transform(F.array(read), lambda found: F.when(F.size(found) == 1, F.get(found, 0))), 0)


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return json_object(text, "_any string").isNotNull()


def is_json_array(text: Column) -> Column:
    """True when the text is exactly one JSON array."""
    whole = text.rlike(r"\A[ \t\r\n]*\[") & text.rlike(r"\][ \t\r\n]*\z")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return whole & alone & is_json_object(F.concat(F.lit('{"_any":'), text, F.lit("}")))
