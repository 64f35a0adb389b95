"""Text cell helpers shared by every staged input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make a cell blank: space, tab, newline, carriage return,
# form feed and vertical tab.
BLANK_CHARS = r"[ \t\n\r\f\x0B]"
BLANK_CELL = rf"^{BLANK_CHARS}*\z"
WHITESPACE = " \t\n\r\f\x0b"


def strip_blanks(col: Column) -> Column:
    """``col`` without leading and trailing white space (spaces, tabs, newlines)."""
    return F.btrim(col, F.lit(WHITESPACE))


def blank_to_null(col: Column) -> Column:
    """Empty or whitespace-only text becomes NULL; any other text is kept untrimmed."""
    return F.when(strip_blanks(col) != F.lit(""), col)


def utf8_bytes(col: Column) -> Column:
    """Length of a string in UTF-8 bytes (the unit of bounded warehouse columns)."""
    return F.octet_length(col)
