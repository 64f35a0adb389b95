"""Strict parsers for landed text cells.

Each parser returns the typed value, or NULL when the text does not follow the
expected form. Callers decide whether a NULL from a non-NULL cell means a bad
line (invoice lines are quarantined) or a failed load (the country list).
Everything is a built-in expression, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import BLANK_CHARS, strip_blanks

# Accepted text forms (Java regex; \z anchors at the true end of the text).
INTEGER_TEXT = rf"^{BLANK_CHARS}*-?[0-9]+{BLANK_CHARS}*\z"
DECIMAL_TEXT = r"^-?[0-9]+(?:\.[0-9]+)?\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?\z"
FILE_DAY = r"([0-9]{4}-[0-9]{2}-[0-9]{2})__"
SMALL_INTEGER_TEXT = rf"^{BLANK_CHARS}*[+-]?[0-9]+{BLANK_CHARS}*\z"


def parse_int(col: Column, sql_type: str = "int") -> Column:
    """Optional minus sign and digits, surrounding white space ignored."""
    return F.when(col.rlike(INTEGER_TEXT), strip_blanks(col).try_cast(sql_type))


def parse_code(col: Column, sql_type: str = "smallint") -> Column:
    """Integer code such as '008' (gives 8); an optional sign is accepted."""
    return F.when(col.rlike(SMALL_INTEGER_TEXT), strip_blanks(col).try_cast(sql_type))


def parse_decimal(col: Column, precision: int = 12, scale: int = 2) -> Column:
    """Plain decimal text, rounded half up to ``scale`` places without a float detour."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast(f"decimal({precision},{scale})"))


def parse_whole_number(col: Column) -> Column:
    """Decimal text such as '12020.0', rounded half up to a whole number (bigint)."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_timestamp(col: Column) -> Column:
    """'yyyy-MM-dd' then a space or 'T', then 'HH:mm' or 'HH:mm:ss', without zone.

    One regular expression validates the form, of which the cast reads every
    variant; an impossible date such as 2011-02-30 gives NULL.
    """
    return F.when(col.rlike(TIMESTAMP_TEXT), col.try_cast("timestamp_ntz"))


def file_run_date(file_name: Column) -> Column:
    """Run day written in a landed file name, e.g. '.../2010-01-08__transactions_000.gz'."""
    return F.regexp_extract(file_name, FILE_DAY, 1).try_cast("date")


def text_day(col: Column) -> Column:
    """A 'yyyy-MM-dd' text as a date."""
    return col.try_cast("date")
