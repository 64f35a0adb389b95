"""Exact money arithmetic.

Prices are decimal(12,2) and rates decimal(18,10). Spark caps decimal precision
at 38 digits, and ``price * rate * quantity`` would be typed decimal(38,8),
dropping four digits before rounding. Narrowing ``price * quantity`` to
decimal(19,2) first keeps the product exact at decimal(38,12), so each total
is rounded half up exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(price: Column, quantity: Column) -> Column:
    """price * quantity, exact, decimal(23,2)."""
    return (price * quantity).cast("decimal(23,2)")


def convert_unit(price: Column, rate: Column) -> Column:
    """price * rate rounded half up to 2 places, decimal(22,2)."""
    return F.round(price * rate, 2).cast("decimal(22,2)")


def convert_total(price: Column, quantity: Column, rate: Column) -> Column:
    """price * quantity * rate computed exactly, rounded half up once, decimal(29,2)."""
    return F.round((price * quantity).cast("decimal(19,2)") * rate, 2).cast("decimal(29,2)")


def money_sum(col: Column) -> Column:
    """Sum of money values as decimal(38,2)."""
    return F.sum(col).cast("decimal(38,2)")
