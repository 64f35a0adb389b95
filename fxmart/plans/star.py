"""Assemble the whole star schema from the three landed inputs, lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import model, rates, staging
from ..sources import landed
from .intermediate import materialize


class Star:
    """The landed inputs, the typed lines and the four star-schema tables.

    ``fact_rows`` are the facts without surrogate ids (enough for every
    aggregate). ``fact`` numbers them; with ``stage_rows`` the rows are first
    written once to the shared folder, so the numbering's two passes (bucket
    sizes, then ranks) read staged rows instead of parsing the lines twice.
    """

    def __init__(self, lines: DataFrame, countries: DataFrame, replies: DataFrame, buckets: int = 64, stage_rows: bool = True):
        self.lines = lines
        self.countries = countries
        self.replies = replies
        self.buckets = buckets
        self.stage_rows = stage_rows
        self.typed = staging.typed_invoice_lines(lines)
        self.dim_country = model.dim_country(countries)
        self.dim_fx_rate = rates.dim_fx_rate(replies)
        self.dim_date = model.dim_date(self.typed)
        self.fact_rows = model.fact_rows(self.typed, self.dim_country, self.dim_fx_rate)

    @cached_property
    def fact(self) -> DataFrame:
        rows = materialize(self.fact_rows, "fact-rows") if self.stage_rows else self.fact_rows
        return model.number_fact_rows(rows, self.buckets)


def build_star(lines: DataFrame, countries: DataFrame, replies: DataFrame, buckets: int = 64, stage_rows: bool = True) -> Star:
    return Star(lines, countries, replies, buckets, stage_rows)


def load_star(spark: SparkSession, root: str, buckets: int = 64) -> Star:
    """Star schema over the landed tables stored under ``root``."""
    return build_star(
        landed.invoice_lines(spark, root),
        landed.country_currency(spark, root),
        landed.fx_replies(spark, root),
        buckets,
    )
