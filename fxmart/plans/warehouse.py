"""Table storage for the star schema: Parquet folders under one warehouse root.

``dim_country`` is replaced whole on every load. All other tables are
partitioned by day, mostly by ``run_date``, and a load replaces only the partitions of its run days (dynamic
partition overwrite), so loading a day twice leaves the tables as after one
load. Every written row carries ``extracted_at``, one load time per run.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "dim_country": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("entity", T.StringType()),
            T.StructField("currency", T.StringType()),
            T.StructField("alpha_code", T.StringType()),
            T.StructField("numeric_code", T.ShortType()),
            T.StructField("minor_unit", T.ShortType()),
            T.StructField("extracted_at", T.TimestampNTZType()),
        ]
    ),
    "dim_date": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("date_time", T.TimestampNTZType()),
            T.StructField("date", T.DateType()),
            T.StructField("hour", T.ShortType()),
            T.StructField("day", T.ShortType()),
            T.StructField("week", T.ShortType()),
            T.StructField("month", T.ShortType()),
            T.StructField("year", T.ShortType()),
            T.StructField("week_day", T.ShortType()),
            T.StructField("extracted_at", T.TimestampNTZType()),
            T.StructField("run_date", T.DateType()),
        ]
    ),
    "dim_fx_rate": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("exchange", T.StringType()),
            T.StructField("base", T.StringType()),
            T.StructField("rates", T.DecimalType(18, 10)),
            T.StructField("date", T.TimestampNTZType()),
            T.StructField("file_date", T.TimestampNTZType()),
            T.StructField("extracted_at", T.TimestampNTZType()),
            T.StructField("run_date", T.DateType()),
        ]
    ),
    "fact_transaction": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("country_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("date_id", T.LongType()),
            T.StructField("fx_rate_id", T.LongType()),
            T.StructField("invoice_id", T.StringType()),
            T.StructField("invoice_date", T.TimestampNTZType()),
            T.StructField("stock_code", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("price", T.DecimalType(12, 2)),
            T.StructField("extracted_at", T.TimestampNTZType()),
            T.StructField("run_date", T.DateType()),
        ]
    ),
    "quarantine": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("invoice_id", T.StringType()),
            T.StructField("stock_code", T.StringType()),
            T.StructField("quantity", T.StringType()),
            T.StructField("price", T.StringType()),
            T.StructField("invoice_date", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("bad_columns", T.StringType()),
            T.StructField("extracted_at", T.TimestampNTZType()),
            T.StructField("run_date", T.DateType()),
        ]
    ),
    "load_checks": T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("source_present", T.BooleanType()),
            T.StructField("n_rows", T.LongType()),
            T.StructField("status", T.StringType()),
            T.StructField("extracted_at", T.TimestampNTZType()),
            T.StructField("run_date", T.DateType()),
        ]
    ),
    "oversize_text": T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("n_bytes", T.IntegerType()),
            T.StructField("n_chars", T.IntegerType()),
            T.StructField("n_rows", T.LongType()),
            T.StructField("extracted_at", T.TimestampNTZType()),
            T.StructField("run_date", T.DateType()),
        ]
    ),
    "oversize_country_text": T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("n_bytes", T.IntegerType()),
            T.StructField("n_chars", T.IntegerType()),
            T.StructField("n_rows", T.LongType()),
            T.StructField("extracted_at", T.TimestampNTZType()),
        ]
    ),
    "daily_product_revenue": T.StructType(
        [
            T.StructField("stock_code", T.StringType()),
            T.StructField("local_currency", T.StringType()),
            T.StructField("n_lines", T.LongType()),
            T.StructField("units", T.LongType()),
            T.StructField("total_base_price", T.DecimalType(38, 2)),
            T.StructField("total_local_price", T.DecimalType(38, 2)),
            T.StructField("extracted_at", T.TimestampNTZType()),
            T.StructField("invoice_date", T.DateType()),
        ]
    ),
    "run_day_coverage": T.StructType(
        [
            T.StructField("invoice_day", T.DateType()),
            T.StructField("n_lines", T.LongType()),
            T.StructField("extracted_at", T.TimestampNTZType()),
            T.StructField("run_date", T.DateType()),
        ]
    ),
}
# The day that each table is partitioned by.
PARTITIONED = dict.fromkeys(
    ["dim_date", "dim_fx_rate", "fact_transaction", "quarantine", "load_checks", "oversize_text", "run_day_coverage"], "run_date"
) | {"daily_product_revenue": "invoice_date"}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging data); never used on caller paths."""
    hpath, fs = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


class Warehouse:
    """The star-schema tables stored as Parquet folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ensure(self, name: str) -> None:
        """Create the table empty, with its schema, when it does not exist yet."""
        if path_exists(self.spark, self.path(name)):
            return
        empty = self.spark.createDataFrame([], SCHEMAS[name])
        writer = empty.write.mode("overwrite")
        if name in PARTITIONED:
            writer = writer.partitionBy(PARTITIONED[name])
        writer.parquet(self.path(name))

    def ensure_all(self) -> None:
        for name in SCHEMAS:
            self.ensure(name)

    def read(self, name: str) -> DataFrame:
        """The stored table, typed by its declared schema (partition values included)."""
        self.ensure(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the whole (unpartitioned) table."""
        named_columns(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(self.path(name))

    def stored_days(self, name: str) -> list[dt.date]:
        """The days that the table has a partition for, from one listing of its folder."""
        self.ensure(name)
        hpath, fs = _hadoop_path(self.spark, self.path(name))
        names = (str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())
        return sorted(dt.date.fromisoformat(n[-10:]) for n in names if re.fullmatch(rf"{PARTITIONED[name]}=\d{{4}}-\d\d-\d\d", n))

    def replace_days(self, name: str, rows: DataFrame, days: Column, sort_cols: list[str] | None = None) -> None:
        """Replace the partitions of the days that ``days`` selects; other partitions stay.

        ``rows`` holds rows of those days alone. A day without rows is emptied.

        Facts are rebalanced by day before the write: each day goes to one
        task, so it lands in one file, while adaptive execution splits a day
        that is too large for one task and merges small ones. The other tables
        have few rows a day, and making the files takes longest: their days are
        dealt to all cores. Within a task rows are sorted by (day, sort columns)
        for tight Parquet statistics.
        """
        partition = PARTITIONED[name]
        stored = [(d,) for d in self.stored_days(name)]
        before = {r[0] for r in self.spark.createDataFrame(stored, f"{partition} date").where(days).collect()}
        written = Observation()
        laid_out = named_columns(rows, SCHEMAS[name])
        if name == "fact_transaction":
            laid_out = laid_out.hint("rebalance", partition)
        else:
            laid_out = laid_out.repartition(self.spark.sparkContext.defaultParallelism, partition)
        laid_out = laid_out.sortWithinPartitions(partition, *(sort_cols or []))
        (
            laid_out.observe(written, F.collect_set(partition).alias("days"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(self.path(name))
        )
        nothing = self.spark.createDataFrame([], SCHEMAS[name]).drop(partition)
        for day in sorted(before.difference(written.get.get("days") or [])):
            nothing.write.mode("overwrite").parquet(f"{self.path(name)}/{partition}={day}")

    def insert(self, name: str, rows: DataFrame, truncate: bool = False) -> DataFrame:
        """Insert rows into a table by column name and return the table; ``truncate`` empties it first.

        A table that doesn't exist yet is created with the rows' own columns,
        unless it is one of the star schema's.
        """
        path = self.path(name)
        schema = SCHEMAS.get(name)
        if schema is None:
            kept = not truncate and path_exists(self.spark, path)
            schema = self.spark.read.parquet(path).schema if kept else rows.schema
        writer = named_columns(rows, schema).write.mode("overwrite" if truncate else "append")
        if name in PARTITIONED:
            writer = writer.partitionBy(PARTITIONED[name])
        writer.parquet(path)
        return self.spark.read.schema(schema).parquet(path)


def named_columns(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, taken from ``rows`` by name.

    Columns that ``rows`` lacks take their default: the present time for
    ``extracted_at``, NULL for all others. A column that the table lacks is an error.
    """
    unknown = set(rows.columns).difference(schema.names)
    if unknown:
        raise ValueError(f"the table has no column {', '.join(sorted(unknown))}")
    now = dt.datetime.now().replace(microsecond=0)
    return rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(now if f.name == "extracted_at" else None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def stamp(rows: DataFrame, loaded_at) -> DataFrame:
    """Add ``extracted_at``: one load time for every row written by a run."""
    return rows.withColumn("extracted_at", F.lit(loaded_at).cast("timestamp_ntz"))
