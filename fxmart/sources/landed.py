"""Readers for the landed inputs and the run-day scan over them.

The three landed inputs are kept as they arrived (all text except the landing
timestamps). Readers only declare the scan; column pruning and filters are
left to Catalyst so they reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import file_run_date

INVOICE_TEXT_COLUMNS = [
    "invoice_id",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]
INVOICE_COLUMNS = INVOICE_TEXT_COLUMNS + ["file_name", "landed_at"]
COUNTRY_COLUMNS = ["entity", "currency", "alpha_code", "numeric_code", "minor_unit"]
REPLY_COLUMNS = ["requested_for", "body", "status", "fetched_at"]

INVOICE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in INVOICE_TEXT_COLUMNS + ["file_name"]]
    + [T.StructField("landed_at", T.TimestampNTZType())]
)
COUNTRY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in COUNTRY_COLUMNS])
REPLY_SCHEMA = T.StructType(
    [
        T.StructField("requested_for", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# How much of a table one task reads.
SCAN_SETTING = "spark.sql.files.maxPartitionBytes"
SPARK_SCAN_BYTES = "134217728b"
SCAN_BYTES = "16m"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def keep_scan_tasks_small(spark: SparkSession) -> None:
    """Read tables in parts of 16 MB for the rest of the session, unless it sets a size itself.

    Invoice lines take few bytes in Parquet. Spark's own 128 MB hold millions of
    them, which one task would parse and keep for grouping.
    """
    if spark.conf.get(SCAN_SETTING, SPARK_SCAN_BYTES) == SPARK_SCAN_BYTES:
        spark.conf.set(SCAN_SETTING, SCAN_BYTES)


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed invoice lines, one row per line of a landed transaction file."""
    keep_scan_tasks_small(spark)
    return read_table(spark, root, "invoice_lines").select(*INVOICE_COLUMNS)


def country_currency(spark: SparkSession, root: str) -> DataFrame:
    """Landed country-to-currency list."""
    return read_table(spark, root, "country_currency").select(*COUNTRY_COLUMNS)


def fx_replies(spark: SparkSession, root: str) -> DataFrame:
    """Stored replies of the rate service, one per request."""
    return read_table(spark, root, "fx_replies").select(*REPLY_COLUMNS)


def with_run_date(lines: DataFrame) -> DataFrame:
    """Add run_date, the day written in each line's file name.

    A table already partitioned by run_date keeps its column, so filters on
    it prune partitions instead of reading every file.
    """
    if "run_date" in lines.columns:
        return lines
    return lines.withColumn("run_date", file_run_date(F.col("file_name")))


def run_day_filter(first_day, last_day) -> Column:
    """Predicate on run_date for an inclusive range of run days."""
    return F.col("run_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))


def files_of_days(first_day, last_day) -> Column:
    """Whether a file name lies in the range of names that these run days' files can have.

    Names sort by date, so a plain comparison reaches the Parquet reader, which
    then skips the row groups of all other days.
    """
    first, last = str(first_day)[:10], str(last_day)[:10]
    name = F.col("file_name")
    return (name >= f"transactions/{first[:4]}/{first}") & (name <= f"transactions/{last[:4]}/{last}~")


def scan_daily_files(lines: DataFrame, first_day, last_day) -> DataFrame:
    """Raw lines whose file-name day lies in [first_day, last_day], all shards, repeats kept.

    The invoice_date text plays no part: a late line belongs to its file's day.
    """
    selected = lines.where(files_of_days(first_day, last_day))
    return with_run_date(selected).where(run_day_filter(first_day, last_day))
