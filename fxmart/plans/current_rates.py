"""A current-rates table kept by merging batches of stored replies.

Each batch is merged into the latest stored version and written as the next
version, so a stop between batches loses nothing and a replay of the same
batches gives the same table. The merge keeps, per currency, the quote with
the greatest quote day (then latest fetch, then smaller rate); it is
associative and commutative, so any batching of the replies gives one result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.rates import merge_latest_rates
from .warehouse import path_exists

CURRENT_RATES_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("quote_day", T.DateType()),
        T.StructField("rates", T.DecimalType(18, 10)),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("first_seen", T.DateType()),
    ]
)


def _version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/version={version:06d}"


def merge_batch(spark: SparkSession, folder: str, version: int, batch: DataFrame) -> int:
    """Merge one batch of flattened replies into version ``version - 1``; returns ``version``."""
    previous = _version_path(folder, version - 1)
    current = spark.read.schema(CURRENT_RATES_SCHEMA).parquet(previous) if version > 0 and path_exists(spark, previous) else None
    merged = merge_latest_rates(current, batch)
    merged.coalesce(1).write.mode("overwrite").parquet(_version_path(folder, version))
    return version


def replay(spark: SparkSession, folder: str, flat: DataFrame, batch_by: str = "month") -> DataFrame:
    """Merge the replies batch by batch in fetch order (by fetch month) and return the final table."""
    keyed = flat.withColumn("_batch", F.date_trunc(batch_by, "fetched_at"))
    batches = [r[0] for r in keyed.select("_batch").distinct().orderBy("_batch").collect()]
    version = -1
    for key in batches:
        version = merge_batch(spark, folder, version + 1, keyed.where(F.col("_batch") == F.lit(key)).drop("_batch"))
    if version < 0:
        return spark.createDataFrame([], CURRENT_RATES_SCHEMA)
    return spark.read.schema(CURRENT_RATES_SCHEMA).parquet(_version_path(folder, version))
