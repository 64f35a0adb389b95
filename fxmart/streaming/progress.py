"""Durable "maximum over everything that landed strictly earlier" across micro-batches.

Several streams need, for each landed file, the largest value (an invoice
time, a run day) over all files that landed strictly before it. The state is
two numbers and a time: the latest landing time seen, the maximum over files
before it and the maximum through it. Each micro-batch writes the next state
version under its batch id, so replaying a batch after a failure rewrites the
same version and stopping between batches loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class PrefixMax:
    """Per landing time, the maximum value over strictly earlier landings, kept across batches."""

    def __init__(self, spark: SparkSession, folder: str, value_type: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.value_type = value_type
        self.schema = T.StructType(
            [
                T.StructField("last_at", T.TimestampNTZType()),
                T.StructField("max_before", T.DataType.fromDDL(value_type)),
                T.StructField("max_through", T.DataType.fromDDL(value_type)),
                T.StructField("batch", T.LongType()),
            ]
        )

    def _previous(self, batch_id: int) -> DataFrame:
        from ..plans.warehouse import path_exists

        if not path_exists(self.spark, f"{self.folder}/state"):
            return self.spark.createDataFrame([], self.schema)
        versions = self.spark.read.schema(self.schema).parquet(f"{self.folder}/state/v*")
        return versions.where(F.col("batch") < batch_id).orderBy(F.col("batch").desc()).limit(1)

    def apply(self, groups: DataFrame, batch_id: int) -> DataFrame:
        """``groups`` has (landed_at, value), one row per landing time of the batch.

        Returns (landed_at, prior_max) and stores the next state version. The
        window below orders only the batch's landing times plus two history
        rows, so it stays small however large the files are.
        """
        prev = self._previous(batch_id)
        history = prev.select(
            F.lit(None).cast("timestamp_ntz").alias("landed_at"), F.col("max_before").alias("value")
        ).unionByName(prev.select(F.col("last_at").alias("landed_at"), F.col("max_through").alias("value")))
        both = history.unionByName(groups.select("landed_at", "value"))
        per_time = both.groupBy("landed_at").agg(F.max("value").alias("value"))
        ordered = Window.orderBy(F.col("landed_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
        prior = per_time.select("landed_at", "value", F.max("value").over(ordered).alias("prior_max"))
        answer_path = f"{self.folder}/answers/v{batch_id:09d}"
        prior.coalesce(1).write.mode("overwrite").parquet(answer_path)
        prior = self.spark.read.parquet(answer_path)
        tagged = prior.withColumn("_last", F.max("landed_at").over(Window.partitionBy(F.lit(0))))
        state = tagged.agg(
            F.max("_last").alias("last_at"),
            F.max(F.when(F.col("landed_at") == F.col("_last"), F.col("prior_max"))).alias("max_before"),
            F.max("value").alias("max_through"),
        ).select(
            F.col("last_at").cast("timestamp_ntz").alias("last_at"),
            F.col("max_before").cast(self.value_type).alias("max_before"),
            F.col("max_through").cast(self.value_type).alias("max_through"),
            F.lit(batch_id).cast("bigint").alias("batch"),
        )
        state.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/state/v{batch_id:09d}")
        return groups.select("landed_at").join(prior.select("landed_at", "prior_max"), "landed_at", "left")

    def current(self) -> DataFrame:
        return self._previous(1 << 62)
