"""How many texts a Python task holds at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

TEXTS_PER_BATCH = "1000"
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPARK_DEFAULT = "10000"


def keep_text_batches_small(spark: SparkSession) -> None:
    """Send texts to Python 1,000 at a time for the rest of the session, unless it sets a number itself.

    Spark's own 10,000 texts of some 10 KB are 100 MB, held by the executor,
    by Arrow and by pandas for each task at once.
    """
    if spark.conf.get(SETTING, SPARK_DEFAULT) == SPARK_DEFAULT:
        spark.conf.set(SETTING, TEXTS_PER_BATCH)
