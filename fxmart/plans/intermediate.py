"""Intermediate tables of a job: written once to the shared folder, removed when their step or the application ends."""

from __future__ import annotations

import tempfile
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and cut lineage there. When the setting is absent
    and Spark runs in local mode (tests, a laptop), a fresh folder under the
    system temporary folder is created and registered; on a cluster the
    setting is required.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="fxmart-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def _hadoop_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


_step: ContextVar[Intermediates | None] = ContextVar("step", default=None)


class Intermediates:
    """The intermediate tables that a step makes in its ``with`` block, removed when the block ends.

    With ``keep`` they stay until ``remove`` is called, for a step that returns a
    DataFrame still reading them; a surrounding block removes them too.
    """

    def __init__(self, spark: SparkSession, keep: bool = False):
        self._spark, self._keep = spark, keep
        self.folders: list[str] = []

    def __enter__(self) -> Intermediates:
        self._before = _step.set(self)
        return self

    def __exit__(self, *failure) -> None:
        _step.reset(self._before)
        if not self._keep:
            self.remove()
        elif outer := _step.get():
            outer.folders += self.folders

    def remove(self, unless_read_by: DataFrame | None = None) -> None:
        """Remove the tables, but for those that this DataFrame reads."""
        read = unless_read_by.inputFiles() if unless_read_by is not None and self.folders else []
        kept = [f for f in self.folders if any(f"{f.rsplit('/', 1)[-1]}/" in name for name in read)]
        for folder in self.folders:
            if folder not in kept:
                path, files = _hadoop_path(self._spark, folder)
                files.delete(path, True)
        self.folders = kept


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """The name of a new folder below the shared folder, for one run of a job.

    Whatever the job writes there is removed when the step ends whose
    ``Intermediates`` block made it, or else when the Spark application ends.
    """
    folder = f"{shared_folder(spark)}/fxmart/{purpose}-{uuid.uuid4().hex}"
    path, files = _hadoop_path(spark, folder)
    files.mkdirs(path)
    files.deleteOnExit(path)
    if step := _step.get():
        step.folders.append(folder)
    return folder


class Stored:
    """Rows written once to a fresh folder of this run; ``rows`` reads them back. ``options`` are those of Spark's writer."""

    def __init__(self, df: DataFrame, purpose: str, **options):
        self._spark = df.sparkSession
        self._folder = fresh_folder(self._spark, purpose)
        df.write.mode("overwrite").options(**options).parquet(self._folder)
        self.rows = self._spark.read.schema(df.schema).parquet(self._folder)

    def discard(self) -> None:
        """Remove the written rows, once nothing reads them any more."""
        path, files = _hadoop_path(self._spark, self._folder)
        files.delete(path, True)


def materialize(df: DataFrame, purpose: str, **options) -> DataFrame:
    """Write ``df`` once to a fresh folder and read it back.

    Cuts the lineage: later passes over the result read the written rows, and
    a lost executor costs a re-read, not a recomputation from the landed text.
    """
    return Stored(df, purpose, **options).rows

