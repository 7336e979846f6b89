"""A stored table that is replaced as a whole, one committed version at a time.

Each commit writes the full table into a new ``v=<n>`` folder and only then
appends a one-line record to the table's ``_log``.  Readers take the
highest logged version, so a job that stops half-way leaves the last
committed version readable, and a rerun simply writes a newer version.
Nothing is ever overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("note", T.StringType())])


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _log(self) -> DataFrame | None:
        if not self._exists(f"{self.path}/_log"):
            return None
        return self.spark.read.schema(_LOG_SCHEMA).json(f"{self.path}/_log")

    def _latest(self) -> Row | None:
        log = self._log()
        return None if log is None else log.orderBy(F.desc("version")).first()

    def latest_version(self) -> int | None:
        latest = self._latest()
        return latest and latest["version"]

    def latest_note(self) -> str | None:
        """What the last commit was said to be."""
        latest = self._latest()
        return latest and latest["note"]

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={v:012d}")

    def commit(self, df: DataFrame, note: str = "") -> int:
        """Write ``df`` as the next version and log it; returns the version number."""
        current = self.latest_version()
        v = 0 if current is None else current + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={v:012d}")
        self.spark.createDataFrame([(v, note)], _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.path}/_log")
        return v
