"""A versioned ledger table on plain Parquet.

Parquet has no atomic merge, and a job must not overwrite the table it reads.
Each version is therefore written to its own new folder; only after the write
has succeeded is a row appended to a small commit log. Readers take the
highest committed version, so a half-written version is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeledger.functions.timeutil import ts_lit, utc

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("kept", T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("records_upto", T.LongType()),
        T.StructField("pages_upto", T.LongType())])),
])


class LedgerStore:
    """Versions of one ledger table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def write(self, ledger: DataFrame, path: str) -> None:
        ledger.write.parquet(path)

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def latest(self):
        """The newest committed log row, or None."""
        return self.log().orderBy(F.desc("version")).limit(1).first()

    def latest_upto(self, as_of):
        """The newest version of the latest time that is not after ``as_of``, or None."""
        return self.log().where(F.col("as_of") <= ts_lit(as_of)).orderBy(F.desc("as_of"), F.desc("version")).limit(1).first()

    def read_latest(self) -> DataFrame | None:
        head = self.latest()
        return None if head is None else self.read(head["path"])

    def latest_before(self, as_of):
        """The newest version of the latest time before ``as_of``, or None."""
        return self.log().where(F.col("as_of") < ts_lit(as_of)).orderBy(F.desc("as_of"), F.desc("version")).limit(1).first()

    def before(self, as_of) -> DataFrame | None:
        """The ledger of ``latest_before``."""
        head = self.latest_before(as_of)
        return None if head is None else self.read(head["path"])

    def commit(self, ledger: DataFrame, as_of, kept: tuple | None = None) -> DataFrame:
        """Write ``ledger`` as the next version and return it as read back.

        ``kept`` says where the fills for the next refresh lie and how far they
        reach: (path, records_upto, pages_upto), times in epoch microseconds.
        """
        head = self.latest()
        version = 1 if head is None else head["version"] + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        self.write(ledger, path)
        row = [(version, None if as_of is None else utc(as_of), path, dt.datetime.now(), kept)]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        return self.read(path)
