"""Alerts for fills that land after the refresh that covered their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeledger.functions.asof import next_time_after
from tradeledger.sources.fills import fill_ingest
from tradeledger.streaming.fill_stream import FillSink

ALERTS = T.StructType([
    T.StructField("snapshot_at", T.TimestampType()), T.StructField("account_id", T.LongType()),
    T.StructField("trade_id", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("landed_at", T.TimestampType())])


class AlertSink(FillSink):
    """One row per late fill, with the snapshot whose refresh missed it.

    ``snapshots`` is read anew for every batch. Copies that land later raise
    no second alert, as for fills.
    """

    schema = ALERTS

    def __init__(self, spark: SparkSession, root: str, snapshots: DataFrame):
        super().__init__(spark, root)
        self.snapshots = snapshots

    def rows(self, batch: DataFrame) -> DataFrame:
        due = next_time_after(fill_ingest(batch), "created_at", self.snapshots, "snapshot_at", "_missed")
        return due.where(F.col("landed_at") > F.col("_missed")).withColumn("snapshot_at", F.col("_missed")).select(*ALERTS.names)
