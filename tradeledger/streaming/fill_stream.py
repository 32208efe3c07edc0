"""Continuous ingest of landed fill records into the typed fills table.

Each micro-batch is typed and deduplicated by itself, then anti-joined with
the fills already written, reading only the created-date partitions the batch
touches: a copy carries its fill's creation time, so it can only collide in
that partition. Batches run one after the other and are written to their own
partitions with dynamic overwrite. So a batch needs only its own number to know
which fills came before, a replayed one rewrites itself instead of adding rows,
and readers see everything up to the last batch in the commit log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradeledger.sources.fills import fill_ingest
from tradeledger.sources.landed import stream_reader
from tradeledger.sources.schemas import FILL_RECORDS, FILLS

_BATCH_LOG = T.StructType([T.StructField("batch", T.LongType())])


class FillSink:
    """The typed fills table written by the stream, under ``root``."""

    schema = FILLS

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data = f"{self.root}/data"
        self.log = f"{self.root}/_batches"

    def rows(self, batch: DataFrame) -> DataFrame:
        """What a batch of landed records adds, each fill once."""
        return fill_ingest(batch)

    def _stored(self) -> DataFrame:
        stored = T.StructType([*self.schema.fields, T.StructField("created_date", T.DateType()), *_BATCH_LOG.fields])
        return self.spark.read.schema(stored).parquet(self.data)

    def table(self) -> DataFrame:
        """The committed rows."""
        try:
            last = self.spark.read.schema(_BATCH_LOG).json(self.log).agg(F.max("batch")).first()[0]
        except AnalysisException:
            last = None
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self._stored().where(F.col("batch") <= last).select(*self.schema.names)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        typed = self.rows(batch).withColumn("created_date", F.to_date("created_at"))
        if batch_id > 0:
            dates = [r[0] for r in typed.select("created_date").distinct().collect()]
            earlier = (F.col("batch") < batch_id) & F.col("created_date").isin(dates)
            seen = self._stored().where(earlier).select("account_id", "trade_id")
            typed = typed.join(seen, ["account_id", "trade_id"], "left_anti")
        (typed.withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("created_date", "batch").parquet(self.data))
        (self.spark.createDataFrame([(batch_id,)], _BATCH_LOG).coalesce(1)
         .write.mode("append").json(self.log))


def start_fill_stream(spark: SparkSession, records_path: str, sink: FillSink, checkpoint: str,
                      available_now: bool = True, interval: str = "1 minute",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start streaming landed fill records from ``records_path`` into ``sink``."""
    reader, load_path = stream_reader(spark, records_path, FILL_RECORDS, max_files_per_trigger)
    writer = (reader.parquet(load_path).writeStream.foreachBatch(sink.write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()
