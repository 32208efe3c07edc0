"""Keep round-trip trades current as single fills land.

A fill that lands late can cut an account's earlier trades differently, price
an older sale or remove a coin, so every batch computes the trades of the accounts
that it touches again, from all their fills. Fills are stored by groups of
accounts, so a batch reads only the groups it needs. Each batch writes its own
folders and then a row in the commit log. The current trades of an account
are those of the last committed batch that touched it; a batch that
runs again after a stop writes the same folders anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRADES = ("account_id long, coin string, trade_no long, open_time timestamp, open_seq long, close_time timestamp, "
          "investment double, pnl double, fills long, unpriced_fills long")
# Groups of accounts whose fills are stored together.
GROUPS = 64
# The batch of fills that are there before the stream starts.
BEFORE = -1


class TradeTable:
    """All fills and current trades under ``root``.

    ``trades_of`` computes the trades of whole accounts from their fill
    deliveries, which may repeat.
    """

    def __init__(self, spark: SparkSession, root: str, trades_of: Callable[[DataFrame], DataFrame], groups: int = GROUPS):
        self.spark, self.root, self.trades_of, self.groups = spark, root.rstrip("/"), trades_of, groups

    def _last(self) -> int | None:
        try:
            return self.spark.read.schema("batch long").json(f"{self.root}/_batches").agg(F.max("batch")).first()[0]
        except AnalysisException:
            return None

    def _written(self, name: str, schema: str, upto: int) -> DataFrame:
        return self.spark.read.schema(f"{schema}, batch long").parquet(f"{self.root}/{name}").where(F.col("batch") <= upto)

    def _write(self, rows: DataFrame, name: str, batch_id: int, *by: str) -> None:
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{self.root}/{name}/batch={batch_id}")

    def add(self, deliveries: DataFrame, batch_id: int) -> None:
        """Store a batch of fills and bring the trades of their accounts up to date."""
        group = F.pmod(F.xxhash64("account_id"), F.lit(self.groups)).cast("int")
        fields = T.StructType(deliveries.schema.fields).simpleString()[len("struct<"):-1].replace(":", " ")
        self._write(deliveries.withColumn("part", group), "fills", batch_id, "part")
        stored = self._written("fills", f"{fields}, part int", batch_id)
        touched = stored.where(F.col("batch") == batch_id).select("account_id", "part").distinct()
        self._write(touched.select("account_id"), "accounts", batch_id)
        # At most one value for each group of accounts.
        parts = [row.part for row in touched.select("part").distinct().collect()]
        accounts = self._written("accounts", "account_id long", batch_id).where(F.col("batch") == batch_id).select("account_id")
        fills = stored.where(F.col("part").isin(parts)).join(accounts, "account_id", "left_semi")
        self._write(self.trades_of(fills.drop("part", "batch")), "trades", batch_id)
        self.spark.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("append").json(f"{self.root}/_batches")

    def start_with(self, deliveries: DataFrame) -> None:
        """Add fills that come by another way than the stream, unless an earlier run did."""
        if self._last() is None:
            self.add(deliveries, BEFORE)

    def trades(self) -> DataFrame:
        """The current trades of every account."""
        last = self._last()
        if last is None:
            return self.spark.createDataFrame([], TRADES)
        newest = self._written("accounts", "account_id long", last).groupBy("account_id").agg(F.max("batch").alias("batch"))
        return self._written("trades", TRADES, last).join(newest, ["account_id", "batch"]).drop("batch")
