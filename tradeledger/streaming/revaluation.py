"""Revalue open trades continuously as price snapshots land.

The newest readable price per currency is kept as streaming aggregation
state, one row per currency: the maximum of (snapshot_at, price), so a late
tick with an older snapshot time never replaces a newer price. Each
micro-batch joins the current prices with the open trades and commits the
revalued trades as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeledger.functions.scan import join_spread
from tradeledger.functions.timeutil import ts_lit
from tradeledger.plans.store import LedgerStore
from tradeledger.sources.prices import price_entries
from tradeledger.sources.landed import stream_reader
from tradeledger.sources.schemas import PRICE_TICKS

REVALUED_COLUMNS = ["account_id", "coin", "trade_no", "usd_price", "priced_at", "balance", "pnl"]


def revalue(open_trades: DataFrame, prices: DataFrame, balances: DataFrame) -> DataFrame:
    """pnl = net_cash + usd_price * balance for every open trade."""
    price = prices.select(F.col("currency").alias("coin"), "usd_price", "priced_at")
    bal = balances.select("account_id", F.col("currency").alias("coin"), "balance")
    return (join_spread(open_trades, price, ["coin"], ["account_id"], fixed=True).join(bal, ["account_id", "coin"], "left")
            .withColumn("pnl", F.col("net_cash") + F.col("usd_price") * F.col("balance"))
            .select(*REVALUED_COLUMNS))


def start_revaluation_stream(spark: SparkSession, ticks_path: str, open_trades: DataFrame,
                             balances: DataFrame, store: LedgerStore, checkpoint: str,
                             as_of=None, available_now: bool = True,
                             interval: str = "1 minute",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream price ticks and commit revalued ``open_trades`` after every batch.

    ``open_trades`` needs account_id, coin, trade_no and net_cash; it and
    ``balances`` should be written tables, since every batch reads them.
    """
    reader, load_path = stream_reader(spark, ticks_path, PRICE_TICKS, max_files_per_trigger)
    rows = price_entries(reader.parquet(load_path)).where(F.col("usd_price").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("snapshot_at") <= ts_lit(as_of))
    latest = rows.groupBy("currency").agg(F.max(F.struct("snapshot_at", "usd_price")).alias("_p"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        prices = batch.select("currency", F.col("_p.usd_price").alias("usd_price"),
                              F.col("_p.snapshot_at").alias("priced_at"))
        store.commit(revalue(open_trades, prices, balances), None)

    writer = (latest.writeStream.outputMode("complete").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()
