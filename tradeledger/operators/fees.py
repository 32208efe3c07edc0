"""Trading fees in US dollars, and each trade's profit after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.config import LedgerConfig
from tradeledger.functions.asof import latest_before

TRADE = ["account_id", "coin", "trade_no"]


def fees_in_usd(fills: DataFrame, prices: DataFrame, cfg: LedgerConfig = LedgerConfig()) -> DataFrame:
    """Add ``fee_usd``: the fee at its currency's latest price when the fill happened.

    ``prices`` has snapshot_at, currency and usd_price. Stablecoins are worth
    exactly one dollar. A fee without amount, currency or price is NULL.
    """
    stable = F.coalesce(F.col("fee_currency").isin(*cfg.stablecoins), F.lit(False))
    rates = prices.where(F.col("usd_price").isNotNull()).select(
        F.col("currency").alias("key"), F.col("snapshot_at").alias("at"), F.col("usd_price").alias("value"))
    known = fills.where(stable).withColumn("_rate", F.lit(1.0))
    looked_up = latest_before(fills.where(~stable), rates, "fee_currency", "created_at", "_rate", send_small=True)
    return known.unionByName(looked_up).withColumn("fee_usd", F.col("fee") * F.col("_rate")).drop("_rate")


def fee_totals() -> dict[str, Column]:
    """Sums over the fills of a trade: those with an id, their known fees, and how many are unknown.

    They are taken in the same pass that sums up the trades, so fills are not cut into trades again.
    """
    charged = F.col("trade_id").isNotNull()
    return {"charged_fills": F.count_if(charged),
            "fees_usd": F.coalesce(F.sum(F.when(charged, F.col("fee_usd"))), F.lit(0.0)),
            "unknown_fees": F.count_if(charged & F.col("fee_usd").isNull())}


def trade_fees(trades: DataFrame) -> DataFrame:
    """Fees of trades with ``fee_totals``: the known ones summed, the unknown ones counted."""
    return trades.where("charged_fills > 0").select(*TRADE, F.col("charged_fills").alias("fills"), "fees_usd", "unknown_fees")


def fee_adjusted_pnl(trades: DataFrame) -> DataFrame:
    """Profit of every trade with ``fee_totals`` before and after its known fees."""
    return trades.where("charged_fills > 0").dropna(subset=TRADE).select(
        *TRADE, "close_time", F.col("pnl").alias("gross_pnl"), "fees_usd",
        (F.col("pnl") - F.col("fees_usd")).alias("net_pnl"), "unknown_fees")
