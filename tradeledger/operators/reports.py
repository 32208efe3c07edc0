"""Roll-ups of the trades table for accounts, coins and days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _closed() -> F.Column:
    return F.col("close_time").isNotNull()


def _open() -> F.Column:
    return F.col("close_time").isNull()


def _zero_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def ledger_totals(trades: DataFrame) -> DataFrame:
    """The sheet's totals row per account."""
    return trades.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(_closed()).alias("closed"),
        F.count_if(_open()).alias("open"),
        _zero_sum(F.when(_closed(), F.col("pnl"))).alias("realized_pnl"),
        _zero_sum(F.when(_open(), F.col("pnl"))).alias("unrealized_pnl"),
        F.count_if(_open() & F.col("pnl").isNull()).alias("unvalued"),
        _zero_sum(F.when(_open(), F.col("investment"))).alias("open_investment"))


def coin_pnl_rollup(trades: DataFrame) -> DataFrame:
    """Realized and unrealized profit per coin across accounts.

    Accounts are counted exactly by first grouping per (coin, account), so a
    popular coin is combined map-side instead of in one task.
    """
    per_account = trades.groupBy("coin", "account_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(_closed()).alias("closed"),
        F.count_if(_closed() & (F.col("pnl") > 0)).alias("wins"),
        F.sum(F.when(_closed(), F.col("pnl"))).alias("realized_pnl"),
        F.sum(F.when(_open(), F.col("pnl"))).alias("unrealized_pnl"),
        F.sum("investment").alias("invested"))
    return per_account.groupBy("coin").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("trades").alias("trades"), F.sum("closed").alias("closed"),
        F.sum("wins").alias("wins"),
        _zero_sum("realized_pnl").alias("realized_pnl"),
        _zero_sum("unrealized_pnl").alias("unrealized_pnl"),
        _zero_sum("invested").alias("invested"))


def daily_realized_pnl(trades: DataFrame) -> DataFrame:
    """Realized profit per account per UTC day on which trades closed."""
    return (trades.where(_closed())
            .groupBy("account_id", F.to_date("close_time").alias("close_date"))
            .agg(F.count(F.lit(1)).alias("trades"), F.sum("pnl").alias("pnl"),
                 F.sum("investment").alias("investment")))


def open_exposure(values: DataFrame) -> DataFrame:
    """Current USD exposure per coin over the valued open holdings."""
    return values.groupBy("coin").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("current_value").alias("valued"),
        _zero_sum("balance").alias("balance"),
        F.max("usd_price").alias("usd_price"),
        _zero_sum("current_value").alias("current_value"))


def approx_trade_pnl_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closed-trade pnl per coin.

    Each reported value is the pnl of a real trade whose rank is within
    ``n / accuracy`` of the exact one.
    """
    q = F.percentile_approx("pnl", [0.5, 0.9, 0.99], accuracy)
    return (trades.where(_closed()).groupBy("coin")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("coin", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_active_accounts(fills: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct trading accounts per UTC day, with exact fill counts."""
    return (fills.where(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("day"))
            .agg(F.approx_count_distinct("account_id", rsd).alias("accounts"),
                 F.count(F.lit(1)).alias("fills")))
