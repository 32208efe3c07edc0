"""What accounts are worth at each wallet snapshot, what moved in or out, and what they earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.config import LedgerConfig
from tradeledger.functions.asof import latest_before
from tradeledger.functions.scan import join_spread
from tradeledger.operators.symbols import signed_quantity, split_symbol

WEEK_MS = 7 * 24 * 3_600_000
# Unexplained changes below these are rounding: in dollars, or in units without a price.
MIN_USD = 1.0
MIN_UNITS = 0.000001


def snapshot_periods(wallets: DataFrame) -> DataFrame:
    """Every account's snapshot times with the one before (``from_at``) and after (``next_at``)."""
    order = Window.partitionBy("account_id").orderBy("at")
    times = wallets.select("account_id", F.col("snapshot_at").alias("at")).distinct()
    return times.withColumns({"from_at": F.lag("at").over(order), "next_at": F.lead("at").over(order)})


def with_price(rows: DataFrame, prices: DataFrame, at: str, cfg: LedgerConfig = LedgerConfig()) -> DataFrame:
    """Add ``usd_price``, the latest price of ``currency`` at the snapshot time ``at``.

    Each pair of currency and time is looked up once, however many accounts have it.
    """
    events = prices.where(F.col("usd_price").isNotNull()).select(
        F.col("currency").alias("key"), F.col("snapshot_at").alias("at"), F.col("usd_price").alias("value"))
    asked = latest_before(rows.select("currency", at).distinct(), events, "currency", at, "usd_price")
    stable = F.col("currency").isin(*cfg.stablecoins)
    return join_spread(rows, asked, ["currency", at], ["account_id"], fixed=True).withColumn(
        "usd_price", F.when(stable, F.lit(1.0)).otherwise(F.col("usd_price")))


def _explained(fills: DataFrame, periods: DataFrame) -> DataFrame:
    """What fills did to each currency between two snapshots: coin, quote and fee amounts."""
    spans = periods.select(F.col("account_id").alias("key"), "at", F.struct("next_at").alias("value"))
    dated = latest_before(signed_quantity(split_symbol(fills)), spans, "account_id", "created_at", "_span", WEEK_MS)
    paid = F.when(F.col("side").eqNullSafe("buy"), -F.col("funds")).otherwise(F.col("funds"))
    amounts = [("coin", F.col("qty")), ("quote", paid), ("fee_currency", -F.col("fee"))]
    parts = F.explode(F.array(*[F.struct(F.col(c).alias("currency"), a.alias("amount")) for c, a in amounts]))
    # A fill may touch a currency twice, such as a fee in the quote, and counts once as unclear.
    return (dated.select("account_id", "trade_id", F.col("_span.next_at").alias("to_at"), parts.alias("_p"))
            .where("to_at is not null and _p.currency is not null")
            .groupBy("account_id", "trade_id", "to_at", "_p.currency")
            .agg(F.sum("_p.amount").alias("_sum"), F.count("_p.amount").alias("_n"), F.count(F.lit(1)).alias("_of"))
            .groupBy("account_id", "currency", "to_at")
            .agg(F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("explained"),
                 F.count_if(F.col("_n") < F.col("_of")).alias("unclear_fills")))


def wallet_transfers(wallets: DataFrame, fills: DataFrame, prices: DataFrame,
                     cfg: LedgerConfig = LedgerConfig()) -> DataFrame:
    """Deposits and withdrawals: balance changes that fills and fees don't explain.

    One row per account, currency and snapshot where at least a dollar moved, or
    any amount of a currency without a price. An unreadable balance gives a row
    with unknown amount. A balance counts for the period that it ends and, with
    the other sign, for the one that it begins.
    """
    periods = snapshot_periods(wallets)
    held = wallets.groupBy("account_id", "currency", F.col("snapshot_at").alias("at")).agg(
        F.coalesce(F.sum("balance"), F.lit(0.0)).alias("b"), F.count_if(F.col("balance").isNull()).alias("bad"))
    ends = F.explode(F.array(
        F.struct(F.col("from_at"), F.when(F.col("from_at").isNotNull(), F.col("at")).alias("to_at"), F.col("b").alias("b")),
        F.struct(F.col("at").alias("from_at"), F.col("next_at").alias("to_at"), (-F.col("b")).alias("b"))))
    changes = (held.join(periods, ["account_id", "at"]).select("account_id", "currency", "bad", ends.alias("_e"))
               .where("_e.to_at is not null").groupBy("account_id", "currency", "_e.from_at", "_e.to_at")
               .agg(F.sum("_e.b").alias("change"), F.sum("bad").alias("bad")))
    rows = changes.join(_explained(fills, periods), ["account_id", "currency", "to_at"], "left")
    amount = F.when(F.col("bad") == 0, F.col("change") - F.coalesce("explained", F.lit(0.0)))
    rows = with_price(rows.withColumn("amount", amount), prices, "to_at", cfg).withColumn(
        "usd_value", F.col("amount") * F.col("usd_price"))
    moved = F.when(F.col("usd_price").isNotNull(), F.abs("usd_value") >= MIN_USD).otherwise(F.abs("amount") > MIN_UNITS)
    return rows.where(F.col("amount").isNull() | moved).select(
        "account_id", "currency", "from_at", "to_at", "amount", "usd_value",
        F.coalesce("unclear_fills", F.lit(0)).cast("long").alias("unclear_fills"))


def account_performance(wallets: DataFrame, transfers: DataFrame, prices: DataFrame,
                        cfg: LedgerConfig = LedgerConfig()) -> DataFrame:
    """Worth of every account at every snapshot, and its profit since the one before."""
    valued = with_price(wallets, prices, "snapshot_at", cfg)
    balance, price = F.col("balance"), F.col("usd_price")
    worth = valued.groupBy("account_id", "snapshot_at").agg(
        F.coalesce(F.sum(balance * price), F.lit(0.0)).alias("equity_usd"),
        F.count_if(balance.isNull() | ((balance != 0) & price.isNull())).alias("unvalued"),
        F.count_if(balance.isNull()).alias("_bad"))
    moved = transfers.groupBy("account_id", F.col("to_at").alias("snapshot_at")).agg(F.sum("usd_value").alias("_moved"))
    order = Window.partitionBy("account_id").orderBy("snapshot_at")
    rows = worth.join(moved, ["account_id", "snapshot_at"], "left").withColumns({
        "_before": F.lag("equity_usd").over(order), "_bad_before": F.lag("_bad").over(order)})
    moved_usd = F.when(F.col("_before").isNotNull(), F.coalesce("_moved", F.lit(0.0)))
    readable = (F.col("_bad") == 0) & (F.col("_bad_before") == 0)
    return rows.withColumn("transfers_usd", moved_usd).select(
        "account_id", "snapshot_at", "equity_usd", "unvalued", "transfers_usd",
        F.when(readable, F.round(F.col("equity_usd") - F.col("_before") - F.col("transfers_usd"), 2)).alias("profit_usd"))
