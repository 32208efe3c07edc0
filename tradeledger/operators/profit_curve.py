"""Every account's profit at the end of every day, and how far it is below its peak.

A day's fills of a coin are first reduced to one row: the cash of the trades
that closed, and what the last fill left behind. Only coins with an open trade
are followed from day to day, since only their worth changes without fills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.asof import latest_before
from tradeledger.functions.scan import RUNNING, join_spread
from tradeledger.functions.timeutil import millis, ts_lit
from tradeledger.operators.cutting import COIN, ORDER

DAY_MS = 86_400_000


def _last_day(as_of) -> Column:
    """The last day that begins before ``as_of``, in days since 1970."""
    return F.floor((millis(ts_lit(as_of)) - 1) / DAY_MS)


def day_ends(detail: DataFrame, quotes: DataFrame) -> DataFrame:
    """(account_id, coin, day, until, closed_cash, is_open, cash, position) per coin and day with fills.

    ``closed_cash`` is the cash of all trades that closed on the day. The others
    hold from the day's end to the next day with fills, ``until``: whether a trade
    is open, its cash so far and the coin's last known position. Coins that the
    account used as a quote are left out.
    """
    fill = F.struct(*ORDER, "is_close", "cash_so_far", "position")
    days = detail.groupBy(*COIN, F.floor(F.col("t_ms") / DAY_MS).alias("day")).agg(
        F.sum(F.when(F.col("is_close"), F.col("cash_so_far")).otherwise(0.0)).alias("closed_cash"),
        F.max(fill).alias("_last"), F.max(F.when(F.col("position").isNotNull(), fill)).alias("_known"))
    used = quotes.select("account_id", F.col("quote").alias("coin"))
    over_days = Window.partitionBy(*COIN).orderBy("day")
    return join_spread(days, used, COIN, ["day"], "left_anti").select(
        *COIN, "day", F.lead("day").over(over_days).alias("until"), "closed_cash",
        (~F.col("_last.is_close")).alias("is_open"), F.col("_last.cash_so_far").alias("cash"),
        F.last("_known.position", ignorenulls=True).over(over_days.rowsBetween(*RUNNING)).alias("position"))


def _open_profits(ends: DataFrame, prices: DataFrame, last_day: Column) -> DataFrame:
    """(account_id, day, open_pnl, unvalued): profit of the trades open at each day's end."""
    upto = F.coalesce(F.col("until") - 1, last_day)
    held = ends.where("is_open").select(
        *COIN, "cash", "position", F.explode(F.sequence("day", upto)).alias("day")).withColumn(
        "ends_at", F.timestamp_millis((F.col("day") + 1) * DAY_MS))
    events = prices.where(F.col("usd_price").isNotNull()).select(
        F.col("currency").alias("key"), F.col("snapshot_at").alias("at"), F.col("usd_price").alias("value"))
    # Each coin's price at a day's end is looked up once, however many accounts hold it.
    closing = latest_before(held.select("coin", "ends_at").distinct(), events, "coin", "ends_at", "usd_price")
    pnl = F.col("cash") + F.col("position") * F.col("usd_price")
    return join_spread(held, closing, ["coin", "ends_at"], ["account_id"], fixed=True).groupBy("account_id", "day").agg(
        F.sum(pnl).alias("open_pnl"), F.count_if(pnl.isNull()).alias("unvalued"))


def profit_curve(ends: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """One row per account and day, from its first trade to the last day before ``as_of``.

    ``total_pnl`` is the cash of all trades so far, with what open ones hold at the
    last price before midnight. A trade whose holding or price is unknown adds
    nothing while it is open and is counted in ``unvalued``. The peak is never
    below zero. ``ends`` comes from ``day_ends`` and is read three times.
    """
    last_day = _last_day(as_of)
    calendar = ends.groupBy("account_id").agg(F.min("day").alias("_first")).select(
        "account_id", F.explode(F.sequence("_first", last_day)).alias("day"))
    closed = ends.groupBy("account_id", "day").agg(F.sum("closed_cash").alias("closed_cash"))
    so_far = Window.partitionBy("account_id").orderBy("day").rowsBetween(*RUNNING)
    none = F.lit(0.0)
    total = F.sum(F.coalesce("closed_cash", none)).over(so_far) + F.coalesce("open_pnl", none)
    return (calendar.join(closed, ["account_id", "day"], "left")
            .join(_open_profits(ends, prices, last_day), ["account_id", "day"], "left")
            .withColumn("total_pnl", F.round(total, 2))
            .withColumn("peak_pnl", F.greatest(F.max("total_pnl").over(so_far), none))
            .select("account_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "total_pnl",
                    F.coalesce("unvalued", F.lit(0)).cast("long").alias("unvalued"), "peak_pnl",
                    (F.col("peak_pnl") - F.col("total_pnl")).alias("drawdown")))
