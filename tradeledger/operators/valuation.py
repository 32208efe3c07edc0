"""Quote-coin removal, valuation of open holdings, and report order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.scan import bucketed_row_number, join_spread
from tradeledger.functions.timeutil import millis

DAY_MS = 86_400_000
_LAST_BUCKET = 2**62


def drop_quote_coins(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Remove every trade in a coin the same account also used as a quote."""
    used = quotes.select("account_id", F.col("quote").alias("coin"))
    return join_spread(trades, used, ["account_id", "coin"], ["trade_no"], "left_anti")


def open_trades(trades: DataFrame) -> DataFrame:
    """Trades with no close time."""
    return trades.where(F.col("close_time").isNull())


def value_holdings(trades: DataFrame, balances: DataFrame, prices: DataFrame) -> DataFrame:
    """USD value of the holding in each (account_id, coin) with an open trade.

    ``current_value = usd_price * balance``; NULL when either is missing, so a
    coin without a wallet row is never valued as one unit. Only prices may be sent
    to every task; balances grow with the accounts.
    """
    coins = open_trades(trades).select("account_id", "coin").distinct()
    price = prices.select(F.col("currency").alias("coin"), "usd_price")
    bal = balances.select("account_id", F.col("currency").alias("coin"), "balance")
    return (join_spread(coins, price, ["coin"], ["account_id"], fixed=True)
            .join(bal.hint("merge"), ["account_id", "coin"], "left")
            .select("account_id", "coin", "usd_price", "balance",
                    (F.col("usd_price") * F.col("balance")).alias("current_value")))


def mark_to_market(trades: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``pnl``: net cash, plus the holding's current value for open trades."""
    v = values.select("account_id", "coin", "current_value")
    return (join_spread(trades, v, ["account_id", "coin"], ["trade_no"])
            .withColumn("pnl", F.when(F.col("close_time").isNull(),
                                      F.col("net_cash") + F.col("current_value"))
                        .otherwise(F.col("net_cash")))
            .drop("current_value"))


def sort_trades(trades: DataFrame) -> DataFrame:
    """Add ``report_no``: per account, closed trades by close time, open ones last.

    Ties go by open_time, coin and open_seq. Numbering is split by close day so
    that an account with very many trades is numbered by many tasks.
    """
    bucket = F.coalesce(F.floor(millis("close_time") / F.lit(DAY_MS)), F.lit(_LAST_BUCKET))
    order = [F.asc_nulls_last("close_time"), F.asc_nulls_last("open_time"),
             F.asc_nulls_last("coin"), F.asc_nulls_last("open_seq")]
    return bucketed_row_number(trades, ["account_id"], bucket, order, "report_no")


def ledger_order(rows: DataFrame) -> DataFrame:
    """Add ``row_no``: per account, open rows first, then newest close first.

    Ties go by open_time, coin and open_seq descending, NULLs last.
    """
    bucket = F.coalesce(-F.floor(millis("close_time") / F.lit(DAY_MS)), F.lit(-_LAST_BUCKET))
    order = [F.desc_nulls_first("close_time"), F.desc_nulls_last("open_time"),
             F.desc_nulls_last("coin"), F.desc_nulls_last("open_seq")]
    return bucketed_row_number(rows, ["account_id"], bucket, order, "row_no")
