"""Jobs of the trade computation, from symbols to the valued trades table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions.scan import join_spread
from tradeledger.jobs.common import LedgerInputs
from tradeledger.operators.cutting import anchor_positions as _anchor
from tradeledger.operators.pricing import intermediaries as _intermediaries
from tradeledger.operators.pricing import quote_currencies as _quotes
from tradeledger.operators.pricing import unpriced_fills as _unpriced
from tradeledger.operators.symbols import signed_quantity as _signed
from tradeledger.operators.symbols import split_symbol as _split
from tradeledger.operators.valuation import open_trades as _open


def split_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin and quote currency of every typed fill."""
    fills = LedgerInputs(spark, data_dir).typed
    return _split(fills).select("account_id", "trade_id", "symbol", "coin", "quote")


def signed_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed coin quantity of every typed fill: + for buys, - otherwise."""
    fills = LedgerInputs(spark, data_dir).typed
    return _signed(fills).select("account_id", "trade_id", "side", "size", "qty")


def running_quantity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Running coin quantity per account over its fills in time order."""
    inp = LedgerInputs(spark, data_dir, as_of)
    return _anchor(inp.prepared, None).select(
        "account_id", "trade_id", "coin", "created_at", "seq", "qty", "running_qty")


def final_quantity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Net coin quantity the fills imply, per account and coin."""
    inp = LedgerInputs(spark, data_dir, as_of)
    return inp.prepared.groupBy("account_id", "coin").agg(
        F.sum("qty").alias("final_qty"), F.count(F.lit(1)).alias("fills"))


def anchor_positions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Held position after every fill, anchored to the balance at the snapshot."""
    inp = LedgerInputs(spark, data_dir, as_of)
    return _anchor(inp.prepared, inp.balances).select(
        "account_id", "trade_id", "coin", "running_qty", "balance", "position")


def quote_currencies(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Currencies each account has used as a quote."""
    return _quotes(LedgerInputs(spark, data_dir, as_of).prepared)


def intermediaries(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Quote currencies that are not stablecoins, per account."""
    inp = LedgerInputs(spark, data_dir, as_of)
    return _intermediaries(inp.prepared, inp.cfg)


def position_reconciliation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fill-implied quantity against wallet balance per account and coin."""
    inp = LedgerInputs(spark, data_dir, as_of)
    implied = final_quantity(spark, data_dir, inp.as_of).select(
        "account_id", "coin", F.col("final_qty").alias("fill_qty"), F.lit(True).alias("has_fills"))
    held = inp.balances.select("account_id", F.col("currency").alias("coin"), "balance",
                               F.lit(True).alias("has_wallet"))
    both = implied.join(held, ["account_id", "coin"], "full")
    return both.select(
        "account_id", "coin", "fill_qty", "balance",
        (F.col("balance") - F.col("fill_qty")).alias("offset"),
        F.coalesce("has_fills", F.lit(False)).alias("has_fills"),
        F.coalesce("has_wallet", F.lit(False)).alias("has_wallet"))


def _intermediary_rows(inp: LedgerInputs) -> DataFrame:
    q = F.col("quote")
    return inp.priced.where(q.isNotNull() & ~q.isin(*inp.cfg.stablecoins))


def previous_rate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """USD rate of each intermediary-quoted fill from the latest earlier anchor fill."""
    inp = LedgerInputs(spark, data_dir, as_of)
    return _intermediary_rows(inp).select("account_id", "trade_id", "quote", "prev_rate")


def next_rate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """USD rate of each intermediary-quoted fill from the earliest later anchor fill."""
    inp = LedgerInputs(spark, data_dir, as_of)
    return _intermediary_rows(inp).select("account_id", "trade_id", "quote", "next_rate")


def price_in_usd(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """USD price of every fill."""
    inp = LedgerInputs(spark, data_dir, as_of)
    return inp.priced.select("account_id", "trade_id", "quote", "side", "price", "price_usd")


def cash_flow(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """USD cash moved by every fill."""
    inp = LedgerInputs(spark, data_dir, as_of)
    return inp.priced.select("account_id", "trade_id", "qty", "price_usd", "cash_flow")


def unpriced_fills(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fills without a USD cash flow, counted per account, coin and cause."""
    return _unpriced(LedgerInputs(spark, data_dir, as_of).priced)


def flag_closes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fills after which less than the dust limit of the coin remains."""
    d = LedgerInputs(spark, data_dir, as_of).detail
    return d.select("account_id", "trade_id", "position", "price_usd", "is_close")


def flag_opens(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fills that open a trade."""
    d = LedgerInputs(spark, data_dir, as_of).detail
    return d.select("account_id", "trade_id", "coin", "is_close", "is_open")


def number_trades(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Trade number of every fill."""
    d = LedgerInputs(spark, data_dir, as_of).detail
    return d.select("account_id", "trade_id", "coin", "trade_no")


def trade_running_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Running USD cash and coin quantity within each trade."""
    d = LedgerInputs(spark, data_dir, as_of).detail
    return d.select("account_id", "trade_id", "coin", "trade_no", "trade_cash", "trade_qty")


def holding_time(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Milliseconds each level of a trade lasted."""
    d = LedgerInputs(spark, data_dir, as_of).detail
    return d.select("account_id", "trade_id", "trade_no", "hold_ms")


def trade_net_cash(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Net USD cash of every trade."""
    s = LedgerInputs(spark, data_dir, as_of).summary
    return s.select("account_id", "coin", "trade_no", "net_cash")


def time_weighted_investment(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Time-weighted mean USD investment of every trade."""
    s = LedgerInputs(spark, data_dir, as_of).summary
    return s.select("account_id", "coin", "trade_no", "investment")


def trade_times(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Open and close time of every trade."""
    s = LedgerInputs(spark, data_dir, as_of).summary
    return s.select("account_id", "coin", "trade_no", "open_time", "open_seq", "close_time")


def summarize_trades(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row per trade before valuation, quote coins included."""
    s = LedgerInputs(spark, data_dir, as_of).summary
    return s.select("account_id", "coin", "trade_no", "investment", "net_cash", "open_time",
                    "open_seq", "close_time", "fills", "unpriced_fills")


def drop_quote_coins(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Trades without the coins the account also used as quotes."""
    k = LedgerInputs(spark, data_dir, as_of).kept
    return k.select("account_id", "coin", "trade_no", "investment", "net_cash", "open_time",
                    "open_seq", "close_time", "fills", "unpriced_fills")


def trade_ledger(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The valued round-trip trades of every account, written as a table."""
    inp = LedgerInputs(spark, data_dir, as_of)
    trades = inp.ledger
    inp.remove_scratch()
    return trades


def open_trades(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Trades still open."""
    t = LedgerInputs(spark, data_dir, as_of).ledger
    return _open(t).select("account_id", "coin", "trade_no", "open_time", "open_seq",
                           "investment", "pnl", "unpriced_fills")


def value_holdings(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Current USD value of every holding with an open trade."""
    return LedgerInputs(spark, data_dir, as_of).values


def mark_to_market(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Profit or loss of every trade, open ones marked at the current price."""
    m = LedgerInputs(spark, data_dir, as_of).marked
    return m.select("account_id", "coin", "trade_no", "close_time", "net_cash", "pnl")


def sort_trades(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Report position of every trade within its account."""
    t = LedgerInputs(spark, data_dir, as_of).ledger
    return t.select("account_id", "coin", "trade_no", "close_time", "open_time", "open_seq",
                    "report_no")


def trade_fill_detail(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every fill of every reported trade with its position, price and flags."""
    inp = LedgerInputs(spark, data_dir, as_of)
    quotes = inp.quotes.select("account_id", F.col("quote").alias("coin"))
    return join_spread(inp.detail, quotes, ["account_id", "coin"], ["trade_id"], "left_anti").select(
        "account_id", "trade_id", "coin", "quote", "trade_no", "created_at", "seq", "qty",
        "position", "price_usd", "cash_flow", "is_close", "is_open", "hold_ms")
