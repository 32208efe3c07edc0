"""The trade ledger: fills, balances and prices to valued round-trip trades."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeledger.config import LedgerConfig
from tradeledger.operators.cutting import Persist, fill_detail, summarize_trades
from tradeledger.operators.pricing import prepare_fills, priced_fills, quote_currencies
from tradeledger.session import store_table
from tradeledger.operators.valuation import (drop_quote_coins, mark_to_market, sort_trades,
                                             value_holdings)

TRADE_COLUMNS = ["account_id", "coin", "trade_no", "open_time", "open_seq", "close_time",
                 "investment", "pnl", "fills", "unpriced_fills", "report_no"]


def account_trades(fills: DataFrame, balances: DataFrame, as_of=None,
                   cfg: LedgerConfig = LedgerConfig(), quotes: DataFrame | None = None,
                   earlier: DataFrame | None = None, persist: Persist | None = None) -> DataFrame:
    """Trades of every account before valuation, quote coins removed.

    A refresh passes only each account's recent ``fills``, with what it needs
    of the older ones: ``quotes``, every (account_id, quote) so far, and
    ``earlier``, the last rates (see ``with_rates``). ``persist`` stores
    intermediate results.
    """
    priced = priced_fills(fills, as_of, cfg, earlier)
    trades = summarize_trades(fill_detail(priced, balances, cfg, persist))
    if quotes is None:
        quotes = quote_currencies(prepare_fills(fills, as_of, cfg))
    trades = drop_quote_coins(trades, quotes)
    return persist(trades, "trade_summary") if persist else trades


def trade_ledger(fills: DataFrame, balances: DataFrame, prices: DataFrame, as_of=None,
                 cfg: LedgerConfig = LedgerConfig(), persist: Persist | None = store_table
                 ) -> DataFrame:
    """Valued, numbered round-trip trades of every account.

    ``fills`` are typed fills, ``balances`` one row per (account_id, currency)
    at ``as_of`` and ``prices`` one USD price per currency at ``as_of``.

    By default the positions and the summary are written to the shared work
    folder between the passes (``store_table``), so the next pass reads a table
    instead of recomputing the one before; ``persist=None`` keeps the whole
    plan lazy.
    """
    trades = account_trades(fills, balances, as_of, cfg, persist=persist)
    # Numbered before they are valued, so the valuation is planned once.
    return mark_to_market(sort_trades(trades), value_holdings(trades, balances, prices)).select(
        *TRADE_COLUMNS)
