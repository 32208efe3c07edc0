"""Ingest jobs: landed records, pages, wallets, prices and sheets to typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.jobs.common import LedgerInputs, materialize
from tradeledger.operators.history import fill_scan as _fill_scan
from tradeledger.operators.history import history_start as _history_start
from tradeledger.session import ensure_utc
from tradeledger.sources import fills as F_
from tradeledger.sources import sheets
from tradeledger.sources.landed import Landed
from tradeledger.sources.prices import price_asof as _price_asof
from tradeledger.sources.prices import price_ingest as _price_ingest
from tradeledger.sources.sheets import ledger_import as _ledger_import
from tradeledger.sources.wallets import total_balances as _total_balances
from tradeledger.sources.wallets import wallet_ingest as _wallet_ingest

APPEND_COLUMNS = ["source", "account_id", "trade_id", "seq", "window_start", "created_at",
                  "symbol", "side", "price", "size", "funds", "fee", "fee_currency",
                  "order_id", "order_type", "liquidity", "landed_at"]


def _landed(spark: SparkSession, data_dir: str) -> Landed:
    ensure_utc(spark)
    return Landed(spark, data_dir)


def fill_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fills table from landed fill records, each fill once."""
    landed = _landed(spark, data_dir)
    return materialize(F_.fill_ingest(landed.fill_records), spark, "fill_ingest")


def fill_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fills table from landed fill-history pages, each fill once."""
    landed = _landed(spark, data_dir)
    return materialize(F_.fill_page_ingest(landed.fill_pages), spark, "fill_page_ingest")


def append_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record fills and page fills stacked by name, without deduplication."""
    landed = _landed(spark, data_dir)
    stacked = F_.append_fills(F_.fill_ingest(landed.fill_records),
                              F_.fill_page_ingest(landed.fill_pages))
    return stacked.select(*APPEND_COLUMNS)


def wallet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed balances table: one row per wallet per snapshot."""
    landed = _landed(spark, data_dir)
    return materialize(_wallet_ingest(landed.wallet_snapshots), spark, "wallet_ingest")


def total_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding of each currency per account at every snapshot."""
    landed = _landed(spark, data_dir)
    return _total_balances(_wallet_ingest(landed.wallet_snapshots))


def price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric rows of the hourly price maps."""
    return _price_ingest(_landed(spark, data_dir).price_ticks)


def price_asof(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Latest readable USD price of every currency at ``as_of``."""
    inp = LedgerInputs(spark, data_dir, as_of)
    return _price_asof(inp.landed.price_ticks, inp.as_of)


def ledger_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ledger table from the exported trade sheets."""
    landed = _landed(spark, data_dir)
    return materialize(_ledger_import(landed.ledger_grid), spark, "ledger_import")


def history_start(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Start of each account's unbroken fill history before ``as_of``."""
    inp = LedgerInputs(spark, data_dir, as_of)
    return _history_start(inp.typed, inp.as_of)


def fill_scan(spark: SparkSession, data_dir: str, end=None, starts: DataFrame | None = None
              ) -> DataFrame:
    """Fills from each account's start (its history start by default) to ``end``."""
    inp = LedgerInputs(spark, data_dir, end)
    return _fill_scan(inp.fills, starts, inp.as_of).select(
        "account_id", "trade_id", "seq", "created_at", "symbol", "side", "price", "size")


def sheet_range(spark: SparkSession, data_dir: str, columns: str = "A:H", header: bool = True) -> DataFrame:
    """Any range of columns from every account's sheet, as text."""
    return sheets.sheet_range(Landed(spark, data_dir).ledger_grid, columns, header)
