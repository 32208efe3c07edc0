"""Reporting and validation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.jobs.common import LedgerInputs, materialize
from tradeledger.operators import quality as Q
from tradeledger.operators import reports as R
from tradeledger.session import ensure_utc
from tradeledger.sources.fills import fill_ingest as _fill_ingest
from tradeledger.sources.landed import Landed
from tradeledger.sources.prices import price_ingest


def ledger_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The sheet's totals row for every account."""
    return R.ledger_totals(LedgerInputs(spark, data_dir, as_of).ledger)


def coin_pnl_rollup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Realized and unrealized profit per coin across all accounts."""
    return R.coin_pnl_rollup(LedgerInputs(spark, data_dir, as_of).ledger)


def daily_realized_pnl(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Realized profit per account per close day."""
    return R.daily_realized_pnl(LedgerInputs(spark, data_dir, as_of).ledger)


def open_exposure(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Current USD exposure per coin with open trades."""
    return R.open_exposure(LedgerInputs(spark, data_dir, as_of).values)


def approx_trade_pnl_quantiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Approximate closed-trade pnl percentiles per coin."""
    return R.approx_trade_pnl_quantiles(LedgerInputs(spark, data_dir, as_of).ledger)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trading accounts per day."""
    return R.approx_active_accounts(LedgerInputs(spark, data_dir).typed)


def price_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and readability of the USD price feed per currency."""
    ensure_utc(spark)
    ticks = Landed(spark, data_dir).price_ticks
    return Q.price_feed_quality(ticks, price_ingest(ticks))


def ledger_grid_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable cells and falsely open rows of each account's sheet."""
    ensure_utc(spark)
    return Q.ledger_grid_quality(Landed(spark, data_dir).ledger_grid)


def duplicate_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill records delivered more than once."""
    ensure_utc(spark)
    return Q.duplicate_fills(Landed(spark, data_dir).fill_records)


def _record_fills(spark: SparkSession, landed: Landed) -> DataFrame:
    return materialize(_fill_ingest(landed.fill_records), spark, "fill_ingest")


def late_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills that landed after the refresh covering their time had run."""
    ensure_utc(spark)
    landed = Landed(spark, data_dir)
    return Q.late_fills(_record_fills(spark, landed), landed.wallet_snapshots)


def fill_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts of the landed fills per account."""
    ensure_utc(spark)
    landed = Landed(spark, data_dir)
    fills = _record_fills(spark, landed)
    late = Q.late_fills(fills, landed.wallet_snapshots)
    return Q.fill_quality_report(landed.fill_records, fills, late)
