"""Inputs shared by the jobs: typed tables at an as-of time."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions.timeutil import ts_lit
from tradeledger.config import DEFAULT_AS_OF, LedgerConfig
from tradeledger.operators.cutting import fill_detail, summarize_trades
from tradeledger.operators.fees import fee_totals, fees_in_usd
from tradeledger.operators.pricing import prepare_fills, priced_fills, quote_currencies
from tradeledger.operators.valuation import drop_quote_coins, mark_to_market, sort_trades, value_holdings
from tradeledger.plans.ledger import TRADE_COLUMNS
from tradeledger.plans.store import LedgerStore
from tradeledger.plans.upkeep import refresh_stored
from tradeledger.session import ensure_utc, new_work_dir, remove_own_dir, store_table
from tradeledger.sources.fills import TRADE_FILL_COLUMNS, delivered_fills, one_delivery
from tradeledger.sources.landed import Landed
from tradeledger.sources.prices import price_asof, price_ingest
from tradeledger.sources.wallets import balances_at, wallet_ingest


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back (see ``store_table``)."""
    return store_table(df, name)


class LedgerInputs:
    """Typed inputs of one as-of time, built lazily and shared by the jobs."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=None,
                 cfg: LedgerConfig = LedgerConfig(), fees: bool = False):
        """With ``fees``, fills and trades also say what was paid in fees (see ``fee_totals``)."""
        ensure_utc(spark)
        self.fees = fees
        self.spark, self.data_dir, self.cfg = spark, data_dir, cfg
        self.landed = Landed(spark, data_dir)
        self.as_of = DEFAULT_AS_OF if as_of is None else as_of
        self._scratch: list[str] = []

    def persist(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result to a new work folder and read it back."""
        path = new_work_dir(self.spark, name)
        df.write.parquet(path)
        self._scratch.append(path)
        return self.spark.read.parquet(path)

    def remove_scratch(self) -> None:
        """Delete the intermediate tables that ``persist`` wrote, once the result is stored."""
        while self._scratch:
            remove_own_dir(self.spark, self._scratch.pop())

    def landed_by(self, time) -> tuple[DataFrame, DataFrame]:
        """The fill records and price ticks that had landed by a time."""
        return tuple(table.where(F.col("landed_at") <= ts_lit(time))
                     for table in (self.landed.fill_records, self.landed.price_ticks))

    @cached_property
    def delivered(self) -> DataFrame:
        """Every delivery of every fill, typed; copies are not removed."""
        return delivered_fills(self.landed.fill_records, self.landed.fill_pages)

    @cached_property
    def typed(self) -> DataFrame:
        """Typed fills with what trades need, each once, for jobs that read them once."""
        return one_delivery(self.delivered, TRADE_FILL_COLUMNS + ["fee", "fee_currency"] * self.fees)

    @cached_property
    def fills(self) -> DataFrame:
        """The same fills, written once for jobs that read them several times."""
        return self.persist(self.typed, "typed_fills")

    @cached_property
    def wallets(self) -> DataFrame:
        return wallet_ingest(self.landed.wallet_snapshots)

    @cached_property
    def balances(self) -> DataFrame:
        return balances_at(self.wallets, self.as_of)

    @cached_property
    def prices(self) -> DataFrame:
        return price_asof(self.landed.price_ticks, self.as_of)

    @cached_property
    def prepared(self) -> DataFrame:
        """Typed fills before the as-of time, for jobs that read them once."""
        return prepare_fills(self.typed, self.as_of, self.cfg)

    @cached_property
    def priced(self) -> DataFrame:
        fills = self.fills
        if self.fees:
            fills = fees_in_usd(fills, price_ingest(self.landed.price_ticks), self.cfg).drop("fee", "fee_currency")
        return priced_fills(fills, self.as_of, self.cfg)

    @cached_property
    def detail(self) -> DataFrame:
        return fill_detail(self.priced, self.balances, self.cfg, self.persist, ["fee_usd"] * self.fees)

    @cached_property
    def summary(self) -> DataFrame:
        return summarize_trades(self.detail, fee_totals() if self.fees else None)

    @cached_property
    def quotes(self) -> DataFrame:
        return quote_currencies(prepare_fills(self.fills, self.as_of, self.cfg))

    @cached_property
    def kept(self) -> DataFrame:
        """Trades without quote coins, written once."""
        return self.persist(drop_quote_coins(self.summary, self.quotes), "trade_summary")

    @cached_property
    def values(self) -> DataFrame:
        return value_holdings(self.kept, self.balances, self.prices)

    @cached_property
    def marked(self) -> DataFrame:
        return mark_to_market(self.kept, self.values)

    @cached_property
    def ledger(self) -> DataFrame:
        """The trades table at ``as_of``, written once and read back."""
        return materialize(mark_to_market(sort_trades(self.kept), self.values).select(*TRADE_COLUMNS),
                           self.spark, "trade_ledger")


def refresh_version(inp: LedgerInputs, store: LedgerStore, head: Row | None, ledger: DataFrame,
                    landed_only: bool = False) -> DataFrame:
    """Refresh ``ledger``, which comes from the version ``head``, at ``inp.as_of`` and commit it to ``store``.

    With ``landed_only`` the refresh sees what had landed by then: records and
    price ticks that landed later are left out; page fills always count.
    """
    landed = inp.landed
    records, ticks = landed.fill_records, landed.price_ticks
    if landed_only:
        records, ticks = inp.landed_by(inp.as_of)
    refreshed = refresh_stored(store, head, ledger, records, landed.fill_pages, inp.balances,
                               price_asof(ticks, inp.as_of), inp.as_of, inp.cfg, inp.persist)
    inp.remove_scratch()
    return refreshed
