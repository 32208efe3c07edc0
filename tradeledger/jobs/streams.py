"""Streaming jobs, each run until the landed data is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeledger.jobs.common import LedgerInputs, materialize, refresh_version
from tradeledger.operators.valuation import mark_to_market, value_holdings
from tradeledger.plans import refresh as RF
from tradeledger.plans.export import header_spec
from tradeledger.plans.ledger import account_trades
from tradeledger.plans.sheet_store import SheetStore
from tradeledger.plans.store import LedgerStore
from tradeledger.plans.upkeep import DELIVERED
from tradeledger.session import ensure_utc, new_work_dir
from tradeledger.sources.fills import TRADE_FILL_COLUMNS, delivered_fills, one_delivery
from tradeledger.sources.landed import Landed, stream_reader, table_path
from tradeledger.sources.prices import price_asof
from tradeledger.sources.schemas import FILL_RECORDS
from tradeledger.sources.sheets import ledger_import
from tradeledger.streaming.fill_stream import FillSink, start_fill_stream
from tradeledger.streaming.late_alerts import AlertSink
from tradeledger.streaming.ledger_stream import start_ledger_stream
from tradeledger.streaming.revaluation import revalue, start_revaluation_stream
from tradeledger.streaming.trade_stream import TRADES, TradeTable

PRICED = "currency string, usd_price double, priced_at timestamp"


def streaming_fill_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed fill records into the typed fills table and return it."""
    ensure_utc(spark)
    root = work_dir or new_work_dir(spark, "fill_stream")
    sink = FillSink(spark, f"{root}/fills")
    query = start_fill_stream(spark, table_path(data_dir, "fill_records"), sink,
                              f"{root}/checkpoint", max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return sink.table()


def ledger_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                  snapshots_path: str | None = None, max_files_per_trigger: int | None = None,
                  interval: str | None = None, until=None) -> DataFrame | StreamingQuery:
    """Refresh the ledger once per landed wallet snapshot and return the last version.

    A refresh at time t sees the record fills landed by t, every page fill,
    the price ticks landed by t and the wallet balances of snapshot t. Snapshots
    after ``until`` are left out. With an ``interval``, such as '15 minutes',
    the job goes on looking for new snapshots and returns the running query.
    """
    base = LedgerInputs(spark, data_dir)
    root = work_dir or new_work_dir(spark, "ledger_stream")
    store = LedgerStore(spark, f"{root}/ledger")

    def refresh(current: DataFrame, as_of) -> DataFrame:
        step = LedgerInputs(spark, data_dir, as_of, base.cfg)
        return refresh_version(step, store, store.latest_before(as_of), current, landed_only=True)

    def initial() -> DataFrame:
        return RF.as_ledger_rows(ledger_import(base.landed.ledger_grid))

    query = start_ledger_stream(spark, snapshots_path or table_path(data_dir, "wallet_snapshots"),
                                store, refresh, initial, f"{root}/checkpoint",
                                available_now=interval is None, interval=interval or "15 minutes",
                                max_files_per_trigger=max_files_per_trigger, until=until)
    if interval:
        return query
    query.awaitTermination()
    latest = store.read_latest()
    return latest if latest is not None else initial()


def streaming_late_fill_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               max_files_per_trigger: int | None = None, interval: str | None = None
                               ) -> DataFrame | StreamingQuery:
    """Raise one alert for each fill that lands after the refresh that covered its time.

    Returns all alerts once the landed records are read. With an ``interval`` the
    job goes on waiting for new ones and returns the running query.
    """
    ensure_utc(spark)
    root = work_dir or new_work_dir(spark, "late_alerts")
    sink = AlertSink(spark, f"{root}/alerts", Landed(spark, data_dir).wallet_snapshots)
    query = start_fill_stream(spark, table_path(data_dir, "fill_records"), sink, f"{root}/checkpoint",
                              available_now=interval is None, interval=interval or "1 minute",
                              max_files_per_trigger=max_files_per_trigger)
    if interval:
        return query
    query.awaitTermination()
    return sink.table()


def streaming_trades(spark: SparkSession, data_dir: str, as_of=None, work_dir: str | None = None,
                     max_files_per_trigger: int | None = None, interval: str | None = None) -> DataFrame | StreamingQuery:
    """Keep every account's trades at ``as_of`` current as fill records land.

    Returns the trades once the landed records are read. With an ``interval`` the
    job goes on waiting for new ones and returns the running query.
    """
    inp = LedgerInputs(spark, data_dir, as_of)
    root = work_dir or new_work_dir(spark, "trade_stream")
    balances, prices = materialize(inp.balances, spark, "balances"), materialize(inp.prices, spark, "prices")

    def trades_of(deliveries: DataFrame) -> DataFrame:
        fills = inp.persist(one_delivery(deliveries, TRADE_FILL_COLUMNS), "account_fills")
        trades = account_trades(fills, balances, inp.as_of, inp.cfg, persist=inp.persist)
        valued = mark_to_market(trades, value_holdings(trades, balances, prices))
        return valued.select(*spark.createDataFrame([], TRADES).columns)

    table = TradeTable(spark, f"{root}/trades", trades_of)
    landed = inp.landed
    table.start_with(delivered_fills(landed.fill_records.where("false"), landed.fill_pages).select(*DELIVERED))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(delivered_fills(batch, landed.fill_pages.where("false")).select(*DELIVERED), batch_id)
        inp.remove_scratch()

    reader, load_path = stream_reader(spark, table_path(data_dir, "fill_records"), FILL_RECORDS, max_files_per_trigger)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = reader.parquet(load_path).writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", f"{root}/checkpoint").trigger(**trigger).start()
    if interval:
        return query
    query.awaitTermination()
    return table.trades()


SHEET_OUTPUT = ["account_id", "sheet_row", "coin", "investment", "pnl", "open_time", "close_time", "notes"]


def sheet_watch(spark: SparkSession, data_dir: str, work_dir: str | None = None, snapshots_path: str | None = None,
                max_files_per_trigger: int | None = None, interval: str | None = None) -> DataFrame | StreamingQuery:
    """Keep every account's trade sheet current and return the sheets last written.

    Each new wallet snapshot starts a cycle: read the sheets last written, refresh
    their trades from what has landed by then, and write all sheets anew. Notes
    that users add to closed trades stay, unless an older snapshot lands after
    them: the cycles since then are done again. With an ``interval`` the job goes
    on looking for new snapshots and returns the running query.
    """
    base = LedgerInputs(spark, data_dir)
    root = work_dir or new_work_dir(spark, "sheet_watch")
    store = SheetStore(spark, f"{root}/sheets", header_spec(base.landed.ledger_columns))

    def refresh(current: DataFrame, as_of) -> DataFrame:
        step = LedgerInputs(spark, data_dir, as_of, base.cfg)
        records, ticks = step.landed_by(as_of)
        refreshed = store.commit(RF.refresh_ledger(
            current, delivered_fills(records, step.landed.fill_pages), step.balances, price_asof(ticks, as_of), as_of,
            base.cfg, persist=step.persist, one_copy=lambda fills: one_delivery(fills, TRADE_FILL_COLUMNS)), as_of)
        step.remove_scratch()
        return refreshed

    initial = lambda: ledger_import(base.landed.ledger_grid)
    query = start_ledger_stream(spark, snapshots_path or table_path(data_dir, "wallet_snapshots"), store, refresh, initial,
                                f"{root}/checkpoint", available_now=interval is None, interval=interval or "15 minutes",
                                max_files_per_trigger=max_files_per_trigger)
    if interval:
        return query
    query.awaitTermination()
    latest = store.read_latest()
    return (latest if latest is not None else initial()).select(*SHEET_OUTPUT)


def streaming_revaluation(spark: SparkSession, data_dir: str, as_of=None,
                          work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Revalue the open trades at ``as_of`` from the streamed price ticks."""
    inp = LedgerInputs(spark, data_dir, as_of)
    root = work_dir or new_work_dir(spark, "revaluation")
    opened = inp.kept.where(F.col("close_time").isNull()).select(
        "account_id", "coin", "trade_no", "net_cash")
    opened = materialize(opened, spark, "open_trades")
    balances = materialize(inp.balances, spark, "balances")
    store = LedgerStore(spark, f"{root}/revalued")
    query = start_revaluation_stream(spark, table_path(data_dir, "price_ticks"), opened, balances,
                                     store, f"{root}/checkpoint", as_of=inp.as_of,
                                     max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    revalued = store.read_latest()
    if revalued is None:
        return revalue(opened, spark.createDataFrame([], PRICED), balances)
    return revalued
