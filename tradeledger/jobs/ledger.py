"""Ledger upkeep jobs: import, refresh, merge, rebuild, replay, export and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.functions.timeutil import utc_times
from tradeledger.jobs.common import LedgerInputs, refresh_version
from tradeledger.jobs.streams import ledger_stream
from tradeledger.operators.valuation import ledger_order as _ledger_order
from tradeledger.plans import export as X
from tradeledger.plans import refresh as RF
from tradeledger.plans.store import LedgerStore
from tradeledger.session import new_work_dir
from tradeledger.sources.sheets import ledger_import as _ledger_import


def imported_ledger(inp: LedgerInputs) -> DataFrame:
    """The current ledger: every account's sheet, typed."""
    return _ledger_import(inp.landed.ledger_grid)


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a refresh resumes for each account with ledger rows."""
    inp = LedgerInputs(spark, data_dir)
    return RF.resume_point(imported_ledger(inp))


def after_watermark(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recomputed trades the ledger has not recorded yet."""
    inp = LedgerInputs(spark, data_dir, as_of)
    return RF.after_watermark(inp.ledger, RF.resume_point(imported_ledger(inp)))


def merge_ledger(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Upsert of the unrecorded trades into the imported ledger."""
    inp = LedgerInputs(spark, data_dir, as_of)
    current = imported_ledger(inp)
    fresh = RF.after_watermark(inp.ledger, RF.resume_point(current))
    return RF.merge_ledger(current, fresh, fresh.select("account_id"))


def ledger_refresh(spark: SparkSession, data_dir: str, as_of=None,
                   store_dir: str | None = None) -> DataFrame:
    """One incremental refresh of the ledger, committed as a new version.

    The ledger is the latest version in ``store_dir`` up to ``as_of``, and the
    imported sheets if there is none. A version that a refresh wrote also
    has its fills, so the next one reads only what has landed since.
    """
    inp = LedgerInputs(spark, data_dir, as_of)
    store = LedgerStore(spark, store_dir or new_work_dir(spark, "ledger"))
    head = store.latest_upto(inp.as_of)
    current = spark.read.parquet(head["path"]) if head else inp.persist(imported_ledger(inp), "imported_ledger")
    return refresh_version(inp, store, head, current)


def ledger_rebuild(spark: SparkSession, data_dir: str, as_of=None,
                   store_dir: str | None = None) -> DataFrame:
    """Every account recomputed from its whole history, committed as one version."""
    inp = LedgerInputs(spark, data_dir, as_of)
    store = LedgerStore(spark, store_dir or new_work_dir(spark, "ledger"))
    rebuilt = RF.rebuild_ledger(imported_ledger(inp), inp.ledger, inp.fills, inp.as_of, inp.cfg)
    stored = store.commit(rebuilt, inp.as_of)
    inp.remove_scratch()
    return stored


def snapshot_times(inp: LedgerInputs) -> list:
    """Distinct wallet snapshot times, ascending: the ledger's refresh schedule."""
    return utc_times(inp.landed.wallet_snapshots, "snapshot_at")


def ledger_replay(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The ledger as successive refreshes build it, snapshot by snapshot, from empty.

    Each step is committed to the store, so the next one reads a written table
    rather than an ever longer plan.
    """
    base = LedgerInputs(spark, data_dir)
    store = LedgerStore(spark, store_dir or new_work_dir(spark, "ledger"))
    ledger = RF.empty_ledger(spark)
    for snap in snapshot_times(base):
        ledger = refresh_version(LedgerInputs(spark, data_dir, snap, base.cfg), store, store.latest_upto(snap), ledger)
    return ledger


def _refreshed_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return ledger_refresh(spark, data_dir, as_of)


def _header(inp: LedgerInputs) -> list[dict]:
    return X.header_spec(inp.landed.ledger_columns)


def conform_to_header(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Refreshed ledger rows in the sheet header's columns and order."""
    inp = LedgerInputs(spark, data_dir, as_of)
    return X.conform_to_header(_refreshed_rows(spark, data_dir, inp.as_of), _header(inp))


def derive_columns(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Refreshed ledger rows with the sheet's template formulas applied."""
    inp = LedgerInputs(spark, data_dir, as_of)
    rows = X.derive_columns(_refreshed_rows(spark, data_dir, inp.as_of), _header(inp))
    return rows.select(*X.DERIVED_OUTPUT)


def render_ledger(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Refreshed, derived ledger rows with every cell as sheet text."""
    inp = LedgerInputs(spark, data_dir, as_of)
    header = _header(inp)
    rows = X.derive_columns(_refreshed_rows(spark, data_dir, inp.as_of), header)
    return X.render_ledger(rows.select(*[h["name"] for h in header]))


def ledger_order(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Sheet position of every refreshed ledger row."""
    rows = _refreshed_rows(spark, data_dir, as_of)
    return _ledger_order(rows).select("account_id", "coin", "open_time", "open_seq", "close_time",
                               "row_no")


def ledger_export(spark: SparkSession, data_dir: str, as_of=None,
                  out_dir: str | None = None) -> DataFrame:
    """Write every account's refreshed sheet as CSV and report what was written."""
    inp = LedgerInputs(spark, data_dir, as_of)
    header = _header(inp)
    rows = X.sheet_rows(_refreshed_rows(spark, data_dir, inp.as_of), header)
    return X.write_sheets(spark, rows, header, out_dir or new_work_dir(spark, "sheets"))


def ledger_drift(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Trades where the incrementally kept ledger differs from a full rebuild at ``as_of``."""
    kept = ledger_stream(spark, data_dir, until=as_of)
    rebuilt = ledger_rebuild(spark, data_dir, as_of)
    return RF.ledger_drift(kept, rebuilt)
