"""Refresh a stored ledger from the deliveries that have landed since its last refresh."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tradeledger.config import LedgerConfig
from tradeledger.functions.scan import join_spread
from tradeledger.operators.cutting import Persist
from tradeledger.plans.refresh import KeptFills, as_ledger_rows, keep_fills, refresh_from_kept, resume_point
from tradeledger.plans.store import LedgerStore
from tradeledger.sources.fills import TRADE_FILL_COLUMNS, delivered_fills, one_delivery

# What tells copies of a fill apart, and what trades need of it.
DELIVERED = ["_src", "_t", "_page", "_pos", *TRADE_FILL_COLUMNS]


def restarted_accounts(history: DataFrame, marks: DataFrame) -> DataFrame:
    """The kept ``history`` of accounts that have lost all their rows, and so start again from their first fill."""
    return join_spread(history.where("has_old"), marks.where("resume_at is not null"), ["account_id"], ["symbol"], "left_anti")


def refresh_stored(store: LedgerStore, head: Row | None, ledger: DataFrame, records: DataFrame, pages: DataFrame,
                   balances: DataFrame, prices: DataFrame, as_of, cfg: LedgerConfig, persist: Persist) -> DataFrame:
    """Refresh ``ledger`` at ``as_of`` and commit it with the fills that the next refresh needs.

    ``head`` is the committed version that ``ledger`` comes from, or None. If it
    has kept fills, only records that landed since and pages in newer files are read,
    so records must land in order of ``landed_at``. Versions without kept fills, such as
    rebuilt ledgers, are refreshed from everything that has landed.
    """
    spark = store.spark
    current = as_ledger_rows(ledger)
    marks = resume_point(current)
    since, earlier = head["kept"] if head else None, None
    if since:
        earlier = KeptFills(*(spark.read.parquet(f"{since['path']}/{name}") for name in KeptFills._fields))
        if not restarted_accounts(earlier.history, marks).isEmpty():
            since = earlier = None
    if since:
        # Records that landed at the very time of the last one may be new; copies are harmless.
        records = records.where(F.col("landed_at") >= F.timestamp_micros(F.lit(since["records_upto"])))
        pages = pages.where(F.col("_metadata.file_modification_time") > F.timestamp_micros(F.lit(since["pages_upto"])))
    upto = [frame.agg(F.unix_micros(F.max(column))).first()[0] for frame, column in (
        (records, "landed_at"), (pages, "_metadata.file_modification_time"))]
    kept = keep_fills(delivered_fills(records, pages).select(*DELIVERED), marks, as_of, earlier)
    path = f"{store.root}/kept-{uuid.uuid4().hex}"
    for name, frame in zip(KeptFills._fields, kept):
        frame.write.parquet(f"{path}/{name}")
    kept = KeptFills(*(spark.read.parquet(f"{path}/{name}") for name in KeptFills._fields))
    refreshed = refresh_from_kept(current, kept, balances, prices, as_of, cfg, persist,
                                  lambda fills: one_delivery(fills, TRADE_FILL_COLUMNS))
    known = [since["records_upto"], since["pages_upto"]] if since else [0, 0]
    return store.commit(refreshed, as_of, (path, *(new if new is not None else old for new, old in zip(upto, known))))
