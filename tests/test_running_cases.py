"""Late snapshots, large amounts, sheet text and time zones, on rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tests.builders import balances, fills
from tradeledger.config import LedgerConfig
from tradeledger.functions.timeutil import ts_lit
from tradeledger.operators.cutting import fill_detail, summarize_trades
from tradeledger.operators.pricing import priced_fills
from tradeledger.plans.export import read_sheets, write_sheets
from tradeledger.plans.store import LedgerStore
from tradeledger.session import new_work_dir
from tradeledger.sources.schemas import WALLET_SNAPSHOTS
from tradeledger.streaming.ledger_stream import start_ledger_stream


@pytest.mark.parametrize("bucket_ms", [1_000, 10 ** 9])
def test_a_mistyped_price_leaves_later_trades_alone(spark, bucket_ms):
    cfg = LedgerConfig(bucket_ms=bucket_ms)
    rows = fills(spark, [(1, 1, 0, "AAA-USDT", "buy", 1e18, 1.0), (1, 2, 5, "AAA-USDT", "sell", 1e18, 1.0),
                         (1, 3, 10, "AAA-USDT", "buy", 10.0, 1.0), (1, 4, 20, "AAA-USDT", "buy", 10.0, 1.0),
                         (1, 5, 30, "AAA-USDT", "sell", 11.0, 2.0)])
    detail = fill_detail(priced_fills(rows, "2024-02-01 00:00:00", cfg), balances(spark, [(1, "AAA", 0.0)]), cfg)
    trades = {r.trade_no: r for r in summarize_trades(detail).collect()}
    assert trades[2].investment == pytest.approx(15, abs=0.01) and trades[2].net_cash == pytest.approx(2)


def _streamed(spark, batches: list[list[tuple[str, int]]]) -> list[tuple]:
    """Land (day, account) snapshots file by file; the ledger lists what each refresh saw."""
    landing, root = new_work_dir(spark, "landing"), new_work_dir(spark, "stream")
    store = LedgerStore(spark, root)
    empty = lambda: spark.createDataFrame([], "day string, accounts long")

    def refresh(current, as_of):
        seen = spark.read.parquet(landing).where(F.col("snapshot_at") == ts_lit(as_of))
        counts = seen.select(F.date_format("snapshot_at", "yyyy-MM-dd").alias("day")).groupBy("day").count()
        return store.commit(current.union(counts), as_of)

    for batch in batches:
        rows = spark.createDataFrame(batch, "day string, account_id long")
        fields = [(F.col("day").cast("timestamp") if f.name == "snapshot_at" else F.col("account_id") if f.name == "account_id"
                   else F.lit(None)).cast(f.dataType).alias(f.name) for f in WALLET_SNAPSHOTS.fields]
        rows.select(*fields).coalesce(1).write.mode("append").parquet(landing)
        start_ledger_stream(spark, landing, store, refresh, empty, f"{root}/checkpoint").awaitTermination()
    return sorted(map(tuple, store.read_latest().collect()))


def test_snapshots_may_land_late_or_in_parts(spark):
    ordered = _streamed(spark, [[("2024-02-01", 1), ("2024-02-01", 2), ("2024-03-01", 1), ("2024-04-01", 1)]])
    assert ordered == [("2024-02-01", 2), ("2024-03-01", 1), ("2024-04-01", 1)]
    assert _streamed(spark, [[("2024-04-01", 1)], [("2024-02-01", 1)], [("2024-03-01", 1), ("2024-02-01", 2)]]) == ordered


def test_written_sheets_keep_every_cell(spark):
    notes = ["  padded ", "two\nlines", 'a "quoted", one', "", None, "tab\t"]
    rows = [(7, note, k + 3) for k, note in enumerate(notes)]
    path = new_work_dir(spark, "sheets")
    df = spark.createDataFrame(rows, "account_id long, notes string, sheet_row int")
    report = write_sheets(spark, df, [{"name": "account_id"}, {"name": "notes"}], path)
    assert [tuple(r) for r in report.collect()] == [(7, 6, 2, 11)]
    assert sorted((int(r.sheet_row), r.notes) for r in read_sheets(spark, path).collect()) == [
        (k + 3, note) for k, note in enumerate(notes)]


def test_times_without_a_zone_are_utc_anywhere(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        text, plain = "2024-04-01 00:00:00", dt.datetime(2024, 4, 1)
        micros = spark.range(1).select(F.unix_micros(ts_lit(text)), F.unix_micros(ts_lit(plain))).first()
        assert micros[0] == micros[1] == 1711929600 * 10 ** 6
        store = LedgerStore(spark, new_work_dir(spark, "store"))
        for value in (text, plain):
            store.commit(spark.range(1), value)
        assert {r[0] for r in store.log().select(F.unix_micros("as_of")).collect()} == {micros[0]}
    finally:
        monkeypatch.undo()
        time.tzset()
