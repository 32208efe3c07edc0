"""Small jobs and operators against results written by hand."""

from __future__ import annotations

from tests.builders import at, golden_fills
from tradeledger.functions import asof
from tradeledger.functions.asof import latest_before, next_time_after
from tradeledger.jobs import ingest, streams
from tradeledger.operators.history import fill_scan
from tradeledger.operators.valuation import ledger_order
from tradeledger.plans.export import conform_to_header, derive_columns, read_sheets, render_ledger, write_sheets
from tradeledger.plans.refresh import keep_fills
from tradeledger.session import new_work_dir
from tradeledger.sources.fills import append_fills
from tradeledger.sources.landed import read_landed
from tradeledger.sources.sheets import ledger_import

HEADER = [{"name": "account_id", "role": "user", "formula": None}, {"name": "pnl", "role": "user", "formula": None},
          {"name": "share", "role": "derived", "formula": "try_divide(pnl, investment)"},
          {"name": "double_share", "role": "derived", "formula": "share * 2"},
          {"name": "memo", "role": "user", "formula": None}]


def test_sheet_columns_follow_the_header(spark):
    rows = spark.createDataFrame([(1, 5.0, 10.0), (2, 5.0, 0.0), (None, None, 7.0)],
                                 "account_id long, pnl double, investment double")
    derived = derive_columns(rows, HEADER)
    assert [tuple(r) for r in derived.select("share", "double_share").collect()] == [(0.5, 1.0), (None, None), (None, None)]
    shaped = conform_to_header(derived, HEADER)
    assert shaped.columns == ["account_id", "pnl", "share", "double_share", "memo"]
    # The last row has values only in a column that the sheet lacks.
    assert [tuple(r) for r in shaped.collect()] == [(1, 5.0, 0.5, 1.0, None), (2, 5.0, None, None, None)]


def test_cells_become_sheet_text(spark):
    rows = spark.createDataFrame([(1.5, at(0), None, None), (None, None, at(60), " x ")],
                                 "pnl double, open_time timestamp, close_time timestamp, notes string")
    first, second = [tuple(r) for r in render_ledger(rows).collect()]
    assert first[0] == "1.5" and "2024" in first[1] and first[2:] == ("", None)
    assert second[:2] == (None, None) and "2024" in second[2] and second[3] == " x "


def test_open_rows_come_first_then_the_newest_close(spark):
    rows = spark.createDataFrame(
        [(1, "A", at(0), 1, at(100)), (1, "B", at(5), 2, None), (1, "C", at(9), 3, at(10 ** 6)), (1, "D", at(7), 4, None)],
        "account_id long, coin string, open_time timestamp, open_seq long, close_time timestamp")
    ordered = ledger_order(rows).orderBy("row_no").collect()
    assert [(r.coin, r.row_no) for r in ordered] == [("D", 1), ("B", 2), ("C", 3), ("A", 4)]


def test_stacked_fills_keep_their_source_and_their_copies(spark):
    one = spark.createDataFrame([(1, "t", 2.0)], "account_id long, trade_id string, price double")
    two = spark.createDataFrame([("t", 1, "w")], "trade_id string, account_id long, window_start string")
    rows = append_fills(one, two).select("source", "account_id", "trade_id", "price", "window_start").collect()
    assert sorted(map(tuple, rows)) == [("pages", 1, "t", None, "w"), ("records", 1, "t", 2.0, None)]


def test_given_starts_bound_the_scan(spark):
    starts = spark.createDataFrame([(1, at(600))], "account_id long, start timestamp")
    rows = golden_fills(spark, 1).unionByName(golden_fills(spark, 2))
    found = fill_scan(rows, starts, "2024-01-01 00:16:40").collect()
    assert sorted((r.account_id, r.seq) for r in found) == [(1, 5), (1, 6)] + [(2, k) for k in range(1, 7)]


def test_next_time_strictly_after_each_row(spark, monkeypatch):
    times = [600, 900, 3_600, 3_600, 500_000]
    seconds = [-10 ** 7, 0, 599, 600, 700, 900, 3_599, 3_600, 90_000, 499_999, 500_000, 10 ** 7, None]
    schedule = spark.createDataFrame([(at(t),) for t in times] + [(None,)], "due timestamp")
    rows = spark.createDataFrame([(s, None if s is None else at(s)) for s in seconds], "s long, t timestamp")
    want = {s: None if s is None else min((at(t) for t in times if t > s), default=None) for s in seconds}
    for most_rows in (asof.MAX_BROADCAST_ROWS, 0):
        monkeypatch.setattr(asof, "MAX_BROADCAST_ROWS", most_rows)
        found = next_time_after(rows, "t", schedule, "due", "next").collect()
        assert len(found) == len(seconds) and {r.s: r.next for r in found} == want
    assert next_time_after(rows, "t", schedule.limit(0), "due", "next").where("next IS NOT NULL").count() == 0


def test_latest_event_not_after_each_row(spark):
    rows = spark.createDataFrame([("x", at(5)), ("x", at(10)), ("x", at(10 ** 6)), ("y", at(5)), (None, at(5))],
                                 "k string, t timestamp")
    events = spark.createDataFrame([("x", at(10), 1.0), ("x", at(20), 2.0), ("y", at(6), 9.0)],
                                   "key string, at timestamp, value double")
    for bucket_ms in (1_000, 10 ** 9):
        found = latest_before(rows, events, "k", "t", "v", bucket_ms).collect()
        assert {(r.k, r.t): r.v for r in found} == {("x", at(5)): None, ("x", at(10)): 1.0, ("x", at(10 ** 6)): 2.0,
                                                    ("y", at(5)): None, (None, at(5)): None}


def test_a_refresh_takes_only_recent_fills_and_one_row_per_symbol(spark):
    marks = spark.createDataFrame([(1, at(600))], "account_id long, resume_at timestamp")
    recent, history = keep_fills(golden_fills(spark), marks, "2024-02-01 00:00:00")
    assert sorted(r.seq for r in recent.collect()) == [5, 6, 7, 8]
    last = {r.symbol: r.last_old and r.last_old.price for r in history.collect()}
    assert last == {"AAA-USDT": 14.0, "BTC-USDT": 40000.0, "BBB-BTC": None}


def test_written_sheets_can_be_imported_without_losing_a_trade(spark):
    path = new_work_dir(spark, "sheets")
    cells = ["account_id", "coin", "investment", "pnl", "open_time", "close_time", "return_pct", "days_held", "notes"]
    rows = spark.createDataFrame([(7, "A", "1.5", "2", "", "", "", "", " a\nb", 3), (7, "B", "1", None, "", "", "", "", None, 4)],
                                 "account_id long, " + ", ".join(f"{c} string" for c in cells[1:]) + ", sheet_row int")
    write_sheets(spark, rows, [{"name": c} for c in cells], path)
    back = ledger_import(read_sheets(spark, path), template_row=False).orderBy("sheet_row").collect()
    assert [(r.account_id, r.coin, r.investment, r.pnl, r.notes) for r in back] == [
        (7, "A", 1.5, 2.0, " a\nb"), (7, "B", 1.0, None, None)]


def test_copies_in_different_batches_are_stored_once(spark, test_data_dir):
    landing = new_work_dir(spark, "landing")
    records = read_landed(spark, f"{test_data_dir}/sf0.001", "fill_records")
    for _ in range(3):
        records.coalesce(1).write.mode("append").parquet(f"{landing}/fill_records.parquet")
    streamed = streams.streaming_fill_ingest(spark, landing, max_files_per_trigger=1)
    batch = ingest.fill_ingest(spark, f"{test_data_dir}/sf0.001")
    key = ["account_id", "trade_id"]
    assert streamed.count() == batch.count() == streamed.select(key).distinct().count()
    assert streamed.select(key).exceptAll(batch.select(key)).count() == 0
