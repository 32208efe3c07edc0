"""Jobs that go on from what they stored, on landed tables that arrive in parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradeledger.jobs import ingest, ledger, reports, streams, trades
from tradeledger.plans.export import read_sheets
from tradeledger.plans.store import LedgerStore
from tradeledger.session import new_work_dir
from tradeledger.sources.landed import read_landed
from tradeledger.sources.schemas import SCHEMAS

FIRST, SECOND = "2024-03-15 00:00:00", "2024-04-01 00:00:00"


def rows(frame, *columns):
    values = [F.round(c, 6).alias(c) if frame.schema[c].dataType.simpleString() == "double" else c for c in columns]
    return sorted(map(str, frame.select(*values).collect()))


def land(spark, source: str, landing: str, part) -> None:
    """Add the part of the fill records for which ``part`` holds as a new file."""
    read_landed(spark, source, "fill_records").where(part).coalesce(1).write.mode("append").parquet(f"{landing}/fill_records.parquet")


@pytest.fixture
def landing(spark, test_data_dir):
    """The odd tables with no fill records yet."""
    path = new_work_dir(spark, "landing")
    for name in SCHEMAS:
        if name != "fill_records":
            read_landed(spark, f"{test_data_dir}/odd", name).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def test_a_refresh_from_kept_fills_equals_one_from_all_fills(spark, test_data_dir, landing):
    source, landed = f"{test_data_dir}/odd", F.col("landed_at") <= FIRST
    land(spark, source, landing, landed)
    kept_dir, whole_dir = new_work_dir(spark, "store"), new_work_dir(spark, "store")
    first = ledger.ledger_refresh(spark, landing, FIRST, kept_dir)
    LedgerStore(spark, whole_dir).commit(first, FIRST)
    land(spark, source, landing, ~landed)
    second = ledger.ledger_refresh(spark, landing, SECOND, kept_dir)
    assert rows(second, *second.columns) == rows(ledger.ledger_refresh(spark, landing, SECOND, whole_dir), *second.columns)
    again = ledger.ledger_refresh(spark, landing, SECOND, kept_dir)
    what = [c for c in second.columns if c != "origin"]
    assert rows(again, *what) == rows(second, *what)
    # The kept fills start at the resume points, so most of the history is left behind.
    kept = LedgerStore(spark, kept_dir).latest()["kept"]
    assert spark.read.parquet(f"{kept['path']}/fills").count() < 0.9 * ingest.append_fills(spark, landing).count()


def test_sheets_hold_the_streamed_ledger_and_what_users_add(spark, test_data_dir, landing):
    land(spark, f"{test_data_dir}/odd", landing, F.lit(True))
    snapshots = read_landed(spark, landing, "wallet_snapshots")
    arriving = new_work_dir(spark, "arriving")
    snapshots.where(F.col("snapshot_at") < FIRST).coalesce(1).write.parquet(arriving)
    root = new_work_dir(spark, "watch")
    streams.sheet_watch(spark, landing, root, arriving)
    stopped = LedgerStore(spark, f"{root}/sheets")
    # A user edits the sheets between two cycles: the note is made up for the test.
    head = stopped.latest()
    cells = read_sheets(spark, head["path"]).withColumn(
        "notes", F.when(F.col("close_time") != "", "  mine,\r\n\"quoted\" \\ ").otherwise(F.col("notes")))
    edited = new_work_dir(spark, "edited")
    cells.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(edited)
    stopped.log().where("false").write.mode("append").json(stopped.log_path)
    spark.createDataFrame([(head["version"] + 1, head["as_of"], edited)], "version long, as_of timestamp, path string").write.mode(
        "append").json(stopped.log_path)
    snapshots.where(F.col("snapshot_at") >= FIRST).coalesce(1).write.mode("append").parquet(arriving)
    sheets = streams.sheet_watch(spark, landing, root, arriving)
    what = ["account_id", "coin", "investment", "pnl", "open_time", "close_time"]
    assert rows(sheets, *what) == rows(streams.ledger_stream(spark, landing), *what)
    assert sheets.where(F.col("notes") == "  mine,\r\n\"quoted\" \\ ").count() == cells.where("close_time <> ''").count()
    places = sheets.groupBy("account_id").agg(F.min("sheet_row").alias("a"), F.max("sheet_row").alias("b"), F.count("*").alias("n"))
    assert places.where("a <> 3 or b <> n + 2").count() == 0


def test_a_folder_without_sheets_is_an_empty_table(spark):
    path = new_work_dir(spark, "none")
    spark.createDataFrame([], "account_id long, coin string").write.partitionBy("account_id").csv(path)
    assert read_sheets(spark, path, ["coin", "notes"]).columns == ["coin", "notes"]


def test_streamed_trades_and_alerts_equal_the_batch_jobs(spark, test_data_dir, landing):
    source = f"{test_data_dir}/odd"
    part = F.pmod(F.xxhash64("tradeId"), F.lit(2)) == 0
    trade_dir, alert_dir = new_work_dir(spark, "trades"), new_work_dir(spark, "alerts")
    # Fills land in no order, the last file repeats some, and the streams stop in between.
    for landed in (part, ~part | (F.col("seq") % 3 == 0)):
        land(spark, source, landing, landed)
        found = streams.streaming_trades(spark, landing, SECOND, trade_dir)
        alerts = streams.streaming_late_fill_alerts(spark, landing, alert_dir)
    assert rows(found, *found.columns) == rows(trades.trade_ledger(spark, source, SECOND), *found.columns)
    late = reports.late_fills(spark, source)
    assert alerts.count() > 0
    assert rows(alerts.withColumnRenamed("snapshot_at", "missed_at"), "account_id", "trade_id", "missed_at", "landed_at") == rows(
        late, "account_id", "trade_id", "missed_at", "landed_at")


def test_sheet_ranges(spark):
    grid = spark.createDataFrame([(7, 2, "t", "", None), (7, 3, " A\n", "1", "x,\"y\"")],
                                 "account_id long, sheet_row int, coin string, investment string, pnl string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ("open_time", "close_time", "return_pct", "days_held", "notes")])
    read = lambda *how: sorted(map(tuple, ingest.sheets.sheet_range(grid, *how).collect()), key=str)
    assert read("A:C") == [(7, 2, "t", None, None), (7, 3, " A\n", "1", "x,\"y\"")]
    assert read("B:C", False) == [(7, 1, "investment", "pnl"), (7, 2, None, None), (7, 3, "1", "x,\"y\"")]
    assert ingest.sheets.sheet_range(grid.where("false")).columns[2:] == ingest.sheets.SHEET_CELLS
    with pytest.raises(ValueError):
        read("A:Z")
