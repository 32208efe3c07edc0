"""Validation reports over the landed fills, price feed and sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.asof import next_time_after
from tradeledger.functions.timeutil import millis
from tradeledger.functions.parsing import money_text, sheet_time
from tradeledger.operators.symbols import split_symbol


def price_feed_quality(ticks: DataFrame, ingested: DataFrame) -> DataFrame:
    """Per currency: snapshots listing it, readable ones, first and last priced.

    ``ingested`` holds one row per (snapshot_at, currency). ``snapshots`` and
    ``repeated`` describe the whole feed and repeat on every row.
    """
    feed = ticks.agg(F.count(F.lit(1)).alias("_rows"),
                     F.count_distinct("snapshot_at").alias("_snaps")).first()
    snapshots, rows = int(feed["_snaps"]), int(feed["_rows"])
    readable = F.col("usd_price").isNotNull()
    return ingested.groupBy("currency").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(readable).alias("readable"),
        F.min(F.when(readable, F.col("snapshot_at"))).alias("first_priced"),
        F.max(F.when(readable, F.col("snapshot_at"))).alias("last_priced"),
    ).select("currency", F.lit(snapshots).cast("long").alias("snapshots"), "listed", "readable",
             "first_priced", "last_priced", F.lit(rows - snapshots).cast("long").alias("repeated"))


def _bad_text(raw: str, parsed) -> F.Column:
    c = F.col(raw)
    return c.isNotNull() & (c != "") & parsed.isNull()


def ledger_grid_quality(grid: DataFrame) -> DataFrame:
    """Per account: unreadable cells, and rows that only look open."""
    first_rows = grid.groupBy("account_id").agg(F.min("sheet_row").alias("_template"))
    rows = grid.join(first_rows, "account_id").where(F.col("sheet_row") != F.col("_template"))
    bad_money = _bad_text("investment", money_text("investment")) | _bad_text("pnl", money_text("pnl"))
    return rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_money).alias("bad_money"),
        F.count_if(sheet_time("open_time").isNull()).alias("bad_open"),
        F.count_if(_bad_text("close_time", sheet_time("close_time"))).alias("bad_close"),
        F.count_if(sheet_time("close_time").isNull()).alias("open"))


def duplicate_fills(records: DataFrame) -> DataFrame:
    """Fill records delivered more than once, and whether the copies are identical.

    Copies are identical when the least and the greatest whole row agree, so
    no distinct count is needed.
    """
    whole = F.struct(*[F.col(c) for c in records.columns])
    return (records.groupBy("account_id", F.col("tradeId").alias("trade_id"))
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
                 F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
            .where(F.col("copies") > 1)
            .select("account_id", "trade_id", "copies", "first_landed", "last_landed",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def late_fills(fills: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Fills that landed after the first snapshot following their time."""
    marked = next_time_after(fills.select("account_id", "trade_id", "created_at", "landed_at"),
                             "created_at", snapshots, "snapshot_at", "missed_at")
    return (marked.where(F.col("landed_at") > F.col("missed_at"))
            .withColumn("delay_ms", millis("landed_at") - millis("created_at")))


def fill_quality_report(records: DataFrame, fills: DataFrame, late: DataFrame) -> DataFrame:
    """Per account: junk numbers, unknown sides, malformed symbols, copies, lates."""
    raw = records.groupBy("account_id").agg(F.count(F.lit(1)).alias("_raw"))
    late_n = late.groupBy("account_id").agg(F.count(F.lit(1)).alias("late"))
    s = split_symbol(fills)
    per = s.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_if(F.coalesce(F.col("price") <= 0, F.lit(True))).alias("bad_price"),
        F.count_if(F.coalesce(F.col("size") <= 0, F.lit(True))).alias("bad_size"),
        F.count_if(~F.coalesce(F.col("side").isin("buy", "sell"), F.lit(False))).alias("bad_side"),
        F.count_if(F.col("quote").isNull()
                   | (F.col("symbol") != F.upper(F.col("symbol")))).alias("bad_symbol"))
    return (per.join(raw, "account_id").join(late_n, "account_id", "left")
            .select("account_id", "fills", "bad_price", "bad_size", "bad_side", "bad_symbol",
                    (F.col("_raw") - F.col("fills")).alias("repeated"),
                    F.coalesce("late", F.lit(0)).cast("long").alias("late")))
