"""Where each account's fill history starts, and time-range scans of fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.scan import join_spread
from tradeledger.functions.timeutil import millis, ts_lit

WEEK_MS = 604_800_000


def history_start(fills: DataFrame, as_of) -> DataFrame:
    """Per account, the start of its unbroken run of non-empty seven-day buckets.

    Bucket k holds fills between k and k + 1 weeks before ``as_of``. The run
    starts at bucket 0 and ends before the first empty bucket; ``start`` is the
    earliest fill in it and ``weeks`` its length. An account whose latest week
    is empty starts at ``as_of`` with 0 weeks. Only one row per account and
    week reaches the per-account step.
    """
    end = ts_lit(as_of)
    k = F.floor((millis(end) - millis("created_at") - 1) / F.lit(WEEK_MS)).cast("long")
    weeks = (fills.where(F.col("created_at") < end)
             .groupBy("account_id", k.alias("k")).agg(F.min("created_at").alias("first_at")))
    rank = F.row_number().over(Window.partitionBy("account_id").orderBy("k")) - 1
    runs = weeks.withColumn("_in_run", F.col("k") == rank)
    return runs.groupBy("account_id").agg(
        F.coalesce(F.min(F.when(F.col("_in_run"), F.col("first_at"))), end).alias("start"),
        F.count_if(F.col("_in_run")).cast("int").alias("weeks"))


def fill_scan(fills: DataFrame, starts: DataFrame | None, end) -> DataFrame:
    """Fills with ``start <= created_at < end``, with one start per account.

    An account without a start, or with a NULL one, starts at its
    ``history_start`` as of ``end``.
    """
    found = history_start(fills, end).select("account_id", F.col("start").alias("_found"))
    if starts is not None:
        given = starts.select("account_id", F.col("start").alias("_given"))
        found = found.join(given, "account_id", "left")
        begin = F.coalesce("_given", "_found")
    else:
        begin = F.col("_found")
    bounds = found.select("account_id", begin.alias("_start"))
    return (join_spread(fills, bounds, ["account_id"], ["trade_id"], "inner")
            .where((F.col("created_at") >= F.col("_start")) & (F.col("created_at") < ts_lit(end)))
            .drop("_start"))
