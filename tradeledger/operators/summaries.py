"""Profit quantiles of any period from small summaries that are stored once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a summary: rank errors stay well under 1 % also after many are merged.
SKETCH_SIZE = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(trades: DataFrame) -> DataFrame:
    """(coin, day, n, profits): the closed trades of a coin and closing date as a mergeable sketch."""
    return trades.where("close_time is not null and pnl is not null").groupBy("coin", F.to_date("close_time").alias("day")).agg(
        F.count("pnl").alias("n"), F.kll_sketch_agg_double("pnl", F.lit(SKETCH_SIZE)).alias("profits"))


def period_quantiles(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Number and quantiles of the profits per coin and period; both ends belong to a period."""
    spans = F.array(*[F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for a, b in periods])
    inside = F.filter(spans, lambda p: F.col("day").between(p["from_date"], p["to_date"]))
    merged = summaries.withColumn("p", F.explode(inside)).groupBy("coin", "p.from_date", "p.to_date").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("profits", F.lit(SKETCH_SIZE)).alias("profits"))
    return merged.select("coin", "from_date", "to_date", "n", *[
        F.kll_sketch_get_quantile_double("profits", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
