"""How far trades went for and against their owners between their fills.

Between two fills a trade's cash and position stand still, so its profit only
follows the coin's price. The greatest and least price of such a span are
enough. Whole days of a span take them from a table with one row per coin and day,
and only its first and last day look at single prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.scan import join_spread
from tradeledger.functions.timeutil import millis, ts_lit
from tradeledger.operators.cutting import BUCKET, COIN, ORDER

DAY_MS = 86_400_000
TRADE = [*COIN, "trade_no"]


def holding_spans(detail: DataFrame, as_of) -> DataFrame:
    """(account_id, coin, trade_no, cash, position, from_ms, upto_ms): each trade between its fills.

    A span begins with a fill and ends just before the coin's next one, or just
    after ``as_of``. Fills without a known position leave the one before as it is.
    """
    known = detail.where(F.col("position").isNotNull())
    next_here = F.lead("t_ms").over(Window.partitionBy(*BUCKET).orderBy(*ORDER))
    starts = known.groupBy(*BUCKET).agg(F.min("t_ms").alias("_start")).select(
        *BUCKET, F.lead("_start").over(Window.partitionBy(*COIN).orderBy("b")).alias("_next_start"))
    spans = known.withColumn("_next", next_here).join(starts, BUCKET).where(~F.col("is_close"))
    return spans.select(*TRADE, F.col("cash_so_far").alias("cash"), "position", F.col("t_ms").alias("from_ms"),
                        F.coalesce("_next", "_next_start", millis(ts_lit(as_of)) + 1).alias("upto_ms")).where("from_ms < upto_ms")


def daily_prices(prices: DataFrame) -> DataFrame:
    """(coin, day, ticks, low, high): a day's known prices in time order, with the extremes."""
    known = prices.where(F.col("usd_price").isNotNull()).select(
        F.col("currency").alias("coin"), millis("snapshot_at").alias("at"), F.col("usd_price").alias("price"))
    return known.groupBy("coin", F.floor(F.col("at") / DAY_MS).alias("day")).agg(
        F.collect_list(F.struct("at", "price")).alias("ticks"), F.min("price").alias("low"), F.max("price").alias("high"))


def trade_excursions(trades: DataFrame, spans: DataFrame, days: DataFrame) -> DataFrame:
    """Best and worst profit of every trade at the prices of its coin while it was open."""
    day_of = lambda ms: F.floor(F.col(ms) / DAY_MS)
    each_day = spans.withColumn("day", F.explode(F.sequence(day_of("from_ms"), F.floor((F.col("upto_ms") - 1) / DAY_MS))))
    priced = join_spread(each_day, days, ["coin", "day"], ["account_id", "trade_no"], "inner", fixed=True)
    whole = (F.col("from_ms") <= F.col("day") * DAY_MS) & (F.col("upto_ms") >= (F.col("day") + 1) * DAY_MS)
    inside = F.filter("ticks", lambda t: (t["at"] >= F.col("from_ms")) & (t["at"] < F.col("upto_ms")))
    priced = priced.withColumn("_prices", F.when(~whole, F.transform(inside, lambda t: t["price"])))
    low, high = (F.when(whole, F.col(name)).otherwise(of("_prices")) for name, of in (("low", F.array_min), ("high", F.array_max)))
    at = lambda price: F.col("cash") + price * F.col("position")
    found = priced.select(*TRADE, F.when(whole, F.size("ticks")).otherwise(F.size("_prices")).alias("n"),
                          F.greatest(at(low), at(high)).alias("best"), F.least(at(low), at(high)).alias("worst"))
    found = found.where("n > 0").groupBy(*TRADE).agg(F.sum("n").alias("moments"), F.max("best").alias("best_pnl"), F.min("worst").alias("worst_pnl"))
    return trades.select(*TRADE).join(found, TRADE, "left").withColumn("moments", F.coalesce("moments", F.lit(0)))
