"""Cut each coin's fills into round-trip trades, flat to holding to flat.

Every quantity here is a running value in (created_at, seq) order within one
account's coin. One coin's history may be very large, so it is scanned in
time buckets (``LedgerConfig.bucket_ms``): each bucket is ordered and scanned
by itself, then a table with one row per bucket carries what earlier buckets
contribute. Two such rounds are needed, because a fill's trade boundaries
depend on its position, which depends on the quantities of all earlier fills.

The tables of buckets and balances grow with the accounts. Fills are shuffled by
bucket anyway, so these tables are too, and never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.config import LedgerConfig
from tradeledger.functions.scan import BEFORE, RUNNING

# Stores an intermediate result under a name and returns it for reading.
Persist = Callable[[DataFrame, str], DataFrame]
ORDER = ["t_ms", "seq", "trade_id"]
COIN = ["account_id", "coin"]
BUCKET = ["account_id", "coin", "b"]
# What the second pass and the reports need of a positioned fill.
POSITIONED = ["account_id", "trade_id", "coin", "quote", "b", "t_ms", "seq", "created_at", "qty",
              "position", "price_usd", "cash_flow", "is_close", "next_t", "_first_in_bucket"]


def _bucket_window():
    return Window.partitionBy(*BUCKET).orderBy(*ORDER)


def _over_buckets():
    return Window.partitionBy(*COIN).orderBy("b")


def anchor_positions(priced: DataFrame, balances: DataFrame | None) -> DataFrame:
    """Running quantity per coin, shifted to end at the account's balance.

    Adds ``running_qty`` (NULL on a fill with NULL qty), ``final_qty``,
    ``balance``, ``position = running_qty + balance - final_qty`` and
    ``next_t`` (epoch ms of the coin's next fill). Balances hold one row per (account_id, currency).
    """
    w = _bucket_window()
    qty_nn = F.coalesce(F.col("qty"), F.lit(0.0))
    local = priced.withColumns({
        "_rq_local": F.sum(qty_nn).over(w.rowsBetween(*RUNNING)),
        "_next_t_local": F.lead("t_ms").over(w),
        "_first_in_bucket": F.row_number().over(w) == 1,
    })
    per_bucket = local.groupBy(*BUCKET).agg(
        F.sum(qty_nn).alias("_bq"), F.count("qty").alias("_nq"),
        F.min("t_ms").alias("_first_t"))
    before = _over_buckets().rowsBetween(*BEFORE)
    whole = Window.partitionBy(*COIN)
    carries = per_bucket.select(
        *BUCKET,
        F.coalesce(F.sum("_bq").over(before), F.lit(0.0)).alias("_q_before"),
        F.lead("_first_t").over(_over_buckets()).alias("_next_first_t"),
        F.when(F.sum("_nq").over(whole) > 0, F.sum("_bq").over(whole)).alias("final_qty"))
    if balances is not None:
        bal = balances.select("account_id", F.col("currency").alias("coin"), "balance")
        carries = carries.join(bal.hint("merge"), COIN, "left")
    else:
        carries = carries.withColumn("balance", F.lit(None).cast("double"))
    out = (local.join(carries.hint("merge"), BUCKET, "left")
           .withColumns({
               "running_qty": F.when(F.col("qty").isNotNull(),
                                     F.col("_q_before") + F.col("_rq_local")),
               "next_t": F.coalesce("_next_t_local", "_next_first_t"),
           })
           .withColumn("position",
                       F.col("running_qty") + (F.col("balance") - F.col("final_qty"))))
    return out.drop("_rq_local", "_next_t_local", "_q_before", "_next_first_t")


def flag_closes(positioned: DataFrame, cfg: LedgerConfig = LedgerConfig()) -> DataFrame:
    """Add ``is_close``: what remains is worth strictly less than the dust limit.

    It is FALSE, never NULL, when the position or the USD price is unknown.
    """
    worth = F.abs(F.col("position") * F.col("price_usd"))
    return positioned.withColumn("is_close",
                                 F.coalesce(worth < F.lit(cfg.dust_usd), F.lit(False)))


def number_trades(closed: DataFrame) -> DataFrame:
    """Add ``is_open``, ``trade_no``, ``trade_cash``, ``trade_qty`` and ``hold_ms``.

    A fill opens a trade when it is its coin's first or follows a close;
    ``trade_no`` counts opens so far. Running cash and quantity restart at each
    trade; ``cash_so_far`` is the cash also where a fill has none. ``hold_ms`` is the time to the trade's next fill, at least 1 ms.
    """
    w = _bucket_window()
    # Opens after a close inside the bucket; the bucket's first fill is decided
    # by the last fill of the bucket before it.
    local = closed.withColumn("_open_rest", F.coalesce(F.lag("is_close").over(w), F.lit(False)))
    local = local.withColumn("_opens_run", F.sum(F.col("_open_rest").cast("long")).over(w.rowsBetween(*RUNNING)))
    # Totals only ever add up fills of one trade: a huge earlier amount would
    # swallow the digits of a small later one.
    same_trade = Window.partitionBy(*BUCKET, "_opens_run").orderBy(*ORDER).rowsBetween(*RUNNING)
    local = local.withColumns({
        "_c_run": F.sum(F.coalesce("cash_flow", F.lit(0.0))).over(same_trade),
        "_q_run": F.sum(F.coalesce("qty", F.lit(0.0))).over(same_trade)})
    last = F.max(F.struct(*ORDER, "is_close", "_opens_run", "_c_run", "_q_run"))
    per_bucket = local.groupBy(*BUCKET).agg(last.alias("_last"))
    per_bucket = per_bucket.withColumn(
        "_first_open", F.coalesce(F.lag("_last.is_close").over(_over_buckets()), F.lit(True)))
    opens_in = F.col("_first_open").cast("long") + F.col("_last._opens_run")
    per_bucket = per_bucket.withColumn(
        "_opens_upto", F.sum(opens_in).over(_over_buckets().rowsBetween(*RUNNING)))
    # The trade that a bucket ends in began in the bucket or goes on from earlier ones.
    ending = Window.partitionBy(*BUCKET[:-1], "_opens_upto").orderBy(BUCKET[-1]).rowsBetween(*RUNNING)
    per_bucket = per_bucket.withColumns({"_c_end": F.sum("_last._c_run").over(ending),
                                         "_q_end": F.sum("_last._q_run").over(ending)})
    carries = per_bucket.select(
        *BUCKET, "_first_open", (F.col("_opens_upto") - opens_in).alias("_opens_before"),
        F.lag("_c_end").over(_over_buckets()).alias("_carry_c"),
        F.lag("_q_end").over(_over_buckets()).alias("_carry_q"))
    joined = local.join(carries.hint("merge"), BUCKET, "left")
    first_open_here = F.col("_first_open")
    goes_on = ~first_open_here & (F.col("_opens_run") == 0)
    carried = lambda name: F.when(goes_on, F.col(name)).otherwise(0.0)
    gap = F.when(~F.col("is_close") & F.col("next_t").isNotNull(),
                 F.col("next_t") - F.col("t_ms")).otherwise(F.lit(0))
    out = joined.withColumns({
        "is_open": F.when(F.col("_first_in_bucket"), first_open_here).otherwise(F.col("_open_rest")),
        "trade_no": (F.col("_opens_before") + first_open_here.cast("long")
                     + F.col("_opens_run")).cast("long"),
        "cash_so_far": F.col("_c_run") + carried("_carry_c"),
        "trade_cash": F.when(F.col("cash_flow").isNotNull(), F.col("_c_run") + carried("_carry_c")),
        "trade_qty": F.when(F.col("qty").isNotNull(), F.col("_q_run") + carried("_carry_q")),
        "hold_ms": F.greatest(gap, F.lit(1)).cast("long"),
    })
    return out.drop("_open_rest", "_opens_run", "_c_run", "_q_run", "_first_open", "_opens_before",
                    "_carry_c", "_carry_q", "_first_in_bucket")


def fill_detail(priced: DataFrame, balances: DataFrame | None,
                cfg: LedgerConfig = LedgerConfig(), persist: Persist | None = None,
                more: Sequence[str] = ()) -> DataFrame:
    """Every fill with its position, flags, trade number and running totals.

    ``persist``, when given, stores the positions between the two rounds, so
    the second reads a stored table. ``more`` columns of the fills stay with them.
    """
    closed = flag_closes(anchor_positions(priced, balances), cfg).select(*POSITIONED, *more)
    return number_trades(persist(closed, "positioned_fills") if persist else closed)


def summarize_trades(detail: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """One row per (account_id, coin, trade_no) with investment, cash and times.

    investment is the mean USD amount held in the trade, weighted by how long
    each level lasted; unpriced fills leave the numerator but keep their time.
    One aggregation with a map-side partial phase, so a long trade never has to
    sit in one task. Only a trade's first fill is an opening fill, which gives
    ``open_seq`` without ordering the fills again. ``more`` names further sums over a trade's fills.
    """
    more = more or {}
    agg = detail.groupBy("account_id", "coin", "trade_no").agg(
        F.sum(F.when(F.col("trade_cash").isNotNull(),
                     -F.col("trade_cash") * F.col("hold_ms"))).alias("_num"),
        F.sum("hold_ms").alias("_den"),
        F.sum("cash_flow").alias("_net"),
        F.min("created_at").alias("open_time"),
        F.max(F.when(F.col("is_open"), F.col("seq"))).alias("open_seq"),
        F.max("created_at").alias("_last_at"),
        F.bool_or("is_close").alias("_closed"),
        F.count(F.lit(1)).alias("fills"),
        F.count_if(F.col("cash_flow").isNull()).alias("unpriced_fills"),
        *[total.alias(name) for name, total in more.items()])
    return agg.select(
        "account_id", "coin", "trade_no",
        (F.coalesce(F.col("_num"), F.lit(0.0)) / F.col("_den")).alias("investment"),
        F.coalesce(F.col("_net"), F.lit(0.0)).alias("net_cash"),
        "open_time", "open_seq",
        F.when(F.col("_closed"), F.col("_last_at")).alias("close_time"),
        "fills", "unpriced_fills", *more)
