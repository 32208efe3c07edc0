"""Transfers between own accounts: which withdrawal became which deposit.

Accounts are only known to have lost or gained an amount between two snapshots.
A withdrawal and a deposit of nearly the same amount in the same period belong
together, the closest first. Instead of comparing all pairs, each amount looks
only at the next larger and smaller amount on the other side. Where two amounts
are each other's closest, no better match can come up for either, so all such
pairs are settled at once, and the rest looks again.

All tables here grow with the accounts, but Spark judges them by their compressed
files and would send them through the driver to all tasks. So joins always shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.scan import RUNNING, bucketed_row_number, join_spread

PERIOD = ["currency", "from_at", "to_at"]
UNITS = 1e8  # amounts are compared in whole units of the eighth decimal
PARTS = 100  # a deposit differs by at most one part in so many of what was withdrawn
BAND = 0.02  # width of a band of amounts on a logarithmic scale, over twice that of one part
ACCOUNTS_AT_A_TIME = 4096


def _band(units: Column) -> Column:
    return F.floor(F.log(units) / BAND)


def _closest(amounts: DataFrame) -> DataFrame:
    """(*PERIOD, sent, received, most): amounts that are each other's closest.

    ``amounts(*PERIOD, is_sent, units, first, n)`` has one row per distinct amount;
    ``first`` is its smallest account. ``most`` says how many pairs are settled.
    """
    units = F.col("units")
    bands = F.array_distinct(F.array(_band(units), _band(units * 0.989), _band(units * 1.011)))
    near = amounts.withColumn("_home", _band(units)).withColumn("_band", F.explode(bands))
    side = lambda sent: F.when(F.col("is_sent") == F.lit(sent), F.struct("units", "first", "n"))
    other = []
    for order in (F.col("units"), F.col("units").desc()):
        seen = Window.partitionBy(*PERIOD, "_band").orderBy(order, "is_sent").rowsBetween(*RUNNING)
        back = Window.partitionBy(*PERIOD, "_band").orderBy(order, F.col("is_sent").desc()).rowsBetween(*RUNNING)
        other.append(F.when(F.col("is_sent"), F.last(side(False), True).over(seen)).otherwise(
            F.last(side(True), True).over(back)))
    near = near.withColumns({"_below": other[0], "_above": other[1]}).where("_band = _home")

    def option(found: Column) -> Column:
        sent = F.when(F.col("is_sent"), units).otherwise(found["units"])
        apart = F.abs(units - found["units"])
        return F.when(apart * PARTS <= sent, F.struct(
            (apart / sent).alias("apart"), found["first"].alias("first"), found["units"].alias("units"), found["n"].alias("n")))

    below, above = option(F.col("_below")), option(F.col("_above"))
    # Two amounts equally far away take turns by account, so only one pair is certain.
    tied = (below["apart"] == above["apart"]) & (below["units"] != above["units"])
    best = near.withColumns({"_best": F.least(below, above), "_tied": F.coalesce(tied, F.lit(False))}).where(
        "_best is not null")
    sent = best.where("is_sent").select(*PERIOD, F.col("units").alias("sent"), F.col("_best.units").alias("received"),
                                        F.least("n", "_best.n").alias("_n"), "_tied")
    received = best.where("not is_sent").select(*PERIOD, F.col("_best.units").alias("sent"),
                                                F.col("units").alias("received"), F.col("_tied").alias("_tied_too"))
    return sent.join(received.hint("merge"), [*PERIOD, "sent", "received"]).select(
        *PERIOD, "sent", "received", F.when(F.col("_tied") | F.col("_tied_too"), 1).otherwise(F.col("_n")).alias("most"))


def own_transfers(transfers: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One row per withdrawal that became a deposit in another account.

    ``transfers`` are those of ``wallet_transfers``, at most one per account,
    currency and period. The smallest difference, relative to what was withdrawn,
    is matched first, then smaller accounts. Unknown amounts, accounts and currencies match nothing.
    """
    amount = F.round("amount", 8)
    free = store(transfers.where(amount.isNotNull() & (amount != 0) & ~F.isnan("amount")).dropna(
        subset=["account_id", *PERIOD]).select("account_id", *PERIOD, (amount < 0).alias("is_sent"), F.abs(amount).alias("quantity"),
                                               F.round(F.abs(amount) * UNITS).alias("units")), "free_transfers")
    made = []
    while True:
        amounts = free.groupBy(*PERIOD, "is_sent", "units").agg(
            F.min("account_id").alias("first"), F.count(F.lit(1)).alias("n"))
        pairs = store(_closest(amounts), "closest_amounts")
        if made and pairs.isEmpty():
            break
        # Of equal amounts, the first account that sent goes with the first that received, and so on.
        turns = bucketed_row_number(free, [*PERIOD, "is_sent", "units"], F.floor(F.col("account_id") / ACCOUNTS_AT_A_TIME),
                                    [F.col("account_id")], "turn")
        sides = []
        for is_sent, key, names in ((True, "sent", ("from_account", "_sent")), (False, "received", ("to_account", "_received"))):
            rows = turns.where(F.col("is_sent") == F.lit(is_sent)).withColumnRenamed("units", key)
            sides.append(join_spread(rows, pairs, [*PERIOD, key], ["account_id"], "inner").where("turn <= most").select(
                *PERIOD, "sent", "received", "turn", F.col("account_id").alias(names[0]), F.col("quantity").alias(names[1])))
        made.append(store(sides[0].join(sides[1].hint("merge"), [*PERIOD, "sent", "received", "turn"]).select(
            *PERIOD, "from_account", "to_account", F.col("_sent").alias("sent"), F.col("_received").alias("received")),
            "own_transfers"))
        settled = made[-1].select(*PERIOD, F.explode(F.array("from_account", "to_account")).alias("account_id"))
        free = store(free.join(settled.hint("merge"), [*PERIOD, "account_id"], "left_anti"), "free_transfers")
    return reduce(DataFrame.union, made)
