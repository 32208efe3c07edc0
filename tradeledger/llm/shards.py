"""Uniform shuffle into shards of exact size, by a drawn communication matrix.

Rows are dealt into blocks. How many rows of each block go to each shard is
drawn first, from the multivariate hypergeometric law that a uniform shuffle
of all rows would give. Each block is then permuted on its own and dealt out
by these counts, the shards are exchanged, and each shard is permuted again.
So no task ever needs more than its own block, and shard sizes are exact.

All steps are DataFrame operations. Every "random" number is a hash of the row
or of its place in the matrix with a seed, so a task that runs again after a
lost executor makes the same choices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.session import store_table

ROWS_PER_TASK = 250_000
LEAST_BLOCKS = 64
SPREAD = 12  # standard deviations that a draw can reach: beyond is under 1e-30


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _chance(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def hypergeometric(total: Column, good: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` rows out of ``total`` are among ``good`` ones.

    Inverts the distribution at ``chance``: the weights follow from each other,
    so one pass sums them and a second stops where the sum reaches the chance.
    """
    share = good / F.greatest(total, F.lit(1))
    spread = F.sqrt(drawn * share * (1 - share))
    middle = drawn * share
    first = F.greatest(F.lit(0), drawn + good - total, F.floor(middle - SPREAD * spread) - SPREAD)
    last = F.least(good, drawn, F.ceil(middle + SPREAD * spread) + SPREAD)
    given = F.struct(first.cast("long").alias("first"), last.cast("long").alias("last"),
                     good.cast("double").alias("good"), drawn.cast("double").alias("drawn"),
                     (total - good - drawn).cast("double").alias("rest"), chance.alias("chance"))

    def run(v: Column, stop: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            ratio = (v["good"] - k) * (v["drawn"] - k) / ((k + 1) * (v["rest"] + k + 1))
            return F.struct(
                (state["weight"] * ratio).alias("weight"),
                (state["sum"] + state["weight"]).alias("sum"),
                (state["below"] + (state["sum"] + state["weight"] <= stop).cast("long")).alias("below"))

        start = F.struct(F.lit(1e-150).alias("weight"), F.lit(0.0).alias("sum"),
                         F.lit(0).cast("long").alias("below"))
        return F.aggregate(F.sequence(v["first"], v["last"]), start, step)

    return _let(given, lambda v: _let(
        run(v, F.lit(0.0))["sum"] * v["chance"],
        lambda stop: F.least(v["last"], v["first"] + run(v, stop)["below"])))


def _deal(sizes: Column, room: Column, *place: Column) -> Column:
    """Per size, how many of its rows go to each shard with ``room``; the room is used up."""
    def one(size: Column, free: Column, number: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            here = F.get(free, k)
            take = hypergeometric(state["total"], here, state["rows"], _chance(*place, number, k))
            return _let(take, lambda n: F.struct(
                F.concat(state["counts"], F.array(n)).alias("counts"),
                (state["rows"] - n).alias("rows"), (state["total"] - here).alias("total")))

        start = F.struct(F.array().cast("array<bigint>").alias("counts"), size.alias("rows"),
                         _sum(free).alias("total"))
        return F.aggregate(F.sequence(F.lit(0), F.size(free) - 1), start, step)["counts"]

    def next_size(state: Column, size: Column) -> Column:
        return _let(one(size, state["free"], F.size(state["dealt"])), lambda counts: F.struct(
            F.concat(state["dealt"], F.array(counts)).alias("dealt"),
            F.zip_with(state["free"], counts, lambda a, b: a - b).alias("free")))

    start = F.struct(F.array().cast("array<array<bigint>>").alias("dealt"), room.alias("free"))
    return F.aggregate(sizes, start, next_size)["dealt"]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def communication_matrix(blocks: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """(block, counts): rows that each block of ``blocks(block, size)`` sends to each shard.

    Shard sizes differ by one at most. The counts are drawn for about
    sqrt(blocks) groups of blocks first, then within every group in parallel.
    """
    width = max(1, math.isqrt(blocks.count()))
    groups = blocks.groupBy(F.floor(F.col("block") / width).alias("group")).agg(
        F.array_sort(F.collect_list(F.struct("block", "size"))).alias("members"))
    groups = groups.withColumn("rows", _sum(F.col("members.size")))
    top = groups.agg(F.array_sort(F.collect_list(F.struct("group", "rows"))).alias("all")).where(
        F.size("all") > 0).withColumn("total", _sum(F.col("all.rows")))
    room = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda k:
                       F.floor(F.col("total") / n_shards) + (k < F.col("total") % n_shards).cast("long"))
    top = top.select("all", _deal(F.col("all.rows"), room, F.lit(seed), F.lit(-1)).alias("dealt"))
    top = top.select(F.explode(F.arrays_zip(F.col("all.group").alias("group"), "dealt")).alias("x")).select(
        F.col("x.group").alias("group"), F.col("x.dealt").alias("room"))
    dealt = groups.join(top, "group").select("members", _deal(
        F.col("members.size"), F.col("room"), F.lit(seed), F.col("group")).alias("dealt"))
    return dealt.select(F.explode(F.arrays_zip(
        F.col("members.block").alias("block"), F.col("dealt").alias("counts"))).alias("x")).select("x.*")


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot`` (from 0, without gaps).

    Every row goes to one shard, and row counts differ by one at most. Any
    columns and any rows are allowed, nulls and repeated rows included; columns
    named shard or slot are replaced. The choices hash all columns, so they
    may not be maps. ``rows`` is read three times: store it if it is costly.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(names)
    total = rows.count()
    n_blocks = max(LEAST_BLOCKS, -(-total // ROWS_PER_TASK))
    key = lambda step: F.xxhash64(F.lit(seed), F.lit(step), *names)
    tagged = rows.select(F.struct(*names).alias("row"), F.pmod(key("block"), F.lit(n_blocks)).alias("block"),
                         key("deal").alias("order"), key("slot").alias("mix"))
    blocks = store_table(tagged.groupBy("block").agg(F.count(F.lit(1)).alias("size")), "shards")
    matrix = store_table(communication_matrix(blocks, n_shards, seed), "shards")

    place = F.row_number().over(Window.partitionBy("block").orderBy("order"))
    upto = F.aggregate("counts", F.array().cast("array<bigint>"), lambda done, n: F.concat(
        done, F.array(n + F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)))))
    ends = matrix.select("block", upto.alias("ends"))
    parts = -(-total // (n_shards * ROWS_PER_TASK)) or 1
    sent = tagged.withColumn("place", place).join(ends, "block").select(
        "row", "mix", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"),
        F.floor(F.shiftrightunsigned("mix", 11) / float(1 << 53) * parts).alias("part"))
    sent = store_table(sent, "shards")

    counts = sent.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    starts = counts.select("shard", "part", before.alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy(
        F.shiftrightunsigned("mix", 1), "mix"))
    return sent.withColumn("inside", inside).join(starts, ["shard", "part"]).select(
        "row.*", "shard", (F.col("start") + F.col("inside") - 1).alias("slot"))
