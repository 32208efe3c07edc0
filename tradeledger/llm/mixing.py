"""Mix sources to target shares of words, repeating small sources.

Every document gets a hash-random key. Within each source the keys are cut in
even ranges, the words of the ranges are summed, and the running sums say in
which range the source's budget ends. Only that range is then ordered row by
row. So a source of any size is cut at its exact budget without sorting it in
one task, and a rerun makes the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.session import store_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
ROWS_PER_RANGE = 4_000
KEYS = float(1 << 63)


def word_count(text: Column | str) -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``target`` words for each row of ``sizes(source, source_size)``.

    Sources in code point order, null last, weigh ``weights`` in turn. They
    share the sum of all sizes by weight, but none gets more than
    ``max_repeats`` times its own size; the others share what is left over.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    caps = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)).withColumn(
        "cap", F.col("source_size") * max_repeats)
    # With the sources that reach their cap soonest first, the level (words per
    # weight) is the first one that the source itself can take in full.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    soonest = fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.sum("source_size").over(every) - (F.sum("cap").over(soonest) - F.col("cap"))
    sharing = F.sum("weight").over(every) - (F.sum("weight").over(soonest) - F.col("weight"))
    level = F.when(left / sharing * F.col("weight") <= F.col("cap"), left / sharing)
    return caps.withColumn("level", level).withColumn(
        "level", F.first("level", ignorenulls=True).over(fill.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing))).select(
        "source", "source_size", F.least(F.col("cap").cast("double"),
                                         F.col("level") * F.col("weight")).alias("target"))


def mix_cuts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
             max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Where the mix of ``docs(source, size, key)`` ends in each source.

    Returns one row per source: source_size, target, ``rounds`` (times that the
    whole source is taken), and for one more, partial round ``cut_key`` and
    ``cut_words``: documents below the key are taken whole, the one at the key
    gives that many words. Both are null if no partial round is needed.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("rows"))
    sources = store_table(sources, "mix")
    budget = F.round("target").cast("long")
    plan = source_targets(sources, weights, max_repeats).withColumn(
        "rounds", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", budget - F.col("rounds") * F.col("source_size"))
    ranges = F.ceil(F.col("rows") / ROWS_PER_RANGE)
    plan = store_table(plan.join(sources.select(F.col("source").alias("_s"), ranges.alias("ranges")),
                                 F.col("source").eqNullSafe(F.col("_s"))).drop("_s"), "mix")

    named = plan.select(F.col("source").alias("_s"), "ranges", "rest")
    placed = docs.join(named, F.col("source").eqNullSafe(F.col("_s"))).withColumn(
        "range", F.floor(F.col("key") / KEYS * F.col("ranges")))
    by_source = Window.partitionBy("source")
    upto = F.sum("size").over(by_source.orderBy("range"))
    ends = placed.groupBy("source", "range", "rest").agg(F.sum("size").alias("size")).withColumn(
        "upto", upto).where("upto - size < rest and rest <= upto").select(
        F.col("source").alias("_e"), F.col("range").alias("_r"), (F.col("upto") - F.col("size")).alias("start"))
    ends = store_table(ends, "mix")
    last = placed.join(ends, F.col("source").eqNullSafe(F.col("_e")) & (F.col("range") == F.col("_r")))
    cut = last.groupBy("source", "key", "rest", "start").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("same")).withColumn(
        "upto", F.col("start") + F.sum("size").over(by_source.orderBy("key"))).where(
        "upto - size < rest and rest <= upto").select(
        F.col("source").alias("_s"), F.col("key").alias("cut_key"),
        # Rows equal in every column share the words at the cut.
        F.floor((F.col("rest") - F.col("upto") + F.col("size")) / F.col("same")).alias("cut_words"))
    return store_table(plan.join(cut, F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source", "source_size", "target", "rounds", "cut_key", "cut_words"), "mix")


def mix_key(*columns: Column | str, seed: int = 0) -> Column:
    """The hash-random place of a row within its source, from 0 up to 2 ** 63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Every row of ``docs(source, size, key, ...)`` with source_size, target and ``taken``.

    ``taken`` counts the words that the mix takes from the row, repeats
    included. Over a source they add up to its target, rounded; rows that are
    equal in every column and lie at the cut may lack a few words together.
    Rows with a null source form a source of their own. An empty table gives
    an empty one.
    """
    cuts = mix_cuts(docs, weights, max_repeats).withColumnRenamed("source", "_source")
    more = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(
        F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0)
    return docs.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "taken", F.col("rounds") * F.col("size") + more).drop("_source", "rounds", "cut_key", "cut_words")


def mixed_documents(docs: DataFrame, text_col: str, source_col: str, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it.

    Texts are never cut: the document at the end of a source's budget is taken
    whole, so a source exceeds its target by less than one document.
    """
    names = docs.columns
    key = mix_key(*names, seed=seed)
    sized = store_table(docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                                    key.alias("key")), "mix")
    cuts = mix_cuts(sized).select(F.col("source").alias("_source"), "rounds", "cut_key")
    rows = docs.select(F.struct(*names).alias("_row"), F.col(source_col).alias("_own"), key.alias("_key"),
                       (F.length(F.trim(F.coalesce(text_col, F.lit("")))) > 0).alias("_full"))
    times = F.col("rounds") + F.coalesce(F.col("_key") <= F.col("cut_key"), F.lit(False)).cast("long")
    return rows.where("_full").join(cuts, F.col("_own").eqNullSafe(F.col("_source"))).select(
        "_row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("_row.*")
