"""Ordered scans that stay parallel when one group is very large.

A window over a whole group runs in a single task. When one account, or one
account's coin, holds a large share of all rows, that task holds it all. The
helpers here split a group into time buckets: each bucket is ordered and
scanned on its own, a small table with one row per bucket carries the totals
of earlier buckets forward, and the carries are joined back on the bucket key,
which the scanned rows are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Copies of a per-key table that a spread join makes, and so tasks that share one hot key.
SPREAD = 32
BEFORE = (Window.unboundedPreceding, -1)
RUNNING = (Window.unboundedPreceding, Window.currentRow)


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], spread_by: list[str],
                how: str = "left", fixed: bool = False) -> DataFrame:
    """Join ``table``, with few rows per key, to ``rows``, in which one key may be very frequent.

    The rows of a key are spread over ``SPREAD`` tasks by the hash of
    ``spread_by``, and every row of ``table`` is there in each of them.

    Spark counts the copies as one row when it decides whether a table is small
    enough to pass through the driver to all tasks. So only a ``fixed`` table, which doesn't
    grow with the accounts, such as prices, may go that way; others are always shuffled.
    """
    part = F.pmod(F.xxhash64(*spread_by), F.lit(SPREAD)).cast("int")
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    if not fixed:
        copies = copies.hint("merge")
    return rows.withColumn("_part", part).join(copies, [*keys, "_part"], how).drop("_part")


def bucketed_row_number(df: DataFrame, partition: list[str], bucket: Column,
                        order: list[Column], out: str) -> DataFrame:
    """Add ``out``, the 1-based position of each row by ``order`` in ``partition``.

    ``bucket`` must not decrease along ``order``; rows are numbered within
    their bucket and offset by the row counts of the earlier buckets. The
    rows are shuffled by bucket anyway, so neither side is sent through the driver.
    """
    keyed = df.withColumn("_ob", bucket)
    local_w = Window.partitionBy(*partition, "_ob").orderBy(*order)
    keyed = keyed.withColumn("_local_no", F.row_number().over(local_w))
    counts = keyed.groupBy(*partition, "_ob").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy("_ob").rowsBetween(*BEFORE)
    offsets = counts.select(*partition, "_ob",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"))
    return (keyed.join(offsets.hint("merge"), [*partition, "_ob"], "inner")
            .withColumn(out, (F.col("_rows_before") + F.col("_local_no")).cast("long"))
            .drop("_ob", "_local_no", "_rows_before"))
