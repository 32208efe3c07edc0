"""Connected components of a link table, by contracting it round after round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.session import store_table


def _through(table: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """``table`` with ``column`` replaced by what it hooks to; nodes without a hook stay."""
    to = hooks.select(F.col("node").alias("_from"), F.col("root").alias("_to"))
    return table.join(to, table[column] == to["_from"], "left").withColumn(
        column, F.coalesce("_to", column)).drop("_from", "_to")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``: the smallest node it reaches.

    Each round hooks every node to its smallest neighbour, follows the hooks
    four steps, and replaces the nodes of the remaining links by where they
    lead. Links inside a component vanish, so the table shrinks fast. Every
    round is written to the shared work folder; nothing but "are links left"
    reaches the driver. Null ends and links of a node to itself are ignored.
    """
    def tidy(table: DataFrame) -> DataFrame:
        return table.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where(
            F.col("a") < F.col("b")).distinct()

    left = store_table(tidy(links.where("a is not null and b is not null")), "links")
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        hooks = both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.min("b"), F.col("node")).alias("root"))
        for _ in range(2):
            hooks = _through(hooks, "root", hooks)
        hooks = store_table(hooks, "hooks")
        rounds.append(hooks)
        left = store_table(tidy(_through(_through(left, "a", hooks), "b", hooks)), "links")
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[0]
    for hooks in rounds[1:]:
        found = _through(found, "root", hooks)
    return found
