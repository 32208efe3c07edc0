"""USD prices from the hourly price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.timeutil import ts_lit
from tradeledger.functions.parsing import with_decimals


def price_entries(ticks: DataFrame) -> DataFrame:
    """Every map entry of every tick as a numeric row, copies not removed."""
    entries = ticks.select("snapshot_at", "landed_at",
                           F.explode("prices").alias("currency", "_text"))
    return with_decimals(entries, {"usd_price": "_text"}).select(
        "snapshot_at", "currency", "usd_price", "landed_at")


def price_ingest(ticks: DataFrame) -> DataFrame:
    """One row per (snapshot_at, currency); repeated snapshots count once."""
    picked = F.min(F.struct("landed_at", "usd_price")).alias("_p")
    return (price_entries(ticks).groupBy("snapshot_at", "currency").agg(picked)
            .select("snapshot_at", "currency", F.col("_p.usd_price").alias("usd_price"),
                    F.col("_p.landed_at").alias("landed_at")))


def price_asof(ticks: DataFrame, as_of) -> DataFrame:
    """Latest readable USD price of every currency at or before ``as_of``.

    There is no age limit, so a delisted coin keeps its last price. The result
    has one row per currency, so it stays small whatever the feed's length.
    """
    rows = price_entries(ticks).where(
        (F.col("snapshot_at") <= ts_lit(as_of)) & F.col("usd_price").isNotNull())
    latest = F.max(F.struct("snapshot_at", "usd_price")).alias("_p")
    return (rows.groupBy("currency").agg(latest)
            .select("currency", F.col("_p.usd_price").alias("usd_price"),
                    F.col("_p.snapshot_at").alias("priced_at")))
