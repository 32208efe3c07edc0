"""Typed wallet snapshots and per-currency balance totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.timeutil import ts_lit
from tradeledger.functions.parsing import with_decimals

WALLET_COLUMNS = ["account_id", "snapshot_at", "wallet_id", "currency", "wallet_type",
                  "balance", "available", "holds"]


def wallet_ingest(snapshots: DataFrame) -> DataFrame:
    """One typed row per wallet per snapshot; repeated rows count once."""
    typed = with_decimals(snapshots.select(
        "snapshot_at", F.col("id").alias("wallet_id"), "account_id", "currency",
        F.col("type").alias("wallet_type"), F.col("balance").alias("_balance"),
        F.col("available").alias("_available"), F.col("holds").alias("_holds")),
        {"balance": "_balance", "available": "_available", "holds": "_holds"})
    payload = ["account_id", "currency", "wallet_type", "balance", "available", "holds"]
    picked = F.min(F.struct(*payload)).alias("_p")
    return (typed.groupBy("snapshot_at", "wallet_id").agg(picked)
            .select(*[F.col(c) if c in ("snapshot_at", "wallet_id") else F.col(f"_p.{c}").alias(c)
                      for c in WALLET_COLUMNS]))


def total_balances(wallets: DataFrame) -> DataFrame:
    """Holding of each currency per account and snapshot, summed over wallets.

    NULL balances are skipped; a currency whose wallets are all NULL totals 0.
    """
    return (wallets.groupBy("account_id", "snapshot_at", "currency")
            .agg(F.coalesce(F.sum("balance"), F.lit(0.0)).alias("balance"),
                 F.count(F.lit(1)).alias("wallets")))


def balances_at(wallets: DataFrame, as_of) -> DataFrame:
    """Balance per (account_id, currency) at one snapshot time."""
    snap = wallets.where(F.col("snapshot_at") == ts_lit(as_of))
    return total_balances(snap).select("account_id", "currency", "balance")
