"""Small typed inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

T0 = dt.datetime(2024, 1, 1)
FILL_SCHEMA = ("account_id long, trade_id string, seq long, created_at timestamp, symbol string, "
               "side string, price double, size double")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def fills(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (account_id, seq, seconds, symbol, side, price, size)."""
    return spark.createDataFrame(
        [(a, f"{a}-{s}", s, at(t), sym, side, p, q) for a, s, t, sym, side, p, q in rows],
        FILL_SCHEMA)


def balances(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "account_id long, currency string, balance double")


def prices(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "currency string, usd_price double")


# The worked account: seq, seconds, symbol, side, price, size.
GOLDEN = [
    (1, 0, "AAA-USDT", "buy", 10.0, 10.0),
    (2, 100, "AAA-USDT", "buy", 12.0, 5.0),
    (3, 400, "AAA-USDT", "sell", 14.0, 15.0),
    (4, 500, "BTC-USDT", "buy", 40000.0, 0.01),
    (5, 600, "BBB-BTC", "buy", 0.0001, 100.0),
    (6, 900, "BBB-BTC", "sell", 0.00012, 100.0),
    (7, 1000, "BTC-USDT", "sell", 50000.0, 0.012),
    (8, 1100, "AAA-USDT", "buy", 20.0, 4.0),
]


def golden_fills(spark: SparkSession, account: int = 1, seqs=None) -> DataFrame:
    rows = [(account, *r) for r in GOLDEN if seqs is None or r[0] in seqs]
    return fills(spark, rows)
