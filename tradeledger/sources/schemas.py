"""Declared schemas of the landed tables; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FILL_RECORDS = _struct(
    ("account_id", L), ("seq", L), ("tradeId", S), ("orderId", S), ("symbol", S),
    ("side", S), ("type", S), ("liquidity", S), ("price", S), ("size", S),
    ("funds", S), ("fee", S), ("feeCurrency", S), ("createdAt", L), ("landed_at", TS))

PAGE_ITEM = _struct(
    ("symbol", S), ("side", S), ("price", S), ("size", S), ("funds", S), ("fee", S),
    ("feeCurrency", S), ("tradeId", S), ("orderId", S), ("createdAt", L),
    ("liquidity", S), ("type", S))

FILL_PAGES = _struct(
    ("account_id", L), ("window_start", TS), ("page", I), ("page_size", I),
    ("totalNum", L), ("totalPage", I), ("items", T.ArrayType(PAGE_ITEM, True)))

WALLET_SNAPSHOTS = _struct(
    ("account_id", L), ("snapshot_at", TS), ("id", S), ("currency", S), ("type", S),
    ("balance", S), ("available", S), ("holds", S))

PRICE_TICKS = _struct(
    ("snapshot_at", TS), ("landed_at", TS), ("prices", T.MapType(S, S, True)))

LEDGER_GRID = _struct(
    ("account_id", L), ("sheet_row", I), ("coin", S), ("investment", S), ("pnl", S),
    ("open_time", S), ("close_time", S), ("return_pct", S), ("days_held", S), ("notes", S))

LEDGER_COLUMNS = _struct(("position", I), ("name", S), ("role", S), ("formula", S))

SCHEMAS = {
    "fill_records": FILL_RECORDS,
    "fill_pages": FILL_PAGES,
    "wallet_snapshots": WALLET_SNAPSHOTS,
    "price_ticks": PRICE_TICKS,
    "ledger_grid": LEDGER_GRID,
    "ledger_columns": LEDGER_COLUMNS,
}

# Typed fills as every trade operator expects them.
FILLS = _struct(
    ("account_id", L), ("trade_id", S), ("seq", L), ("order_id", S),
    ("created_at", TS), ("symbol", S), ("side", S), ("order_type", S),
    ("liquidity", S), ("price", T.DoubleType()), ("size", T.DoubleType()),
    ("funds", T.DoubleType()), ("fee", T.DoubleType()), ("fee_currency", S),
    ("landed_at", TS))
