"""Typed fills from landed fill records and from landed fill-history pages.

Both landings repeat deliveries. Each fill is kept once per
``(account_id, trade_id)`` by a single aggregation whose partial, map-side
phase collapses copies before the shuffle, so even a hot group of copies
never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.parsing import epoch_millis, with_decimals

# Columns of the typed fills table, in order.
FILL_COLUMNS = ["account_id", "trade_id", "seq", "order_id", "created_at", "symbol",
                "side", "order_type", "liquidity", "price", "size", "funds", "fee",
                "fee_currency", "landed_at"]
PAGE_FILL_COLUMNS = ["account_id", "trade_id", "window_start", "seq", "order_id",
                     "created_at", "symbol", "side", "order_type", "liquidity",
                     "price", "size", "funds", "fee", "fee_currency"]

# What cutting fills into trades needs.
TRADE_FILL_COLUMNS = ["account_id", "trade_id", "seq", "created_at", "symbol", "side", "price", "size"]
NUMBER_FIELDS = ["price", "size", "funds", "fee"]


def _typed_fields(src: str | None = None) -> dict[str, Column]:
    """Typed values of one fill, read from top-level columns or a struct.

    The four amounts stay text here and are parsed by ``_parse_amounts``.
    """
    def c(name: str) -> Column:
        return F.col(f"{src}.{name}" if src else name)
    return {
        "trade_id": c("tradeId"),
        "order_id": c("orderId"),
        "created_at": epoch_millis(c("createdAt")),
        "symbol": c("symbol"),
        "side": c("side"),
        "order_type": c("type"),
        "liquidity": c("liquidity"),
        **{f: c(f) for f in NUMBER_FIELDS},
        "fee_currency": c("feeCurrency"),
    }


def _keep_one(rows: DataFrame, rank: list[str], payload: list[str]) -> DataFrame:
    """One row per (account_id, trade_id): the least by ``rank``."""
    picked = F.min(F.struct(*[F.col(c) for c in rank + payload])).alias("_p")
    return (rows.groupBy("account_id", "trade_id").agg(picked)
            .select("account_id", "trade_id", *[F.col(f"_p.{c}").alias(c) for c in payload]))


def _parse_amounts(rows: DataFrame) -> DataFrame:
    return with_decimals(rows, {f: f for f in NUMBER_FIELDS})


def record_rows(records: DataFrame) -> DataFrame:
    """Typed rows of raw fill records, copies not yet removed."""
    return _parse_amounts(records.select("account_id", "seq", "landed_at",
                                         *[v.alias(k) for k, v in _typed_fields().items()]))


def page_rows(pages: DataFrame) -> DataFrame:
    """Every item of every landed page as a typed row, copies not yet removed.

    Pages list fills newest first and page 1 is the newest, so
    ``seq = -((page - 1) * page_size + pos)`` makes newer fills larger within a
    window. Pages without items produce no rows.
    """
    items = pages.select("account_id", "window_start", "page", "page_size",
                         F.posexplode("items").alias("pos", "item"))
    seq = -((F.col("page") - 1).cast("long") * F.col("page_size") + F.col("pos"))
    return _parse_amounts(items.select("account_id", "window_start", "page", "pos",
                                       seq.alias("seq"),
                                       *[v.alias(k) for k, v in _typed_fields("item").items()]))


def fill_ingest(records: DataFrame) -> DataFrame:
    """Typed fills from landed records: one row per (account_id, trade_id).

    Of repeated deliveries the first landed copy is kept.
    """
    payload = [c for c in FILL_COLUMNS if c not in ("account_id", "trade_id")]
    rank = ["_landed"]
    rows = record_rows(records).withColumn("_landed", F.col("landed_at"))
    return _keep_one(rows, rank, payload).select(*FILL_COLUMNS)


def fill_page_ingest(pages: DataFrame) -> DataFrame:
    """Typed fills from landed response pages: one row per (account_id, trade_id).

    Every page of a window is read, including the last one. A fill listed more
    than once keeps its earliest window, page and place.
    """
    payload = [c for c in PAGE_FILL_COLUMNS if c not in ("account_id", "trade_id")]
    rows = page_rows(pages).withColumnsRenamed({"page": "_page", "pos": "_pos"})
    rows = rows.withColumn("_window", F.col("window_start"))
    return _keep_one(rows, ["_window", "_page", "_pos"], payload).select(*PAGE_FILL_COLUMNS)


def append_fills(record_fills: DataFrame, page_fills: DataFrame) -> DataFrame:
    """Stack typed record fills and page fills by name, tagging their source.

    Nothing is deduplicated: a fill in both landings appears once per source.
    """
    return (record_fills.withColumn("source", F.lit("records"))
            .unionByName(page_fills.withColumn("source", F.lit("pages")),
                         allowMissingColumns=True))


def delivered_fills(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Every delivery of every fill in records and pages, typed, copies not removed."""
    rec = record_rows(records).select(
        F.lit(0).alias("_src"), F.col("landed_at").alias("_t"),
        F.lit(None).cast("int").alias("_page"), F.lit(None).cast("int").alias("_pos"),
        "*", F.lit(None).cast("timestamp").alias("window_start"))
    pag = page_rows(pages).select(
        F.lit(1).alias("_src"), F.col("window_start").alias("_t"),
        F.col("page").alias("_page"), F.col("pos").alias("_pos"), "*",
        F.lit(None).cast("timestamp").alias("landed_at")).drop("page", "pos")
    return rec.unionByName(pag)


def one_delivery(delivered: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each fill of ``delivered_fills`` once, with ``columns`` (all by default).

    A fill present in both landings keeps its record copy. Copies within and
    across the landings are removed by one aggregation.
    """
    payload = [c for c in columns or [*FILL_COLUMNS, "window_start"]
               if c not in ("account_id", "trade_id")]
    return _keep_one(delivered, ["_src", "_t", "_page", "_pos"], payload)
