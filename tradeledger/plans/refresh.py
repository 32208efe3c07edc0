"""Incremental upkeep of the ledger: resume points, refresh, merge and repair.

A refresh resumes each account from its ledger: from the earlier of its
latest recorded close and its first open trade. Only fills from there on are
priced and cut into trades. Of the older ones one digest row per symbol is
enough to know the last rates and the quote currencies, so a refresh prices
exactly as a full recompute would. Both are kept with the ledger, so the next
refresh reads them and the fills that have landed since, never the history.
Closed ledger rows never change; open rows are replaced by their recomputed state.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeledger.config import LedgerConfig
from tradeledger.functions.scan import join_spread
from tradeledger.functions.timeutil import ts_lit
from tradeledger.operators.cutting import Persist
from tradeledger.operators.pricing import prepare_fills, quote_currencies
from tradeledger.operators.symbols import split_symbol
from tradeledger.operators.valuation import mark_to_market, value_holdings
from tradeledger.plans.ledger import account_trades

LEDGER_COLUMNS = ["account_id", "coin", "open_time", "open_seq", "close_time", "investment",
                  "pnl", "unpriced_fills", "notes", "origin"]
LEDGER_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("coin", T.StringType()),
    T.StructField("open_time", T.TimestampType()), T.StructField("open_seq", T.LongType()),
    T.StructField("close_time", T.TimestampType()), T.StructField("investment", T.DoubleType()),
    T.StructField("pnl", T.DoubleType()), T.StructField("unpriced_fills", T.LongType()),
    T.StructField("notes", T.StringType()), T.StructField("origin", T.StringType())])
RECOMPUTED_COLUMNS = ["account_id", "coin", "trade_no", "open_time", "open_seq", "close_time",
                      "investment", "pnl", "unpriced_fills"]


def as_ledger_rows(rows: DataFrame, origin: str | None = None) -> DataFrame:
    """Project imported sheet rows, stored versions or trades onto the ledger schema."""
    cols = []
    for field in LEDGER_SCHEMA.fields:
        if field.name == "origin" and origin is not None:
            cols.append(F.lit(origin).alias("origin"))
        elif field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def empty_ledger(spark) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def resume_point(ledger: DataFrame) -> DataFrame:
    """Per account: latest close, first open trade, and the earlier of the two."""
    return ledger.groupBy("account_id").agg(
        F.max("close_time").alias("latest_close"),
        F.min(F.when(F.col("close_time").isNull(), F.col("open_time"))).alias("first_open"),
    ).withColumn("resume_at", F.least("latest_close", "first_open"))


def after_watermark(trades: DataFrame, marks: DataFrame) -> DataFrame:
    """Trades the ledger has not recorded: open ones and those closed after its latest close."""
    m = marks.select("account_id", "latest_close")
    close = F.col("close_time")
    keep = close.isNull() | F.col("latest_close").isNull() | (close > F.col("latest_close"))
    return join_spread(trades, m, ["account_id"], ["coin", "trade_no"]).where(keep).select(*RECOMPUTED_COLUMNS)


def merge_ledger(ledger: DataFrame, recomputed: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Upsert recomputed trades for the ``refreshed`` accounts.

    Refreshed accounts keep their closed rows, lose their open rows and gain
    all recomputed trades; every other account keeps all its rows. Rows are
    chosen by value, never by position.
    """
    flag = refreshed.select("account_id").distinct().withColumn("_refreshed", F.lit(True))
    current = join_spread(as_ledger_rows(ledger, "kept"), flag, ["account_id"], ["coin", "open_time"])
    kept = current.where(~F.coalesce("_refreshed", F.lit(False))
                         | F.col("close_time").isNotNull()).drop("_refreshed")
    new = as_ledger_rows(recomputed.drop("notes") if "notes" in recomputed.columns else recomputed,
                         "new")
    return kept.unionByName(new)


class KeptFills(NamedTuple):
    """What a refresh keeps of the fills it has seen, so that the next one needs only new deliveries.

    ``fills`` holds every delivery from each account's resume point on, and
    ``history`` one row per (account_id, symbol) with ``last_old``, the newest
    priced fill from before that point, and ``has_old``, whether there was any fill.
    """

    fills: DataFrame
    history: DataFrame


def keep_fills(fills: DataFrame, marks: DataFrame, as_of=None, earlier: KeptFills | None = None) -> KeptFills:
    """Add new deliveries to what was kept ``earlier``, and move on to the resume points of ``marks``.

    Resume points never go back, so fills from before them are done with.
    Fills at or after ``as_of`` are kept for later. Copies of fills are harmless.
    """
    if earlier:
        fills = fills.select(*earlier.fills.columns).unionByName(earlier.fills)
    marked = join_spread(fills, marks.select("account_id", "resume_at"), ["account_id"], ["trade_id"])
    visible = F.col("created_at") < ts_lit(as_of) if as_of is not None else F.lit(True)
    old = visible & F.coalesce(F.col("created_at") < F.col("resume_at"), F.lit(False))
    old_price = F.when(old & F.col("price").isNotNull(), F.struct("created_at", "seq", "trade_id", "price"))
    seen = marked.where(visible).select("account_id", "symbol", old_price.alias("last_old"), old.alias("has_old"))
    if earlier:
        seen = seen.union(earlier.history.select(*seen.columns))
    history = seen.groupBy("account_id", "symbol").agg(F.max("last_old").alias("last_old"), F.bool_or("has_old").alias("has_old"))
    return KeptFills(marked.where(~old).drop("resume_at"), history)


def refresh_from_kept(ledger: DataFrame, kept: KeptFills, balances: DataFrame, prices: DataFrame, as_of,
                      cfg: LedgerConfig = LedgerConfig(), persist: Persist | None = None,
                      one_copy: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One incremental refresh of ``ledger`` at ``as_of``; ``kept`` starts at its resume points.

    Per account, fills from its resume point up to ``as_of`` are cut into
    trades (all fills when it has no resume point). A recomputed trade is kept
    when it is open, closes after the latest recorded close (or there is
    none), or opens at or after an open row the ledger holds for its coin; the
    last rule keeps a trade that was open and has since closed.

    The kept fills may hold repeated deliveries when ``one_copy`` removes them.
    """
    current = as_ledger_rows(ledger)
    marks = resume_point(current)
    recent = kept.fills.where(F.col("created_at") < ts_lit(as_of)) if as_of is not None else kept.fills
    if one_copy:
        recent = one_copy(recent)
    if persist:
        recent = persist(recent, "recent_fills")
    history = split_symbol(kept.history)
    earlier = (history.where((F.col("quote") == cfg.rate_anchor) & F.col("last_old").isNotNull())
               .groupBy("account_id", F.col("coin").alias("currency"))
               .agg(F.max("last_old").alias("_o"))
               .select("account_id", "currency", F.col("_o.price").alias("rate")))
    trades = account_trades(recent, balances, as_of, cfg, quote_currencies(history), earlier, persist)
    valued = mark_to_market(trades, value_holdings(trades, balances, prices))
    refreshed = recent.select("account_id").distinct()
    open_from = (current.where(F.col("close_time").isNull() & F.col("open_time").isNotNull())
                 .groupBy("account_id", "coin").agg(F.min("open_time").alias("_open_from")))
    close = F.col("close_time")
    keep = (close.isNull() | F.col("latest_close").isNull() | (close > F.col("latest_close"))
            | (F.col("_open_from").isNotNull() & (F.col("open_time") >= F.col("_open_from"))))
    by_trade = ["coin", "trade_no"]
    marked = join_spread(valued, marks.select("account_id", "latest_close"), ["account_id"], by_trade)
    new = (join_spread(marked, open_from, ["account_id", "coin"], by_trade).where(keep)
           .select(*RECOMPUTED_COLUMNS))
    return merge_ledger(current, new, refreshed)


def refresh_ledger(ledger: DataFrame, fills: DataFrame, balances: DataFrame, prices: DataFrame,
                   as_of, cfg: LedgerConfig = LedgerConfig(), persist: Persist | None = None,
                   one_copy: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One refresh of ``ledger`` from its whole fill history (see ``refresh_from_kept``)."""
    kept = keep_fills(fills, resume_point(as_ledger_rows(ledger)), as_of)
    if persist:
        kept = KeptFills(persist(kept.fills, "kept_fills"), persist(kept.history, "symbol_history"))
    return refresh_from_kept(ledger, kept, balances, prices, as_of, cfg, persist, one_copy)


def rebuild_ledger(ledger: DataFrame, trades: DataFrame, fills: DataFrame, as_of,
                   cfg: LedgerConfig = LedgerConfig()) -> DataFrame:
    """Replace every account's rows by its recomputed trades.

    Accounts with fills before ``as_of`` get exactly their ``trades``; accounts
    found only in the ledger keep their rows.
    """
    active = prepare_fills(fills, as_of, cfg).select("account_id").distinct()
    kept = join_spread(as_ledger_rows(ledger, "kept"), active, ["account_id"], ["coin", "open_time"], "left_anti")
    return kept.unionByName(as_ledger_rows(trades, "new"))


def ledger_drift(kept: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Rows where the incrementally kept ledger and a full rebuild disagree.

    Rows match on (account_id, coin, open_time); a NULL open_time matches
    nothing. A key repeated within a side is reported as changed when the
    other side has it; repeated rows are paired in order within the key, so a
    key never yields more rows than its larger side. Both sides grow with the
    accounts, so they are always shuffled.
    """
    key = ["account_id", "coin", "open_time"]
    order = [F.asc_nulls_last("close_time"), F.asc_nulls_last("pnl"),
             F.asc_nulls_last("investment")]

    def side(df: DataFrame, tag: str) -> DataFrame:
        pair = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
        return df.where(F.col("open_time").isNotNull()).select(
            *key, pair.alias("_pair"),
            F.col("close_time").alias(f"close_time_{tag}"), F.col("pnl").alias(f"pnl_{tag}"),
            F.col("investment").alias(f"inv_{tag}"), F.lit(True).alias(f"_in_{tag}"))

    def counts(df: DataFrame, tag: str) -> DataFrame:
        return (df.where(F.col("open_time").isNotNull()).groupBy(*key)
                .agg(F.count(F.lit(1)).alias(f"_n_{tag}")))

    both = side(kept, "ledger").join(side(rebuilt, "rebuild"), key + ["_pair"], "full")
    sizes = counts(kept, "ledger").join(counts(rebuilt, "rebuild"), key, "full")
    both = both.join(sizes.hint("merge"), key, "left")

    def differs(x: str, y: str):
        cx, cy = F.col(x), F.col(y)
        rel = F.abs(cx - cy) > F.lit(tolerance) * F.greatest(F.abs(cx), F.abs(cy))
        return (cx.isNull() != cy.isNull()) | F.coalesce(rel, F.lit(False))

    in_a, in_b = F.col("_n_ledger").isNotNull(), F.col("_n_rebuild").isNotNull()
    repeated = (F.col("_n_ledger") > 1) | (F.col("_n_rebuild") > 1)
    paired = F.col("_in_ledger").isNotNull() & F.col("_in_rebuild").isNotNull()
    changed = paired & (~F.col("close_time_ledger").eqNullSafe(F.col("close_time_rebuild"))
                        | differs("inv_ledger", "inv_rebuild") | differs("pnl_ledger", "pnl_rebuild"))
    status = (F.when(~in_b, "only_ledger").when(~in_a, "only_rebuild")
              .when(repeated | changed, "changed"))
    cols = ["account_id", "coin", "open_time", "status", "close_time_ledger",
            "close_time_rebuild", "pnl_ledger", "pnl_rebuild"]
    found = both.withColumn("status", status).where(F.col("status").isNotNull()).select(*cols)

    def unmatched(df: DataFrame, tag: str, other: str) -> DataFrame:
        return df.where(F.col("open_time").isNull()).select(
            *key, F.lit(f"only_{tag}").alias("status"),
            F.col("close_time").alias(f"close_time_{tag}"),
            F.lit(None).cast("timestamp").alias(f"close_time_{other}"),
            F.col("pnl").alias(f"pnl_{tag}"), F.lit(None).cast("double").alias(f"pnl_{other}"))

    return (found.unionByName(unmatched(kept, "ledger", "rebuild"))
            .unionByName(unmatched(rebuilt, "rebuild", "ledger")))
