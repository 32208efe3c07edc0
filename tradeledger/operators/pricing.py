"""USD pricing of fills through as-of rates of intermediary quotes.

A fill quoted in a stablecoin is priced as it is. A fill quoted in an
intermediary (say BBB-BTC) needs BTC's USD rate, which comes from the same
account's own BTC-USDT fills: the latest earlier one for buys, the earliest
later one for sells. Both lookups are scans over one ordering in which a
BTC-USDT fill and a BBB-BTC fill share the key BTC, so no join of fills with
fills is needed. Tables of rates grow with the accounts and are always shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.config import LedgerConfig
from tradeledger.functions.scan import BEFORE
from tradeledger.functions.timeutil import millis, ts_lit
from tradeledger.operators.symbols import signed_quantity, split_symbol

ORDER = ["t_ms", "seq", "trade_id"]


def prepare_fills(fills: DataFrame, as_of=None, cfg: LedgerConfig = LedgerConfig()) -> DataFrame:
    """Fills before ``as_of`` with coin, quote, signed qty, epoch ms and bucket."""
    if "trade_id" not in fills.columns:
        fills = fills.withColumn("trade_id", F.lit(None).cast("string"))
    if as_of is not None:
        fills = fills.where(F.col("created_at") < ts_lit(as_of))
    fills = signed_quantity(split_symbol(fills))
    t_ms = millis("created_at")
    return fills.withColumns({
        "t_ms": t_ms,
        "b": F.floor(t_ms / F.lit(cfg.bucket_ms)).cast("long"),
    })


def quote_currencies(prepared: DataFrame) -> DataFrame:
    """Distinct (account_id, quote) over the fills, exact text."""
    return prepared.where(F.col("quote").isNotNull()).select("account_id", "quote").distinct()


def intermediaries(prepared: DataFrame, cfg: LedgerConfig = LedgerConfig()) -> DataFrame:
    """Quote currencies that are not stablecoins, per account."""
    return (quote_currencies(prepared).where(~F.col("quote").isin(*cfg.stablecoins))
            .select("account_id", F.col("quote").alias("currency")))


def _is_intermediary(cfg: LedgerConfig):
    return F.col("quote").isNotNull() & ~F.col("quote").isin(*cfg.stablecoins)


def with_rates(prepared: DataFrame, cfg: LedgerConfig = LedgerConfig(),
               earlier: DataFrame | None = None) -> DataFrame:
    """Add ``prev_rate`` and ``next_rate`` to fills quoted in an intermediary.

    prev_rate is the price of the account's latest earlier '<quote>-<anchor>'
    fill with a price, next_rate that of the earliest later one; either side
    counts and there is no age limit. Other fills get NULL rates. When
    ``prepared`` starts within an account's history, ``earlier`` holds the last
    rate before it, as (account_id, currency, rate).
    """
    inter = _is_intermediary(cfg)
    observes = F.col("quote") == F.lit(cfg.rate_anchor)
    involved_flag = F.coalesce(inter | observes, F.lit(False))
    involved = (prepared.where(involved_flag)
                .withColumn("_rate_key", F.when(inter, F.col("quote")).otherwise(F.col("coin")))
                .withColumn("_obs", F.when(observes, F.col("price"))))
    untouched = (prepared.where(~involved_flag)
                 .withColumns({"prev_rate": F.lit(None).cast("double"),
                               "next_rate": F.lit(None).cast("double")}))

    keys = ["account_id", "_rate_key", "b"]
    asc = Window.partitionBy(*keys).orderBy(*ORDER).rowsBetween(*BEFORE)
    desc = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in ORDER]).rowsBetween(*BEFORE)
    local = involved.withColumns({
        "_prev_local": F.last("_obs", ignorenulls=True).over(asc),
        "_next_local": F.last("_obs", ignorenulls=True).over(desc),
    })
    obs_point = F.when(F.col("_obs").isNotNull(), F.struct(*ORDER, "_obs"))
    per_bucket = local.groupBy(*keys).agg(
        F.max(obs_point).alias("_last"), F.min(obs_point).alias("_first"))
    over_b = Window.partitionBy("account_id", "_rate_key").orderBy("b").rowsBetween(*BEFORE)
    over_b_desc = (Window.partitionBy("account_id", "_rate_key").orderBy(F.desc("b"))
                   .rowsBetween(*BEFORE))
    carries = per_bucket.select(
        *keys,
        F.last("_last._obs", ignorenulls=True).over(over_b).alias("_prev_carry"),
        F.last("_first._obs", ignorenulls=True).over(over_b_desc).alias("_next_carry"))
    if earlier is not None:
        known = earlier.select("account_id", F.col("currency").alias("_rate_key"), "rate")
        carries = (carries.join(known.hint("merge"), ["account_id", "_rate_key"], "left")
                   .withColumn("_prev_carry", F.coalesce("_prev_carry", "rate")).drop("rate"))
    rated = (local.join(carries.hint("merge"), keys, "left")
             .withColumns({
                 "prev_rate": F.when(inter, F.coalesce("_prev_local", "_prev_carry")),
                 "next_rate": F.when(inter, F.coalesce("_next_local", "_next_carry")),
             })
             .drop("_rate_key", "_obs", "_prev_local", "_next_local", "_prev_carry", "_next_carry"))
    return rated.unionByName(untouched)


def price_in_usd(rated: DataFrame, cfg: LedgerConfig = LedgerConfig()) -> DataFrame:
    """Add ``price_usd``: stablecoin quotes as they are, intermediaries via a rate.

    Buys use the previous rate and every other side the next one. Missing
    quote, price or rate leaves the fill unpriced (NULL).
    """
    rate = F.when(F.col("side") == "buy", F.col("prev_rate")).otherwise(F.col("next_rate"))
    usd = (F.when(F.col("quote").isin(*cfg.stablecoins), F.col("price"))
           .when(F.col("quote").isNotNull(), F.col("price") * rate))
    return rated.withColumn("price_usd", usd)


def cash_flow(priced: DataFrame) -> DataFrame:
    """Add ``cash_flow = -qty * price_usd``: buys spend, sells receive."""
    return priced.withColumn("cash_flow", -F.col("qty") * F.col("price_usd"))


def priced_fills(fills: DataFrame, as_of=None, cfg: LedgerConfig = LedgerConfig(),
                 earlier: DataFrame | None = None) -> DataFrame:
    """Fills before ``as_of`` with rates, USD price and cash flow (``earlier``: see ``with_rates``)."""
    rated = with_rates(prepare_fills(fills, as_of, cfg), cfg, earlier)
    return cash_flow(price_in_usd(rated, cfg))


def unpriced_fills(priced: DataFrame) -> DataFrame:
    """Count fills without a cash flow per (account_id, coin, cause)."""
    cause = (F.when(F.col("size").isNull(), "size").when(F.col("price").isNull(), "price")
             .when(F.col("quote").isNull(), "symbol").otherwise("rate"))
    return (priced.where(F.col("cash_flow").isNull())
            .groupBy("account_id", "coin", cause.alias("cause"))
            .agg(F.count(F.lit(1)).alias("fills")))
