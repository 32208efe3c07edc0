"""Lots, excursions, profits per day, profit summaries and matched transfers against plain loops over small histories."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tests.builders import at, balances, fills, prices
from tradeledger.config import LedgerConfig
from tradeledger.operators import excursions, profit_curve, summaries
from tradeledger.operators.cutting import fill_detail
from tradeledger.operators.pricing import prepare_fills, priced_fills, quote_currencies
from tradeledger.session import store_table

END = "2024-02-01 00:00:00"


@pytest.mark.parametrize("bucket_ms", [36_000_000, 10 ** 10])
def test_excursions_by_hand(spark, bucket_ms):
    hour, cfg = 3600, LedgerConfig(bucket_ms=bucket_ms)
    rows = fills(spark, [
        (1, 1, 1 * hour, "A-USDT", "buy", 10.0, 2.0), (1, 2, 30 * hour, "A-USDT", "buy", 10.0, None),
        (1, 3, 80 * hour, "A-USDT", "sell", 12.0, 2.0),
        (1, 4, 100 * hour, "A-USDT", "buy", 10.0, 1.0), (1, 5, 100 * hour + 60, "A-USDT", "sell", 10.0, 1.0),
        (1, 6, 101 * hour + 60, "A-USDT", "buy", 5.0, 3.0)])
    ticks = spark.createDataFrame([("A", at(h * hour), None if h == 50 else 10.0 + (h == 40) - 3 * (h == 60) + 9 * (h in (80, 110)))
                                   for h in range(111)], "currency string, snapshot_at timestamp, usd_price double")
    detail = store_table(fill_detail(priced_fills(rows, END, cfg), balances(spark, [(1, "A", 3.0)]), cfg), "detail")
    trades = detail.select("account_id", "coin", "trade_no").distinct()
    spans = excursions.holding_spans(detail, at(110 * hour))
    found = {r.trade_no: (r.moments, r.best_pnl, r.worst_pnl)
             for r in excursions.trade_excursions(trades, spans, excursions.daily_prices(ticks)).collect()}
    # Hours 1 to 79 without hour 50; hour 100 itself; hours 102 to 110.
    assert found == {1: (78, 2.0, -6.0), 2: (1, 0.0, 0.0), 3: (9, 42.0, 15.0)}


def test_profit_quantiles_of_periods(spark):
    draw = random.Random(1)
    closed = [("A", dt.datetime(2024, 1, 1 + n % 60 % 28, 12) if n % 2 else dt.datetime(2024, 2, 1 + n % 28), draw.gauss(0, 50))
              for n in range(20_000)]
    table = spark.createDataFrame([*closed, ("A", None, 1.0), ("A", dt.datetime(2024, 1, 1), None), ("B", dt.datetime(2024, 3, 1), 5.0)],
                                  "coin string, close_time timestamp, pnl double")
    periods = [(dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 1, 1), dt.date(2024, 2, 29)), (dt.date(2023, 1, 1), dt.date(2023, 1, 2))]
    found = summaries.period_quantiles(store_table(summaries.daily_summaries(table), "daily"), periods).collect()
    assert {(r.coin, r.from_date, r.to_date) for r in found} == {("A", *periods[0]), ("A", *periods[1])}
    for r in found:
        inside = sorted(p for _, t, p in closed if r.from_date <= t.date() <= r.to_date)
        assert r.n == len(inside)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert abs(inside.index(value) + 1 - q * r.n) <= math.ceil(0.01 * r.n)


@pytest.mark.parametrize("bucket_ms", [36_000_000, 10 ** 10])
def test_profit_curve_by_hand(spark, bucket_ms):
    hour, day, cfg = 3600, 86400, LedgerConfig(bucket_ms=bucket_ms)
    rows = fills(spark, [
        (1, 1, 1 * hour, "A-USDT", "buy", 10.0, 2.0), (1, 2, 2 * day, "A-USDT", "sell", 13.0, 2.0),  # midnight belongs to the new day
        (1, 3, 2 * day + hour, "B-USDT", "buy", 1.0, 4.0),   # no price before day 4
        (1, 4, 3 * day, "A-USDT", "buy", 10.0, 1.0), (1, 5, 3 * day + hour, "A-USDT", "sell", 2.0, 1.0),
        (2, 1, 5 * day, "C-USDT", "buy", 1.0, 1.0)])         # no wallet row, so no position
    ticks = spark.createDataFrame([("A", at(day), 11.0), ("A", at(day + 1), 9.0), ("A", at(2 * day - 1), None), ("B", at(5 * day), 3.0), ("C", at(0), 1.0)],
                                  "currency string, snapshot_at timestamp, usd_price double")
    held = balances(spark, [(1, "A", 0.0), (1, "B", 4.0)])
    ends = store_table(profit_curve.day_ends(fill_detail(priced_fills(rows, END, cfg), held, cfg), quote_currencies(prepare_fills(rows))), "ends")
    found = profit_curve.profit_curve(ends, ticks, at(6 * day)).orderBy("account_id", "day").collect()
    assert [(r.account_id, r.day.day, r.total_pnl, r.unvalued, r.peak_pnl, r.drawdown) for r in found] == [
        (1, 1, 2, 0, 2, 0), (1, 2, -2, 0, 2, 4), (1, 3, 6, 1, 6, 0), (1, 4, -2, 1, 6, 8), (1, 5, 6, 0, 6, 0), (1, 6, 6, 0, 6, 0),
        (2, 6, 0, 1, 0, 0)]
