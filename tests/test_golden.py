"""The worked account and the edge cases of the trade ledger."""

from __future__ import annotations

import pytest

from tests.builders import at, balances, fills, golden_fills, prices
from tradeledger.config import LedgerConfig
from tradeledger.plans.ledger import trade_ledger

AS_OF = "2024-02-01 00:00:00"


def _rows(df):
    return [r.asDict() for r in df.orderBy("account_id", "report_no").collect()]


@pytest.mark.parametrize("bucket_ms", [3_600_000, 1_000, 150_000, 10**12])
def test_golden_account(spark, bucket_ms):
    out = _rows(trade_ledger(golden_fills(spark),
                             balances(spark, [(1, "AAA", 3.0), (1, "AAA", 1.0), (1, "BBB", 0.0),
                                              (1, "BTC", 0.0)]).groupBy("account_id", "currency")
                             .sum("balance").withColumnRenamed("sum(balance)", "balance"),
                             prices(spark, [("AAA", 25.0)]), AS_OF, LedgerConfig(bucket_ms=bucket_ms)))
    got = [(r["coin"], r["trade_no"], round(r["investment"], 6), round(r["pnl"], 6),
            r["open_time"], r["close_time"], r["report_no"]) for r in out]
    assert got == [
        ("AAA", 1, 144.999513, 50.0, at(0), at(400), 1),
        ("BBB", 1, 399.998, 200.0, at(600), at(900), 2),
        ("AAA", 2, 80.0, 20.0, at(1100), None, 3),
    ]


# account, fills (seq, seconds, symbol, side, price, size), balances, prices,
# expected (investment, pnl, closed)
EDGE_CASES = {
    "dust": (2, [(1, 0, "AAA-USDT", "buy", 10.0, 10.0), (2, 10, "AAA-USDT", "sell", 10.0, 9.95)],
             [("AAA", 0.05)], [], (99.990051, -0.5, True)),
    "exactly_one_dollar": (3, [(1, 0, "AAA-USDT", "buy", 4.0, 10.0),
                               (2, 10, "AAA-USDT", "sell", 4.0, 9.75)],
                           [("AAA", 0.25)], [("AAA", 4.0)], (39.9961, 0.0, False)),
    "tiny_buy": (4, [(1, 0, "AAA-USDT", "buy", 10.0, 0.05)], [("AAA", 0.05)], [],
                 (0.5, -0.5, True)),
    "truncated_history": (5, [(1, 0, "AAA-USDT", "sell", 10.0, 5.0)], [("AAA", 0.0)], [],
                          (-50.0, 50.0, True)),
    "same_millisecond": (6, [(1, 0, "AAA-USDT", "buy", 10.0, 1.0),
                             (2, 0, "AAA-USDT", "buy", 10.0, 1.0)],
                         [("AAA", 2.0)], [("AAA", 10.0)], (15.0, 0.0, False)),
    "junk_size": (7, [(1, 0, "AAA-USDT", "buy", 10.0, 2.0), (2, 10, "AAA-USDT", "buy", 10.0, None),
                      (3, 20, "AAA-USDT", "sell", 11.0, 2.0)],
                  [("AAA", 0.0)], [], (9.9994, 2.0, True)),
    "unpriced_cross": (8, [(1, 0, "BTC-USDC", "buy", 40000.0, 0.01),
                           (2, 10, "BBB-BTC", "buy", 0.0001, 100.0)],
                       [("BBB", 100.0), ("BTC", 0.0)], [("BBB", 5.0)], (0.0, 500.0, False)),
    "no_price": (9, [(1, 0, "AAA-USDT", "buy", 10.0, 1.0)], [("AAA", 1.0)], [],
                 (10.0, None, False)),
    "no_balance": (10, [(1, 0, "AAA-USDT", "buy", 10.0, 2.0), (2, 10, "AAA-USDT", "sell", 11.0, 2.0)],
                   [], [("AAA", 12.0)], (19.9978, None, False)),
}


@pytest.fixture(scope="module")
def edge_ledger(spark):
    fill_rows, bal_rows, price_rows = [], [], []
    for account, rows, bals, pxs, _ in EDGE_CASES.values():
        # Prices are per currency, so each case trades a coin of its own.
        coin = f"AA{account}"
        fill_rows += [(account, s, t, sym.replace("AAA", coin), side, p, q)
                      for s, t, sym, side, p, q in rows]
        bal_rows += [(account, c.replace("AAA", coin), b) for c, b in bals]
        price_rows += [(c.replace("AAA", coin), p) for c, p in pxs]
    ledger = trade_ledger(fills(spark, fill_rows), balances(spark, bal_rows),
                          prices(spark, price_rows), AS_OF)
    return {r["account_id"]: r for r in ledger.collect()}


@pytest.mark.parametrize("case", sorted(EDGE_CASES))
def test_edge_case(edge_ledger, case):
    account, _, _, _, (investment, pnl, closed) = EDGE_CASES[case]
    row = edge_ledger[account]
    assert round(row["investment"], 6) == pytest.approx(investment, abs=1e-6)
    if pnl is None:
        assert row["pnl"] is None
    else:
        assert row["pnl"] == pytest.approx(pnl, abs=1e-6)
    assert (row["close_time"] is not None) == closed


def test_edge_cases_yield_one_trade_each(edge_ledger):
    assert sorted(edge_ledger) == sorted(v[0] for v in EDGE_CASES.values())


def test_input_order_and_partitioning_do_not_matter(spark):
    fl = golden_fills(spark)
    bal = balances(spark, [(1, "AAA", 4.0), (1, "BBB", 0.0), (1, "BTC", 0.0)])
    px = prices(spark, [("AAA", 25.0)])
    base = sorted(trade_ledger(fl, bal, px, AS_OF).collect())
    shuffled = fl.repartition(7).orderBy("seq", ascending=False)
    assert sorted(trade_ledger(shuffled, bal, px, AS_OF).collect()) == base


def test_accounts_are_independent(spark):
    one = golden_fills(spark, 1)
    two = golden_fills(spark, 2)
    bal = balances(spark, [(a, c, b) for a in (1, 2) for c, b in
                           (("AAA", 4.0), ("BBB", 0.0), ("BTC", 0.0))])
    px = prices(spark, [("AAA", 25.0)])
    both = trade_ledger(one.unionByName(two), bal, px, AS_OF)
    alone = trade_ledger(one, bal.where("account_id = 1"), px, AS_OF)
    strip = lambda rows: sorted(tuple(v for k, v in r.asDict().items() if k != "account_id")
                                for r in rows)
    assert strip(both.where("account_id = 2").collect()) == strip(alone.collect())
