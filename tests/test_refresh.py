"""Incremental refresh: resume points, watermarks and the refresh laws."""

from __future__ import annotations

import pytest

from tests.builders import at, balances, golden_fills, prices
from tradeledger.plans.ledger import trade_ledger
from tradeledger.plans.refresh import (as_ledger_rows, empty_ledger, rebuild_ledger,
                                       refresh_ledger, resume_point)

RUN1 = "2024-01-01 00:11:40"   # after fill 5 (t = 600 s)
RUN2 = "2024-02-01 00:00:00"


def _key(rows):
    return sorted((r["coin"], r["open_time"], r["close_time"], round(r["investment"], 6),
                   None if r["pnl"] is None else round(r["pnl"], 6)) for r in rows)


def _run1_inputs(spark):
    return (balances(spark, [(1, "AAA", 0.0), (1, "BBB", 100.0), (1, "BTC", 0.0)]),
            prices(spark, [("BBB", 4.5)]))


def _run2_inputs(spark):
    return (balances(spark, [(1, "AAA", 4.0), (1, "BBB", 0.0), (1, "BTC", 0.0)]),
            prices(spark, [("AAA", 25.0)]))


GOLDEN_RESULT = [
    ("AAA", at(0), at(400), 144.999513, 50.0),
    ("AAA", at(1100), None, 80.0, 20.0),
    ("BBB", at(600), at(900), 399.998, 200.0),
]


def test_two_step_refresh_equals_full_history(spark):
    bal1, px1 = _run1_inputs(spark)
    first = refresh_ledger(empty_ledger(spark), golden_fills(spark, seqs={1, 2, 3, 4, 5}),
                           bal1, px1, RUN1).collect()
    assert _key(first) == [("AAA", at(0), at(400), 144.999513, 50.0),
                           ("BBB", at(600), None, 400.0, 50.0)]
    ledger = spark.createDataFrame(first, as_ledger_rows(empty_ledger(spark)).schema)
    marks = resume_point(ledger).collect()[0]
    assert marks["resume_at"] == at(400)
    bal2, px2 = _run2_inputs(spark)
    second = refresh_ledger(ledger, golden_fills(spark), bal2, px2, RUN2).collect()
    assert _key(second) == GOLDEN_RESULT
    origins = {(r["coin"], r["open_time"]): r["origin"] for r in second}
    assert origins[("AAA", at(0))] == "kept"


def test_refresh_keeps_rates_from_before_the_resume_point(spark):
    seqs = {4, 5, 6, 7, 8}
    bal1, px1 = _run1_inputs(spark)
    first = refresh_ledger(empty_ledger(spark), golden_fills(spark, seqs={4, 5}), bal1, px1,
                           RUN1).collect()
    ledger = spark.createDataFrame(first, as_ledger_rows(empty_ledger(spark)).schema)
    assert resume_point(ledger).collect()[0]["resume_at"] == at(600)
    bal2, px2 = _run2_inputs(spark)
    second = refresh_ledger(ledger, golden_fills(spark, seqs=seqs), bal2, px2, RUN2).collect()
    bbb = [r for r in second if r["coin"] == "BBB"]
    assert len(bbb) == 1 and bbb[0]["pnl"] == pytest.approx(200.0)


def test_refreshing_again_changes_nothing(spark):
    bal2, px2 = _run2_inputs(spark)
    fills = golden_fills(spark)
    once = refresh_ledger(empty_ledger(spark), fills, bal2, px2, RUN2).collect()
    ledger = spark.createDataFrame(once, as_ledger_rows(empty_ledger(spark)).schema)
    twice = refresh_ledger(ledger, fills, bal2, px2, RUN2).collect()
    assert _key(twice) == _key(once) == GOLDEN_RESULT


def test_single_step_from_empty_equals_rebuild(spark):
    bal2, px2 = _run2_inputs(spark)
    fills = golden_fills(spark)
    refreshed = refresh_ledger(empty_ledger(spark), fills, bal2, px2, RUN2).collect()
    trades = trade_ledger(fills, bal2, px2, RUN2)
    rebuilt = rebuild_ledger(empty_ledger(spark), trades, fills, RUN2).collect()
    assert _key(refreshed) == _key(rebuilt)
    assert {r["origin"] for r in rebuilt} == {"new"}
