"""Joins that spread a frequent key over several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import balances, golden_fills, prices
from tradeledger.functions.scan import join_spread
from tradeledger.operators.valuation import value_holdings
from tradeledger.plans.ledger import account_trades
from tradeledger.plans.refresh import as_ledger_rows, ledger_drift, rebuild_ledger
from tradeledger.plans.upkeep import restarted_accounts
from tradeledger.session import store_table
from tradeledger.sources.sheets import ledger_import


@pytest.fixture
def sent(capsys):
    """How many joins of a plan send a table through the driver to every task."""
    def count(frame) -> int:
        capsys.readouterr()
        frame.explain()
        return capsys.readouterr().out.count("BroadcastHashJoin")
    return count


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_only_fixed_tables_are_sent_to_every_task(spark, capsys, how):
    rows = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (None, 13)], "account_id long, trade_id long")
    table = spark.sql("select * from values (1L, 'a'), (3L, 'b') as t(account_id, mark)")
    found = []
    for fixed in (False, True):
        joined = join_spread(rows, table, ["account_id"], ["trade_id"], how, fixed)
        joined.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == fixed
        found.append(sorted(map(str, joined.collect())))
    assert found[0] == found[1]
    assert len(found[0]) == {"left": 4, "inner": 2, "left_anti": 2}[how]


def test_cutting_and_valuing_trades_sends_only_prices_to_every_task(spark, sent):
    held = store_table(balances(spark, [(1, "AAA", 4.0), (1, "BTC", 0.0)]), "balances")
    rates = store_table(spark.sql("select 1L as account_id, 'BTC' as currency, 4e4D as rate"), "rates")
    trades = account_trades(store_table(golden_fills(spark), "fills"), held, earlier=rates)
    assert sent(trades) == 0
    trades = store_table(trades, "trades")
    values = value_holdings(trades, held, store_table(prices(spark, [("AAA", 25.0)]), "prices"))
    assert sent(values) == 1
    assert sorted((row["coin"], row["current_value"]) for row in values.collect()) == [("AAA", 100.0), ("BBB", None)]


def test_finding_restarted_accounts_sends_no_table_to_every_task(spark, sent):
    history = store_table(spark.sql("select * from values (1L, 'AAA-USDT', true), (2L, 'AAA-USDT', true), (3L, 'AAA-USDT', false) "
                                    "as t(account_id, symbol, has_old)"), "history")
    marks = store_table(spark.sql("select * from values (1L, now()), (2L, null) as t(account_id, resume_at)"), "marks")
    restarted = restarted_accounts(history, marks)
    assert sent(restarted) == 0
    assert [row["account_id"] for row in restarted.collect()] == [2]


def test_rebuild_and_drift_send_no_table_to_every_task(spark, sent):
    ledger = store_table(as_ledger_rows(spark.sql("select * from values (1L, 'AAA'), (2L, 'AAA') as t(account_id, coin)")
                                        .withColumn("open_time", F.timestamp_seconds(F.lit(0)))), "ledger")
    rebuilt = rebuild_ledger(ledger, ledger.where("false"), store_table(golden_fills(spark), "fills"), None)
    assert sent(rebuilt) == 0
    assert [row["account_id"] for row in rebuilt.collect()] == [2]
    drift = ledger_drift(ledger, store_table(rebuilt, "rebuilt"))
    assert sent(drift) == 0
    assert [(row["account_id"], row["status"]) for row in drift.collect()] == [(1, "only_ledger")]


def test_importing_sheets_sends_no_table_to_every_task(spark, sent):
    cells = ["coin", "investment", "pnl", "open_time", "close_time", "return_pct", "days_held", "notes"]
    grid = store_table(spark.sql("select * from values (1L, 2), (1L, 3), (2L, 5), (2L, 9) as t(account_id, sheet_row)").select(
        "*", *[F.lit("1").alias(cell) for cell in cells]), "grid")
    trades = ledger_import(grid)
    assert sent(trades) == 0
    assert sorted((row["account_id"], row["sheet_row"]) for row in trades.collect()) == [(1, 3), (2, 9)]
