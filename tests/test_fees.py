"""Fees summed up with the trades they were paid for."""

from __future__ import annotations

import pytest

from tradeledger.functions.asof import latest_before
from tradeledger.operators.cutting import summarize_trades
from tradeledger.operators.fees import fee_adjusted_pnl, fee_totals, trade_fees


def test_trades_are_summed_up_with_their_fees(spark):
    columns = ("account_id long, coin string, trade_no long, trade_id string, fee_usd double, seq long, trade_cash double,"
               "hold_ms long, cash_flow double, created_at timestamp_ltz, is_open boolean, is_close boolean")
    fill = lambda coin, trade_id, fee: (1, coin, 1, trade_id, fee, 1, -5.0, 1, -5.0, None, True, False)
    detail = spark.createDataFrame([fill("A", "a", 0.5), fill("A", "b", None), fill("A", None, 9.0), fill("B", "c", None),
                                    fill("C", None, 1.0), fill(None, "d", 2.0)], columns)
    trades = summarize_trades(detail, fee_totals())
    assert sorted(map(tuple, trade_fees(trades).collect()), key=str) == [
        (1, "A", 1, 2, 0.5, 1), (1, "B", 1, 1, 0.0, 1), (1, None, 1, 1, 2.0, 0)]
    found = fee_adjusted_pnl(trades.withColumnRenamed("net_cash", "pnl")).select("coin", "gross_pnl", "net_pnl").collect()
    assert sorted(map(tuple, found)) == [("A", -15.0, -15.5), ("B", -5.0, -5.0)]


@pytest.mark.parametrize("send_small", [False, True])
def test_rows_stay_in_place_when_few_events_are_looked_up(spark, capsys, send_small):
    rows = spark.sql("select * from values ('A', 5), ('A', 7200), ('B', 9), (null, 9) as t(key_of_row, s)").selectExpr(
        "key_of_row", "timestamp_seconds(s) as seen_at")
    events = spark.sql("select 'A' as key, timestamp_seconds(s) as at, s * 1.0D as value from values (4), (6) as t(s)")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = latest_before(rows, events, "key_of_row", "seen_at", "value", send_small=send_small)
        found.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == send_small
        assert sorted((row["value"] for row in found.collect()), key=str) == [4.0, 6.0, None, None]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
