"""Jobs whose results have no plain-SQL statement, checked by brute force.

Streams are checked against the batch job they must equal, approximate
aggregates against exact ones computed in pandas from the same inputs.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tests.compare import multiset_mismatches
from tradeledger.jobs import ingest, reports, streams, trades


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, test_data_dir):
    return f"{test_data_dir}/{request.param}"


def test_streamed_fills_equal_batch_ingest(spark, data_dir):
    streamed = streams.streaming_fill_ingest(spark, data_dir).toPandas()
    batch = ingest.fill_ingest(spark, data_dir).toPandas()
    assert not multiset_mismatches(streamed, batch)


def test_approx_pnl_quantiles_pick_a_trade_of_the_right_rank(spark, data_dir):
    ledger = trades.trade_ledger(spark, data_dir).toPandas()
    closed = ledger[ledger["close_time"].notna()]
    got = reports.approx_trade_pnl_quantiles(spark, data_dir).toPandas().set_index("coin")
    assert set(got.index) == set(closed["coin"])
    for coin, rows in closed.groupby("coin"):
        pnl = sorted(rows["pnl"])
        n = len(pnl)
        assert got.loc[coin, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(pnl) if v == got.loc[coin, col]]
            assert ranks, f"{coin} {col} is not the pnl of a closed trade"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (coin, col)


def test_approx_active_accounts_within_two_percent(spark, data_dir):
    fills = ingest.append_fills(spark, data_dir).toPandas()
    got = reports.approx_active_accounts(spark, data_dir).toPandas().set_index("day")
    typed = pd.concat([ingest.fill_ingest(spark, data_dir).toPandas(),
                       ingest.fill_page_ingest(spark, data_dir).toPandas()])
    typed = typed.drop_duplicates(["account_id", "trade_id"])
    typed["day"] = typed["created_at"].dt.date
    exact = typed.groupby("day").agg(accounts=("account_id", "nunique"),
                                     fills=("account_id", "size"))
    assert len(fills) >= len(typed)
    assert set(got.index) == set(exact.index)
    for day, row in exact.iterrows():
        assert got.loc[day, "fills"] == row["fills"]
        assert abs(got.loc[day, "accounts"] - row["accounts"]) <= 0.02 * row["accounts"]


def test_streamed_revaluation_equals_batch_valuation(spark, data_dir):
    got = streams.streaming_revaluation(spark, data_dir).toPandas()
    opened = trades.open_trades(spark, data_dir).toPandas()
    values = trades.value_holdings(spark, data_dir).toPandas()
    assert len(got) == len(opened)
    merged = got.merge(values, on=["account_id", "coin"], how="left", suffixes=("", "_batch"))
    same_price = (merged["usd_price"].isna() & merged["usd_price_batch"].isna()) | \
        (merged["usd_price"] == merged["usd_price_batch"])
    same_balance = (merged["balance"].isna() & merged["balance_batch"].isna()) | \
        (merged["balance"] == merged["balance_batch"])
    assert same_price.all() and same_balance.all()


def test_export_report_counts_the_rendered_sheet(spark, data_dir):
    from tradeledger.jobs import ledger
    report = ledger.ledger_export(spark, data_dir).toPandas()
    rendered = ledger.render_ledger(spark, data_dir).toPandas()
    refreshed = ledger.ledger_refresh(spark, data_dir).toPandas()
    assert set(report["columns"]) == {len(rendered.columns)}
    assert report["rows"].sum() == len(refreshed) == len(rendered)
    assert report["cells"].sum() == int(rendered.notna().sum().sum())
    per_account = refreshed.groupby("account_id").size()
    assert dict(zip(report["account_id"], report["rows"])) == per_account.to_dict()
