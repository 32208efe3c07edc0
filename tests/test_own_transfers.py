"""Matched transfers against a plain loop that takes the closest pair each time."""

from __future__ import annotations

import datetime as dt
import random

from tradeledger.operators.own_transfers import own_transfers
from tradeledger.session import store_table

DAY = [dt.datetime(2024, 1, day) for day in range(1, 4)]


def _closest_first(rows: list[tuple]) -> set[tuple]:
    units = lambda amount: round(abs(amount) * 1e8)
    known = [x for x in rows if x[4] is not None and x[1] is not None]
    pairs = sorted(
        (abs(units(a[4]) - units(b[4])) / units(a[4]), a[0], b[0], a, b)
        for a in known if a[4] < 0 for b in known
        if b[4] > 0 and a[1:4] == b[1:4] and 100 * abs(units(a[4]) - units(b[4])) <= units(a[4]))
    used, out = set(), set()
    for _, _, _, a, b in pairs:
        if a not in used and b not in used:
            used |= {a, b}
            out.add((*a[1:4], a[0], b[0], -a[4], b[4]))
    return out


def test_closest_amounts_are_matched_first(spark):
    draw = random.Random(7)
    amounts = [100.0, 100.5, 99.5, 101.0, 99.0, 0.7, 0.707, 0.70701]
    rows = [(k, "A", DAY[0], DAY[1], draw.choice([-1, 1]) * draw.choice(amounts)) for k in range(60)]
    rows += [(k, "B", DAY[k % 2], DAY[k % 2 + 1], draw.choice([-1, 1]) * round(draw.uniform(10, 11), 3)) for k in range(60)]
    rows += [(1, "C", DAY[0], DAY[1], -5.0), (2, "C", DAY[1], DAY[2], 5.0), (3, "c", DAY[0], DAY[1], 5.0),
             (4, "C", DAY[0], DAY[1], None), (5, None, DAY[0], DAY[1], 5.0), (6, None, DAY[0], DAY[1], -5.0)]
    schema = "account_id long, currency string, from_at timestamp, to_at timestamp, amount double"
    found = own_transfers(spark.createDataFrame(rows, schema), store_table).collect()
    assert len(found) == len(set(found)) > 20
    assert {tuple(x) for x in found} == _closest_first(rows)
    assert own_transfers(spark.createDataFrame(rows[:0], schema), store_table).count() == 0


def test_tables_that_grow_with_the_accounts_are_always_shuffled(spark, capsys):
    def store(table, name):
        table.explain()
        return store_table(table, name)

    rows = [(k, "A", DAY[0], DAY[1], (-1) ** k * 100.0) for k in range(20)]
    schema = "account_id long, currency string, from_at timestamp, to_at timestamp, amount double"
    assert own_transfers(spark.createDataFrame(rows, schema), store).count() == 10
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
