"""The drift check between a kept ledger and a rebuild, on hand-built rows."""

from __future__ import annotations

from collections import Counter

from tests.builders import at
from tradeledger.plans.refresh import ledger_drift

SCHEMA = ("account_id bigint, coin string, open_time timestamp, close_time timestamp, "
          "investment double, pnl double")

KEPT = [
    (1, "AAA", at(0), at(10), 100.0, 5.0),      # same on both sides
    (1, "BBB", at(0), at(10), 100.0, 5.0),      # pnl off by 1e-3 relative
    (1, "CCC", at(0), at(10), 100.0, 5.0),      # pnl off by 1e-9 relative
    (1, "DDD", at(0), at(10), 100.0, 5.0),      # only kept
    (2, "BBB", at(0), None, 100.0, 5.0),        # still open in the kept ledger
    (2, "CCC", at(0), at(10), 100.0, None),     # pnl missing on one side
    (3, "AAA", at(0), at(10), 100.0, 5.0),      # repeated within the kept side
    (3, "AAA", at(0), at(10), 100.0, 5.0),
]
REBUILT = [
    (1, "AAA", at(0), at(10), 100.0, 5.0),
    (1, "BBB", at(0), at(10), 100.0, 5.005),
    (1, "CCC", at(0), at(10), 100.0, 5.000000005),
    (2, "AAA", at(0), at(10), 100.0, 5.0),      # only rebuilt
    (2, "BBB", at(0), at(20), 100.0, 5.0),
    (2, "CCC", at(0), at(10), 100.0, 5.0),
    (3, "AAA", at(0), at(10), 100.0, 5.0),
]


def test_drift_reports_each_kind_of_difference(spark):
    kept = spark.createDataFrame(KEPT, SCHEMA)
    rebuilt = spark.createDataFrame(REBUILT, SCHEMA)
    rows = ledger_drift(kept, rebuilt).collect()
    got = Counter((r["account_id"], r["coin"], r["status"]) for r in rows)
    assert got == Counter({
        (1, "BBB", "changed"): 1,
        (1, "DDD", "only_ledger"): 1,
        (2, "AAA", "only_rebuild"): 1,
        (2, "BBB", "changed"): 1,
        (2, "CCC", "changed"): 1,
        (3, "AAA", "changed"): 2,
    })


def test_identical_ledgers_have_no_drift(spark):
    kept = spark.createDataFrame(REBUILT, SCHEMA)
    assert ledger_drift(kept, spark.createDataFrame(REBUILT, SCHEMA)).count() == 0
