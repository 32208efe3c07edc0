"""tradeledger: a Spark-native trade ledger for many exchange accounts at once.

Order fills, wallet balances and USD prices go in; round-trip trades come out,
each with its time-weighted investment, profit and loss, and open and close
times. The ledger is kept current by incremental refreshes or by Structured
Streaming. Every step is a DataFrame transformation, so Catalyst and adaptive
query execution plan the work.
"""

from tradeledger.config import LedgerConfig

__all__ = ["LedgerConfig"]
