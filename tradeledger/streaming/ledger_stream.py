"""Keep the ledger current as wallet snapshots land.

Wallet snapshots drive the stream: each new snapshot time runs one refresh
at that time, reading fills and prices as tables inside the micro-batch,
because a refresh replays open trades from their first fill and revalues
them, which a per-fill state machine cannot do. Every refresh is committed
as a ledger version with its as-of time. When a snapshot lands late, or more
rows of one that was applied before, the ledger goes back to the last version
before it and refreshes forward again, so the order of landing doesn't matter.
A batch that runs again after a stop does the same and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeledger.functions.timeutil import ts_lit, utc_times
from tradeledger.plans.store import LedgerStore
from tradeledger.sources.landed import stream_reader
from tradeledger.sources.schemas import WALLET_SNAPSHOTS


def start_ledger_stream(spark: SparkSession, snapshots_path: str, store: LedgerStore,
                        refresh: Callable[[DataFrame, object], DataFrame],
                        initial: Callable[[], DataFrame], checkpoint: str,
                        available_now: bool = True, interval: str = "15 minutes",
                        max_files_per_trigger: int | None = None, until=None) -> StreamingQuery:
    """Run ``refresh(ledger, as_of)`` for every snapshot time from the first new one on.

    ``refresh`` commits its result to ``store`` and returns it as read back.
    ``initial()`` gives the ledger before the first committed version.
    """
    reader, load_path = stream_reader(spark, snapshots_path, WALLET_SNAPSHOTS, max_files_per_trigger)
    times = reader.parquet(load_path).select("snapshot_at")
    if until is not None:
        times = times.where(F.col("snapshot_at") <= ts_lit(until))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        landed = utc_times(batch, "snapshot_at")
        if not landed:
            return
        later = utc_times(store.log().where(F.col("as_of") > ts_lit(landed[0])), "as_of")
        current = store.before(landed[0])
        if current is None:
            current = initial()
        for as_of in sorted({*landed, *later}):
            current = refresh(current, as_of)

    writer = times.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()
