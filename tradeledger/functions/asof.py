"""As-of lookups against a short schedule of event times, without a range join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.scan import BEFORE
from tradeledger.functions.timeutil import millis

# Largest lookup table that is broadcast to every task; beyond it, a shuffle join.
MAX_BROADCAST_ROWS = 200_000


def _hour(ts_col: str) -> Column:
    """Hours since 1970 in UTC."""
    return F.floor(F.unix_seconds(F.col(ts_col)) / 3600)


def next_time_after(df: DataFrame, ts_col: str, times: DataFrame, time_col: str,
                    out: str) -> DataFrame:
    """Add ``out``: the earliest of ``times`` strictly greater than ``df[ts_col]``.

    ``times`` is a schedule (such as wallet snapshot times), so its distinct
    values are few. Rows before the first time get it directly. Each gap between
    consecutive times is cut into hours, and the other rows find their gap by an
    equi-join on their hour plus a bounds check, so no row meets more gaps than
    one hour holds. The lookup has one row per hour of each gap; it is broadcast
    only when its counted size is below ``MAX_BROADCAST_ROWS``.
    """
    points = (times.select(F.col(time_col).alias("_hi")).where(F.col("_hi").isNotNull())
              .distinct())
    first_micros = points.agg(F.unix_micros(F.min("_hi"))).first()[0]
    if first_micros is None:
        return df.withColumn(out, F.lit(None).cast("timestamp"))
    # One ordered pass over the schedule: one row per distinct time.
    gaps = points.withColumn("_lo", F.lag("_hi").over(Window.orderBy("_hi"))).where("_lo IS NOT NULL")
    lookup = gaps.select(F.explode(F.sequence(_hour("_lo"), _hour("_hi"))).alias("_hour"), "_lo", "_hi")
    if lookup.count() <= MAX_BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    ts, first = F.col(ts_col), F.timestamp_micros(F.lit(first_micros))
    cond = (F.col("_row_hour") == F.col("_hour")) & (ts >= F.col("_lo")) & (ts < F.col("_hi"))
    return (df.withColumn("_row_hour", _hour(ts_col)).join(lookup, cond, "left")
            .withColumn(out, F.when(ts < first, first).otherwise(F.col("_hi")))
            .drop("_row_hour", "_hour", "_lo", "_hi"))


def latest_before(rows: DataFrame, events: DataFrame, key: str, at: str, out: str,
                  bucket_ms: int = 3_600_000, send_small: bool = False) -> DataFrame:
    """Add ``out``: the value of the latest event of the row's ``key`` that is not after ``at``.

    ``events`` has the columns ``key``, ``at`` and ``value`` (never NULL), one row
    per key and time, and few of them per key and time bucket. Each bucket that rows ask for gets
    its own events and the latest earlier one. Rows are joined to these but never ordered,
    so adaptive execution can split a frequent key, or send a small table of buckets to all tasks.
    With ``send_small`` the buckets are counted first, and below ``MAX_BROADCAST_ROWS`` the rows stay where they are.
    """
    bucket = lambda column: F.floor(millis(column) / F.lit(bucket_ms))
    asked = rows.select(F.col(key).alias("_key"), bucket(at).alias("_bucket")).where("_key is not null").distinct().withColumn("_asked", F.lit(True))
    held = events.groupBy(F.col("key").alias("_key"), bucket("at").alias("_bucket")).agg(
        F.collect_list(F.struct("at", "value")).alias("_events"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(*BEFORE)
    slots = held.join(asked, ["_key", "_bucket"], "full").select(
        "_key", "_bucket", "_events", "_asked", F.last(F.array_max("_events"), ignorenulls=True).over(earlier)["value"].alias("_carried")).where("_asked").drop("_asked")
    if send_small and slots.count() <= MAX_BROADCAST_ROWS:
        slots = F.broadcast(slots)
    found = rows.withColumns({"_key": F.col(key), "_bucket": bucket(at)}).join(slots, ["_key", "_bucket"], "left")
    latest = F.array_max(F.filter("_events", lambda event: event["at"] <= F.col(at)))["value"]
    return found.withColumn(out, F.coalesce(latest, "_carried")).drop("_key", "_bucket", "_events", "_carried")
