"""Time literals and epoch arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)


def utc(value) -> dt.datetime:
    """A datetime with its zone, from a datetime or ISO text; UTC where none is given."""
    time = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return time if time.tzinfo else time.replace(tzinfo=dt.UTC)


def utc_times(rows: DataFrame, column: str) -> list[dt.datetime]:
    """Distinct, not null times of a column, ascending. Plain ``collect`` would give local times."""
    micros = rows.where(F.col(column).isNotNull()).select(F.unix_micros(column).alias("t")).distinct()
    return [EPOCH + dt.timedelta(microseconds=row.t) for row in micros.orderBy("t").collect()]


def ts_lit(value) -> Column:
    """A timestamp literal from a datetime or from 'yyyy-MM-dd HH:mm:ss' text (UTC)."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, dt.datetime):
        return F.lit(utc(value)).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def millis(col: Column | str) -> Column:
    """Epoch milliseconds of a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c.cast("timestamp"))
