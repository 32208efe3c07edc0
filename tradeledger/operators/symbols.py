"""Market symbols and signed quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_symbol(fills: DataFrame) -> DataFrame:
    """Add ``coin`` and ``quote`` from ``symbol`` ('ZOLT-BTC' is ZOLT priced in BTC).

    ``coin`` is the text before the first '-', or the whole symbol. ``quote``
    is set only when the symbol has exactly two parts, so 'ZOLT' and
    'ZOLT-BTC-OLD' have no quote and their fills stay unpriced. Case is kept.
    """
    parts = F.split(F.col("symbol"), "-", -1)
    return fills.withColumns({
        "coin": F.get(parts, 0),
        "quote": F.when(F.size(parts) == 2, F.get(parts, 1)),
    })


def signed_quantity(fills: DataFrame) -> DataFrame:
    """Add ``qty``: +size when side is exactly 'buy', else -size (NULL stays NULL)."""
    return fills.withColumn(
        "qty", F.when(F.col("side") == "buy", F.col("size")).otherwise(-F.col("size")))
