"""Lenient parsing of the text that exchanges and sheets send.

Numbers arrive as text. Anything that is not a finite decimal number becomes
NULL, never NaN: NaN would sort above every number and poison sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent, e.g. "12", "-0.5", "1e-3".
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Sheet time formats: the export format with microseconds, and a plain ISO form.
SHEET_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss.SSSSSS"
SHEET_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}$"
ISO_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_INF = float("inf")


# White space removed around numbers: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(col, F.lit(WHITE_SPACE))


def decimal_text(col: Column | str) -> Column:
    """Read text as a finite double; junk, empty, NaN and infinities give NULL."""
    text = strip_space(F.col(col) if isinstance(col, str) else col)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)


def with_decimals(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Add each ``name: text`` of ``columns`` as a double parsed like ``decimal_text``.

    The trim, the pattern test and the finiteness test run in separate
    projections, so each is computed once per value rather than once for
    every use of the column inside the conditional expression.
    """
    tmp = {name: f"_text_{name}" for name in columns}
    out = df.withColumns({tmp[n]: strip_space(F.col(c) if isinstance(c, str) else c)
                          for n, c in columns.items()})
    out = out.withColumns({n: F.when(F.col(t).rlike(DECIMAL_PATTERN), F.col(t).try_cast("double"))
                           for n, t in tmp.items()})
    out = out.withColumns({n: F.when(F.abs(F.col(n)) < F.lit(_INF), F.col(n)) for n in columns})
    return out.drop(*tmp.values())


def money_text(col: Column | str) -> Column:
    """Read a sheet money cell: every '$' is removed, then as ``decimal_text``.

    Thousands separators are not accepted, so '$1,200.00' is NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return decimal_text(F.replace(c, F.lit("$"), F.lit("")))


def sheet_time(col: Column | str) -> Column:
    """Read a sheet time cell in either accepted format as a UTC timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.rlike(SHEET_TIME_PATTERN),
                   F.try_to_timestamp(c, F.lit(SHEET_TIME_FORMAT)))
            .when(c.rlike(ISO_TIME_PATTERN),
                  F.try_to_timestamp(c, F.lit(ISO_TIME_FORMAT))))


def epoch_millis(col: Column | str) -> Column:
    """Epoch milliseconds to a timestamp (an absolute instant)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c)
