"""The trade sheet: typed import of its cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.parsing import money_text, sheet_time
from tradeledger.functions.scan import join_spread

LEDGER_IMPORT_COLUMNS = ["account_id", "sheet_row", "coin", "investment", "pnl",
                         "open_time", "open_seq", "close_time", "return_pct",
                         "days_held", "notes"]


def ledger_import(grid: DataFrame, template_row: bool = True) -> DataFrame:
    """Typed ledger rows from each account's sheet, without its template row.

    The template is each account's first sheet row. Sheets that ``write_sheets``
    wrote have none: with ``template_row=False`` every row is a trade. Money cells lose every
    '$' and are then read as decimals; times are read in the two sheet
    formats; anything else is NULL, so an unreadable close time looks open.
    User columns pass through as text.
    """
    rows = grid
    if template_row:
        first_rows = grid.groupBy("account_id").agg(F.min("sheet_row").alias("_template"))
        rows = join_spread(grid, first_rows, ["account_id"], ["sheet_row"], "inner").where(F.col("sheet_row") != F.col("_template"))
    return rows.select(
        F.col("account_id").cast("long").alias("account_id"), F.col("sheet_row").cast("int").alias("sheet_row"), "coin",
        money_text("investment").alias("investment"), money_text("pnl").alias("pnl"),
        sheet_time("open_time").alias("open_time"),
        F.lit(None).cast("long").alias("open_seq"),
        sheet_time("close_time").alias("close_time"),
        "return_pct", "days_held", "notes")


# The cells of a trade sheet's columns A, B and so on.
SHEET_CELLS = ["coin", "investment", "pnl", "open_time", "close_time", "return_pct", "days_held", "notes"]


def sheet_range(grid: DataFrame, columns: str = "A:H", header: bool = True) -> DataFrame:
    """A range of columns of every account's sheet as plain text; empty cells are NULL.

    With ``header`` the columns have the names in sheet row 1. Without it they
    are named by letter, and row 1 is returned like the others.
    """
    first, last = (ord(letter) - ord("A") for letter in (columns[0], columns[-1]))
    if not 0 <= first <= last < len(SHEET_CELLS):
        raise ValueError(f"no such columns: {columns}")
    names = {chr(ord("A") + at): SHEET_CELLS[at] for at in range(first, last + 1)}
    place = [F.col("account_id").cast("long").alias("account_id"), F.col("sheet_row").cast("int").alias("sheet_row")]
    cells = [F.when(F.col(name) != "", F.col(name)).alias(name if header else letter) for letter, name in names.items()]
    rows = grid.select(*place, *cells)
    if header:
        return rows
    titles = grid.select(place[0]).distinct().select(
        "account_id", F.lit(1).alias("sheet_row"), *[F.lit(name).alias(letter) for letter, name in names.items()])
    return titles.unionByName(rows)
