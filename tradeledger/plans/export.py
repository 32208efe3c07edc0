"""Sheet-shaped export of the ledger: header order, template formulas, text cells."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeledger.functions.parsing import SHEET_TIME_FORMAT
from tradeledger.operators.valuation import ledger_order

# Sheet rows before the first trade: the header (1) and the template row (2).
FIRST_TRADE_ROW = 3
DERIVED_OUTPUT = ["account_id", "coin", "open_time", "open_seq", "close_time", "investment",
                  "pnl", "return_pct", "days_held", "pnl_per_day", "notes"]


def header_spec(columns: DataFrame) -> list[dict]:
    """The sheet header as a list of {position, name, role, formula}, in order.

    The header is a handful of rows of metadata, so it is read on the driver to
    build the column expressions.
    """
    rows = columns.orderBy("position").collect()
    return [r.asDict() for r in rows]


def conform_to_header(rows: DataFrame, header: list[dict]) -> DataFrame:
    """Exactly the header's columns in its order; missing ones NULL, others dropped.

    Rows whose kept values are all NULL are dropped.
    """
    present = [h["name"] for h in header if h["name"] in rows.columns]
    cols = [F.col(h["name"]) if h["name"] in rows.columns else
            F.lit(None).cast("double" if h["role"] == "derived" else "string").alias(h["name"])
            for h in header]
    shaped = rows.select(*cols, *[c for c in ("row_no",) if c in rows.columns])
    return shaped.na.drop(how="all", subset=present) if present else shaped


def derive_columns(rows: DataFrame, header: list[dict]) -> DataFrame:
    """Apply each derived column's SQL formula, in header order, to every row.

    Formulas may use earlier derived results; division by zero or NULL gives
    NULL through the formulas' ``try_divide``.
    """
    out = rows
    for h in header:
        if h["role"] == "derived" and h["formula"]:
            out = out.withColumn(h["name"], F.expr(h["formula"]).cast("double"))
    return out


def render_ledger(rows: DataFrame) -> DataFrame:
    """Every cell as sheet text: times in the sheet format, an open close time ''.

    Numbers become text that reads back to the same value; NULLs stay NULL,
    except the close time of an open trade, which is the empty text.
    """
    cols = []
    for field in rows.schema.fields:
        c = F.col(field.name)
        if field.name == "row_no":
            cols.append(c)
        elif isinstance(field.dataType, T.TimestampType):
            text = F.date_format(c, SHEET_TIME_FORMAT)
            cols.append((F.coalesce(text, F.lit("")) if field.name == "close_time" else text)
                        .alias(field.name))
        else:
            cols.append(c.cast("string").alias(field.name))
    return rows.select(*cols)


def sheet_rows(ledger: DataFrame, header: list[dict]) -> DataFrame:
    """The ledger as rendered sheet rows with their ``sheet_row`` numbers."""
    ordered = ledger_order(ledger)
    derived = derive_columns(ordered, header)
    shaped = conform_to_header(derived, header)
    rendered = render_ledger(shaped)
    names = [h["name"] for h in header]
    return rendered.select(*names, (F.col("row_no") + (FIRST_TRADE_ROW - 1)).alias("sheet_row"))


# Cells keep their white space and line breaks, and quotes are doubled as sheets expect.
SHEET_CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "escape": '"', "lineSep": "\n"}


def read_sheets(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The cells of written sheets as text, named by their header; missing cells are NULL.

    A folder without any sheet gives an empty table with ``columns``.
    """
    reader = spark.read.options(**SHEET_CSV).option("multiLine", "true").option("nullValue", "\u0000")
    try:
        return reader.csv(path)
    except AnalysisException as error:
        if columns is None or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))


def put_sheets(rows: DataFrame, path: str) -> None:
    """Write sheet rows as CSV, a very large sheet by several tasks and each file in sheet order."""
    (rows.repartitionByRange("account_id", "sheet_row").sortWithinPartitions("account_id", "sheet_row")
     .write.options(**SHEET_CSV).csv(path))


def write_sheets(spark: SparkSession, rows: DataFrame, header: list[dict], path: str) -> DataFrame:
    """Write sheet rows as CSV and report what was written.

    NULL cells are written as missing; '' stays an empty quoted cell. The report is read
    back from the files: rows, header columns and non-null cells per account.
    """
    names = [h["name"] for h in header]
    put_sheets(rows, path)
    # A missing cell reads as NULL and a written empty cell ("") as ''; the
    # NUL null marker never occurs in a sheet, so only missing cells are NULL.
    back = read_sheets(spark, path, names)
    cells = sum((F.col(n).isNotNull().cast("long") for n in names), F.lit(0).cast("long"))
    return back.groupBy(F.col("account_id").cast("long").alias("account_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.lit(len(names)).alias("columns"),
        F.sum(cells).alias("cells"))
