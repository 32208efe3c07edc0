"""Trade sheets as the only place where a ledger is kept.

Every version is a folder with the sheets of all accounts, published by the
commit log of ``LedgerStore`` once it is complete. The next version starts from
the cells as they are then, so what users write into a published sheet counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradeledger.plans.export import put_sheets, read_sheets, sheet_rows
from tradeledger.plans.store import LedgerStore
from tradeledger.sources.sheets import ledger_import

REPORT = "sheets string, rows long, columns int, cells long"


class SheetStore(LedgerStore):
    """Versions of all accounts' sheets under ``root``, with the columns of ``header``."""

    def __init__(self, spark: SparkSession, root: str, header: list[dict]):
        super().__init__(spark, root)
        self.header = header
        self.report_path = f"{self.root}/_report"

    def write(self, ledger: DataFrame, path: str) -> None:
        """Write the ledger as sheets and note how many rows, columns and cells they have."""
        names = [h["name"] for h in self.header]
        cells = sum((F.col(name).isNotNull().cast("long") for name in names), F.lit(0).cast("long"))
        written = Observation()
        rows = sheet_rows(ledger, self.header).observe(
            written, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(cells), F.lit(0)).alias("cells"))
        put_sheets(rows, path)
        report = [(path, written.get["rows"], len(names), written.get["cells"])]
        self.spark.createDataFrame(report, REPORT).coalesce(1).write.mode("append").json(self.report_path)

    def read(self, path: str) -> DataFrame:
        return ledger_import(read_sheets(self.spark, path, [*(h["name"] for h in self.header), "sheet_row"]),
                             template_row=False)

    def report(self) -> DataFrame:
        """What each published version holds: as_of, rows, columns and cells."""
        sizes = self.spark.read.schema(REPORT).json(self.report_path)
        return self.log().join(sizes, F.col("path") == F.col("sheets")).select("version", "as_of", "rows", "columns", "cells")
