"""Access to a folder of Parquet warehouse extracts, the input to the named queries in `rollbook.plans`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollbook import schemas
from rollbook.functions.sql import string_literal
from rollbook.runtime import create_scratch_folder
from rollbook.schemas import FEEDS, RAW, Table
from rollbook.sources.jsonl import write_inbox
from rollbook.sources.warehouse import Warehouse

EXPORT_LINES = Table("export_lines", schemas.EXPORT_LINE_COLUMNS)
REPAIRS = Table("line_repairs", schemas.REPAIR_COLUMNS)
DELETIONS = Table("deleted_ids", schemas.DELETION_COLUMNS)
CATALOG = Table("catalog_columns", schemas.CATALOG_COLUMNS)

# File name overrides for extracts that are not named after their table.
_FILE_NAMES = {
    schemas.WATERMARK.name: "source_watermarks",
    schemas.JOB_RUN.name: "job_runs",
    schemas.CHECK_RESULT.name: "check_results",
    schemas.SCHEMA_SNAPSHOT.name: "schema_snapshots",
}


@dataclass(frozen=True)
class Extracts:
    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{_FILE_NAMES.get(table.name, table.name.replace('.', '_'))}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def raw(self, feed: str) -> DataFrame:
        return self.read(RAW[feed])

    def export_lines(self, *feeds: str) -> DataFrame:
        """Return the pending export lines for the given feeds, defaulting to all known feeds."""
        return self.read(EXPORT_LINES).filter(
            f"feed IN ({', '.join(map(string_literal, feeds or FEEDS))})"
        )

    def sandbox(self, *tables: Table) -> Warehouse:
        """Create a scratch warehouse with the given tables seeded from their extracts, which are never modified."""
        warehouse = Warehouse(self.spark, create_scratch_folder(self.spark))
        with warehouse.transaction() as txn:
            for table in tables:
                txn.adopt(table, self.path(table))
        return warehouse

    def inbox(self, *feeds: str) -> str:
        """Write the given feeds' pending lines to a scratch inbox as JSONL exports and return its path."""
        inbox = create_scratch_folder(self.spark)
        write_inbox(self.export_lines(*feeds), inbox)
        return inbox
