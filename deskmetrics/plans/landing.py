"""Landing jobs: dropped CSV files to canonical tables, enrichment, snapshots.

Each job writes under ``out_dir``; when none is given it uses a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators import enrich, export, snapshots
from deskmetrics.session import job_dir, state_dir as kept_state
from deskmetrics.sources import csv_files, workbooks
from deskmetrics.sources.tables import read_table


def _land(spark: SparkSession, data_dir: str, kind: str, out_dir: str | None) -> DataFrame:
    out = out_dir or job_dir(spark, f"ingest-{kind}")
    rows, _rejected = csv_files.ingest(read_table(spark, data_dir, "export_files"), kind, out)
    return rows


def ingest_ticket_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every CSV file of the tickets folder as one canonical raw ticket table."""
    return _land(spark, data_dir, "tickets", out_dir)


def ingest_telemetry_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The telemetry folder's CSV files as one raw telemetry table."""
    return _land(spark, data_dir, "telemetry", out_dir)


def ingest_check_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The checks folder's CSV files as one raw check table."""
    return _land(spark, data_dir, "checks", out_dir)


def workbook_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of all dropped spreadsheet workbooks: tickets, telemetry and checks
    in one table, told apart by ``source_kind``, with each kind's own columns."""
    out = out_dir or job_dir(spark, "workbooks")
    files, tables = read_table(spark, data_dir, "workbook_files"), []
    for kind in csv_files.KINDS:
        rows, _rejected = workbooks.land_workbooks(files.where(F.col("folder") == kind), kind, out)
        tables.append(rows.withColumn("source_kind", F.lit(kind)))
    return tables[0].unionByName(tables[1], True).unionByName(tables[2], True)


def enrich_tickets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every export row with the derived ticket columns, written as Parquet."""
    out = out_dir or job_dir(spark, "enriched-tickets")
    enrich.enrich_tickets(read_table(spark, data_dir, "ticket_export")).write.parquet(out)
    return spark.read.parquet(out)


def upsert_ticket_snapshots(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current-state ticket table: each ticket's row from its latest export.

    Restartable: exports already recorded in the state's log are skipped.
    """
    state = state_dir or kept_state(spark, "ticket-snapshots")
    return snapshots.upsert_exports(spark, read_table(spark, data_dir, "ticket_export"), state)


def csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ticket export as UTF-8 CSV part files and read them back as text."""
    out = out_dir or job_dir(spark, "csv-export")
    tickets = read_table(spark, data_dir, "ticket_export")
    export.write_csv(tickets, out)
    return export.read_csv(spark, out, tickets.columns)


def export_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket text cut and cleaned for spreadsheet export."""
    return export.export_sanitize(read_table(spark, data_dir, "ticket_export"))
