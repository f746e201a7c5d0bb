"""Reports that follow tickets, contacts and specialists through time and across inputs.

Each takes ``(spark, data_dir)``.  Where a report counts tickets rather than
export rows, it reads each ticket's row from its latest export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT_PIPELINE
from deskmetrics.functions import strip
from deskmetrics.operators import audit, drivers, export, history, identities, profile, reconcile, sharing, timing, topics
from deskmetrics.operators.snapshots import latest_rows
from deskmetrics.operators.views import EXPLORER_COLUMNS, explorer_columns
from deskmetrics.plans import crm_reports, telemetry_reports, ticket_reports
from deskmetrics.session import job_dir, state_dir as kept_state
from deskmetrics.sources import workbooks
from deskmetrics.sources.tables import read_table


def _latest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rows(read_table(spark, data_dir, "ticket_export"))


def contact_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact texts that are the same person, so that repeat contacts count per person."""
    return identities.contact_identities(read_table(spark, data_dir, "ticket_export"))


def ticket_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every version of each ticket with the time it was valid and what changed.

    Exports that the history in ``state_dir`` doesn't hold yet are added to it.
    """
    return history.extend_history(spark, read_table(spark, data_dir, "ticket_export"),
                                  state_dir or kept_state(spark, "ticket-history"))


def backlog_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tickets from export to export: before, opened, closed, reopened, after."""
    return history.backlog_flow(read_table(spark, data_dir, "ticket_export"))


def recontact_after_close(spark: SparkSession, data_dir: str, days: float = 7) -> DataFrame:
    """How often a contact opens another ticket within days of a closed one, per resolution."""
    return timing.recontact_after_close(_latest_tickets(spark, data_dir), days)


def incident_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's new tickets per category against the four weeks before."""
    return timing.incident_spikes(_latest_tickets(spark, data_dir))


def ticket_quality_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Problems per export file; the affected rows are written to ``affected_rows`` under ``out_dir``."""
    out, tickets = out_dir or job_dir(spark, "ticket-quality"), read_table(spark, data_dir, "ticket_export")
    audit.affected_rows(tickets).write.parquet(f"{out}/affected_rows")
    return audit.problem_counts(tickets, spark.read.parquet(f"{out}/affected_rows"))


def specialist_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each specialist's own tickets beside the telemetry and checks of the dropped workbooks."""
    out, files = out_dir or job_dir(spark, "specialist-profile"), read_table(spark, data_dir, "workbook_files")
    lines = [workbooks.land_workbooks(files.where(F.col("folder") == kind), kind, out)[0] for kind in ("telemetry", "checks")]
    return profile.specialist_profile(_latest_tickets(spark, data_dir), *lines)


def report_downloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dashboard's four downloads as CSV folders, described as they read back."""
    tickets = read_table(spark, data_dir, "ticket_export")
    return export.write_downloads({
        "ranking": ticket_reports.recurrence_ranking(spark, data_dir),
        "specialist_tickets": ticket_reports.specialist_tickets(spark, data_dir),
        "explorer": explorer_columns(tickets, EXPLORER_COLUMNS[:9]),
        "telemetry": telemetry_reports.telemetry_filter(spark, data_dir),
    }, out_dir or job_dir(spark, "downloads"))


def source_reconciliation(spark: SparkSession, data_dir: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Tickets of one board in the exports and in the live CRM: missing ones and differing values."""
    labels = read_table(spark, data_dir, "crm_stages").where(F.col("pipeline_id") == pipeline).select("label")
    exported = _latest_tickets(spark, data_dir)
    exported = exported.join(labels, strip(exported["pipeline"]) == labels["label"], "left_semi")
    return reconcile.source_reconciliation(exported, crm_reports.crm_ticket_sync(spark, data_dir, pipeline))


def shareable_tickets(spark: SparkSession, data_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The ticket exports without names, addresses and phone numbers, written as Parquet."""
    out = out_dir or job_dir(spark, "shareable-tickets")
    tickets = read_table(spark, data_dir, "ticket_export")
    sharing.shareable_tickets(tickets, secret or sharing.pseudonym_secret(spark)).write.parquet(out)
    return spark.read.parquet(out)


def unanswered_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each segment, priority, source, owner and category raises the odds of no answer."""
    return drivers.unanswered_drivers(_latest_tickets(spark, data_dir))


def topic_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each ticket was about, judged by the words of other tickets."""
    return topics.topic_suggestions(_latest_tickets(spark, data_dir))
