"""CRM catalogues, the CRM ticket table and reports computed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.config import DEFAULT_PIPELINE
from deskmetrics.operators import kpis, workload
from deskmetrics.operators.enrich import derive_tickets
from deskmetrics.session import job_dir
from deskmetrics.sources import crm
from deskmetrics.sources.tables import read_table


def crm_stage_dim(spark, data_dir):
    """Stage catalogue of the CRM boards."""
    return crm.stage_dim(read_table(spark, data_dir, "crm_stages"))


def crm_owner_dim(spark, data_dir):
    """Owner catalogue: owner id to display label."""
    return crm.owner_dim(read_table(spark, data_dir, "crm_owners"))


def crm_first_contact(spark, data_dir):
    """Each CRM ticket's first associated contact."""
    return crm.first_contact(read_table(spark, data_dir, "crm_assoc_batches"))


def crm_contact_dim(spark, data_dir):
    """Contact catalogue: contact id to 'Name (email)' label."""
    return crm.contact_dim(read_table(spark, data_dir, "crm_contacts"))


def crm_ticket_sync(spark: SparkSession, data_dir: str, pipeline: str = DEFAULT_PIPELINE,
                    out_dir: str | None = None) -> DataFrame:
    """The export-shaped ticket table of one CRM board, written as Parquet."""
    out = out_dir or job_dir(spark, "crm-tickets")
    t = lambda name: read_table(spark, data_dir, name)
    crm.ticket_sync(t("crm_ticket_pages"), t("crm_stages"), t("crm_owners"),
                    t("crm_assoc_batches"), t("crm_contacts"), pipeline).write.parquet(out)
    return spark.read.parquet(out)


def crm_headline_kpis(spark, data_dir, pipeline: str = DEFAULT_PIPELINE):
    """Headline figures computed from the CRM ticket table (close times from milliseconds)."""
    tickets = derive_tickets(crm_ticket_sync(spark, data_dir, pipeline), duration_mode="ms")
    return kpis.headline_kpis(tickets)


def first_response_stats(spark, data_dir, pipeline: str = DEFAULT_PIPELINE):
    """First-response time statistics per creation month of the CRM board's tickets."""
    tickets = derive_tickets(crm_ticket_sync(spark, data_dir, pipeline), duration_mode="ms")
    return workload.first_response_stats(tickets)
