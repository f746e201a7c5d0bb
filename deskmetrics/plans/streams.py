"""Streaming jobs run to completion over the pages landed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.session import state_dir
from deskmetrics.sources.tables import table_path
from deskmetrics.streaming import crm_stream, response_watch


def crm_ticket_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current state of every CRM ticket after applying all landed pages."""
    work = work_dir or state_dir(spark, "crm-ticket-stream")
    crm_stream.run_ticket_state(spark, table_path(data_dir, "crm_ticket_pages"), f"{work}/state", f"{work}/checkpoint")
    return crm_stream.ticket_state(spark, f"{work}/state")


def response_alerts(spark: SparkSession, data_dir: str, hours: float = 24, work_dir: str | None = None) -> DataFrame:
    """Tickets that waited more than ``hours`` for their first response, after all landed pages."""
    work = work_dir or state_dir(spark, "response-alerts")
    response_watch.run_response_watch(spark, table_path(data_dir, "crm_ticket_pages"), f"{work}/alerts", f"{work}/checkpoint", hours)
    return response_watch.current_alerts(spark, f"{work}/alerts")
