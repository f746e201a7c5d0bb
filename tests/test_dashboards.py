"""Whole jobs agree with the operators applied to the same landed data."""

import os

from pyspark.sql import functions as F

from compare import differences
from conftest import data_dir
from deskmetrics.operators import findings, telemetry
from deskmetrics.plans import crm_reports, dashboards


def same(a, b):
    return differences(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()]) == []


def test_ticket_dashboard(spark, scratch):
    out = os.path.join(scratch, "dash")
    got = dashboards.ticket_dashboard_refresh(spark, data_dir("sf0.001"), out_dir=out)
    enriched = spark.read.parquet(f"{out}/tickets")
    assert same(got, findings.findings(enriched))
    names = set(os.listdir(f"{out}/reports"))
    assert {"headline_kpis", "findings", "recurrence_ranking", "distribution_status",
            "kpis_by_export_month", "specialist_kpis"} <= names
    head = spark.read.parquet(f"{out}/reports/headline_kpis").first()
    assert head.total == enriched.count() > 0


def test_ticket_dashboard_view(spark, scratch):
    out = os.path.join(scratch, "view")
    dashboards.ticket_dashboard_refresh(spark, data_dir("sf0.001"), out_dir=out, unanswered_only=True,
                                        segments=["Cliente externo"])
    head = spark.read.parquet(f"{out}/reports/headline_kpis").first()
    enriched = spark.read.parquet(f"{out}/tickets")
    want = enriched.where(F.col("unanswered") & (F.col("segment") == "Cliente externo")).count()
    assert head.total == head.unanswered == want


def test_platform_health(spark, scratch):
    out = os.path.join(scratch, "health")
    got = dashboards.platform_health_report(spark, data_dir("sf0.001"), out_dir=out)
    tel = spark.read.parquet(f"{out}/telemetry")
    want = telemetry.telemetry_kpis(tel).first()
    row = got.first()
    assert (row.specialists, row.sessions, row.incident_sessions) == \
        (want.specialists, want.sessions, want.incident_sessions)
    assert row.check_rows == spark.read.parquet(f"{out}/checks").count()


def test_crm_refresh_and_restart(spark, scratch):
    out = os.path.join(scratch, "crm")
    got = dashboards.crm_dashboard_refresh(spark, data_dir("sf0.001"), out_dir=out)
    assert same(got, crm_reports.crm_headline_kpis(spark, data_dir("sf0.001")))
    again = dashboards.crm_dashboard_refresh(spark, data_dir("sf0.001"), out_dir=out)
    assert same(again, got)
    assert len([d for d in os.listdir(out) if d.startswith("refresh-")]) == 1


def test_dashboard_writes_workload_reports(spark, scratch):
    out = os.path.join(scratch, "wl")
    dashboards.ticket_dashboard_refresh(spark, data_dir("sf0.001"), out_dir=out, segments=["Especialista"])
    names = set(os.listdir(f"{out}/reports"))
    assert {"owner_workload", "open_backlog_age"} <= names
    total = spark.read.parquet(f"{out}/reports/owner_workload").agg(F.sum("tickets")).first()[0]
    assert total == spark.read.parquet(f"{out}/reports/headline_kpis").first().total
