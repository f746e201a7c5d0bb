"""Plan checks: reports stay on the JVM and read only the columns they use."""

import pytest

from conftest import data_dir
from deskmetrics.plans import crm_reports, telemetry_reports, ticket_reports
from deskmetrics.plans.reference_sql import reference_queries

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
JOBS = {n: getattr(m, n) for m in (ticket_reports, telemetry_reports, crm_reports)
        for n in reference_queries() if getattr(getattr(m, n, None), "__module__", "") == m.__name__}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_report_plans(spark, name):
    plan = JOBS[name](spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_headline_scan_is_pruned(spark):
    df = ticket_reports.headline_kpis(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "description" not in text and "subject" not in text


@pytest.mark.parametrize("name,scans", [("recurrence_summary", 1), ("close_time_stats", 0), ("headline_kpis", 1)])
def test_reports_read_the_tickets_once_besides_their_quantiles(spark, name, scans):
    """Quantiles read the rows while the query is built, so that scan isn't in the plan."""
    plan = getattr(ticket_reports, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == scans
