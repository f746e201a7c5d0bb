"""Telemetry and check-log reports over the landed report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.operators import checks, telemetry
from deskmetrics.session import job_dir
from deskmetrics.sources.tables import read_table


def typed_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry report table, typed and cleaned."""
    return telemetry.load_telemetry(read_table(spark, data_dir, "telemetry_report"))


def typed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check log table, typed and cleaned."""
    return checks.load_checks(read_table(spark, data_dir, "check_log"))


def _written(table: DataFrame, out: str) -> DataFrame:
    table.write.parquet(out)
    return table.sparkSession.read.parquet(out)


def load_telemetry(spark, data_dir, out_dir: str | None = None):
    """Typed specialist telemetry, written as Parquet."""
    return _written(typed_telemetry(spark, data_dir), out_dir or job_dir(spark, "telemetry"))


def load_checks(spark, data_dir, out_dir: str | None = None):
    """Typed technical-check log, written as Parquet."""
    return _written(typed_checks(spark, data_dir), out_dir or job_dir(spark, "checks"))


def telemetry_filter(spark, data_dir, min_sessions: float = 20, manager: str | None = None):
    """Telemetry rows with enough sessions, optionally of one manager."""
    return telemetry.telemetry_filter(typed_telemetry(spark, data_dir), min_sessions, manager)


def telemetry_kpis(spark, data_dir):
    """Platform health headline: specialists, sessions, incident sessions and share."""
    return telemetry.telemetry_kpis(typed_telemetry(spark, data_dir))


def telemetry_monthly_kpis(spark, data_dir):
    """The platform health headline per report month."""
    return telemetry.telemetry_monthly_kpis(typed_telemetry(spark, data_dir))


def incidents_by_type(spark, data_dir):
    """Incident events per technical type with share and severity tier."""
    return telemetry.incidents_by_type(typed_telemetry(spark, data_dir))


def top_incidence_specialists(spark, data_dir, min_sessions: float = 20, manager: str | None = None):
    """The twelve rows with the highest stored incident rate."""
    return telemetry.top_incidence_specialists(typed_telemetry(spark, data_dir), min_sessions, manager)


def top_metric_specialists(spark, data_dir, metric: str = "network", min_sessions: float = 20,
                           manager: str | None = None):
    """The twelve rows with the most events of one metric."""
    return telemetry.top_metric_specialists(typed_telemetry(spark, data_dir), metric, min_sessions, manager)


def check_effectiveness(spark, data_dir):
    """Checks done, initially bad, improved at follow-up, and the improvement share."""
    return checks.check_effectiveness(typed_checks(spark, data_dir))


def check_effectiveness_by_month(spark, data_dir):
    """Check effectiveness per report month."""
    return checks.check_effectiveness_by_month(typed_checks(spark, data_dir))
