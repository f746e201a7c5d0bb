"""Specialist telemetry: typing, filters, headline, incident types, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.config import INCIDENT_METRICS, KIND_SPECIALIST
from deskmetrics.functions import pct, rnd, severity_tier, to_metric, to_number

COUNT_COLUMNS = ("sessions", "incident_sessions", "clean_sessions", "incident_rate")
TELEMETRY_COLUMNS = ("report_month", "specialist", "kind", "manager", *COUNT_COLUMNS, *INCIDENT_METRICS)
DEFAULT_MIN_SESSIONS = 20


def _text(df: DataFrame, c: str):
    return F.col(c) if c in df.columns else F.lit(None).cast("string")


def load_telemetry(raw: DataFrame) -> DataFrame:
    """Typed telemetry: rows without a specialist dropped; counts and the
    stored rate as numbers (junk → null); the six metrics with junk as 0.

    Absent text and count columns come out null; an absent kind or metric
    column stays absent, so the headline counts every row as a specialist
    and incident reports cover only the metrics a report has.
    """
    kept = raw.where(F.col("specialist").isNotNull())
    kind = [F.col("kind")] if "kind" in raw.columns else []
    return kept.select(
        _text(raw, "report_month").alias("report_month"), "specialist", *kind,
        _text(raw, "manager").alias("manager"),
        *[to_number(_text(raw, c)).alias(c) for c in COUNT_COLUMNS],
        *[to_metric(c).alias(c) for c in INCIDENT_METRICS if c in raw.columns])


def telemetry_filter(typed: DataFrame, min_sessions: float = DEFAULT_MIN_SESSIONS,
                     manager: str | None = None) -> DataFrame:
    """Rows with at least ``min_sessions`` sessions, optionally of one manager."""
    cond = F.coalesce(F.col("sessions") >= min_sessions, F.lit(False))
    if manager is not None:
        cond = cond & F.coalesce(F.col("manager") == manager, F.lit(False))
    return typed.where(cond)


def _headline_aggs(typed: DataFrame):
    sessions = F.coalesce(F.sum("sessions"), F.lit(0.0)).cast("long")
    incidents = F.coalesce(F.sum("incident_sessions"), F.lit(0.0)).cast("long")
    # A report without a kind column counts every row as a specialist.
    specialist = (F.col("kind") == KIND_SPECIALIST) if "kind" in typed.columns else F.lit(True)
    return [F.count_if(specialist).alias("specialists"),
            sessions.alias("sessions"), incidents.alias("incident_sessions")]


def telemetry_kpis(typed: DataFrame) -> DataFrame:
    """Specialists, sessions, sessions with an incident and the incident share."""
    out = typed.agg(*_headline_aggs(typed))
    return out.withColumn("incident_pct", pct("incident_sessions", "sessions"))


def telemetry_monthly_kpis(typed: DataFrame) -> DataFrame:
    """The platform headline per report month."""
    out = typed.groupBy("report_month").agg(*_headline_aggs(typed))
    return out.withColumn("incident_pct", pct("incident_sessions", "sessions"))


def incidents_by_type(typed: DataFrame) -> DataFrame:
    """Events, affected rows, share of all events and severity per metric.

    One pass computes all sums; the (at most six) result rows are then ranked
    in a single small task.  Only metrics present in the report are listed.
    """
    metrics = [m for m in INCIDENT_METRICS if m in typed.columns]
    if not metrics:
        return typed.sparkSession.createDataFrame(
            [], "metric string, events bigint, affected bigint, pct double, tier string, rank int")
    aggs = []
    for m in metrics:
        aggs += [F.coalesce(F.sum(m), F.lit(0.0)).cast("long").alias(f"{m}__events"),
                 F.count_if(F.col(m) > 0).alias(f"{m}__affected")]
    wide = typed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}__events").alias("events"),
                              F.col(f"{m}__affected").alias("affected")) for m in metrics])
    long = wide.select(F.inline(rows))
    total = F.sum("events").over(Window.partitionBy())
    long = long.withColumn("pct", rnd(pct("events", total), 1))
    long = long.withColumn("tier", severity_tier("pct"))
    order = Window.orderBy(F.col("events").desc(), F.col("metric").asc())
    return long.select("metric", "events", "affected", "pct", "tier",
                       F.row_number().over(order).cast("int").alias("rank"))


def _top_rows(rows: DataFrame, order, k: int) -> DataFrame:
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_incidence_specialists(typed: DataFrame, min_sessions: float = DEFAULT_MIN_SESSIONS,
                              manager: str | None = None, k: int = 12) -> DataFrame:
    """The ``k`` rows with the highest stored incident rate (never recomputed)."""
    rows = telemetry_filter(typed, min_sessions, manager)
    order = [F.col("incident_rate").desc_nulls_last(), F.col("specialist").asc(),
             F.col("report_month").asc()]
    top = _top_rows(rows, order, k)
    return top.select("rank", "report_month", "specialist", "manager", "sessions", "incident_rate",
                      rnd(F.col("incident_rate") * 100.0, 0).alias("rate_pct"))


def top_metric_specialists(typed: DataFrame, metric: str, min_sessions: float = DEFAULT_MIN_SESSIONS,
                           manager: str | None = None, k: int = 12) -> DataFrame:
    """The ``k`` rows with the most events of one metric."""
    if metric not in INCIDENT_METRICS:
        raise ValueError(f"metric must be one of {INCIDENT_METRICS}")
    rows = telemetry_filter(typed, min_sessions, manager)
    order = [F.col(metric).desc(), F.col("specialist").asc(), F.col("report_month").asc()]
    top = _top_rows(rows, order, k)
    return top.select("rank", "report_month", "specialist", "manager", "sessions",
                      F.col(metric).alias("value"))


def manager_values(typed: DataFrame) -> DataFrame:
    """Distinct non-null managers (a dashboard filter choice)."""
    return typed.where(F.col("manager").isNotNull()).select("manager").distinct()
