"""Whole jobs: land raw inputs, build the clean tables, write every report.

Each job writes under ``out_dir`` (a fresh folder under the shared checkpoint
folder when none is given): the landed tables, the clean tables and one
Parquet folder per report.  Reports read the written clean table, so the
landing work is done once however many reports follow.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmetrics.config import DEFAULT_PIPELINE, SEGMENTS
from deskmetrics.operators import (categories, checks, findings, kpis, recurrence, sla, telemetry,
                                   views, workload)
from deskmetrics.operators.enrich import backfill_ticket_columns, enrich_tickets, unanswered_by
from deskmetrics.operators.kept_tables import finished_folders
from deskmetrics.operators.stats import merge_rows
from deskmetrics.session import job_dir
from deskmetrics.sources import crm, loaders
from deskmetrics.sources.tables import TICKET_EXPORT_COLUMNS, read_table, table_path
from deskmetrics.streaming.crm_stream import page_stream


def landed_tickets(raw: DataFrame, export_files: DataFrame) -> DataFrame:
    """Canonical rows of landed ticket files in the export-table shape: the
    file is the export, its modification time the export time."""
    stamps = export_files.select("file_name", F.col("modified_at").alias("exported_at"))
    shaped = raw.join(stamps, "file_name", "left").withColumns({
        "ticket_id": F.col("ticket_id").try_cast("bigint"),
        "export_file": F.col("file_name"),
    })
    return shaped.select(*TICKET_EXPORT_COLUMNS)


def ticket_reports(enriched: DataFrame, view: DataFrame, every: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Builders of every ticket report: view-filtered ones over ``view``,
    specialist and segment comparisons over the whole table.  Builders, not
    DataFrames, because building a report may itself run a small job (a
    sorted slice); the writer runs builders side by side.  ``every`` is the
    view before it is narrowed to unanswered tickets: shares of unanswered
    tickets are taken of it."""
    every = view if every is None else every
    reports = {
        "headline_kpis": lambda: kpis.headline_kpis(view),
        "it_handoff": lambda: kpis.it_handoff(view),
        "sla_close_strict": lambda: kpis.sla_close_strict(view),
        "effective_resolution": lambda: kpis.effective_resolution(view),
        "priority_quality": lambda: kpis.priority_quality(view),
        "repeat_ticket_share": lambda: kpis.repeat_ticket_share(view),
        "unanswered_by_segment": lambda: kpis.unanswered_by_segment(every),
        "category_distribution": lambda: categories.category_distribution(view),
        "category_leak_rate": lambda: categories.category_leak_rate(every),
        "top_leak_categories": lambda: categories.top_leak_categories(every),
        "recurrence_ranking": lambda: recurrence.recurrence_ranking(view),
        "repeat_contacts": lambda: recurrence.repeat_contacts(view),
        "recurrence_summary": lambda: recurrence.recurrence_summary(view),
        "pareto_top_contacts": lambda: recurrence.pareto_top_contacts(view),
        "sla_compliance": lambda: sla.sla_compliance(view),
        "close_days_histogram": lambda: sla.close_days_histogram(view),
        "specialist_kpis": lambda: sla.specialist_kpis(enriched),
        "segment_close_times": lambda: sla.segment_close_times(enriched),
        "segment_sla_crosstab": lambda: sla.segment_sla_crosstab(enriched),
        "findings": lambda: findings.findings(view),
        "findings_summary": lambda: findings.findings_summary(view),
        "top_categories": lambda: categories.top_categories(view),
        "top_unanswered_contacts": lambda: recurrence.top_unanswered_contacts(view),
        "close_time_stats": lambda: kpis.close_time_stats(view),
        "repeat_contact_count": lambda: kpis.repeat_contact_count(view),
        "owner_sla": lambda: workload.owner_sla(view),
    }
    reports["owner_workload"] = lambda: workload.owner_workload(view)
    if "export_file" in view.columns:
        reports["kpis_by_export_month"] = lambda: kpis.kpis_by_export_month(view)
        reports["open_backlog_age"] = lambda: workload.open_backlog_age(view)
        reports["sla_compliance_by_month"] = lambda: sla.sla_compliance_by_month(view)
        reports["category_leak_by_month"] = lambda: categories.category_leak_by_month(every)
    if "first_response_ms" in view.columns:
        reports["first_response_stats"] = lambda: workload.first_response_stats(view)
    for column in categories.DISTRIBUTION_COLUMNS:
        reports[f"distribution_{column}"] = lambda c=column: categories.distribution(view, c)
    return reports


def _write_all(reports: dict[str, Callable[[], DataFrame]], out: str, threads: int = 8) -> None:
    """Build and write every report; the small report jobs are submitted from
    several threads so the scheduler runs them side by side."""
    def write(item):
        name, build = item
        build().write.parquet(f"{out}/reports/{name}")
    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(write, reports.items()))


def ticket_dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             segments: Sequence[str] = SEGMENTS,
                             priorities: Sequence[str] | None = None,
                             statuses: Sequence[str] | None = None,
                             unanswered_only: bool = False, criterion: str = "either") -> DataFrame:
    """Land the ticket files (CSV or workbook), enrich, write the ticket
    table and every report for the chosen view; returns the view's findings.

    ``priorities`` / ``statuses`` of ``None`` keep every value; ``criterion``
    (resolution, category or either) says what counts as unanswered.
    """
    out = out_dir or job_dir(spark, "ticket-dashboard")
    export_files = read_table(spark, data_dir, "export_files")
    raw, _rejected = loaders.load_files(export_files, "tickets", f"{out}/landed")
    enrich_tickets(landed_tickets(raw, export_files)).write.parquet(f"{out}/tickets")
    enriched = spark.read.parquet(f"{out}/tickets").withColumn("unanswered", unanswered_by(criterion))
    every = views.filter_view(enriched, segments, priorities, statuses)
    view = every.where("unanswered") if unanswered_only else every
    managers = telemetry.load_telemetry(read_table(spark, data_dir, "telemetry_report"))
    reports = ticket_reports(enriched, view, every)
    reports["facet_values"] = lambda: views.facet_values(enriched, managers)
    _write_all(reports, out)
    return spark.read.parquet(f"{out}/reports/findings")


def platform_health_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           min_sessions: float = 20, manager: str | None = None,
                           metric: str = "network") -> DataFrame:
    """Land telemetry and check files, type them, write the health reports;
    returns the one-row headline with check effectiveness.

    A file reports on the month it was announced for, and one that never was
    on the month in which it was last modified.
    """
    out = out_dir or job_dir(spark, "platform-health")
    export_files = read_table(spark, data_dir, "export_files")
    month = (export_files.join(read_table(spark, data_dir, "file_deliveries"), "file_name", "left")
             .select("file_name", F.coalesce("report_month", F.date_format("modified_at", "yyyy-MM")).alias("report_month")))
    raw_tel, _ = loaders.load_files(export_files, "telemetry", f"{out}/landed")
    raw_chk, _ = loaders.load_files(export_files, "checks", f"{out}/landed")
    telemetry.load_telemetry(raw_tel.join(month, "file_name", "left")).write.parquet(f"{out}/telemetry")
    checks.load_checks(raw_chk.join(month, "file_name", "left")).write.parquet(f"{out}/checks")
    tel = spark.read.parquet(f"{out}/telemetry")
    chk = spark.read.parquet(f"{out}/checks")
    reports = {
        "telemetry_kpis": lambda: telemetry.telemetry_kpis(tel),
        "telemetry_monthly_kpis": lambda: telemetry.telemetry_monthly_kpis(tel),
        "incidents_by_type": lambda: telemetry.incidents_by_type(tel),
        "top_incidence_specialists": lambda: telemetry.top_incidence_specialists(tel, min_sessions, manager),
        "top_metric_specialists": lambda: telemetry.top_metric_specialists(tel, metric, min_sessions, manager),
        "check_effectiveness": lambda: checks.check_effectiveness(chk),
        "check_effectiveness_by_month": lambda: checks.check_effectiveness_by_month(chk),
    }
    _write_all(reports, out)
    head = spark.read.parquet(f"{out}/reports/telemetry_kpis")
    eff = spark.read.parquet(f"{out}/reports/check_effectiveness").select(
        F.col("rows").alias("check_rows"), F.col("done").alias("checks_done"),
        F.col("bad").alias("checks_bad"), F.col("improved").alias("checks_improved"),
        F.col("improved_pct").alias("checks_improved_pct"))
    return merge_rows([head, eff])


def _refresh(data_dir: str, out: str, pipeline: str):
    def run(_new_pages: DataFrame, batch_id: int) -> None:
        spark = _new_pages.sparkSession
        if finished_folders(spark, f"{out}/refresh-{batch_id:06d}-*/_DONE"):
            return
        # each attempt writes its own folder, so a restart never touches the
        # files of an attempt that stopped half way
        target = f"{out}/refresh-{batch_id:06d}-{uuid.uuid4().hex[:12]}"
        t = lambda name: read_table(spark, data_dir, name)
        table = crm.ticket_sync(t("crm_ticket_pages"), t("crm_stages"), t("crm_owners"),
                                t("crm_assoc_batches"), t("crm_contacts"), pipeline)
        enrich_tickets(backfill_ticket_columns(table), duration_mode="ms").write.parquet(f"{target}/tickets")
        enriched = spark.read.parquet(f"{target}/tickets")
        _write_all(ticket_reports(enriched, enriched), target)
        spark.createDataFrame([(batch_id, target)], "batch long, folder string").write.parquet(f"{target}/_DONE")
    return run


def crm_dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          pipeline: str = DEFAULT_PIPELINE, interval: str = "15 minutes",
                          once: bool = True) -> DataFrame | StreamingQuery:
    """Live CRM dashboard: whenever new pages have landed, at most every
    ``interval``, rebuild the ticket table from all pages and catalogues and
    rewrite every report under ``refresh-<batch>``.  With ``once`` the stream
    processes what has landed and stops, and the latest headline figures are
    returned; without it, the running query.

    A refresh is finished when its attempt folder holds a ``_DONE`` marker; a
    restart skips finished refreshes and redoes an unfinished one in a new
    attempt folder.
    """
    out = out_dir or job_dir(spark, "crm-dashboard")
    schema = read_table(spark, data_dir, "crm_ticket_pages").schema
    pages = page_stream(spark, table_path(data_dir, "crm_ticket_pages"), schema)
    writer = (pages.select("page_no").writeStream.foreachBatch(_refresh(data_dir, out, pipeline))
              .option("checkpointLocation", f"{out}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.start()
    if not once:
        return query
    query.awaitTermination()
    done = spark.read.parquet(f"{out}/refresh-*/_DONE").orderBy(F.col("batch").desc()).first()
    return spark.read.parquet(f"{done.folder}/reports/headline_kpis")
