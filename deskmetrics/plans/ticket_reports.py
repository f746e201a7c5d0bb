"""Ticket reports over the landed ``ticket_export`` table.

Every report reads all export rows (repeated rows count, no view filter)
with the per-row derivations applied lazily on top of the scan, so Spark
prunes the scan to the columns each report reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.operators import categories, findings as rules, kpis, recurrence, sla, views, workload
from deskmetrics.operators.enrich import derive_tickets
from deskmetrics.operators.telemetry import load_telemetry
from deskmetrics.sources.tables import read_table


def ticket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticket export rows."""
    return read_table(spark, data_dir, "ticket_export")


def derived_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket export rows with contact parts, close hours and flags."""
    return derive_tickets(ticket_rows(spark, data_dir))


# Row-level derivations and views.
def contact_parts(spark, data_dir):
    """Each ticket's contact split into cleaned name, e-mail and segment."""
    return views.contact_parts(ticket_rows(spark, data_dir))


def ticket_close_hours(spark, data_dir):
    """Each ticket's H:M:S close time as hours and days."""
    return views.ticket_close_hours(ticket_rows(spark, data_dir))


def parse_ticket_dates(spark, data_dir):
    """Each ticket's creation and close text as UTC timestamps without zone."""
    return views.parse_ticket_dates(ticket_rows(spark, data_dir))


def ticket_flags(spark, data_dir):
    """Each ticket's unanswered, IT-escalation and closed flags."""
    return views.ticket_flags(ticket_rows(spark, data_dir))


def sla_class(spark, data_dir):
    """Each ticket's first-response SLA class (on time, overdue, no data)."""
    return views.sla_classes(ticket_rows(spark, data_dir))


def unanswered_criterion(spark, data_dir, criterion: str = "either"):
    """Each ticket's unanswered flag under a criterion: resolution, category or either."""
    return views.unanswered_criterion(ticket_rows(spark, data_dir), criterion)


def filter_view(spark, data_dir, segments=("Especialista", "Interno / Staff", "Cliente externo"),
                priorities=("Media", "Alta", "Baja", "Urgente", "Sin dato"),
                statuses=("Cerrado", "Cerrado por IT", "Escalar a IT", "Nuevo", "Sin dato"),
                unanswered_only: bool = False):
    """Tickets of a dashboard view chosen by segment, priority and status lists."""
    return views.filter_view(ticket_rows(spark, data_dir), segments, priorities, statuses, unanswered_only)


def contact_drilldown(spark, data_dir, name: str = "Mesa Operativa Turnos"):
    """One contact's tickets (matched by cleaned name) with flags and days to close."""
    return views.contact_drilldown(ticket_rows(spark, data_dir), name)


def explorer_search(spark, data_dir, term: str = "audio|conexión"):
    """Tickets whose name, category or description matches a search term."""
    return views.explorer_search(ticket_rows(spark, data_dir), term)


def explorer_columns(spark, data_dir):
    """The ticket explorer table: identity, segment, labels, close date and days, SLAs, flag."""
    return views.explorer_columns(ticket_rows(spark, data_dir))


def specialist_tickets(spark, data_dir):
    """All tickets raised by specialists, with their cleaned name and e-mail."""
    return views.specialist_tickets(ticket_rows(spark, data_dir))


def explode_categories(spark, data_dir):
    """One row per category token of each ticket."""
    return categories.explode_categories(ticket_rows(spark, data_dir))


# Headline figures and rates.
def headline_kpis(spark, data_dir):
    """Headline figures: totals, unanswered share, closed/open, escalations, close times, repeat contacts."""
    return kpis.headline_kpis(derived_rows(spark, data_dir))


def kpis_by_export_month(spark, data_dir):
    """Headline figures per monthly export file, every month in one pass."""
    return kpis.kpis_by_export_month(derived_rows(spark, data_dir))


def close_time_stats(spark, data_dir):
    """Count, mean and exact median / P90 of positive hours to close."""
    return kpis.close_time_stats(derived_rows(spark, data_dir))


def close_time_stats_approx(spark, data_dir):
    """Count, mean and sketch-based median / P90 of positive hours to close."""
    return kpis.close_time_stats_approx(derived_rows(spark, data_dir))


def repeat_contact_count(spark, data_dir):
    """Distinct raw contact texts and those with more than one ticket."""
    return kpis.repeat_contact_count(derived_rows(spark, data_dir))


def it_handoff(spark, data_dir):
    """Tickets escalated to IT and tickets closed by IT."""
    return kpis.it_handoff(derived_rows(spark, data_dir))


def sla_close_strict(spark, data_dir):
    """Tickets whose close SLA is exactly 'completed on time', and their share."""
    return kpis.sla_close_strict(derived_rows(spark, data_dir))


def effective_resolution(spark, data_dir):
    """Share of tickets resolved successfully and whether it is healthy."""
    return kpis.effective_resolution(derived_rows(spark, data_dir))


def priority_quality(spark, data_dir):
    """Share of tickets without priority and share left at the default."""
    return kpis.priority_quality(derived_rows(spark, data_dir))


def repeat_ticket_share(spark, data_dir):
    """Tickets opened by repeat contacts and their share of all tickets."""
    return kpis.repeat_ticket_share(derived_rows(spark, data_dir))


def unanswered_by_segment(spark, data_dir):
    """Unanswered tickets in total and per contact segment."""
    return kpis.unanswered_by_segment(derived_rows(spark, data_dir))


# Distributions and categories.
def distribution(spark, data_dir, column: str = "resolution"):
    """Tickets per value of one label column, with shares and ranks."""
    return categories.distribution(derived_rows(spark, data_dir), column)


def category_distribution(spark, data_dir):
    """Occurrences of each category token and their share."""
    return categories.category_distribution(derived_rows(spark, data_dir))


def category_leak_rate(spark, data_dir, min_tickets: int = 5):
    """Per category token, the share of its tickets left unanswered."""
    return categories.category_leak_rate(derived_rows(spark, data_dir), min_tickets)


def category_leak_by_month(spark, data_dir, min_tickets: int = 5):
    """Leak rate per category token per monthly export file."""
    return categories.category_leak_by_month(derived_rows(spark, data_dir), min_tickets)


def top_categories(spark, data_dir):
    """The eight most frequent category tokens."""
    return categories.top_categories(derived_rows(spark, data_dir))


def top_leak_categories(spark, data_dir):
    """The eight category tokens that leak the most unanswered tickets."""
    return categories.top_leak_categories(derived_rows(spark, data_dir))


# Repeat contacts.
def recurrence_ranking(spark, data_dir, unanswered_only: bool = True):
    """Contact groups ranked by tickets (unanswered only by default)."""
    return recurrence.recurrence_ranking(derived_rows(spark, data_dir), unanswered_only)


def top_unanswered_contacts(spark, data_dir):
    """The twelve contact groups with the most unanswered tickets."""
    return recurrence.top_unanswered_contacts(derived_rows(spark, data_dir))


def repeat_contacts(spark, data_dir):
    """Contact groups with more than one ticket, with their rank among all groups."""
    return recurrence.repeat_contacts(derived_rows(spark, data_dir))


def recurrence_summary(spark, data_dir):
    """Distinct contacts, repeat groups and the top repeat contact."""
    return recurrence.recurrence_summary(derived_rows(spark, data_dir))


def pareto_top_contacts(spark, data_dir):
    """Tickets of the ten busiest raw contacts and their share."""
    return recurrence.pareto_top_contacts(derived_rows(spark, data_dir))


# SLA and segments.
def sla_compliance(spark, data_dir):
    """On-time, overdue and late counts per SLA column."""
    return sla.sla_compliance(derived_rows(spark, data_dir))


def sla_compliance_by_month(spark, data_dir):
    """SLA compliance per monthly export file."""
    return sla.sla_compliance_by_month(derived_rows(spark, data_dir))


def specialist_kpis(spark, data_dir):
    """Ticket figures for specialists' own tickets."""
    return sla.specialist_kpis(derived_rows(spark, data_dir))


def segment_close_times(spark, data_dir):
    """Median and P90 days to close for specialists and external clients."""
    return sla.segment_close_times(derived_rows(spark, data_dir))


def segment_sla_crosstab(spark, data_dir):
    """Tickets of specialists and external clients by first-response SLA class."""
    return sla.segment_sla_crosstab(derived_rows(spark, data_dir))


def close_days_histogram(spark, data_dir):
    """Tickets by days to close in 24 equal-width bins."""
    return sla.close_days_histogram(derived_rows(spark, data_dir))


def facet_values(spark, data_dir):
    """Distinct dashboard filter choices: segments, priorities, statuses, managers."""
    telemetry = load_telemetry(read_table(spark, data_dir, "telemetry_report"))
    return views.facet_values(ticket_rows(spark, data_dir), telemetry)


# Findings.
def finding_unanswered(spark, data_dir):
    """Finding on the unanswered share."""
    return rules.finding(derived_rows(spark, data_dir), 1)


def finding_worst_category(spark, data_dir):
    """Finding naming the category token that leaks the most."""
    return rules.finding(derived_rows(spark, data_dir), 2)


def finding_top_repeater(spark, data_dir):
    """Finding naming the contact with the most unanswered tickets."""
    return rules.finding(derived_rows(spark, data_dir), 3)


def finding_specialist_share(spark, data_dir):
    """Finding on specialists' share of unanswered tickets."""
    return rules.finding(derived_rows(spark, data_dir), 4)


def finding_priority_unused(spark, data_dir):
    """Finding raised when priority is mostly missing or at its default."""
    return rules.finding(derived_rows(spark, data_dir), 5)


def finding_resolution_rate(spark, data_dir):
    """Finding on the successful-resolution share."""
    return rules.finding(derived_rows(spark, data_dir), 6)


def finding_p90_close(spark, data_dir):
    """Finding on the 90th-percentile days to close."""
    return rules.finding(derived_rows(spark, data_dir), 7)


def finding_backlog(spark, data_dir):
    """Finding on open tickets, when there are any."""
    return rules.finding(derived_rows(spark, data_dir), 8)


def finding_pareto(spark, data_dir):
    """Finding on the share of tickets from the ten busiest contacts."""
    return rules.finding(derived_rows(spark, data_dir), 9)


def findings(spark, data_dir):
    """All findings ordered by severity, then rule."""
    return rules.findings(derived_rows(spark, data_dir))


def findings_summary(spark, data_dir):
    """Counts of critical, alert and all findings."""
    return rules.findings_summary(derived_rows(spark, data_dir))


# Team workload.
def owner_workload(spark, data_dir):
    """Per ticket owner: tickets, unanswered, open and close-time quantiles."""
    return workload.owner_workload(derived_rows(spark, data_dir))


def open_backlog_age(spark, data_dir):
    """Open tickets of each export by age at export time."""
    return workload.open_backlog_age(derived_rows(spark, data_dir))


def owner_sla(spark, data_dir):
    """SLA compliance per ticket owner."""
    return workload.owner_sla(derived_rows(spark, data_dir))
