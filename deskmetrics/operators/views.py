"""Row-level views of the ticket table: filters, searches and projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import SEGMENT_SPECIALIST
from deskmetrics.functions import no_data, parse_timestamp, rnd, sla_class
from deskmetrics.operators.enrich import unanswered_by, with_contact_parts, with_close_hours, with_flags


def unanswered_criterion(df: DataFrame, criterion: str = "either") -> DataFrame:
    """Each ticket's unanswered flag under the chosen criterion."""
    return df.select("ticket_id", "export_file", F.lit(criterion).alias("criterion"),
                     unanswered_by(criterion).alias("unanswered"))


def filter_view(df: DataFrame, segments: Sequence[str] | None, priorities: Sequence[str] | None,
                statuses: Sequence[str] | None, unanswered_only: bool = False) -> DataFrame:
    """Tickets whose segment, priority and status are in the given lists
    (missing priority or status read as 'Sin dato'); an empty list keeps
    none, ``None`` leaves that facet unfiltered."""
    derived = df if "segment" in df.columns else with_contact_parts(df)
    cond = F.lit(True)
    for values, value in ((segments, F.col("segment")), (priorities, no_data("priority")),
                          (statuses, no_data("status"))):
        if values is not None:
            cond = cond & value.isin(list(values))
    if unanswered_only:
        cond = cond & unanswered_by("either")
    return derived.where(cond).select(*df.columns)


def contact_drilldown(df: DataFrame, name: str) -> DataFrame:
    """One contact's tickets, matched by cleaned name only."""
    derived = with_close_hours(with_contact_parts(df))
    mine = derived.where(F.col("contact_name") == name)
    return mine.select("ticket_id", "category", "resolution", "priority", "status",
                       parse_timestamp("closed_at").alias("closed_ts"),
                       unanswered_by("either").alias("unanswered"),
                       rnd(F.col("close_hours") / 24.0, 1).alias("close_days"))


def explorer_search(df: DataFrame, term: str | None, literal: bool = False) -> DataFrame:
    """Tickets whose lower-cased name, category or description matches the
    term as a regular expression (or contains it, with ``literal``); a blank
    term keeps every row and null cells never match."""
    needle = (term or "").strip().lower()
    if not needle:
        return df
    hit = F.lit(False)
    for c in ("subject", "category", "description"):
        text = F.lower(F.col(c))
        found = text.contains(needle) if literal else text.rlike(needle)
        hit = hit | F.coalesce(found, F.lit(False))
    return df.where(hit)


EXPLORER_COLUMNS = ("ticket_id", "subject", "segment", "category", "resolution", "priority", "status",
                    "closed_ts", "close_days", "sla_first", "sla_close", "unanswered")


def explorer_columns(df: DataFrame, columns: Sequence[str] = EXPLORER_COLUMNS) -> DataFrame:
    """The explorer table: identity, segment, labels, close date, days to
    close (1 decimal), SLA states and the unanswered flag; ``columns`` picks
    any of them, in the order given."""
    unknown = [c for c in columns if c not in EXPLORER_COLUMNS]
    if unknown:
        raise ValueError(f"unknown explorer columns {unknown}")
    derived = with_close_hours(with_contact_parts(df))
    exprs = {c: F.col(c) for c in EXPLORER_COLUMNS}
    exprs.update(closed_ts=parse_timestamp("closed_at"), close_days=rnd(F.col("close_hours") / 24.0, 1),
                 unanswered=unanswered_by("either"))
    return derived.select(*[exprs[c].alias(c) for c in columns])


def specialist_tickets(df: DataFrame) -> DataFrame:
    """All tickets raised by specialists, with their cleaned name and e-mail."""
    derived = with_contact_parts(df)
    return derived.where(F.col("segment") == SEGMENT_SPECIALIST).select(*df.columns, "contact_name", "email")


def contact_parts(df: DataFrame) -> DataFrame:
    """Each ticket's contact split into cleaned name, e-mail and segment."""
    return with_contact_parts(df).select("ticket_id", "export_file", "contact",
                                         "contact_name", "email", "segment")


def ticket_close_hours(df: DataFrame) -> DataFrame:
    """Each ticket's H:M:S close time as hours and days."""
    return with_close_hours(df, "hms").select(
        "ticket_id", "export_file", "close_hms", "close_hours",
        (F.col("close_hours") / 24.0).alias("close_days"))


def parse_ticket_dates(df: DataFrame) -> DataFrame:
    """Each ticket's creation and close text as UTC timestamps without zone."""
    return df.select("ticket_id", "export_file", "created_at", "closed_at",
                     parse_timestamp("created_at").alias("created_ts"),
                     parse_timestamp("closed_at").alias("closed_ts"))


def ticket_flags(df: DataFrame) -> DataFrame:
    """Each ticket's unanswered, IT and closed flags."""
    return with_flags(df).select("ticket_id", "export_file", "unanswered_resolution",
                                 "unanswered_category", "unanswered", "escalated_it",
                                 "it_involved", "is_closed")


def sla_classes(df: DataFrame) -> DataFrame:
    """Each ticket's first-response SLA class."""
    return df.select("ticket_id", "export_file", "sla_first", sla_class("sla_first").alias("sla_class"))



def facet_values(tickets: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Distinct dashboard filter choices: segments, priorities and statuses
    (missing read as 'Sin dato') of all tickets, and telemetry managers."""
    derived = with_contact_parts(tickets)
    facets = F.array(F.struct(F.lit("segment").alias("facet"), F.col("segment").alias("value")),
                     F.struct(F.lit("priority").alias("facet"), no_data("priority").alias("value")),
                     F.struct(F.lit("status").alias("facet"), no_data("status").alias("value")))
    ticket_values = derived.select(F.inline(facets)).distinct()
    managers = (telemetry.where(F.col("specialist").isNotNull() & F.col("manager").isNotNull())
                .select(F.lit("manager").alias("facet"), F.col("manager").alias("value")).distinct())
    return ticket_values.unionByName(managers)
