"""Headline ticket figures and single-number rates.

Every function takes ticket rows that already carry the derived columns of
``deskmetrics.operators.enrich.derive_tickets``.  Counts come from one
partial-plus-final aggregate; figures from other aggregation levels
(per-contact counts, quantiles) are folded in with ``merge_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import (DEFAULT_PRIORITY_PHRASE, DEFAULT_THRESHOLDS, RESOLVED_PHRASE,
                                SEGMENT_EXTERNAL, SEGMENT_SPECIALIST, SEGMENT_STAFF,
                                SLA_CLOSE_ON_TIME_PHRASE, Thresholds)
from deskmetrics.functions import pct
from deskmetrics.operators.stats import approx_quantiles, exact_quantiles, merge_rows


def positive_close():
    """Rows with a positive close duration, the ones close-time statistics use."""
    return F.col("close_hours") > 0


def contact_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per non-null raw contact text (verbatim), per group."""
    return (df.where(F.col("contact").isNotNull())
            .groupBy(*by, "contact").agg(F.count(F.lit(1)).alias("n")))


def repeat_contact_figures(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct raw contacts and how many of them occur in more than one row."""
    return contact_counts(df, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("distinct_contacts"),
        F.count_if(F.col("n") > 1).alias("repeat_contacts"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeat_tickets"))


def headline_kpis(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Totals, unanswered share, closed/open, escalations, close-time
    statistics (hours above zero) and repeat contacts, per group.

    Without ``by`` the result is exactly one row, also for empty input.  The
    tickets are read twice: for the counts, added up from those per contact,
    and for the close times.
    """
    per_contact = df.groupBy(*by, "contact").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("unanswered").alias("unanswered"),
        F.count_if("is_closed").alias("closed"),
        F.count_if("escalated_it").alias("escalated"))
    counts = per_contact.groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in ("total", "unanswered", "closed", "escalated")],
        F.count_if(F.col("contact").isNotNull() & (F.col("total") > 1)).alias("repeat_contacts"))
    quant = exact_quantiles(df, "close_hours", [0.5, 0.9], ["median_close_hours", "p90_close_hours"],
                            by=by, where=positive_close(), mean="mean_close_hours").drop("n")
    merged = merge_rows([counts, quant], by)
    return merged.select(
        *by,
        F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce("unanswered", F.lit(0)).alias("unanswered"),
        pct(F.coalesce("unanswered", F.lit(0)), F.coalesce("total", F.lit(0))).alias("unanswered_pct"),
        F.coalesce("closed", F.lit(0)).alias("closed"),
        (F.coalesce("total", F.lit(0)) - F.coalesce("closed", F.lit(0))).alias("open"),
        F.coalesce("escalated", F.lit(0)).alias("escalated"),
        "mean_close_hours", "median_close_hours", "p90_close_hours",
        F.coalesce("repeat_contacts", F.lit(0)).alias("repeat_contacts"))


def kpis_by_export_month(df: DataFrame) -> DataFrame:
    """Headline figures per export file, all files in one pass over the history."""
    figures = headline_kpis(df, by=["export_file"])
    stamps = df.groupBy("export_file").agg(F.max("exported_at").alias("exported_at"))
    merged = merge_rows([figures, stamps], ["export_file"])
    return merged.select("export_file", "exported_at", *[c for c in figures.columns if c != "export_file"])


def close_time_stats(df: DataFrame) -> DataFrame:
    """Count, mean, median and P90 of close hours above zero (exact)."""
    found = merge_rows([exact_quantiles(df, "close_hours", [0.5, 0.9], ["median_hours", "p90_hours"],
                                        where=positive_close(), mean="mean_hours")])
    return found.select(F.coalesce("n", F.lit(0)).alias("n_valid"), "mean_hours", "median_hours", "p90_hours")


def close_time_stats_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``close_time_stats`` with sketch-based median and P90 (rank error
    about 1/accuracy), for volumes where exact order statistics are not worth it."""
    base = df.agg(F.count_if(positive_close()).alias("n_valid"),
                  F.avg(F.when(positive_close(), F.col("close_hours"))).alias("mean_hours"))
    quant = approx_quantiles(df, "close_hours", [0.5, 0.9], ["median_hours", "p90_hours"],
                             accuracy=accuracy, where=positive_close()).drop("n")
    return merge_rows([base, quant]).select("n_valid", "mean_hours", "median_hours", "p90_hours")


def repeat_contact_count(df: DataFrame) -> DataFrame:
    """Distinct raw contact texts and those with more than one ticket."""
    figures = repeat_contact_figures(df).select("distinct_contacts", "repeat_contacts")
    return merge_rows([figures]).select(
        F.coalesce("distinct_contacts", F.lit(0)).alias("distinct_contacts"),
        F.coalesce("repeat_contacts", F.lit(0)).alias("repeat_contacts"))


def repeat_ticket_share(df: DataFrame) -> DataFrame:
    """Tickets opened by repeat contacts, as a count and a share of all tickets."""
    base = df.agg(F.count(F.lit(1)).alias("total"))
    rep = repeat_contact_figures(df).select("repeat_tickets")
    merged = merge_rows([base, rep])
    tickets = F.coalesce("repeat_tickets", F.lit(0))
    return merged.select("total", tickets.alias("repeat_tickets"), pct(tickets, "total").alias("repeat_pct"))


def it_handoff(df: DataFrame) -> DataFrame:
    """Tickets escalated to IT and tickets closed by IT without escalation."""
    return df.agg(F.count_if("escalated_it").alias("escalated"),
                  (F.count_if("it_involved") - F.count_if("escalated_it")).alias("closed_by_it"))


def sla_close_strict(df: DataFrame) -> DataFrame:
    """Tickets whose close SLA state is exactly 'completed on time'."""
    on_time = F.count_if(F.lower("sla_close") == SLA_CLOSE_ON_TIME_PHRASE)
    with_data = F.count("sla_close")
    return df.agg(on_time.alias("on_time"), with_data.alias("with_data")).withColumn(
        "on_time_pct", pct("on_time", "with_data"))


def effective_resolution(df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Share of all tickets resolved successfully and whether it is healthy."""
    out = df.agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.lower("resolution") == RESOLVED_PHRASE).alias("resolved"))
    out = out.withColumn("resolved_pct", pct("resolved", "total"))
    return out.withColumn("healthy", F.col("resolved_pct") >= thresholds.resolution_healthy)


def priority_quality(df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Share of tickets without priority and share left at the default."""
    out = df.agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("priority").isNull()).alias("_null"),
                 F.count_if(F.lower("priority") == DEFAULT_PRIORITY_PHRASE).alias("_medium"))
    return out.select(
        "total", pct("_null", "total").alias("null_pct"),
        (pct("_null", "total") > thresholds.priority_null_alert).alias("null_warning"),
        pct("_medium", "total").alias("medium_pct"))


def unanswered_by_segment(df: DataFrame) -> DataFrame:
    """Unanswered tickets in total and per contact segment, with shares."""
    unanswered = F.col("unanswered")
    seg = F.col("segment")
    out = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(unanswered).alias("unanswered"),
        F.count_if(unanswered & (seg == SEGMENT_SPECIALIST)).alias("specialist"),
        F.count_if(unanswered & (seg == SEGMENT_STAFF)).alias("staff"),
        F.count_if(unanswered & (seg == SEGMENT_EXTERNAL)).alias("external"))
    return out.select(
        "total", "unanswered", pct("unanswered", "total").alias("unanswered_pct"),
        "specialist", pct("specialist", "unanswered").alias("specialist_pct"),
        "staff", pct("staff", "unanswered").alias("staff_pct"),
        "external", pct("external", "unanswered").alias("external_pct"))
