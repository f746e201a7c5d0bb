"""Rule-based findings on the ticket table.

All figures the rules read are gathered in one summary row: one scalar
aggregate over the tickets plus three grouped ones (category tokens, contact
groups, raw contacts), each reduced to a single row and folded together with
``merge_rows``.  Each rule is then a struct expression over that row (null
when the rule does not fire), so nine rules cost four aggregations, not nine
scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import (DEFAULT_PRIORITY_PHRASE, DEFAULT_THRESHOLDS, LEVEL_ALERT,
                                LEVEL_CRITICAL, LEVEL_INFO, LEVEL_OK, LEVEL_ORDER,
                                RESOLVED_PHRASE, SEGMENT_SPECIALIST, UNANSWERED_PHRASE, Thresholds)
from deskmetrics.functions import pct
from deskmetrics.functions._cache import reusable
from deskmetrics.operators.categories import leak_counts
from deskmetrics.operators.kpis import contact_counts, positive_close
from deskmetrics.operators.recurrence import contact_groups, top_group
from deskmetrics.operators.stats import exact_quantiles, merge_rows

FINDING_COLUMNS = ("rule_id", "level", "subject", "value", "value2", "numerator", "denominator", "title")
RULE_IDS = tuple(range(1, 10))

# Short title of each rule's finding; the figures are in their own columns.
TITLES = {
    0: "No tickets in this view",
    1: "Unanswered tickets",
    2: "Category that leaks the most",
    3: "Contact with most unanswered tickets",
    4: "Specialists' share of unanswered tickets",
    5: "Priority left empty or at its default",
    6: "Successful resolutions",
    7: "Days to close, 90th percentile",
    8: "Open tickets",
    9: "Demand from the ten busiest contacts",
}


# Which partial aggregations each rule reads besides the scalar one.
RULE_PARTS = {1: (), 2: ("worst",), 3: ("repeater",), 4: (), 5: (), 6: (), 7: ("quantiles",),
              8: (), 9: ("top",)}
ALL_PARTS = ("quantiles", "worst", "repeater", "top")


def finding_figures(df: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS,
                    parts: tuple[str, ...] = ALL_PARTS) -> DataFrame:
    """One row with the figures the rules need (``parts`` picks the grouped ones)."""
    frames = [df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("unanswered").alias("unanswered"),
        F.count_if(F.col("unanswered") & (F.col("segment") == SEGMENT_SPECIALIST)).alias("spec_unanswered"),
        F.count_if(F.col("priority").isNull()).alias("null_priority"),
        F.count_if(F.lower("priority") == DEFAULT_PRIORITY_PHRASE).alias("medium_priority"),
        F.count_if(F.lower("resolution") == RESOLVED_PHRASE).alias("resolved"),
        F.count_if(~F.col("is_closed")).alias("open"),
        F.count_if(positive_close()).alias("n_valid"))]
    if "quantiles" in parts:
        frames.append(exact_quantiles(df, "close_hours", [0.5, 0.9], ["median_hours", "p90_hours"],
                                      where=positive_close()).drop("n"))
    if "worst" in parts:
        frames.append(_worst_category(df, t))
    if "repeater" in parts:
        frames.append(top_group(contact_groups(df, unanswered_only=True)).select(
            F.col("contact_name").alias("rep_name"), F.col("tickets").alias("rep_tickets")))
    if "top" in parts:
        top = contact_counts(df).orderBy(F.col("n").desc()).limit(t.pareto_top_n)
        frames.append(top.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("top10_tickets")))
    return merge_rows(frames)


def _worst_category(df: DataFrame, t: Thresholds) -> DataFrame:
    """The token with the highest rounded leak rate, the unanswered category excluded."""
    leaks = leak_counts(df, t.leak_min_tickets).where(~F.lower("token").contains(UNANSWERED_PHRASE))
    worst = leaks.agg(F.min_by(F.struct("token", "leak_pct", "unanswered", "tickets"),
                               F.struct(-F.col("leak_pct"), F.col("token"))).alias("_w"))
    return worst.select(F.col("_w.token").alias("worst_token"), F.col("_w.leak_pct").alias("worst_leak"),
                        F.col("_w.unanswered").alias("worst_unanswered"),
                        F.col("_w.tickets").alias("worst_tickets"))


def _finding(rule_id: int, level: Column, value: Column, numerator: Column, denominator: Column,
             title: Column, subject: Column | None = None, value2: Column | None = None) -> Column:
    return F.struct(
        F.lit(rule_id).cast("int").alias("rule_id"), level.alias("level"),
        (subject if subject is not None else F.lit(None)).cast("string").alias("subject"),
        value.cast("double").alias("value"),
        (value2 if value2 is not None else F.lit(None)).cast("double").alias("value2"),
        numerator.cast("long").alias("numerator"), denominator.cast("long").alias("denominator"),
        title.alias("title"))


@reusable
def _rules(t: Thresholds) -> tuple[Column, ...]:
    c = F.col
    has_rows = c("total") > 0
    unanswered_pct = pct("unanswered", "total")
    null_pct = pct("null_priority", "total")
    medium_pct = pct("medium_priority", "total")
    resolved_pct = pct("resolved", "total")
    p90_days = c("p90_hours") / 24.0
    top10_pct = pct("top10_tickets", "total")
    return (
        F.when(has_rows, _finding(
            1, F.when(unanswered_pct > t.unanswered_critical, F.lit(LEVEL_CRITICAL))
               .when(unanswered_pct > t.unanswered_alert, F.lit(LEVEL_ALERT)).otherwise(F.lit(LEVEL_OK)),
            unanswered_pct, c("unanswered"), c("total"),
            F.lit(TITLES[1]))),
        F.when(has_rows & c("worst_token").isNotNull(), _finding(
            2, F.when(c("worst_leak") > t.worst_category_critical, F.lit(LEVEL_CRITICAL))
               .otherwise(F.lit(LEVEL_ALERT)),
            c("worst_leak"), c("worst_unanswered"), c("worst_tickets"),
            F.lit(TITLES[2]),
            subject=c("worst_token"))),
        F.when(has_rows & c("rep_tickets").isNotNull(), _finding(
            3, F.when(c("rep_tickets") >= t.repeater_alert_tickets, F.lit(LEVEL_ALERT))
               .otherwise(F.lit(LEVEL_INFO)),
            c("rep_tickets"), c("rep_tickets"), c("unanswered"),
            F.lit(TITLES[3]),
            subject=c("rep_name"))),
        F.when(has_rows & (c("unanswered") > 0), _finding(
            4, F.lit(LEVEL_INFO), pct("spec_unanswered", "unanswered"), c("spec_unanswered"),
            c("unanswered"),
            F.lit(TITLES[4]))),
        F.when(has_rows & ((null_pct > t.priority_null_alert) | (medium_pct > t.priority_medium_alert)),
               _finding(5, F.lit(LEVEL_ALERT), null_pct, c("null_priority"), c("total"),
                        F.lit(TITLES[5]),
                        value2=medium_pct)),
        F.when(has_rows, _finding(
            6, F.when(resolved_pct < t.resolution_healthy, F.lit(LEVEL_ALERT)).otherwise(F.lit(LEVEL_OK)),
            resolved_pct, c("resolved"), c("total"),
            F.lit(TITLES[6]))),
        F.when(has_rows & (c("n_valid") > 0), _finding(
            7, F.when(p90_days > t.p90_close_days_alert, F.lit(LEVEL_ALERT)).otherwise(F.lit(LEVEL_OK)),
            p90_days, c("n_valid"), F.lit(None),
            F.lit(TITLES[7]),
            value2=c("median_hours") / 24.0)),
        F.when(has_rows & (c("open") > 0), _finding(
            8, F.when(c("open") >= t.backlog_alert_open, F.lit(LEVEL_ALERT)).otherwise(F.lit(LEVEL_INFO)),
            c("open"), c("open"), c("total"), F.lit(TITLES[8]))),
        F.when(has_rows, _finding(
            9, F.lit(LEVEL_INFO), top10_pct, c("top10_tickets"), c("total"),
            F.lit(TITLES[9]))),
    )


def _level_rank(level: Column) -> Column:
    out = F.lit(len(LEVEL_ORDER))
    for i, name in reversed(list(enumerate(LEVEL_ORDER))):
        out = F.when(level == name, F.lit(i)).otherwise(out)
    return out


def findings(df: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """All findings ordered by severity then rule, numbered by ``position``.

    Empty input gives a single informational row with rule id 0.
    """
    figures = finding_figures(df, t)
    fired = F.filter(F.array(*_rules(t)), lambda x: x.isNotNull())
    keyed = F.transform(fired, lambda x: F.struct(_level_rank(x["level"]).alias("k"),
                                                  x["rule_id"].alias("r"), x.alias("f")))
    empty = F.array(F.struct(F.lit(0).alias("k"), F.lit(0).alias("r"), _finding(
        0, F.lit(LEVEL_INFO), F.lit(None), F.lit(None), F.lit(None),
        F.lit(TITLES[0])).alias("f")))
    rows = F.when(F.col("total") > 0, F.array_sort(keyed)).otherwise(empty)
    out = figures.select(F.posexplode(rows).alias("_p", "_row"))
    return out.select((F.col("_p") + 1).cast("int").alias("position"),
                      *[F.col("_row.f")[c].alias(c) for c in FINDING_COLUMNS])


def finding(df: DataFrame, rule_id: int, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The row of one rule (none when the rule does not fire)."""
    if rule_id not in RULE_IDS:
        raise ValueError(f"rule_id must be one of {RULE_IDS}")
    figures = finding_figures(df, t, RULE_PARTS[rule_id])
    rule = _rules(t)[rule_id - 1]
    out = figures.select(rule.alias("_f")).where(F.col("_f").isNotNull())
    return out.select(*[F.col("_f")[c].alias(c) for c in FINDING_COLUMNS])


def findings_summary(df: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Counts of critical, alert and all findings."""
    rows = findings(df, t)
    return rows.agg(F.count_if(F.col("level") == LEVEL_CRITICAL).alias("critical"),
                    F.count_if(F.col("level") == LEVEL_ALERT).alias("alerts"),
                    F.count(F.lit(1)).alias("total"))
