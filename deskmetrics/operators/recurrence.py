"""Repeat contacts: rankings, summaries and concentration of demand.

A contact group is a distinct (contact_name, email, segment) triple; a null
name or e-mail is a group value of its own.  Groups are ordered by tickets
descending, then name, e-mail and segment ascending with nulls last, which is
a total order, so ranks are exactly 1..n and do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT_THRESHOLDS
from deskmetrics.functions import pct
from deskmetrics.operators.kpis import contact_counts
from deskmetrics.operators.stats import global_rank, merge_rows

GROUP = ("contact_name", "email", "segment")
COLUMNS = ("rank", "contact_name", "email", "segment", "tickets")


def group_order() -> list[Column]:
    return [F.col("tickets").desc(), F.col("contact_name").asc_nulls_last(),
            F.col("email").asc_nulls_last(), F.col("segment").asc_nulls_last()]


def _sort_key() -> Column:
    """A struct that sorts like ``group_order`` (for ``min_by``)."""
    parts = [-F.col("tickets")]
    for c in GROUP:
        parts += [F.col(c).isNull(), F.coalesce(F.col(c), F.lit(""))]
    return F.struct(*parts)


def contact_groups(df: DataFrame, unanswered_only: bool = False) -> DataFrame:
    """Tickets per contact group (partial aggregation absorbs a hot contact)."""
    src = df.where(F.col("unanswered")) if unanswered_only else df
    return src.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("tickets"))


def recurrence_ranking(df: DataFrame, unanswered_only: bool = True) -> DataFrame:
    """Every contact group with its tickets and its place 1..n."""
    ranked = global_rank(contact_groups(df, unanswered_only), group_order())
    return ranked.select(*COLUMNS)


def top_unanswered_contacts(df: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` groups with the most unanswered tickets (a distributed top-k)."""
    top = contact_groups(df, unanswered_only=True).orderBy(*group_order()).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*group_order())).cast("long"))
    return top.select(*COLUMNS)


def repeat_contacts(df: DataFrame) -> DataFrame:
    """Groups with more than one ticket, ranked among all groups.

    Groups with one ticket all sort after them, so ranking the repeat groups
    alone gives the same ranks as ranking every group.
    """
    groups = contact_groups(df).where(F.col("tickets") > 1)
    return global_rank(groups, group_order()).select(*COLUMNS)


def top_group(groups: DataFrame) -> DataFrame:
    """The first group in ranking order, as one row (null fields when none)."""
    best = F.min_by(F.struct(*[F.col(c) for c in (*GROUP, "tickets")]), _sort_key())
    return groups.agg(best.alias("_top")).select("_top.*")


def recurrence_summary(df: DataFrame) -> DataFrame:
    """Distinct raw contacts, repeat groups and the top repeat contact.

    Each raw contact belongs to one group, so one pass counts per contact,
    then per group, then overall.
    """
    contacts = df.groupBy("contact", *GROUP).agg(F.count(F.lit(1)).alias("n"))
    groups = contacts.groupBy(*GROUP).agg(F.sum("n").alias("tickets"), F.count("contact").alias("texts"))
    best = F.min_by(F.struct("contact_name", "segment", "tickets"), _sort_key())
    found = groups.agg(F.coalesce(F.sum("texts"), F.lit(0)).alias("distinct_contacts"),
                       F.count_if(F.col("tickets") > 1).alias("repeat_groups"), best.alias("top"))
    return found.select("distinct_contacts", "repeat_groups", F.col("top.contact_name").alias("top_name"),
                        F.col("top.segment").alias("top_segment"), F.col("top.tickets").alias("top_tickets"))


def pareto_top_contacts(df: DataFrame, k: int = DEFAULT_THRESHOLDS.pareto_top_n) -> DataFrame:
    """Tickets of the ``k`` busiest raw contacts and their share of all tickets."""
    total = df.agg(F.count(F.lit(1)).alias("total"))
    top = contact_counts(df).orderBy(F.col("n").desc()).limit(k)
    top = top.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("top10_tickets"))
    merged = merge_rows([total, top])
    return merged.select("total", "top10_tickets", pct("top10_tickets", "total").alias("top10_pct"))
