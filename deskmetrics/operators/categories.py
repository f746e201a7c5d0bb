"""Label distributions, category tokens and leak rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT_THRESHOLDS, NO_DATA
from deskmetrics.functions import no_data, pct, rnd, strip
from deskmetrics.operators.stats import global_rank

DISTRIBUTION_COLUMNS = ("resolution", "priority", "status", "close_range", "sla_first", "sla_close")


def _top(df: DataFrame, order, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` (a distributed top-k), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def explode_categories(df: DataFrame, keep: tuple[str, ...] = ("ticket_id", "export_file")) -> DataFrame:
    """One row per ';'-separated category piece, stripped; empty and repeated
    pieces are kept, null categories give no rows.  ``position`` is 1-based."""
    pieces = F.split(F.col("category"), ";")
    out = df.select(*keep, F.posexplode(pieces).alias("_pos", "_piece"))
    return out.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"),
                      strip("_piece").alias("token"))


def distribution(df: DataFrame, column: str) -> DataFrame:
    """Tickets per stripped value of one label column (null read as
    'Sin dato'), with the share of all rows and a rank."""
    if column not in DISTRIBUTION_COLUMNS:
        raise ValueError(f"column must be one of {DISTRIBUTION_COLUMNS}")
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = (df.select(no_data(strip(column)).alias("value"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("tickets")))
    counts = counts.withColumns({"column": F.lit(column), "pct": rnd(pct("tickets", total), 1)})
    ranked = global_rank(counts, [F.col("tickets").desc(), F.col("value").asc()])
    return ranked.select("column", "value", "tickets", "pct", F.col("rank").cast("int").alias("rank"))


def token_counts(df: DataFrame) -> DataFrame:
    """Occurrences per category token."""
    tokens = explode_categories(df, keep=())
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("tokens"))


def category_distribution(df: DataFrame) -> DataFrame:
    """Occurrences per category token and their share of all token occurrences."""
    counts = token_counts(df)
    total = counts.agg(F.sum("tokens")).scalar()
    counts = counts.withColumn("pct", rnd(pct("tokens", total), 1))
    ranked = global_rank(counts, [F.col("tokens").desc(), F.col("token").asc()])
    return ranked.select("token", "tokens", "pct", F.col("rank").cast("int").alias("rank"))


def top_categories(df: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` most frequent tokens; shares are taken before the cut."""
    counts = token_counts(df)
    total = counts.agg(F.sum("tokens")).scalar()
    counts = counts.withColumn("pct", rnd(pct("tokens", total), 1))
    top = _top(counts, [F.col("tokens").desc(), F.col("token").asc()], k)
    return top.select("token", "tokens", "pct", F.col("rank").cast("int").alias("rank"))


def leak_counts(df: DataFrame, min_tickets: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Entries and unanswered entries per category token (null category as
    one 'Sin dato' entry) and group of ``by``, tokens with at least
    ``min_tickets`` entries, with the rounded leak rate."""
    pieces = F.split(F.col("category"), ";")
    entries = df.select(*by, F.explode_outer(pieces).alias("_piece"), "unanswered")
    entries = entries.select(*by, F.coalesce(strip("_piece"), F.lit(NO_DATA)).alias("token"), "unanswered")
    counts = entries.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("tickets"),
                                               F.count_if("unanswered").alias("unanswered"))
    counts = counts.where(F.col("tickets") >= min_tickets)
    return counts.withColumn("leak_pct", rnd(pct("unanswered", "tickets"), 0))


def leak_order():
    """Rounded leak rate descending, then token."""
    return [F.col("leak_pct").desc(), F.col("token").asc()]


def category_leak_rate(df: DataFrame, min_tickets: int = DEFAULT_THRESHOLDS.leak_min_tickets) -> DataFrame:
    """Per category token: entries, unanswered entries and the rounded leak
    rate, for tokens with at least ``min_tickets`` entries.  A null category
    is one 'Sin dato' entry."""
    ranked = global_rank(leak_counts(df, min_tickets), leak_order())
    return ranked.select("token", "tickets", "unanswered", "leak_pct", F.col("rank").cast("int").alias("rank"))


def top_leak_categories(df: DataFrame, k: int = 8,
                        min_tickets: int = DEFAULT_THRESHOLDS.leak_min_tickets) -> DataFrame:
    """The ``k`` tokens with the highest rounded leak rate."""
    top = _top(leak_counts(df, min_tickets), leak_order(), k)
    return top.select("token", "tickets", "unanswered", "leak_pct", F.col("rank").cast("int").alias("rank"))


def category_leak_by_month(df: DataFrame, min_tickets: int = DEFAULT_THRESHOLDS.leak_min_tickets) -> DataFrame:
    """Per export file and category token: entries, unanswered entries and the
    rounded leak rate, for tokens with at least ``min_tickets`` entries in
    that file."""
    return leak_counts(df, min_tickets, by=("export_file",)).select(
        "export_file", "token", "tickets", "unanswered", "leak_pct")
