"""Values that distort the reports: missing, unreadable, contradictory, repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.operators.enrich import with_close_hours, with_parsed_dates
from deskmetrics.sources.tables import TICKET_EXPORT_COLUMNS

REPEATED = "repeated_row"


def _problems() -> dict[str, Column]:
    """Each problem of a single row and its test."""
    c = F.col
    return {
        "contact_missing": c("contact").isNull(),
        "created_unreadable": c("created_at").isNotNull() & c("created_ts").isNull(),
        "closed_unreadable": c("closed_at").isNotNull() & c("closed_ts").isNull(),
        "duration_unreadable": c("close_hms").isNotNull() & c("close_hours").isNull(),
        "duration_negative": c("close_hours") < 0,
        "closed_before_created": c("closed_ts") < c("created_ts"),
    }


def affected_rows(df: DataFrame) -> DataFrame:
    """Export rows with their list of ``problems``, and how many ``rows`` of the
    file are alike in both.

    Identical rows are counted before they are compared, so a ticket that fills
    a file is no burden.  Of the rows of a ticket in a file all but one are
    repeats.
    """
    cols = list(TICKET_EXPORT_COLUMNS)
    alike = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("export_file", "ticket_id").orderBy(*cols[2:]))
    marked = with_close_hours(with_parsed_dates(alike)).withColumn("place", place)
    own = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in _problems().items()]))
    marked = marked.withColumn("own", own).withColumn("first", (F.col("place") == 1).cast("long"))
    kinds = F.array(F.struct(F.col("own").alias("problems"), F.col("first").alias("rows")),
                    F.struct(F.array_append("own", F.lit(REPEATED)).alias("problems"), (F.col("n") - F.col("first")).alias("rows")))
    return marked.select(*cols, F.inline(kinds)).where((F.size("problems") > 0) & (F.col("rows") > 0))


def problem_counts(df: DataFrame, affected: DataFrame) -> DataFrame:
    """Per export file and problem, the file's rows and those affected; every
    problem is listed for every file."""
    names = F.array(*[F.lit(name) for name in (*_problems(), REPEATED)])
    files = df.groupBy("export_file").agg(F.count(F.lit(1)).alias("rows")).select("export_file", F.explode(names).alias("problem"), "rows")
    found = (affected.select("export_file", F.explode("problems").alias("problem"), "rows")
             .groupBy("export_file", "problem").agg(F.sum("rows").alias("affected")))
    return (files.join(found, ["export_file", "problem"], "left").na.fill(0, ["affected"])
            .select("export_file", "problem", "rows", "affected", (100.0 * F.col("affected") / F.col("rows")).alias("affected_pct")))
