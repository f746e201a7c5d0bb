"""Tickets over successive exports: every version of a ticket, and the open backlog.

A ticket appears once in each export that holds it, however often the file
repeats its row, and its appearances are ordered by export time, then file
name.  No ticket has more appearances than there are exports, so ordering them
per ticket is light whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.functions import parse_timestamp
from deskmetrics.operators.kept_tables import current_table, merged_exports, pending_exports, write_table
from deskmetrics.sources.tables import TICKET_EXPORT_COLUMNS

TEXT_COLUMNS = TICKET_EXPORT_COLUMNS[3:]
_APPEARANCE = ("exported_at", "export_file")
HISTORY_COLUMNS = ("ticket_id", "version", "valid_from", "valid_to", "exports", "changed", *TEXT_COLUMNS)


def ticket_versions(appearances: DataFrame) -> DataFrame:
    """Versions from one row per ticket and export.

    A version is a longest run of successive appearances with the same texts.
    ``seen`` lists the exports of the run, which is all that a later merge needs
    to take the run apart again.
    """
    in_order = Window.partitionBy("ticket_id").orderBy(*_APPEARANCE)
    texts = F.struct(*TEXT_COLUMNS)
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in TEXT_COLUMNS]))
    marked = (appearances.withColumn("_before", F.lag(texts).over(in_order))
              .withColumn("changed", F.when(F.col("_before").isNotNull(), changed)))
    starts = F.col("changed").isNull() | (F.size("changed") > 0)
    runs = (marked.withColumn("version", F.sum(starts.cast("int")).over(in_order).cast("int"))
            .groupBy("ticket_id", "version")
            .agg(F.sort_array(F.collect_list(F.struct(*_APPEARANCE))).alias("seen"),
                 F.min_by(F.struct("changed", *TEXT_COLUMNS), F.struct(*_APPEARANCE)).alias("v")))
    valid_from = F.col("seen")[0]["exported_at"]
    return runs.select(
        "ticket_id", "version", valid_from.alias("valid_from"),
        F.lead(valid_from).over(Window.partitionBy("ticket_id").orderBy("version")).alias("valid_to"),
        F.size("seen").cast("long").alias("exports"), F.coalesce("v.changed", F.array().cast("array<string>")).alias("changed"),
        *[F.col(f"v.{c}").alias(c) for c in TEXT_COLUMNS], "seen")


def extend_history(spark: SparkSession, exports: DataFrame, state_dir: str, only: Iterable[str] | None = None) -> DataFrame:
    """Add the exports not held yet (or just ``only``) to the history kept in
    ``state_dir`` and return it.

    Only tickets in those exports are worked out anew; an export older than
    those already held finds its place between them.
    """
    done, held = merged_exports(spark, state_dir), current_table(spark, state_dir)
    pending = pending_exports(exports, done, None if only is None else set(only))
    if held is None or pending:
        rows = (exports.where(F.col("export_file").isin(sorted(pending)))
                .select("ticket_id", *_APPEARANCE, *TEXT_COLUMNS).dropDuplicates(["ticket_id", "export_file"]))
        if held is None:
            merged = ticket_versions(rows)
        else:
            touched = rows.select("ticket_id").distinct()
            known = (held.join(touched, "ticket_id", "left_semi").withColumn("s", F.explode("seen"))
                     .select("ticket_id", "s.*", *TEXT_COLUMNS))
            merged = held.join(touched, "ticket_id", "left_anti").unionByName(ticket_versions(known.unionByName(rows)))
        held = write_table(merged, done | pending, state_dir)
    return held.select(*HISTORY_COLUMNS)


def backlog_flow(df: DataFrame) -> DataFrame:
    """Tickets opened, closed and reopened by each export, and those open before and after.

    A ticket keeps its state through exports that don't hold it, so only the
    changes between its own appearances count.  Sums over time run over one
    row per export file.
    """
    exports = df.groupBy("export_file").agg(F.max("exported_at").alias("exported_at"))
    order = Window.orderBy(*_APPEARANCE)
    numbered = exports.withColumn("_at", F.row_number().over(order))
    states = (df.groupBy("ticket_id", "export_file").agg(F.max(parse_timestamp("closed_at").isNotNull()).alias("closed"))
              .join(numbered.select("export_file", "_at"), "export_file"))
    states = states.withColumn("before", F.lag("closed").over(Window.partitionBy("ticket_id").orderBy("_at")))
    new, now, before = F.col("before").isNull(), F.col("closed"), F.col("before")
    moves = states.groupBy("export_file").agg(
        F.count_if(new & ~now).alias("new_open"), F.count_if(new & now).alias("new_closed"),
        F.count_if(~before & now).alias("closed"), F.count_if(before & ~now).alias("reopened"))
    after = F.sum(F.col("new_open") + F.col("reopened") - F.col("closed")).over(order)
    return (exports.join(moves, "export_file").withColumn("open_after", after)
            .select("export_file", "exported_at",
                    (F.col("open_after") - F.col("new_open") - F.col("reopened") + F.col("closed")).alias("open_before"),
                    "new_open", "new_closed", "closed", "reopened", "open_after"))
