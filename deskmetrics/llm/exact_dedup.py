"""Exact duplicate groups, with the heaviest groups settled before the shuffle.

A frequent-items sketch (the mergeable Misra-Gries summary behind Spark's
``approx_top_k`` functions) names the digests that may repeat most.  Their
true winners and counts come from one map-side-combined aggregate and are
broadcast: at most ``heavy_items`` rows.  Rows of those digests are labelled
where they are read, and only the rest is shuffled by digest, so a text that
makes up a third of the corpus never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.row_keys import with_row_keys
from deskmetrics.session import require_checkpoint_dir

HEAVY_ITEMS = 1024          # digests settled by broadcast
TRACKED_ITEMS = 8192        # counters a sketch keeps; its error is rows / TRACKED_ITEMS
SKETCH_MERGERS = 256        # tasks that merge sketches before the last merge


def frequent_values(df: DataFrame, column: str, items: int = HEAVY_ITEMS,
                    tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Up to ``items`` likely most frequent values of ``column``, one per row."""
    partial = (df.groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGERS)).alias("merger"))
               .agg(F.expr(f"approx_top_k_accumulate({column}, {tracked})").alias("sketch")))
    found = partial.groupBy(F.lit("all").alias("whole")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {items})")
                        .alias("top"))
    return found.select(F.explode("top").alias("t")).select(F.col("t.item").alias(column))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     heavy_items: int = HEAVY_ITEMS) -> DataFrame:
    """Label every row with its group of identical texts.

    Returns one row per input row: the id, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``.  A null text counts
    as empty.  Ids identify documents: rows that repeat an id and its text
    count in the group size and share one decision.  A null id stays only
    when its whole group has null ids.  Other columns are ignored.
    """
    require_checkpoint_dir(docs.sparkSession)
    digests = docs.select(
        F.col(id_col).alias("id"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"),
    ).checkpoint()
    winner = [F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    candidates = frequent_values(digests, "text_sha256", heavy_items).checkpoint()
    heavy = (digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
             .groupBy("text_sha256").agg(*winner))
    settled = digests.join(F.broadcast(heavy), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    rest = (digests.join(F.broadcast(candidates), "text_sha256", "left_anti")
            .select("text_sha256", "id", F.max("id").over(same_text).alias("keep_id"),
                    F.count(F.lit(1)).over(same_text).alias("group_size")))
    return settled.unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` per text, with all its columns: that of the largest id.

    Rows are told apart by a key of their own, so ids can be null or repeated.
    """
    keyed, row = with_row_keys(docs, id_col)
    key = F.struct(F.col(id_col).alias("id"), F.col(row).alias("row"))
    dropped = (exact_duplicates(keyed.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text")
               .where(~F.col("kept")).select(F.col("key.row").alias(row)))
    return keyed.join(dropped, row, "left_anti").select(*docs.columns)
