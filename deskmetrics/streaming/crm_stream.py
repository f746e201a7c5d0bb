"""Current-state CRM ticket table kept up to date from a stream of pages.

Pages land as Parquet files in a folder.  A streaming aggregation keeps, per
ticket id, the version with the greatest modification instant and the number
of versions seen (Spark's state store, saved in the checkpoint location).
Each micro-batch writes only its updated tickets, to a folder of its own named
after the batch; readers take each ticket's row from the latest batch.  A batch
that runs again after a stop writes the same rows again, so no page is lost or
applied twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmetrics.functions import parse_timestamp
from deskmetrics.operators.kept_tables import finished_folders
from deskmetrics.sources.crm import ticket_objects

STATE_COLUMNS = ("ticket_id", "pipeline_id", "stage_id", "resolution", "owner_id", "modified_at",
                 "created_ts", "closed_ts", "versions")


def page_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Pages arriving as Parquet files in ``folder``, which can also be a single
    file: the stream reader takes one only as a pattern, hence the brackets."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder[:-1]}[{folder[-1]}]")


def latest_ticket_versions(pages: DataFrame) -> DataFrame:
    """Per ticket: newest version (by modification instant) and versions seen.

    Works on a batch or a streaming DataFrame of pages.
    """
    objs = ticket_objects(pages)
    p = F.col("p")
    modified = parse_timestamp(p["hs_lastmodifieddate"])
    rows = objs.select(
        "ticket_id",
        F.struct(modified.isNotNull().alias("known"), modified.alias("modified_at"),
                 p["hs_pipeline"].alias("pipeline_id"), p["hs_pipeline_stage"].alias("stage_id"),
                 p["hs_resolution"].alias("resolution"), p["hubspot_owner_id"].alias("owner_id"),
                 parse_timestamp(p["createdate"]).alias("created_ts"),
                 parse_timestamp(p["closed_date"]).alias("closed_ts")).alias("v"))
    agg = rows.groupBy("ticket_id").agg(
        F.max_by("v", F.struct(F.col("v.known"), F.col("v.modified_at"))).alias("v"),
        F.count(F.lit(1)).alias("versions"))
    return agg.select("ticket_id", "v.pipeline_id", "v.stage_id", "v.resolution", "v.owner_id",
                      "v.modified_at", "v.created_ts", "v.closed_ts", "versions")


def _write_changes(state_dir: str):
    def write(updates: DataFrame, batch_id: int) -> None:
        folder = f"{state_dir}/batch-{batch_id:09d}-{uuid.uuid4().hex[:12]}"
        updates.select(*STATE_COLUMNS).withColumn("batch", F.lit(batch_id)).write.parquet(folder)
    return write


def run_page_query(spark: SparkSession, folder: str, change: Callable[[DataFrame], DataFrame],
                   write: Callable[[DataFrame, int], None], checkpoint: str, file_glob: str | None = None,
                   available_now: bool = True, interval: str = "15 minutes", state_partitions: int | None = None,
                   files_per_trigger: int | None = None) -> None:
    """Stream the pages in ``folder`` through ``change`` and hand each batch's updates to ``write``."""
    sample = spark.read.option("pathGlobFilter", file_glob).parquet(folder) if file_glob \
        else spark.read.parquet(folder)
    pages = page_stream(spark, folder, sample.schema, file_glob, files_per_trigger)
    writer = (change(pages).writeStream.outputMode("update")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = writer.start()
    finally:
        spark.conf.set(key, before)
    if available_now:
        query.awaitTermination()


def run_ticket_state(spark: SparkSession, folder: str, state_dir: str, checkpoint: str,
                     file_glob: str | None = None, available_now: bool = True,
                     interval: str = "15 minutes", state_partitions: int | None = None) -> None:
    """Run the stream until all landed pages are applied (or keep running on
    ``interval`` when ``available_now`` is false).

    ``state_partitions`` sets how many state-store partitions a new
    checkpoint gets (a restarted query keeps the number it started with);
    by default the cluster's parallelism.  The setting applies to this
    query only: a streaming query copies the session settings when it starts.
    """
    run_page_query(spark, folder, latest_ticket_versions, _write_changes(state_dir), checkpoint,
                   file_glob, available_now, interval, state_partitions)


def ticket_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest row of every ticket over all batches written so far."""
    folders = finished_folders(spark, f"{state_dir}/batch-*")
    if not folders:
        raise ValueError(f"no ticket state in {state_dir}")
    rest = [c for c in STATE_COLUMNS if c != "ticket_id"]
    newest = spark.read.parquet(*folders).groupBy("ticket_id").agg(F.max_by(F.struct(*rest), "batch").alias("t"))
    return newest.select("ticket_id", "t.*")
