"""Alerts for CRM tickets that wait too long for their first response.

A streaming aggregation keeps each ticket's latest version.  Every micro-batch
judges the tickets it changed and those still waiting, by the time of the latest
fetch, and writes what is new to a folder named after the batch: alerts raised,
changed or withdrawn, and the tickets to look at again.  Only tickets younger
than the limit are carried along, so that list stays short.  A batch that runs
again after a stop finds its folder complete and raises nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions import hours_between, ms_to_hours, parse_timestamp
from deskmetrics.operators.kept_tables import finished_folders
from deskmetrics.streaming.crm_stream import run_page_query

_TICKET = ("ticket_id", "pipeline_id", "owner_id", "created_ts", "ended_by", "ended_hours")
BATCH_SCHEMA = ("ticket_id string, pipeline_id string, owner_id string, created_ts timestamp_ntz, ended_by string, "
                "ended_hours double, alert string, waiting boolean, clock timestamp_ntz, batch bigint")


def ticket_waits(pages: DataFrame) -> DataFrame:
    """Each ticket's latest version: since when it waits, what ended that and after how many hours.

    ``fetched_at`` is the latest fetch seen.  Pages without tickets count for it,
    under a null ticket id.  Works on a batch or a streaming DataFrame.
    """
    objects = pages.select("fetched_at", F.explode_outer("results").alias("o"))
    p = lambda name: F.col(f"o.properties.{name}")
    modified, created, closed = (parse_timestamp(p(c)) for c in ("hs_lastmodifieddate", "createdate", "closed_date"))
    response = ms_to_hours(p("hs_time_to_first_response"))
    # the values themselves settle ties, so the order of pages doesn't
    version = F.struct(modified.isNotNull().alias("known"), modified.alias("modified"), created.alias("created_ts"),
                       response.alias("response"), closed.alias("closed"), p("hs_pipeline").alias("pipeline_id"),
                       p("hubspot_owner_id").alias("owner_id"))
    latest = objects.groupBy(F.col("o.id").alias("ticket_id")).agg(F.max(version).alias("v"), F.max("fetched_at").alias("fetched_at"))
    ended_by = F.when(F.col("v.response").isNotNull(), F.lit("response")).when(F.col("v.closed").isNotNull(), F.lit("close"))
    ended_hours = F.coalesce("v.response", hours_between("v.created_ts", "v.closed"))
    return latest.select("ticket_id", "v.pipeline_id", "v.owner_id", "v.created_ts", ended_by.alias("ended_by"),
                         ended_hours.alias("ended_hours"), "fetched_at")


def _alerts(batches: DataFrame) -> DataFrame:
    """The last word on every ticket that ever had an alert, withdrawn ones left out."""
    last = batches.where("alert is not null").groupBy("ticket_id").agg(
        F.max_by(F.struct(*_TICKET[1:], "alert"), "batch").alias("t"))
    return last.select("ticket_id", "t.*").where("alert != 'withdrawn'").drop("alert")


def _judge(alerts_dir: str, hours: float):
    def write(updates: DataFrame, batch_id: int) -> None:
        spark, name = updates.sparkSession, f"{alerts_dir}/batch-{batch_id:09d}"
        if finished_folders(spark, f"{name}-*"):
            updates.write.format("noop").mode("overwrite").save()   # Spark's own state still needs the whole batch
            return
        folders = finished_folders(spark, f"{alerts_dir}/batch-*")
        read = lambda paths: spark.read.schema(BATCH_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], BATCH_SCHEMA)
        before, last = read(folders), read(folders[-1:])
        updates = updates.persist()
        clock = F.lit(updates.select(F.col("fetched_at").alias("clock")).unionByName(last.select("clock")).agg(F.max("clock")).first()[0]).cast("timestamp_ntz")
        changed = updates.where("ticket_id is not null").select(*_TICKET)
        carried = last.where("waiting").select(*_TICKET).join(changed.select("ticket_id"), "ticket_id", "left_anti")
        known = _alerts(before).select("ticket_id", F.lit(True).alias("alerted"))
        late = F.coalesce(F.coalesce("ended_hours", hours_between("created_ts", "clock")) > hours, F.lit(False)) & F.col("created_ts").isNotNull()
        judged = (changed.unionByName(carried).join(known, "ticket_id", "left").withColumn("clock", clock).withColumn("late", late)
                  .withColumn("alert", F.when(F.col("late"), F.when(F.col("alerted"), F.lit("changed")).otherwise(F.lit("raised")))
                              .when(F.col("alerted"), F.lit("withdrawn")))
                  .withColumn("waiting", ~F.col("late") & F.col("ended_by").isNull() & F.col("created_ts").isNotNull()))
        tick = spark.range(1).select(clock.alias("clock"), F.lit(False).alias("waiting"))
        rows = judged.where("waiting or alert is not null").select(*_TICKET, "alert", "waiting", "clock")
        (rows.unionByName(tick, allowMissingColumns=True).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.parquet(f"{name}-{uuid.uuid4().hex[:12]}"))
        updates.unpersist()
    return write


def run_response_watch(spark: SparkSession, folder: str, alerts_dir: str, checkpoint: str, hours: float = 24, **options) -> None:
    """Judge all pages in ``folder`` not seen yet; ``options`` are those of ``run_page_query``."""
    run_page_query(spark, folder, ticket_waits, _judge(alerts_dir, hours), checkpoint, **options)


def current_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """One row per ticket that waited too long, with its wait up to the latest fetch."""
    folders = finished_folders(spark, f"{alerts_dir}/batch-*")
    if not folders:
        raise ValueError(f"no alerts in {alerts_dir}")
    batches = spark.read.schema(BATCH_SCHEMA).parquet(*folders)
    clock = batches.agg(F.max("clock")).scalar()
    waited = F.coalesce("ended_hours", hours_between("created_ts", clock))
    return _alerts(batches).select("ticket_id", "pipeline_id", "owner_id", "created_ts", waited.alias("waited_hours"), "ended_by")
