"""The CRM page stream keeps the newest version per ticket across restarts."""

import datetime as dt
import os

from conftest import data_dir
from deskmetrics.functions import parse_timestamp
from deskmetrics.streaming import crm_stream, response_watch
from pyspark.sql import functions as F


def land(spark, rows, schema, folder, name, scratch):
    """Write rows as one Parquet file ``name`` directly in ``folder``."""
    tmp = os.path.join(scratch, "tmp-" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


def brute_force(pages):
    """Newest version per ticket and versions seen, computed in plain Python."""
    best, seen = {}, {}
    for page in pages:
        for obj in page["results"]:
            tid = obj["id"]
            seen[tid] = seen.get(tid, 0) + 1
            best.setdefault(tid, []).append(obj)
    return best, seen


def test_stream_restart_gives_latest_versions(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crm_ticket_pages.parquet"))
    landing = os.path.join(scratch, "landing")
    ordered = src.orderBy(F.col("page_no").desc())   # newest pages first, older versions arrive late
    pages = ordered.collect()
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    # the newest page lands first and is applied; older pages land later
    land(spark, pages[:1], src.schema, landing, "p0.parquet", scratch)
    crm_stream.run_ticket_state(spark, landing, state, ck, file_glob="*.parquet")
    for i, page in enumerate(pages[1:], start=1):
        land(spark, [page], src.schema, landing, f"p{i}.parquet", scratch)
    crm_stream.run_ticket_state(spark, landing, state, ck, file_glob="*.parquet")
    crm_stream.run_ticket_state(spark, landing, state, ck, file_glob="*.parquet")
    got = {r.ticket_id: r for r in crm_stream.ticket_state(spark, state).collect()}
    objs, _ = brute_force([p.asDict(recursive=True) for p in pages])
    assert set(got) == set(objs)
    stamps = spark.createDataFrame([(t, o["properties"]["hs_lastmodifieddate"]) for t, v in objs.items() for o in v],
                                   "t string, m string").select("t", parse_timestamp("m").alias("m"))
    newest = {r.t: r.m for r in stamps.groupBy("t").agg(F.max("m").alias("m")).collect()}
    for tid, row in got.items():
        assert row.modified_at == newest[tid]


def test_stream_counts_every_version_once(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crm_ticket_pages.parquet"))
    landing = os.path.join(scratch, "landing")
    pages = src.collect()
    for i, page in enumerate(pages):
        land(spark, [page], src.schema, landing, f"p{i}.parquet", scratch)
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    crm_stream.run_ticket_state(spark, landing, state, ck, file_glob="*.parquet")
    crm_stream.run_ticket_state(spark, landing, state, ck, file_glob="*.parquet")   # nothing new: no change
    got = {r.ticket_id: r.versions for r in crm_stream.ticket_state(spark, state).collect()}
    _, seen = brute_force([p.asDict(recursive=True) for p in pages])
    assert got == seen


def test_stop_between_merge_and_commit(spark, scratch):
    """The stream's own record of the last batch is missing, as after a stop
    right after the merge; the batch runs again and nothing counts twice."""
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crm_ticket_pages.parquet"))
    pages, landing = os.path.join(scratch, "pages.parquet"), os.path.join(scratch, "state")
    src.repartition(3).write.parquet(pages)
    crm_stream.run_ticket_state(spark, pages, landing, os.path.join(scratch, "ck"))
    before = sorted(map(repr, crm_stream.ticket_state(spark, landing).collect()))
    commits = os.path.join(scratch, "ck", "commits")
    held = os.path.join(scratch, "held")
    os.makedirs(held)
    for name in os.listdir(commits):
        os.rename(os.path.join(commits, name), os.path.join(held, name))
    crm_stream.run_ticket_state(spark, pages, landing, os.path.join(scratch, "ck"))
    assert sorted(map(repr, crm_stream.ticket_state(spark, landing).collect())) == before
    _, seen = brute_force([p.asDict(recursive=True) for p in src.collect()])
    assert {r.ticket_id: r.versions for r in crm_stream.ticket_state(spark, landing).collect()} == seen


def watched(spark, landing, work, limit=24):
    response_watch.run_response_watch(spark, landing, work + "/alerts", work + "/ck", limit, file_glob="*.parquet")
    return {r.ticket_id: (r.waited_hours, r.ended_by) for r in response_watch.current_alerts(spark, work + "/alerts").collect()}


def test_alerts_are_raised_while_pages_arrive_and_withdrawn(spark, scratch):
    schema = ("fetched_at timestamp_ntz, results array<struct<id: string, properties: struct<hs_lastmodifieddate: string, createdate: string, "
              "closed_date: string, hs_time_to_first_response: string, hs_pipeline: string, hubspot_owner_id: string>>>")
    day = lambda d, h=0: f"2026-01-{d:02d} {h:02d}:00:00"
    ticket = lambda i, modified, created, closed=None, response=None: (i, (modified, created, closed, response, "p", "o"))
    landing, work, count = scratch + "/landing", scratch + "/work", iter(range(9))

    def page(day_fetched, *results):
        at = dt.datetime(2026, 1, day_fetched)
        land(spark, [(at, list(results))], schema, landing, f"p{next(count)}.parquet", scratch)
        return watched(spark, landing, work)

    first = page(3, ticket("open", day(1), day(1)), ticket("new", day(2), day(2, 12)), ticket("quick", day(1), day(1), response="3600000"),
                 ticket("closed", day(2), day(1), day(2, 6)), ticket("undated", day(1), "n/d"), ticket(None, day(1), day(1)))
    assert first == {"open": (48.0, None), "closed": (30.0, "close")}
    # a page without tickets moves the time on; 'new' is late now
    assert page(5) == {"open": (96.0, None), "closed": (30.0, "close"), "new": (60.0, None)}
    # an answer that came in time withdraws the alert, an older version changes nothing
    assert page(4, ticket("open", day(4), day(1), response="60000"), ticket("closed", day(1), day(1)),
                ticket("new", day(4), day(2, 12), response="90000000")) == {"closed": (30.0, "close"), "new": (25.0, "response")}
    raised = spark.read.parquet(*response_watch.finished_folders(spark, work + "/alerts/batch-*")).where("alert = 'raised'")
    assert sorted(r.ticket_id for r in raised.collect()) == ["closed", "new", "open"]


def test_alerts_survive_a_stop_before_the_commit(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crm_ticket_pages.parquet"))
    pages, work = scratch + "/pages.parquet", scratch + "/work"
    src.repartition(3).write.parquet(pages)
    before = watched(spark, pages, work)
    assert before
    os.rename(work + "/ck/commits", scratch + "/held")
    assert watched(spark, pages, work) == before
    assert len(response_watch.finished_folders(spark, work + "/alerts/batch-*")) == 1
