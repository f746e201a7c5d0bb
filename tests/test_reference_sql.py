"""Every query with reference SQL gives the same rows as the SQL, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from compare import differences, duck
from conftest import data_dir
from deskmetrics.plans import crm_reports, landing, streams, telemetry_reports, ticket_reports, tracking_reports
from deskmetrics.plans.reference_sql import reference_queries

MODULES = (ticket_reports, telemetry_reports, crm_reports, landing, tracking_reports, streams)
QUERIES = reference_queries()


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and fn.__module__ == m.__name__:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, folder, name):
    d = data_dir(folder)
    df = job(name)(spark, d)
    got = [tuple(r) for r in df.collect()]
    cur = duck(d).execute(QUERIES[name])
    want, cols = cur.fetchall(), [c[0] for c in cur.description]
    assert differences(df.columns, got, cols, want) == []


def test_enriched_table_matches_reference_derivations(spark, scratch):
    from deskmetrics.plans import landing
    from deskmetrics.plans.reference_sql import TICKET_ROWS
    d = data_dir("odd")
    cols = ["ticket_id", "export_file", "contact_name", "email", "segment", "close_hours",
            "unanswered_resolution", "unanswered_category", "unanswered", "escalated_it", "it_involved",
            "is_closed", "created_ts", "closed_ts"]
    got = landing.enrich_tickets(spark, d, out_dir=scratch + "/enriched").select(*cols)
    cur = duck(d).execute(TICKET_ROWS + "SELECT " + ", ".join(cols) + " FROM tk")
    assert differences(got.columns, [tuple(r) for r in got.collect()],
                       [c[0] for c in cur.description], cur.fetchall()) == []
