"""Reports on one small desk of six tickets, with every expected figure worked
out by hand.  People, addresses and tickets are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import tickets
from deskmetrics.operators import categories, checks, findings, kpis, recurrence, sla, telemetry, views, workload
from deskmetrics.operators.enrich import derive_tickets
from deskmetrics.sources import crm

ANA = "(E) Ana Gil (ana@mail.example)"
MAY = {"export_file": "may.csv", "exported_at": dt.datetime(2026, 6, 1)}
JUNE = {"export_file": "june.csv", "exported_at": dt.datetime(2026, 7, 1)}
ROWS = [
    MAY | {"contact": ANA, "category": "Audio; Red", "resolution": "Sin respuesta", "priority": "Media",
           "status": "Escalar a IT", "sla_first": "ANS completado a tiempo", "sla_close": "ANS completado a tiempo",
           "close_hms": "24:00:00", "closed_at": "2026-05-02 10:00:00", "owner": "Luz"},
    MAY | {"contact": ANA, "category": "Audio", "resolution": "Resuelto exitoso", "priority": None,
           "status": "Cerrado por IT", "sla_first": "Vencido", "sla_close": "Completado tarde",
           "close_hms": "48:00:00", "closed_at": "2026-05-10", "owner": "Luz"},
    MAY | {"contact": "Bruno (bruno@staff.example)", "category": "IT- Sin respuesta", "priority": "Alta",
           "status": "Nuevo", "created_at": "2026-05-30 00:00:00"},
    JUNE | {"contact": "Carla", "resolution": "resuelto exitoso", "priority": "media", "sla_first": "tarde",
            "sla_close": "ANS completado a tiempo ", "close_hms": "12:00:00", "closed_at": "08/05/2026 09:30",
            "owner": " "},
    JUNE | {"contact": "Carla", "category": "Audio;", "resolution": "Duplicado", "priority": "Media",
            "status": "Cerrado", "sla_first": "ANS vencido", "sla_close": "Vencido", "close_hms": "36:00:00",
            "closed_at": "2026-05-20T00:00:00Z", "owner": "Luz"},
    JUNE | {"resolution": "Sin respuesta ", "priority": "Media", "status": "Escalar a IT y cerrado por IT",
            "close_hms": "0:00:00", "closed_at": "nunca"},
]
THIRD = pytest.approx(100 / 3)


@pytest.fixture(scope="module")
def raw(spark):
    return tickets(spark, ROWS).cache()


@pytest.fixture(scope="module")
def desk(raw):
    return derive_tickets(raw).cache()


def rows(df, order=None):
    """Plain tuples, sorted by the ``order`` first columns."""
    found = [tuple(r) for r in df.collect()]
    return found if order is None else sorted(found, key=lambda r: [str(v) for v in r[:order]])


def ids(df):
    return sorted(r.ticket_id for r in df.select("ticket_id").collect())


def test_unanswered_by_each_criterion(raw):
    marked = lambda c: ids(views.unanswered_criterion(raw, c).where("unanswered"))
    assert (marked("resolution"), marked("category"), marked("either")) == ([1, 6], [3], [1, 3, 6])


def test_view_filter_reads_missing_values_as_no_data(raw):
    assert ids(views.filter_view(raw, ["Especialista"], ["Sin dato"], ["Cerrado por IT"])) == [2]
    assert ids(views.filter_view(raw, None, ["Media"], None, unanswered_only=True)) == [1, 6]
    assert ids(views.filter_view(raw, [], None, None)) == []


def test_drilldown_explorer_and_specialist_views(raw):
    assert rows(views.contact_drilldown(raw, "Ana Gil"), 1) == [
        (1, "Audio; Red", "Sin respuesta", "Media", "Escalar a IT", dt.datetime(2026, 5, 2, 10), True, 1.0),
        (2, "Audio", "Resuelto exitoso", None, "Cerrado por IT", dt.datetime(2026, 5, 10), False, 2.0)]
    assert rows(views.explorer_columns(raw).where("ticket_id = 4")) == [
        (4, None, "Cliente externo", None, "resuelto exitoso", "media", None, dt.datetime(2026, 5, 8, 9, 30), 0.5,
         "tarde", "ANS completado a tiempo ", False)]
    assert rows(views.specialist_tickets(raw).select("ticket_id", "contact_name", "email"), 1) == [
        (1, "Ana Gil", "ana@mail.example"), (2, "Ana Gil", "ana@mail.example")]


def test_sla_class_per_ticket(raw):
    found = {r.ticket_id: r.sla_class for r in views.sla_classes(raw).collect()}
    assert found == {1: "A tiempo", 2: "Vencido", 3: "Sin dato", 4: "Sin dato", 5: "Vencido", 6: "Sin dato"}


def test_facets_of_tickets_and_telemetry(spark, raw):
    sheet = spark.createDataFrame([("Ana", "Leo"), ("Bea", None), (None, "Nobody")], "specialist string, manager string")
    found = {}
    for facet, value in rows(views.facet_values(raw, sheet)):
        found.setdefault(facet, []).append(value)
    assert {k: sorted(v) for k, v in found.items()} == {
        "segment": ["Cliente externo", "Especialista", "Interno / Staff"],
        "priority": ["Alta", "Media", "Sin dato", "media"],
        "status": ["Cerrado", "Cerrado por IT", "Escalar a IT", "Escalar a IT y cerrado por IT", "Nuevo", "Sin dato"],
        "manager": ["Leo"]}


def test_single_figures(desk):
    assert rows(kpis.it_handoff(desk)) == [(2, 1)]
    assert rows(kpis.sla_close_strict(desk)) == [(1, 4, 25.0)]
    assert rows(kpis.effective_resolution(desk)) == [(6, 2, THIRD, False)]
    assert rows(kpis.priority_quality(desk)) == [(6, pytest.approx(100 / 6), True, pytest.approx(400 / 6))]
    assert rows(kpis.repeat_ticket_share(desk)) == [(6, 4, pytest.approx(400 / 6))]


def test_figures_per_export_file(desk):
    assert rows(kpis.kpis_by_export_month(desk), 1) == [
        ("june.csv", JUNE["exported_at"], 3, 1, THIRD, 2, 1, 1, 24.0, 24.0, pytest.approx(33.6), 1),
        ("may.csv", MAY["exported_at"], 3, 2, pytest.approx(200 / 3), 2, 1, 1, 36.0, 36.0, pytest.approx(45.6), 1)]


def test_label_distribution_and_category_tokens(raw, desk):
    assert rows(categories.distribution(desk, "priority").orderBy("rank")) == [
        ("priority", "Media", 3, 50.0, 1), ("priority", "Alta", 1, 16.7, 2), ("priority", "Sin dato", 1, 16.7, 3),
        ("priority", "media", 1, 16.7, 4)]
    assert rows(categories.explode_categories(raw).select("ticket_id", "position", "token"), 2) == [
        (1, 1, "Audio"), (1, 2, "Red"), (2, 1, "Audio"), (3, 1, "IT- Sin respuesta"), (5, 1, "Audio"), (5, 2, "")]
    assert rows(categories.top_categories(desk, k=3).orderBy("rank")) == [
        ("Audio", 3, 50.0, 1), ("", 1, 16.7, 2), ("IT- Sin respuesta", 1, 16.7, 3)]


def test_leaking_categories(desk):
    assert rows(categories.top_leak_categories(desk, k=4, min_tickets=1).orderBy("rank")) == [
        ("IT- Sin respuesta", 1, 1, 100.0, 1), ("Red", 1, 1, 100.0, 2), ("Sin dato", 2, 1, 50.0, 3), ("Audio", 3, 1, 33.0, 4)]
    assert rows(categories.category_leak_by_month(desk, min_tickets=2), 1) == [
        ("june.csv", "Sin dato", 2, 1, 50.0), ("may.csv", "Audio", 2, 1, 50.0)]


def test_repeat_contacts(desk):
    assert rows(recurrence.repeat_contacts(desk).orderBy("rank")) == [
        (1, "Ana Gil", "ana@mail.example", "Especialista", 2), (2, "Carla", None, "Cliente externo", 2)]
    assert rows(recurrence.recurrence_summary(desk)) == [(3, 2, "Ana Gil", "Especialista", 2)]
    assert rows(recurrence.recurrence_summary(desk.limit(0))) == [(0, 0, None, None, None)]
    assert rows(recurrence.pareto_top_contacts(desk, k=1)) == [(6, 2, THIRD)]
    assert rows(recurrence.pareto_top_contacts(desk)) == [(6, 5, pytest.approx(500 / 6))]


def test_sla_compliance_overall_by_file_and_by_owner(desk):
    assert rows(sla.sla_compliance(desk), 1) == [("close", 2, 1, 1, 4, 50.0, 2), ("first", 1, 2, 1, 4, 25.0, 2)]
    assert rows(sla.sla_compliance_by_month(desk), 2) == [
        ("june.csv", "close", 1, 1, 0, 2, 50.0, 1), ("june.csv", "first", 0, 1, 1, 2, 0.0, 1),
        ("may.csv", "close", 1, 0, 1, 2, 50.0, 1), ("may.csv", "first", 1, 1, 0, 2, 50.0, 1)]
    assert rows(workload.owner_sla(desk), 2) == [
        ("Luz", "close", 1, 1, 1, 3, THIRD, 2), ("Luz", "first", 1, 2, 0, 3, THIRD, 2),
        ("Sin dato", "close", 1, 0, 0, 1, 100.0, 0), ("Sin dato", "first", 0, 0, 1, 1, 0.0, 0)]


def test_specialists_and_external_clients(desk):
    assert rows(sla.specialist_kpis(desk)) == [(2, 1, 2, 50.0, 1.5, pytest.approx(1.9), False, None)]
    assert rows(sla.segment_close_times(desk), 2) == [
        ("Cliente externo", "median", 1.0), ("Cliente externo", "p90", pytest.approx(1.4)),
        ("Especialista", "median", 1.5), ("Especialista", "p90", pytest.approx(1.9))]
    assert rows(sla.segment_sla_crosstab(desk), 2) == [
        ("Cliente externo", "Sin dato", 2), ("Cliente externo", "Vencido", 1),
        ("Especialista", "A tiempo", 1), ("Especialista", "Vencido", 1)]


def test_informational_findings(desk):
    shown = ("rule_id", "level", "subject", "value", "value2", "numerator", "denominator")
    assert rows(findings.finding(desk, 4).select(*shown)) == [(4, "info", None, THIRD, None, 1, 3)]
    assert rows(findings.finding(desk, 9).select(*shown)) == [(9, "info", None, pytest.approx(500 / 6), None, 5, 6)]


def test_owner_workload_and_backlog_age(desk):
    assert rows(workload.owner_workload(desk), 1) == [
        ("Luz", 3, 1, THIRD, 0, 1.5, pytest.approx(1.9)), ("Sin dato", 3, 2, pytest.approx(200 / 3), 2, 0.5, 0.5)]
    assert rows(workload.open_backlog_age(desk), 1) == [
        ("june.csv", JUNE["exported_at"], "Sin dato", 1), ("may.csv", MAY["exported_at"], "1-3 d", 1)]


def test_first_response_times_by_creation_month(spark):
    made = tickets(spark, [{"created_at": c} for c in ("2026-05-01", "2026-05-02", "2026-05-03", "soon")])
    first = F.when(F.col("ticket_id") == 1, 0.0).when(F.col("ticket_id") == 2, 7_200_000.0).when(
        F.col("ticket_id") == 4, 3_600_000.0)
    timed = made.withColumns({"first_response_ms": first, "close_ms": F.lit(None).cast("double")})
    assert rows(workload.first_response_stats(derive_tickets(timed, duration_mode="ms")), 1) == [
        ("2026-05", 3, 2, 1.0, 1.0, pytest.approx(1.8)), ("Sin dato", 1, 1, 1.0, 1.0, 1.0)]


def test_telemetry_by_month_and_rankings(spark):
    names = "report_month specialist kind manager sessions incident_sessions incident_rate conn_loss".split()
    sheet = telemetry.load_telemetry(spark.createDataFrame([
        ("2026-04", "Ana", "Especialista", "Leo", "40", "10", "0.25", "5"),
        ("2026-05", "Ana", "Especialista", "Leo", "20", "5", "0.3", "7"),
        ("2026-05", "Bea", "Supervisor", "Mia", "19", "19", "1.0", "50"),
        ("2026-05", "Caro", "Especialista", None, "30", "x", "n/a", "5"),
        ("2026-05", None, "Especialista", "Leo", "99", "99", "1.0", "99")], ", ".join(f"{n} string" for n in names)))
    assert rows(telemetry.telemetry_monthly_kpis(sheet), 1) == [
        ("2026-04", 1, 40, 10, 25.0), ("2026-05", 2, 69, 24, pytest.approx(2400 / 69))]
    assert rows(telemetry.top_incidence_specialists(sheet).orderBy("rank")) == [
        (1, "2026-05", "Ana", "Leo", 20.0, 0.3, 30.0), (2, "2026-04", "Ana", "Leo", 40.0, 0.25, 25.0),
        (3, "2026-05", "Caro", None, 30.0, None, None)]
    assert rows(telemetry.top_metric_specialists(sheet, "conn_loss").orderBy("rank")) == [
        (1, "2026-05", "Ana", "Leo", 20.0, 7.0), (2, "2026-04", "Ana", "Leo", 40.0, 5.0),
        (3, "2026-05", "Caro", None, 30.0, 5.0)]


def test_checks_by_month(spark):
    names = "report_month specialist check_state initial_result followup_result".split()
    log = spark.createDataFrame([
        ("2026-04", "Ana", "Realizada", "Malo ", "Bueno ahora"), ("2026-04", "Bea", "pendiente", "malo", "malo"),
        ("2026-05", "Caro", "realizada", "bueno", None), ("2026-05", None, "Realizada", "malo", "bueno")],
        ", ".join(f"{n} string" for n in names))
    assert rows(checks.check_effectiveness_by_month(log), 1) == [("2026-04", 2, 1, 2, 1, 50.0), ("2026-05", 1, 0, 0, 0, 0.0)]


@pytest.fixture(scope="module")
def board(spark):
    """Catalogues, associations and two ticket pages of a made-up CRM board."""
    fields = ["subject", "content", "hs_pipeline", "hs_pipeline_stage", "hs_ticket_priority", "hs_ticket_category",
              "hs_resolution", "createdate", "closed_date", "hs_lastmodifieddate", "hs_time_to_first_response",
              "hs_time_to_close", "source_type", "hubspot_owner_id"]
    props = ", ".join(f"{f}: string" for f in fields)
    ticket = lambda id_, **given: (id_, tuple(({"hs_pipeline": "9"} | given).get(f) for f in fields))
    now = dt.datetime(2026, 1, 3)
    frame = spark.createDataFrame
    return {
        "pages": frame([
            (1, now, [ticket("t1", subject="Old", hs_pipeline_stage="s1", hs_lastmodifieddate="2026-01-01T00:00:00Z",
                             hs_time_to_close="3600000")]),
            (2, now, [ticket("t1", subject="New", hs_pipeline_stage="s2", hs_lastmodifieddate="2026-01-02T00:00:00Z",
                             hs_time_to_close="7200000", hs_resolution="Sin respuesta", hubspot_owner_id="7",
                             closed_date="2026-01-02T00:00:00Z"),
                      ticket("t2", hs_pipeline_stage="gone", hs_time_to_close="12d", hubspot_owner_id="8"),
                      ticket("t3", hs_pipeline="other")])],
            f"page_no int, fetched_at timestamp_ntz, results array<struct<id: string, properties: struct<{props}>>>"),
        "stages": frame([("9", [("s1", "Nuevo", 0), ("s2", "Cerrado", 1), (None, "Lost", 2)]), ("8", [("s2", "Otro", 0)])],
                        "pipeline_id string, stages array<struct<id: string, label: string, display_order: bigint>>"),
        "owners": frame([("7", "Luz", "Paz", None), ("5", None, " ", "eva@mail.example"), ("6", None, None, None)],
                        "id string, first_name string, last_name string, email string"),
        "batches": frame([(2, [("t1", [])]), (1, [("t1", [4]), ("t1", [5, 4]), ("t2", None)])],
                         "batch_no int, r array<struct<id: string, to: array<bigint>>>").selectExpr(
            "batch_no", "transform(r, x -> struct(struct(x.id as id) as `from`, "
            "transform(x.to, y -> struct(y as toObjectId)) as `to`)) as results"),
        "contacts": frame([("5", ("Ana", None, "ana@mail.example")), ("4", (None, None, ""))],
                          "id string, properties struct<firstname: string, lastname: string, email: string>"),
    }


def test_crm_catalogues(board):
    assert rows(crm.stage_dim(board["stages"]), 2) == [("8", "s2", "Otro", 0), ("9", "s1", "Nuevo", 0), ("9", "s2", "Cerrado", 1)]
    assert rows(crm.owner_dim(board["owners"]), 1) == [("5", "eva@mail.example"), ("6", "6"), ("7", "Luz Paz")]
    assert rows(crm.contact_dim(board["contacts"]), 1) == [("4", "Sin nombre"), ("5", "Ana (ana@mail.example)")]
    assert rows(crm.first_contact(board["batches"])) == [("t1", 5)]


def test_crm_ticket_table_and_its_headline(board):
    table = crm.ticket_sync(*board.values(), pipeline="9")
    assert rows(table.select("ticket_id", "subject", "contact", "status", "owner", "resolution", "close_ms"), 1) == [
        ("t1", "New", "Ana (ana@mail.example)", "Cerrado", "Luz Paz", "Sin respuesta", 7_200_000.0),
        ("t2", None, "", "gone", "", None, None)]
    assert rows(kpis.headline_kpis(derive_tickets(table, duration_mode="ms"))) == [
        (2, 1, 50.0, 1, 1, 0, 2.0, 2.0, 2.0, 0)]
    with pytest.raises(ValueError, match="no tickets"):
        crm.ticket_sync(*board.values(), pipeline="none")
