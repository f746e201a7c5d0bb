"""Telemetry and check-log operators on tables built here.

Names and figures here are made up for the tests.
"""

import pytest

from deskmetrics.operators import checks, telemetry

CHECK_SCHEMA = ("report_month string, specialist string, kind string, manager string, sessions string, "
                "incident_sessions string, incident_rate string, checked_on string, check_state string, "
                "initial_result string, action string, followed_up_on string, followup_result string")


def check_rows():
    """Made-up check log with 9 improved, 4 bad without follow-up, 12 good,
    2 stable, 5 not checked and 4 legend rows."""
    rows = []
    def add(state, first, after, name="Ana"):
        rows.append(("2026-05", name, "Especialista", "M", "26.0", "3", "0.1", "2026-05-02", state, first,
                     None, "2026-05-20" if after else None, after))
    for i in range(9):
        add("Realizada", "Malo", "Bueno " if i == 0 else "Bueno")
    for _ in range(4):
        add("Realizada", "Malo", None)
    for _ in range(12):
        add("Realizada", "Bueno", None)
    for _ in range(2):
        add("Realizada", "Estable", None)
    for _ in range(5):
        add(None, None, None)
    for text in ("Leyenda:", "Malo = falla", "Bueno = estable", "Estable = sin cambios"):
        rows.append(("2026-05", text, None, None, None, None, None, None, None, None, None, None, None))
    rows.append(("2026-05", None, "x", None, None, None, None, None, None, None, None, None, None))
    return rows


def test_check_effectiveness_counts(spark):
    typed = checks.load_checks(spark.createDataFrame(check_rows(), CHECK_SCHEMA))
    r = checks.check_effectiveness(typed).first()
    assert (r.rows, r.done, r.bad, r.improved) == (36, 27, 13, 9)
    assert r.improved_pct == pytest.approx(69.2307692)


def test_no_realizada_counts_as_done(spark):
    rows = [("2026-05", "Ana", None, None, None, None, None, None, "No Realizada", None, None, None, None)]
    r = checks.check_effectiveness(checks.load_checks(spark.createDataFrame(rows, CHECK_SCHEMA))).first()
    assert (r.done, r.bad, r.improved_pct) == (1, 0, 0.0)


TEL_SCHEMA = ", ".join(f"{c} string" for c in telemetry.TELEMETRY_COLUMNS)


def test_telemetry_typing_and_headline(spark):
    rows = [("2026-05", "Ana", "Especialista", "M1", "26.0", "13", "13", "0.5", "-", "–", "x", "3.0", None, "2"),
            ("2026-05", "Bo", "Staff", None, "s/d", "1", None, "junk", "1", "1", "1", "1", "1", "1"),
            ("2026-05", None, None, None, None, None, None, None, None, None, None, None, None, None)]
    typed = telemetry.load_telemetry(spark.createDataFrame(rows, TEL_SCHEMA))
    got = typed.collect()
    assert len(got) == 2
    assert (got[0].sessions, got[0].conn_loss, got[0].call_errors, got[0].audio_video, got[0].reloads) == \
        (26.0, 0.0, 0.0, 0.0, 3.0)
    assert got[1].sessions is None and got[1].incident_rate is None
    k = telemetry.telemetry_kpis(typed).first()
    assert (k.specialists, k.sessions, k.incident_sessions) == (1, 26, 14)
    assert k.incident_pct == pytest.approx(100 * 14 / 26)
    assert telemetry.telemetry_filter(typed, 20).count() == 1
    assert telemetry.telemetry_filter(typed, 20, manager="M2").count() == 0


def test_incident_tiers(spark):
    rows = [("2026-05", "Ana", "Especialista", "M", "30", "1", "1", "0.1", "50", "0.5", "10", "5", "34.5", "0")]
    out = {r.metric: r for r in telemetry.incidents_by_type(
        telemetry.load_telemetry(spark.createDataFrame(rows, TEL_SCHEMA))).collect()}
    assert out["conn_loss"].tier == "Crítico" and out["conn_loss"].rank == 1
    assert out["network"].events == 34 and out["call_errors"].events == 0
    assert out["audio_video"].tier == "Alto" and out["reloads"].tier == "Medio"
    assert out["js_errors"].tier == "Bajo"


def test_absent_columns(spark):
    raw = spark.createDataFrame([("Ana", "30", "2")], "specialist string, sessions string, network string")
    typed = telemetry.load_telemetry(raw)
    assert "kind" not in typed.columns and typed.first().incident_rate is None
    k = telemetry.telemetry_kpis(typed).first()
    assert (k.specialists, k.sessions) == (1, 30)
    assert [(r.metric, r.events, r.pct) for r in telemetry.incidents_by_type(typed).collect()] == \
        [("network", 2, 100.0)]
    assert telemetry.incidents_by_type(typed.drop("network")).count() == 0
    chk = checks.load_checks(spark.createDataFrame([("Ana",)], "specialist string"))
    r = checks.check_effectiveness(chk).first()
    assert (r.rows, r.done, r.bad, r.improved, r.improved_pct) == (1, 0, 0, 0, 0.0)
