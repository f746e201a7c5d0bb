"""Per-row rules on edge rows.

Contacts, names and e-mail addresses here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from builders import tickets
from deskmetrics.functions import (clean_name, contact_segment, extract_email, hms_to_hours,
                                   parse_timestamp, rnd, strip, to_metric, to_number)
from deskmetrics.operators.enrich import derive_tickets, with_flags


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_contact_parts(spark):
    contacts = ["(E) Ada Uno (ADA@staff.example)", "Bo Dos (bo@staff.example)", "(e) Cy Tres",
                "Di (a@mail.example);Ed (b@staff.example)", "Fa (@)", None, "  (E)  Gu (g@x.example) "]
    df = spark.createDataFrame([(c,) for c in contacts], "contact string")
    email = extract_email("contact")
    rows = df.select(clean_name("contact"), email, contact_segment("contact", email)).collect()
    assert [tuple(r) for r in rows] == [
        ("Ada Uno", "ada@staff.example", "Especialista"),
        ("Bo Dos", "bo@staff.example", "Interno / Staff"),
        ("(e) Cy Tres", None, "Cliente externo"),
        ("Di ;Ed", "a@mail.example", "Cliente externo"),
        ("Fa", None, "Cliente externo"),
        (None, None, "Cliente externo"),
        ("Gu", "g@x.example", "Especialista"),
    ]


def test_hms_to_hours(spark):
    got = one_col(spark, ["50:30:00", "00:00:00", "1:90:00", "-1:30:00", " 2:00:00\t",
                          "12:30", "1.5:00:00", "a:b:c", None, "1: 30:00", "n/d"], hms_to_hours)
    assert got == [50.5, 0.0, 2.5, -0.5, 2.0, None, None, None, None, None, None]


def test_parse_timestamp(spark):
    got = one_col(spark, ["2026-05-01T10:00:00-05:00", "x", "2026-05-01 10:00:00", "2026-05-01T10:00:00.250Z",
                          "08/11/2025 22:42", "31/02/2026 10:00", "0000-00-00", "2026-05-01", "",
                          "  2026-05-01 10:00:00 ", "10:00:00", None, "2026-05-01T23:30:00+02:00"],
                  parse_timestamp)
    assert got == [dt.datetime(2026, 5, 1, 15, 0), None, dt.datetime(2026, 5, 1, 10, 0),
                   dt.datetime(2026, 5, 1, 10, 0, 0, 250000), dt.datetime(2025, 11, 8, 22, 42), None, None,
                   dt.datetime(2026, 5, 1), None, dt.datetime(2026, 5, 1, 10, 0), None, None,
                   dt.datetime(2026, 5, 1, 21, 30)]


def test_numbers(spark):
    assert one_col(spark, ["-", "–", "x", "3.0", None, "26", " 7 "], to_metric) == \
        [0.0, 0.0, 0.0, 3.0, 0.0, 26.0, 7.0]
    assert one_col(spark, ["x", "26.0", "NaN", None, "12d", "5F", "inf", "-Infinity", " 1e3 ", "-.5"], to_number) == \
        [None, 26.0, None, None, None, None, None, None, 1000.0, -0.5]


def test_strip_unicode_space(spark):
    assert one_col(spark, ["　 a b\t ", None], strip) == ["a b", None]


def test_half_even_rounding(spark):
    assert one_col(spark, [12.5, 13.5, 0.125], lambda c: rnd(c, 0), "double") == [12.0, 14.0, 0.0]


def test_flags(spark):
    df = tickets(spark, [
        {"resolution": " SIN RESPUESTA ", "status": "Escalar a IT", "closed_at": "2026-01-01 10:00:00"},
        {"resolution": "Sin respuesta aún", "category": "IT- Sin respuesta", "status": "Cerrado por IT"},
        {"resolution": None, "category": None, "status": None, "closed_at": "n/d"},
    ])
    rows = with_flags(df).select("unanswered_resolution", "unanswered_category", "unanswered",
                                 "escalated_it", "it_involved", "is_closed").collect()
    assert [tuple(r) for r in rows] == [
        (True, False, True, True, True, True),
        (False, True, True, False, True, False),
        (False, False, False, False, False, False),
    ]


def test_derivations_keep_row_count(spark):
    df = tickets(spark, [{"contact": "A (a@b.c)"}] * 3 + [{}])
    assert derive_tickets(df).count() == 4


def test_duration_source_is_chosen_for_the_whole_table(spark):
    from deskmetrics.operators.enrich import with_close_hours
    df = spark.createDataFrame([("02:00:00", "3600000"), ("02:00:00", None)], "close_hms string, close_ms string")
    assert [r.close_hours for r in with_close_hours(df, "auto").collect()] == [1.0, None]
    assert [r.close_hours for r in with_close_hours(df, "hms").collect()] == [2.0, 2.0]
    no_ms = spark.createDataFrame([("02:00:00", None)], "close_hms string, close_ms string")
    assert [r.close_hours for r in with_close_hours(no_ms, "auto").collect()] == [2.0]


def test_enriched_table_columns(spark):
    from deskmetrics.operators.enrich import enrich_tickets
    df = tickets(spark, [{"contact": "(E) Ana (ana@staff.example)", "closed_at": "2026-01-01",
                          "close_hms": "1:00:00", "status": "Cerrado por IT"}])
    out = enrich_tickets(df)
    added = [c for c in out.columns if c not in df.columns]
    assert added == ["contact_name", "email", "segment", "close_hours", "first_response_hours",
                     "unanswered_resolution", "unanswered_category", "unanswered", "escalated_it",
                     "it_involved", "is_closed", "is_internal", "is_specialist", "created_ts", "closed_ts"]
    r = out.first()
    assert (r.is_specialist, r.is_internal, r.it_involved, r.is_closed, r.close_hours) == (True, False, True, True, 1.0)
