"""Tables that leave the team, and the comparison of exports with the live board."""

import re

import pytest
from builders import tickets
from deskmetrics.operators.reconcile import COMPARED, source_reconciliation
from deskmetrics.operators.sharing import SHARED_COLUMNS, shareable_tickets, without_personal_data

# Names, addresses and numbers are made up for the test.
TEXTS = [
    ("write to ana@mail.example, or <b@@c>; not @x or y@ z", None, "write to [email], or <[email]>; not @x or y@ z"),
    ("call 55-12.34 5678 or 1234567, 12  345678, id12345678x", None, "call [phone] or 1234567, 12  345678, id[phone]x"),
    ("ANA Díaz, Ana, Anabel, Ana2 and email", "Ana; Ana Díaz ;;email", "[name], [name], Anabel, Ana2 and [name]"),
    ("email x@y.example for email", "email", "[name] [email] for [name]"),
    (r"a.b \E (c) axb", r"a.b; \E;(c)", "[name] [name] [name] axb"),
    ("Ana Bo Carla", "Ana Bo;Bo Carla", "Ana [name]"),
    ("", "Ana", ""), (None, "Ana", None), ("1" * 50_000 + " " + "x" * 50_000, "x", "[phone] " + "x" * 50_000),
]


@pytest.mark.parametrize("text, name, want", TEXTS)
def test_personal_data_goes(spark, text, name, want):
    df = spark.createDataFrame([(text, name)], "t string, n string")
    assert df.select(without_personal_data("t", "n")).first()[0] == want


def test_pseudonyms_follow_persons_and_secret(spark):
    df = tickets(spark, [{"contact": "(E) Ana (a@mail.example)", "subject": "ana here"}, {"contact": "A. (A@mail.example)"},
                         {"contact": "Bo"}, {"contact": None, "subject": "Bo"}, {"contact": "Bo"}])
    got = {r.ticket_id: r for r in shareable_tickets(df, "k").collect()}
    person = {i: r.person for i, r in got.items()}
    assert tuple(got[1].asDict()) == SHARED_COLUMNS and len(got) == 5
    assert person[1] == person[2] != person[3] == person[5] and person[4] is None
    assert (got[1].segment, got[1].subject, got[4].subject) == ("Especialista", "[name] here", "Bo")
    assert all(re.fullmatch("[0-9a-f]{64}", p) for p in person.values() if p)
    again, other = ({r.ticket_id: r.person for r in shareable_tickets(df, s).collect()} for s in ("k", "other"))
    assert again == person and other[1] != person[1]
    assert "topsecret" not in shareable_tickets(df, "topsecret")._jdf.queryExecution().toString()


def test_differing_fields_between_sources(spark):
    schema = "ticket_id string, " + ", ".join(f"{c} string" for c in COMPARED)
    day = "2026-01-02 10:00:00"
    exported = spark.createDataFrame([
        ("1", " JOSÉ ", None, day, "n/d", "", "b; A;;a"), ("2", "x", "s", day, day, "r", "a"), ("3", *["x"] * 6), (None, *["x"] * 6)], schema)
    board = spark.createDataFrame([
        ("1", "josé", "", "2026-01-02T05:00:59-05:00", None, None, "a;B"), ("2", "y", "t", "2026-01-02 10:01:00", None, "q", None),
        ("4", *["x"] * 6), (None, *["x"] * 6)], schema)
    got = {r[0]: tuple(r)[1:] for r in source_reconciliation(exported, board).collect()}
    assert got == {"1": ("both", []), "2": ("both", list(COMPARED)), "3": ("export", []), "4": ("crm", [])}
