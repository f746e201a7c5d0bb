"""Property tests: per-row rules against plain-Python versions of the same
definitions, on random strings; and invariants of the ticket figures.

Contacts and e-mail addresses here are made up for the tests.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import tickets
from deskmetrics.functions import clean_name, contact_segment, extract_email, hms_to_hours
from deskmetrics.operators import kpis, recurrence
from deskmetrics.operators.enrich import derive_tickets

SPACE = " \t 　"
WS = "[" + re.escape(SPACE + "\n\r\x0b\x0c") + "]"


def py_strip(s):
    return re.sub(f"^{WS}+|{WS}+$", "", s)


def walk_brackets(s, needs_text):
    """The spans that start at a bracket and reach the next closing one with an
    @ between them; ``needs_text`` asks for text on both sides of some @."""
    spans, at = [], 0
    while (at := s.find("(", at)) >= 0:
        end = s.find(")", at)
        if end < 0:
            break
        inner = s[at + 1:end]
        if "@" in (inner[1:-1] if needs_text else inner):
            spans.append((at, end + 1))
            at = end + 1
        else:
            at += 1
    return spans


def py_email(s):
    spans = walk_brackets(s, needs_text=True)
    return py_strip(s[spans[0][0] + 1:spans[0][1] - 1]).lower() if spans else None


def py_name(s):
    for start, end in reversed(walk_brackets(s, needs_text=False)):
        s = s[:start] + s[end:]
    bare = py_strip(s)
    return py_strip(bare[3:]) if bare.startswith("(E)") else bare


def py_segment(s, email):
    if py_strip(s).startswith("(E)"):
        return "Especialista"
    if email is not None and "staff.example" in email:
        return "Interno / Staff"
    return "Cliente externo"


def py_hours(s):
    parts = py_strip(s).split(":")
    if len(parts) != 3 or not all(re.fullmatch(r"[+-]?[0-9]+", p) for p in parts):
        return None
    h, m, sec = (float(p) for p in parts)
    return h + m / 60 + sec / 3600


contacts = st.lists(st.text(alphabet="aE()@. é" + SPACE + "xs", max_size=25)
                    | st.sampled_from(["(E) Ana (ana@staff.example)", " (E)Bo (@)", "Cy (c@staff.example) (d@x)"]),
                    min_size=1, max_size=40)
durations = st.lists(st.text(alphabet="0123456789:+-. a" + SPACE, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(contacts)
def test_contact_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    email = extract_email("c")
    got = df.select(clean_name("c"), email, contact_segment("c", email)).collect()
    for v, r in zip(values, got):
        e = py_email(v)
        assert tuple(r) == (py_name(v), e, py_segment(v, e)), v


@SETTINGS
@given(durations)
def test_duration_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(hms_to_hours("c")).collect()]
    for v, g in zip(values, got):
        want = py_hours(v)
        assert (g is None and want is None) or abs(g - want) < 1e-9, v


rows = st.lists(st.fixed_dictionaries({
    "contact": st.sampled_from([None, "A (a@x.example)", "(E) B", "C (c@staff.example)", "A (a@x.example) "]),
    "resolution": st.sampled_from([None, "Sin respuesta", " sin respuesta ", "Resuelto exitoso"]),
    "category": st.sampled_from([None, "IT- Sin respuesta", "Audio; Video", "Soporte;"]),
    "closed_at": st.sampled_from([None, "2026-01-01 10:00:00", "n/d", "01/02/2026 10:00"]),
    "close_hms": st.sampled_from([None, "0:00:00", "1:30:00", "50:00:00", "-1:00:00"]),
}), max_size=30)


@SETTINGS
@given(rows, st.integers(min_value=1, max_value=4))
def test_figure_invariants(spark, data, parts):
    df = derive_tickets(tickets(spark, data).repartition(parts))
    head = kpis.headline_kpis(df).first()
    assert head.open + head.closed == head.total == len(data)
    seg = kpis.unanswered_by_segment(df).first()
    assert seg.specialist + seg.staff + seg.external == seg.unanswered == head.unanswered
    ranks = sorted(r["rank"] for r in recurrence.recurrence_ranking(df, unanswered_only=False).collect())
    assert ranks == list(range(1, len(ranks) + 1))
    assert sum(r.tickets for r in recurrence.recurrence_ranking(df, False).collect()) == len(data)
