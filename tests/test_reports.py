"""Report operators on small tables built here, including empty input and
both sides of every finding threshold.

Contacts, names and e-mail addresses here are made up for the tests.
"""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import tickets
from deskmetrics.operators import categories, findings, kpis, recurrence, sla
from deskmetrics.operators.enrich import derive_tickets
from deskmetrics.operators.stats import approx_quantiles, exact_quantiles, global_rank


def hms(hours: float) -> str:
    s = int(round(hours * 3600))
    return f"{s // 3600}:{s % 3600 // 60:02d}:{s % 60:02d}"


def test_exact_quantiles_without_keys_distributed(spark):
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 4, 10)] + [(None,)], "v double")
    r = exact_quantiles(df, "v", [0.5, 0.9], ["m", "p"], where=F.col("v") > 0).first()
    assert (r.n, r.m, r.p) == (4, pytest.approx(3.0), pytest.approx(8.2))


def test_close_time_statistics_example(spark):
    rows = [{"close_hms": hms(h)} for h in (0, 1, 2, 4, 10)] + [{"close_hms": None}]
    r = kpis.close_time_stats(derive_tickets(tickets(spark, rows))).first()
    assert r.n_valid == 4
    assert r.mean_hours == pytest.approx(4.25)
    assert r.median_hours == pytest.approx(3.0)
    assert r.p90_hours == pytest.approx(8.2)


def test_headline_on_empty_input(spark):
    r = kpis.headline_kpis(derive_tickets(tickets(spark, []))).collect()
    assert len(r) == 1
    assert (r[0].total, r[0].unanswered, r[0].unanswered_pct, r[0].open, r[0].repeat_contacts) == (0, 0, 0.0, 0, 0)
    assert r[0].median_close_hours is None and r[0].mean_close_hours is None


def test_open_plus_closed_is_total(spark):
    rows = [{"closed_at": "2026-01-01" if i % 3 else None, "contact": f"c{i % 4}"} for i in range(20)]
    r = kpis.headline_kpis(derive_tickets(tickets(spark, rows))).first()
    assert r.open + r.closed == r.total == 20
    assert r.repeat_contacts == 4


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_exact_quantiles_match_percentile(spark, parts):
    rnd = random.Random(parts)
    # a hot value holds a third of the rows
    data = [(rnd.choice("abc"), float(rnd.randint(0, 50)) if rnd.random() > 0.33 else 7.0) for _ in range(600)]
    data += [("c", None)] * 5
    df = spark.createDataFrame(data, "g string, v double").repartition(parts)
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    found = exact_quantiles(df, "v", probs, names, by=["g"])
    got = {r.g: [r[n] for n in names] for r in found.collect()}
    want = {r.g: list(r.p) for r in df.groupBy("g").agg(F.percentile("v", probs).alias("p")).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g])


def test_approx_quantiles_rank_error(spark):
    values = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    r = approx_quantiles(df, "v", [0.5, 0.9], ["m", "p"], accuracy=10000).first()
    s = sorted(values)
    for q, v in ((0.5, r.m), (0.9, r.p)):
        below = sum(1 for x in s if x < v) / len(s)
        upto = sum(1 for x in s if x <= v) / len(s)
        assert upto >= q - 0.01 and below <= q + 0.01


@pytest.mark.parametrize("parts", [1, 5])
def test_global_rank_matches_row_number(spark, parts):
    rnd = random.Random(11)
    rows = [(f"n{rnd.randint(0, 40)}", rnd.choice([None, "x", "y"]), rnd.randint(1, 5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "name string, mail string, n int").distinct().repartition(parts)
    order = [F.col("n").desc(), F.col("name").asc_nulls_last(), F.col("mail").asc_nulls_last()]
    got = sorted((tuple(r) for r in global_rank(df, order).collect()), key=repr)
    want = sorted((tuple(r) for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()),
                  key=repr)
    assert got == want


def test_ranking_ranks_are_one_to_n(spark):
    rows = [{"contact": f"P{i % 7} (p{i % 7}@mail.example)", "resolution": "Sin respuesta"} for i in range(40)]
    rows += [{"contact": None, "resolution": "Sin respuesta"}] * 3
    ranked = recurrence.recurrence_ranking(derive_tickets(tickets(spark, rows)))
    ranks = sorted(r["rank"] for r in ranked.collect())
    assert ranks == list(range(1, 9))
    top = recurrence.top_unanswered_contacts(derive_tickets(tickets(spark, rows))).collect()
    assert [r["rank"] for r in top] == list(range(1, 9))


def test_category_distribution_example(spark):
    df = derive_tickets(tickets(spark, [{"category": "A; B"}, {"category": "A"}, {"category": None}]))
    got = sorted((r.token, r.tokens, r.pct, r["rank"]) for r in categories.category_distribution(df).collect())
    assert got == [("A", 2, 66.7, 1), ("B", 1, 33.3, 2)]


def test_leak_rate_rounds_half_to_even_and_drops_small(spark):
    rows = [{"category": "Big", "resolution": "Sin respuesta" if i == 0 else "Duplicado"} for i in range(8)]
    rows += [{"category": "Small"}] * 4
    got = [tuple(r) for r in categories.category_leak_rate(derive_tickets(tickets(spark, rows))).collect()]
    assert got == [("Big", 8, 1, 12.0, 1)]


def test_histogram_counts_sum_to_valid_rows(spark):
    rows = [{"close_hms": hms(h)} for h in (1, 5, 24, 48, 100, 240, 0)]
    out = sla.close_days_histogram(derive_tickets(tickets(spark, rows))).collect()
    assert sum(r.tickets for r in out) == 6
    assert max(r.bin for r in out) == 24 and min(r.bin for r in out) == 1


def test_histogram_single_value(spark):
    out = sla.close_days_histogram(derive_tickets(tickets(spark, [{"close_hms": "2:00:00"}] * 3))).collect()
    assert [(r.bin, r.tickets) for r in out] == [(1, 3)]


def unanswered_share(spark, unanswered, total):
    rows = [{"resolution": "Sin respuesta" if i < unanswered else "Resuelto exitoso",
             "closed_at": "2026-01-01"} for i in range(total)]
    return findings.finding(derive_tickets(tickets(spark, rows)), 1).first()


@pytest.mark.parametrize("unanswered,total,level", [(25, 100, "ok"), (26, 100, "alerta"),
                                                    (40, 100, "alerta"), (41, 100, "critico")])
def test_unanswered_thresholds(spark, unanswered, total, level):
    assert unanswered_share(spark, unanswered, total).level == level


@pytest.mark.parametrize("resolved,level", [(40, "ok"), (39, "alerta")])
def test_resolution_threshold(spark, resolved, level):
    rows = [{"resolution": "Resuelto exitoso" if i < resolved else "Duplicado"} for i in range(100)]
    assert findings.finding(derive_tickets(tickets(spark, rows)), 6).first().level == level


@pytest.mark.parametrize("open_count,level", [(4, "info"), (5, "alerta"), (0, None)])
def test_backlog_threshold(spark, open_count, level):
    rows = [{"closed_at": None if i < open_count else "2026-01-01"} for i in range(10)]
    got = findings.finding(derive_tickets(tickets(spark, rows)), 8).collect()
    assert (got[0].level if got else None) == level


@pytest.mark.parametrize("days,level", [(5.0, "ok"), (5.5, "alerta")])
def test_p90_threshold(spark, days, level):
    rows = [{"close_hms": hms(days * 24)}] * 3
    r = findings.finding(derive_tickets(tickets(spark, rows)), 7).first()
    assert r.level == level and r.value == pytest.approx(days)


@pytest.mark.parametrize("nulls,medium,fires", [(10, 0, False), (11, 0, True), (0, 70, False), (0, 71, True)])
def test_priority_thresholds(spark, nulls, medium, fires):
    rows = [{"priority": None if i < nulls else ("Media" if i < nulls + medium else "Alta")} for i in range(100)]
    assert (findings.finding(derive_tickets(tickets(spark, rows)), 5).count() == 1) == fires


@pytest.mark.parametrize("n,level", [(2, "info"), (3, "alerta")])
def test_repeater_threshold(spark, n, level):
    rows = [{"contact": "Ana (ana@mail.example)", "resolution": "Sin respuesta"}] * n
    r = findings.finding(derive_tickets(tickets(spark, rows)), 3).first()
    assert (r.level, r.subject, r.numerator) == (level, "Ana", n)


@pytest.mark.parametrize("leak,level", [(7, "alerta"), (8, "critico")])
def test_worst_category_threshold(spark, leak, level):
    rows = [{"category": "Audio", "resolution": "Sin respuesta" if i < leak else "Duplicado"} for i in range(10)]
    rows += [{"category": "IT- Sin respuesta"}] * 10
    r = findings.finding(derive_tickets(tickets(spark, rows)), 2).first()
    assert (r.subject, r.level) == ("Audio", level)


def test_findings_on_empty_input(spark):
    out = findings.findings(derive_tickets(tickets(spark, []))).collect()
    assert [(r.position, r.rule_id, r.level) for r in out] == [(1, 0, "info")]
    s = findings.findings_summary(derive_tickets(tickets(spark, []))).first()
    assert (s.critical, s.alerts, s.total) == (0, 0, 1)


def test_findings_are_ordered_by_level_then_rule(spark):
    rows = [{"resolution": "Sin respuesta", "contact": "A", "priority": None}] * 6
    out = findings.findings(derive_tickets(tickets(spark, rows))).collect()
    order = {"critico": 0, "alerta": 1, "ok": 2, "info": 3}
    keys = [(order[r.level], r.rule_id) for r in out]
    assert keys == sorted(keys)
    assert [r.position for r in out] == list(range(1, len(out) + 1))


def test_segment_counts_sum_to_unanswered(spark):
    rows = [{"contact": c, "resolution": "Sin respuesta"} for c in
            ["(E) A (a@staff.example)", "B (b@staff.example)", "C", None, "(E) D"]]
    r = kpis.unanswered_by_segment(derive_tickets(tickets(spark, rows))).first()
    assert r.specialist + r.staff + r.external == r.unanswered == 5
    assert (r.specialist, r.staff, r.external) == (2, 1, 2)


def test_checkpoint_folder_is_read_from_the_session(spark):
    from deskmetrics.session import require_checkpoint_dir
    assert require_checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()
