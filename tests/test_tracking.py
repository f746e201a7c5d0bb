"""Hand-worked cases of the reports that follow tickets through time and across inputs."""

import datetime as dt
import glob
import io
import itertools
import os
import zipfile

from builders import tickets
from conftest import data_dir
from deskmetrics.operators import audit, export, history, identities, profile, sla, timing
from deskmetrics.plans import dashboards
from deskmetrics.sources import csv_files, workbooks
from pyspark.sql import functions as F


def rows(df, *names):
    return sorted((tuple(r) for r in df.select(*names).collect()), key=repr)


def test_one_person_over_a_chain_of_texts(spark):
    df = tickets(spark, [
        {"contact": "Bea (a@mail.example)"}, {"contact": "Ana (a@mail.example)", "contact_ids": " 7 "},
        {"contact": "Zoe", "contact_ids": "7"}, {"contact": "Zoe", "contact_ids": "8;9"},
        {"contact": "Bea"}, {"contact": "Eva", "contact_ids": "8;9"}, {"contact": None, "contact_ids": "7"},
        {"contact": "Zoe", "contact_ids": "7", "ticket_id": 1}])
    got = {r[0]: tuple(r)[1:] for r in identities.contact_identities(df).collect()}
    one = ("Ana (a@mail.example)", 3)
    assert got == {"Bea (a@mail.example)": (*one, 1, 4), "Ana (a@mail.example)": (*one, 1, 4), "Zoe": (*one, 3, 4),
                   "Bea": ("Bea", 1, 1, 1), "Eva": ("Eva", 1, 1, 1)}


def monthly(spark, specs):
    return tickets(spark, [{"ticket_id": t, "export_file": f"e{m}", "exported_at": dt.datetime(2026, m, 1), "status": s, "closed_at": c}
                           for t, m, s, c in specs])


def test_history_is_the_same_for_any_order_of_exports(spark, scratch):
    exports = monthly(spark, [(1, 1, "a", None), (1, 2, "b", None), (1, 3, "a", None), (1, 5, "a", None),
                              (2, 1, "x", None), (2, 1, "x", None), (2, 4, "x", None), (3, 4, None, None)])
    day = lambda m: dt.datetime(2026, m, 1)
    want = [(1, 1, day(1), day(2), 1, [], "a"), (1, 2, day(2), day(3), 1, ["status"], "b"), (1, 3, day(3), None, 2, ["status"], "a"),
            (2, 1, day(1), None, 2, [], "x"), (3, 1, day(4), None, 1, [], None)]
    columns = ("ticket_id", "version", "valid_from", "valid_to", "exports", "changed", "status")
    for n, order in enumerate([(5, 4, 3, 2, 1), (1, 3, 5, 2, 4)]):
        for month in (*order, order[0]):
            kept = history.extend_history(spark, exports, f"{scratch}/{n}", only=[f"e{month}"])
        assert rows(kept, *columns) == want
    assert rows(history.extend_history(spark, exports, f"{scratch}/whole"), *columns) == want


def test_backlog_keeps_tickets_that_an_export_lacks(spark):
    closed = "2026-01-15 10:00:00"
    got = history.backlog_flow(monthly(spark, [
        (1, 1, "", None), (2, 1, "", closed), (3, 1, "", None), (3, 1, "", None),
        (2, 2, "", None), (4, 2, "", closed), (1, 3, "", closed), (5, 3, "", None), (2, 3, "", "n/d")]))
    assert [tuple(r)[2:] for r in got.orderBy("exported_at").collect()] == [
        (0, 2, 1, 0, 0, 2), (2, 0, 1, 0, 1, 3), (3, 1, 0, 1, 0, 3)]


def test_follow_ups(spark):
    case = lambda created, closed, contact="Ana", resolution=" Hecho ": {
        "created_at": created and f"2026-01-{created}", "closed_at": closed and f"2026-01-{closed}", "contact": contact,
        "resolution": resolution}
    df = tickets(spark, [
        case("01 08:00:00", "02 08:00:00"),            # followed after 24 hours
        case("03 08:00:00", "03 09:00:00"),            # followed after 11 days
        case("14 09:00:00", None),
        case("20 00:00:00", "14 08:00:00", resolution=None),   # created after its own closing: the one before follows
        case("14 08:00:00", None, "Bo"), case("01 00:00:00", "14 08:00:00", "Bo"),   # created at that moment
        case("14 08:00:01", None, None)])
    got = {r[0]: tuple(r)[1:] for r in timing.recontact_after_close(df).collect()}
    assert got == {"Hecho": (3, 1, 100 / 3, 24.0), "Sin dato": (1, 1, 100.0, 1.0)}


def test_follow_ups_of_one_busy_contact_are_spread(spark):
    start = dt.datetime(2026, 1, 1)
    df = tickets(spark, [{"contact": "Ana", "created_at": str(start + dt.timedelta(hours=i)),
                          "closed_at": str(start + dt.timedelta(hours=i, minutes=30)), "resolution": "x"} for i in range(500)])
    assert [tuple(r) for r in timing.recontact_after_close(df).collect()] == [("x", 500, 499, 99.8, 0.5)]


def test_spikes_count_days_without_tickets(spark):
    on = lambda day, n, category: [{"created_at": f"2026-01-{day:02d}", "category": category}] * n
    df = tickets(spark, [*on(1, 1, "Otro"), *on(2, 2, "Audio;audio; "), *on(29, 3, "AUDIO"), *on(30, 1, "Audio"), *on(31, 1, "Red")])
    got = {(r.day.day, r.category): (r.tickets, r.baseline, r.spread, r.score) for r in timing.incident_spikes(df).collect()}
    spread = (4 / 28 - (2 / 28) ** 2) ** 0.5
    assert got[29, "audio"][:2] == (3, 2 / 28) and abs(got[29, "audio"][2] - spread) < 1e-12
    assert got[30, "audio"][1] == 5 / 28 and got[31, "red"] == (1, 0.0, 0.0, None)
    assert set(got) == {(29, "audio"), (30, "audio"), (31, "red")}


def test_affected_rows_and_repeats(spark):
    bad = {"ticket_id": 1, "contact": None, "closed_at": "", "close_hms": "-1:00:00", "created_at": "2026-01-02"}
    df = tickets(spark, [bad, bad, bad, {"ticket_id": 2, "contact": "Ana", "created_at": "2026-01-02", "closed_at": "2026-01-01"},
                         {"ticket_id": 3, "contact": "Ana", "close_hms": "n/d", "created_at": "n/d"},
                         {"ticket_id": 4, "contact": "Ana", "export_file": "f2.csv"}])
    affected = audit.affected_rows(df)
    own = ["contact_missing", "closed_unreadable", "duration_negative"]
    assert rows(affected.where("ticket_id = 1"), "problems", "rows") == [([*own, "repeated_row"], 2), (own, 1)]
    counts = {(r.export_file, r.problem): (r.rows, r.affected) for r in audit.problem_counts(df, affected).collect()}
    assert len(counts) == 14 and counts["f2.csv", "repeated_row"] == (1, 0)
    assert [counts["f1.csv", p][1] for p in ("contact_missing", "created_unreadable", "closed_unreadable", "duration_unreadable",
                                             "duration_negative", "closed_before_created", "repeated_row")] == [3, 1, 3, 1, 3, 1, 2]


def test_specialists_match_whatever_the_spelling(spark):
    df = tickets(spark, [{"contact": "(E) José  Núñez (j@staff.example)", "resolution": "Sin respuesta"}, {"contact": "(E) JOSE NUÑEZ"},
                         {"contact": "Jose Nunez"}, {"contact": "(E) Eva"}, {"contact": "(E) (e@staff.example)"}])
    telemetry = spark.createDataFrame([(" jose nunez", "10.0", "4"), ("JOSÉ NÚÑEZ", "-", "1"), ("Leo", "5", None), ("", "9", "9"),
                                       (None, "9", "9")], "specialist string, sessions string, incident_sessions string")
    checks = spark.createDataFrame([("eva", "Malo ", "Bueno, estable"), ("Éva", "malo", None), ("Nobody", "Malo", "Bueno")],
                                   "specialist string, initial_result string, followup_result string")
    assert rows(profile.specialist_profile(df, telemetry, checks), "*") == [
        ("eva", 1, 0, 0.0, 0.0, 0.0, 2, 1), ("jose nunez", 2, 1, 10.0, 5.0, 50.0, 0, 0), ("leo", 0, 0, 5.0, 0.0, 0.0, 0, 0)]


def test_downloads_are_described_as_they_read_back(spark, scratch):
    odd = ['say "hi", twice\r\nand\n\x07 ', "", None, " é🙂"]   # made-up cells with quotes, breaks and a control character
    table = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "n int, note string")
    got = export.write_downloads({"odd": table, "none": table.limit(0)}, scratch)
    assert rows(got, "*") == [
        ("none", 1, "n", 0, 0, None), ("none", 2, "note", 0, 0, 0),
        ("odd", 1, "n", 4, 4, None), ("odd", 2, "note", 4, 2, len(odd[0]) + len(odd[3]))]


def test_histogram_edges_belong_to_the_upper_bin(spark):
    hours = [8 + 16 * i for i in range(25)]
    df = spark.createDataFrame([(float(h),) for h in hours], "close_hours double")
    found = {r.bin: r for r in sla.close_days_histogram(df).collect()}
    assert {b: r.tickets for b, r in found.items()} == {**dict.fromkeys(range(1, 24), 1), 24: 2}
    assert all(any(r.lower <= h / 24 < r.upper for h in hours) for r in found.values())


def test_workbook_times_and_damage():
    cell = lambda days: workbooks.serial_to_text("closed_at", workbooks.NumberCell(days))
    assert cell("45992.3333333333") == "2025-12-01 08:00:00" and cell("45992") == "2025-12-01 00:00:00"
    # made up for the test: a workbook whose sheet is damaged in the middle of its compressed data
    path = glob.glob(os.path.join(data_dir("sf0.001"), "workbook_files.parquet"))[0]
    import pyarrow.parquet as pq
    books = [r for r in pq.read_table(path).to_pylist() if r["folder"] == "tickets"]
    kind, hurt = csv_files.KINDS["tickets"], 0
    for book in books:
        try:
            entry = max(zipfile.ZipFile(io.BytesIO(book["content"])).infolist(), key=lambda e: e.compress_size)
        except zipfile.BadZipFile:
            continue
        content = bytearray(book["content"])
        middle = entry.header_offset + 60 + entry.compress_size // 2
        content[middle:middle + 20] = bytes(20)
        got = list(itertools.islice(workbooks.parse_workbook("b.xlsx", bytes(content), kind), 2))
        assert [r["rejected"] for r in got] == ["not a readable workbook"]
        hurt += 1
    assert hurt


def test_latin_text_after_a_long_valid_start():
    content = b"a" * (1 << 20) + "é".encode("latin-1")
    assert csv_files.open_text(content).read()[-1] == "é"
    split = b"a" * ((1 << 20) - 1) + "é\r\n".encode()
    assert csv_files.open_text(b"\xef\xbb\xbf" + split).read()[-3:] == "é\r\n"


def test_health_report_files_by_announced_month(spark, scratch):
    d = data_dir("sf0.01")
    dashboards.platform_health_report(spark, d, out_dir=f"{scratch}/out")
    files = spark.read.parquet(f"{d}/export_files.parquet").where("folder = 'telemetry'").select("file_name", "modified_at")
    told = spark.read.parquet(f"{d}/file_deliveries.parquet")
    months = files.join(told, "file_name", "left").select(F.coalesce("report_month", F.date_format("modified_at", "yyyy-MM")))
    got = {r[0] for r in spark.read.parquet(f"{scratch}/out/telemetry").select("report_month").distinct().collect()}
    assert got and got <= {r[0] for r in months.collect()}
