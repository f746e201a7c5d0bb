"""Landing dropped files, exports and the current-state ticket table.

All file contents here are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import tickets
from conftest import data_dir
from deskmetrics.operators import export
from deskmetrics.sources import csv_files

FILES_SCHEMA = "file_name string, folder string, modified_at timestamp_ntz, content binary"


def files_table(spark, files):
    rows = [(name, folder, dt.datetime(2026, 6, 1), content) for name, folder, content in files]
    return spark.createDataFrame(rows, FILES_SCHEMA)


TICKET_CSV = ('﻿Ticket ID,Nombre del ticket,Associated Contact,Descripción del ticket,Prioridad,'
              'Resolución,Categoría,  CATEGORÍA ,Extra\r\n'
              '1,Falla,"Ana (ana@mail.example)","linea uno\r\nlinea dos, con coma y ""comillas""",N/A,'
              'Sin respuesta,A,B,x\r\n'
              '2,,  Bo  ,#N/A,Media,NA,,C,y\r\n'
              '\r\n'
              '3,Otra,None,null,Alta,nan,D,,z\r\n').encode("utf-8")
LATIN1_CSV = "id del ticket,contacto asociado,prioridad\n7,José,Baja\n".encode("latin-1")
REJECTED_CSV = b"Ticket ID,Prioridad\n9,Alta\n"


def test_ticket_files(spark, scratch):
    files = files_table(spark, [("t/a.csv", "tickets", TICKET_CSV), ("t/b.csv", "tickets", LATIN1_CSV),
                                ("t/c.csv", "tickets", REJECTED_CSV), ("x/d.csv", "checks", REJECTED_CSV)])
    rows, rejected = csv_files.ingest(files, "tickets", os.path.join(scratch, "out"))
    got = {r.ticket_id: r for r in rows.collect()}
    assert sorted(got) == ["1", "2", "3", "7"]
    one = got["1"]
    assert one.description == 'linea uno\r\nlinea dos, con coma y "comillas"'
    assert one.priority is None and one.resolution == "Sin respuesta"
    assert one.category == "B"          # the later of two headers that normalise alike wins
    assert one.status is None           # absent column
    assert got["2"].contact == "  Bo  " and got["2"].description is None and got["2"].resolution is None
    assert got["2"].subject is None     # empty cell
    assert got["3"].contact is None and got["3"].description is None
    assert got["7"].contact == "José" and got["7"].priority == "Baja"
    assert [(r.file_name, r.reason) for r in rejected.collect()] == [("t/c.csv", "no contact and no resolution column")]


def test_only_rejected_files(spark, scratch):
    files = files_table(spark, [("t/c.csv", "tickets", REJECTED_CSV)])
    rows, rejected = csv_files.ingest(files, "tickets", os.path.join(scratch, "out"))
    assert rows.count() == 0 and rejected.count() == 1


def test_telemetry_and_check_files(spark, scratch):
    tel = ("Especialista,Tipo,Total Citas,% Inc.,Conn. loss\n"
           "Ana,Especialista,26.0,0.5,-\n,,,,\n,Staff,3,,\nBo , ,4,x,2\n").encode("utf-8")
    chk = ("﻿ Especialista ,Resultado inicial,Resultado seguimiento\n"
           "Ana,Malo,Bueno \nLeyenda:,,\n,Malo,\n").encode("utf-8")
    bad = b"Nombre,Tipo\nAna,x\n"
    files = files_table(spark, [("a.csv", "telemetry", tel), ("b.csv", "telemetry", bad),
                                ("c.csv", "checks", chk)])
    t_rows, t_rej = csv_files.ingest(files, "telemetry", os.path.join(scratch, "t"))
    assert sorted((r.specialist, r.sessions, r.conn_loss, r.kind) for r in t_rows.collect()) == \
        [("Ana", "26.0", "-", "Especialista"), ("Bo ", "4", "2", " ")]
    assert [r.file_name for r in t_rej.collect()] == ["b.csv"]
    c_rows, _ = csv_files.ingest(files, "checks", os.path.join(scratch, "c"))
    assert sorted((r.specialist, r.initial_result, r.followup_result) for r in c_rows.collect()) == \
        [("Ana", "Malo", "Bueno "), ("Leyenda:", None, None)]


def test_csv_export_round_trip(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("odd"), "ticket_export.parquet"))
    path = os.path.join(scratch, "csv")
    export.write_csv(src, path)
    back = export.read_csv(spark, path, src.columns)
    want = export.as_text(src).select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                        for c in src.columns])
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    raw = open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")), "rb").read()
    assert not raw.startswith(b"\xef\xbb\xbf")


def test_export_sanitize_matches_python(spark):
    long_text = "é" * 31999 + "\x01ab"
    rows = [{"description": "a\x00b\tc\r\nd\x0be\x1f😀", "subject": long_text, "contact": None}]
    out = export.export_sanitize(tickets(spark, rows)).first()
    clean = lambda s: "".join(ch for ch in s if not (ord(ch) < 32 and ch not in "\t\n\r"))
    assert out.description == clean(rows[0]["description"]) == "ab\tc\r\nde😀"
    assert out.subject == clean(long_text[:32000]) and len(out.subject) == 31999
    assert out.contact is None


def export_rows(spark, specs):
    rows = [{"ticket_id": t, "export_file": f, "exported_at": dt.datetime(2026, m, 1), "status": s}
            for t, f, m, s in specs]
    return tickets(spark, rows)


def test_loaders_route_by_extension_and_rename_headers(spark, scratch):
    from deskmetrics.sources import loaders
    files = files_table(spark, [("t/a.csv", "tickets", TICKET_CSV), ("t/bad.xlsx", "tickets", b"not a zip")])
    rows, rejected = loaders.load_files(files, "tickets", os.path.join(scratch, "out"))
    assert rows.count() == 3
    assert [(r.file_name, r.reason) for r in rejected.collect()] == [("t/bad.xlsx", "not a readable workbook")]
    df = spark.createDataFrame([("1", "A", "x", "B")], "`Ticket ID` string, `Categoría` string, Otra string, "
                                                      "`  CATEGORÍA ` string")
    renamed = loaders.canonical_columns(df)
    assert renamed.columns == ["ticket_id", "Otra", "category"] and renamed.first().category == "B"
    loaders.check_ticket_columns(renamed.withColumnRenamed("Otra", "contact"))
    import pytest
    with pytest.raises(ValueError):
        loaders.check_ticket_columns(renamed)


def test_explorer_modes(spark):
    from deskmetrics.operators import views
    df = tickets(spark, [{"subject": "Audio (a.b)"}, {"subject": "audio axb"}, {"description": None}])
    assert views.explorer_search(df, "a.b").count() == 2
    assert views.explorer_search(df, " A.B ", literal=True).count() == 1
    assert views.explorer_search(df, "   ").count() == 3
    assert views.explorer_columns(df, ["segment", "ticket_id"]).columns == ["segment", "ticket_id"]


def test_very_long_cells(spark, scratch):
    long_text = "x" * 300_000
    content = f'Ticket ID,Resolución,Descripción del ticket\n1,Duplicado,"{long_text}"\n'.encode("utf-8")
    rows, _ = csv_files.ingest(files_table(spark, [("t/long.csv", "tickets", content)]), "tickets",
                               os.path.join(scratch, "out"))
    assert [len(r.description) for r in rows.collect()] == [300_000]


def test_workbook_without_cell_references(spark, scratch):
    import io
    import zipfile
    from deskmetrics.sources import workbooks
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet = (f'<worksheet xmlns="{main}"><sheetData>'
             '<row><c t="inlineStr"><is><t>Ticket ID</t></is></c><c t="inlineStr"><is><t>Resolución</t></is></c>'
             '<c t="inlineStr"><is><t>Fecha de cierre</t></is></c></row>'
             '<row><c><v>7</v></c><c t="inlineStr"><is><t> Duplicado </t></is></c><c><v>46023.5</v></c></row>'
             '</sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      '<sheet name="Hoja1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    files = files_table(spark, [("t/book.xlsx", "tickets", buf.getvalue())])
    rows, rejected = workbooks.land_workbooks(files, "tickets", os.path.join(scratch, "wb"))
    assert [(r.ticket_id, r.resolution, r.closed_at) for r in rows.collect()] == \
        [("7", " Duplicado ", "2026-01-01 12:00:00")]
    assert rejected.count() == 0
