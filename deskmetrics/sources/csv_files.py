"""Landing dropped CSV files (stored as bytes in a table) as canonical tables.

Each file is decoded and parsed inside one task with the standard ``csv``
module (quoted fields may hold commas, doubled quotes and line breaks, so a
file cannot be split by lines).  Files are spread over tasks by a hash
repartition on the file name, so many files parse in parallel; the output is
one row per data line with canonical column names, plus one row per rejected
file with the reason.
"""

from __future__ import annotations

import codecs
import csv
import io
import itertools
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from deskmetrics.config import NA_TOKENS

# Ticket export headers, normalised, and the canonical column each maps to.
TICKET_HEADER_ALIASES = {
    "ticket_id": ("ticket id", "id del ticket"),
    "subject": ("nombre del ticket",),
    "contact": ("associated contact", "contacto asociado"),
    "description": ("descripcion del ticket",),
    "priority": ("prioridad",),
    "status": ("estado del ticket",),
    "closed_at": ("fecha de cierre",),
    "sla_close": ("estado de ans de tiempo hasta cierre",),
    "close_hms": ("tiempo entre la creacion y el cierre (hh:mm:ss)",),
    "responded": ("respondido a tiempo o a destiempo",),
    "resolution": ("resolucion",),
    "category": ("categoria",),
    "sla_first": ("estado de ans de tiempo hasta primera respuesta",),
    "close_range": ("rangos de tiempo a cierre de ticket",),
    "contact_ids": ("associated contact ids",),
    "created_at": ("fecha de creacion",),
    "owner": ("propietario del ticket", "ticket owner"),
    "pipeline": ("pipeline",),
    "source": ("fuente", "source"),
}

# Telemetry report headers, exact, and their canonical names.
TELEMETRY_HEADERS = {
    "Especialista": "specialist", "Tipo": "kind", "Talent Manager": "manager",
    "Total Citas": "sessions", "Citas c/ Inc.": "incident_sessions",
    "Citas Sin Inc.": "clean_sessions", "% Inc.": "incident_rate", "Conn. loss": "conn_loss",
    "Err. Chime": "call_errors", "Audio/Video": "audio_video", "Reloads": "reloads",
    "Métricas red": "network", "Errores JS": "js_errors",
}

# Check log headers, exact after trimming, and their canonical names.
CHECK_HEADERS = {
    "Especialista": "specialist", "Tipo": "kind", "Talent Manager": "manager",
    "Total Citas": "sessions", "Citas c/ Inc.": "incident_sessions", "% Inc.": "incident_rate",
    "Fecha Prueba": "checked_on", "Estado Prueba": "check_state",
    "Resultado inicial": "initial_result", "Pendientes / Acción": "action",
    "Fecha Seguimiento": "followed_up_on", "Resultado seguimiento": "followup_result",
}


def normalise_header(text: str) -> str:
    """NFKD, non-ASCII dropped, white space collapsed, trimmed, lower-cased."""
    ascii_only = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"\s+", " ", ascii_only).strip().lower()


def text_encoding(content: bytes) -> str:
    """UTF-8 (a leading byte-order mark dropped), or Latin-1 where that fails."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    whole = memoryview(content)
    try:
        for at in range(0, len(content), 1 << 20):
            decoder.decode(whole[at:at + (1 << 20)])
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return "latin-1"
    return "utf-8-sig"


def open_text(content: bytes) -> io.TextIOWrapper:
    """A file's text as a stream, so that its bytes are the only full copy."""
    return io.TextIOWrapper(io.BytesIO(content), text_encoding(content), newline="")


@dataclass(frozen=True)
class FileKind:
    """How one folder's files are read: header matching, rejection and cleaning."""

    name: str
    columns: tuple[str, ...]
    match: Callable[[list[str]], dict[str, int]]
    reject: Callable[[dict[str, int]], str | None]
    na_tokens: tuple[str, ...]
    drop_row: Callable[[dict[str, str | None]], bool]


def _ticket_match(headers: list[str]) -> dict[str, int]:
    names = {normalise_header(h): i for i, h in enumerate(headers)}  # a later duplicate wins
    found = {canon: next((names[a] for a in aliases if a in names), None)
             for canon, aliases in TICKET_HEADER_ALIASES.items()}
    return {canon: i for canon, i in found.items() if i is not None}


def _exact_match(table: dict[str, str], trim: bool) -> Callable[[list[str]], dict[str, int]]:
    def match(headers: list[str]) -> dict[str, int]:
        found: dict[str, int] = {}
        for i, h in enumerate(headers):
            canon = table.get(h.strip() if trim else h)
            if canon is not None and canon not in found:
                found[canon] = i
        return found
    return match


def _ticket_reject(found: dict[str, int]) -> str | None:
    if "contact" not in found and "resolution" not in found:
        return "no contact and no resolution column"
    return None


def _specialist_reject(found: dict[str, int]) -> str | None:
    return None if "specialist" in found else "no specialist column"


TICKETS = FileKind(
    "tickets", tuple(TICKET_HEADER_ALIASES), _ticket_match, _ticket_reject, NA_TOKENS,
    lambda row: False)
TELEMETRY = FileKind(
    "telemetry", tuple(TELEMETRY_HEADERS.values()), _exact_match(TELEMETRY_HEADERS, trim=False),
    _specialist_reject, ("",),
    lambda row: row["specialist"] is None or all(v is None for v in row.values()))
CHECKS = FileKind(
    "checks", tuple(CHECK_HEADERS.values()), _exact_match(CHECK_HEADERS, trim=True),
    _specialist_reject, ("",), lambda row: row["specialist"] is None)
KINDS = {k.name: k for k in (TICKETS, TELEMETRY, CHECKS)}


def parsed_schema(kind: FileKind) -> StructType:
    fields = [StructField("file_name", StringType(), False), StructField("line_no", LongType(), True),
              StructField("rejected", StringType(), True)]
    return StructType(fields + [StructField(c, StringType(), True) for c in kind.columns])


def canonical_rows(file_name: str, header: list[str] | None, records, kind: FileKind,
                   convert=None) -> Iterator[dict]:
    """Data records under a header as canonical dicts, or one rejection record.

    ``convert(canonical_column, cell)`` may rewrite a cell first (workbook
    dates); empty records are skipped.
    """
    found = kind.match(header or [])
    reason = kind.reject(found) if header is not None else "empty file"
    if reason is not None:
        yield {"file_name": file_name, "line_no": None, "rejected": reason}
        return
    na = set(kind.na_tokens)
    for line_no, record in enumerate(records, start=1):
        if not record:
            continue
        row = {}
        for canon in kind.columns:
            i = found.get(canon)
            cell = record[i] if i is not None and i < len(record) else None
            if convert is not None and cell is not None:
                cell = convert(canon, cell)
            row[canon] = None if cell is None or cell in na else cell
        if kind.drop_row(row):
            continue
        row.update(file_name=file_name, line_no=line_no, rejected=None)
        yield row


def parse_file(file_name: str, content: bytes, kind: FileKind) -> Iterator[dict]:
    """Rows of one CSV file as canonical dicts, or one rejection record."""
    # a cell may be as long as the file itself (the module's default cap is 128 KiB)
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))
    reader = csv.reader(open_text(content))
    header = next(reader, None)
    yield from canonical_rows(file_name, header, reader, kind)


ROWS_PER_FRAME = 5000   # parsed rows a task holds before it passes them on


def parse_files(files: DataFrame, kind: FileKind, partitions: int | None = None,
                parser: Callable[[str, bytes, FileKind], Iterator[dict]] = parse_file) -> DataFrame:
    """Parse every file of ``files`` (columns ``file_name``, ``content``).

    Returns data rows (``rejected`` null) and rejection records (``rejected``
    holds the reason) in one DataFrame.
    """
    schema = parsed_schema(kind)
    names = [f.name for f in schema.fields]
    # Ship the parsing code with the task, so executors need not have the
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(sys.modules[parser.__module__])

    def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = (row for file_name, content in zip(batch["file_name"], batch["content"])
                    for row in parser(file_name, bytes(content), kind))
            while part := list(itertools.islice(rows, ROWS_PER_FRAME)):
                yield pd.DataFrame(part, columns=names, dtype=object).astype({"line_no": "Int64"})

    # Spread files over tasks by name; without an explicit count adaptive
    # execution sizes the partitions by the files' bytes.
    chosen = files.select("file_name", "content")
    spread = chosen.repartition(partitions, "file_name") if partitions else chosen.repartition("file_name")
    return spread.mapInPandas(parse_batches, schema)


def land_parsed(parsed: DataFrame, kind: FileKind, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed files under ``out_dir`` (which must not exist yet): the
    canonical table and the rejection list, both returned read back.  Files
    are parsed once, into a staging table both outputs are cut from."""
    spark = parsed.sparkSession
    staging = f"{out_dir}/_{kind.name}_parsed"
    table_path, rejected_path = f"{out_dir}/{kind.name}", f"{out_dir}/{kind.name}_rejected"
    parsed.write.parquet(staging)
    staged = spark.read.parquet(staging)
    staged.where(F.col("rejected").isNull()).select("file_name", *kind.columns).write.parquet(table_path)
    staged.where(F.col("rejected").isNotNull()).select(
        "file_name", F.col("rejected").alias("reason")).write.parquet(rejected_path)
    return spark.read.parquet(table_path), spark.read.parquet(rejected_path)


def ingest_folder(export_files: DataFrame, folder: str, kind: FileKind,
                  out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land the CSV files of one folder as a canonical table plus rejections."""
    files = export_files.where(F.col("folder") == folder)
    return land_parsed(parse_files(files, kind), kind, out_dir)


def ingest(export_files: DataFrame, kind_name: str, out_dir: str,
           folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Land the files of one kind (``tickets``, ``telemetry`` or ``checks``)."""
    kind = KINDS[kind_name]
    return ingest_folder(export_files, folder or kind.name, kind, out_dir)


def columns_of(kind_name: str) -> Sequence[str]:
    return ("file_name", *KINDS[kind_name].columns)
