"""Running a Python function over the texts of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS = 500                  # rows and bytes of text that are worked on at once
TEXT_BYTES = 1 << 20


def cut_rows(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Stretches (start, length) of rows whose texts stay within the limits; a
    longer text stands alone."""
    start = held = 0
    for at, size in enumerate(sizes):
        if at > start and (at - start == ROWS or held + size > TEXT_BYTES):
            yield start, at - start
            start, held = at, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes) - start


def map_texts(df: DataFrame, keys: dict[str, Column], text: Column, make: Callable[[], Callable],
              fields: str) -> DataFrame:
    """``keys`` and what a function yields for each row's text.

    ``make`` runs in the worker and returns a function from a list of texts to
    an iterable of tuples, one per text, with the values of ``fields``.  A
    null text counts as empty.
    """
    rows = df.select(*[c.alias(k) for k, c in keys.items()], F.coalesce(text, F.lit("")).alias("_text"))
    added = StructType.fromDDL(fields)
    schema = StructType([*[rows.schema[k] for k in keys], *added.fields])
    arrow = to_arrow_schema(schema)
    names = list(keys)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = make()
        for whole in batches:
            for at, length in cut_rows(pc.binary_length(whole.column(len(names))).to_pylist()):
                batch = whole.slice(at, length)
                made = list(zip(*call(batch.column(len(names)).to_pylist())))
                columns = [batch.column(i).cast(arrow.field(i).type) for i in range(len(names))]
                columns += [pa.array(v, arrow.field(len(names) + i).type) for i, v in enumerate(made)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)
    return rows.mapInArrow(run, schema)
