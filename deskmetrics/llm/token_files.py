"""Token ids in Arrow files of equal-length sequences.

Each shard is an Arrow file whose batches hold two fixed-size-list columns,
``ids`` (16 bits each where the vocabulary allows) and ``mask`` (false where the
last sequence is padded).  Their values are one flat buffer, so sequence k of a memory-mapped file is a slice, without
copying.  A second small file lists the shard's documents.  Shards follow
each other in ascending document id.

Every attempt of a task writes files of its own name; the manifest names
those that count, so lost or repeated tasks do no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.llm.encoders import bpe_encoder, highest_id

SEQUENCE = 2048
BATCH_SEQUENCES = 128


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, as an executor can open it."""
    parsed = urlparse(uri)
    return (fs.LocalFileSystem(), parsed.path) if parsed.scheme in ("", "file") else fs.FileSystem.from_uri(uri)


class _ShardWriter:
    def __init__(self, out_dir: str, length: int, wide: bool):
        self.store, folder = open_store(out_dir)
        self.path, self.length = f"{folder}/{uuid.uuid4().hex}", length
        self.dtype = np.uint32 if wide else np.uint16
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(self.dtype), length), "mask": pa.list_(pa.bool_(), length)})
        self.sink = self.store.open_output_stream(f"{self.path}.arrow")
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.size = self.total = 0
        self.docs: list[tuple] = []

    def add(self, key, ids: np.ndarray) -> None:
        self.docs.append((key, self.total, len(ids)))
        self.waiting.append(ids)
        self.size += len(ids)
        self.total += len(ids)
        if self.size >= self.length * BATCH_SEQUENCES:
            self._write(self.size // self.length * self.length)

    def _write(self, n: int, pad: int = 0) -> None:
        flat = np.concatenate(self.waiting)
        self.waiting, self.size = [flat[n:]], self.size - n
        ids = np.concatenate([flat[:n], np.zeros(pad, np.uint32)]).astype(self.dtype)
        mask = np.arange(len(ids)) < n
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self, key_type: pa.DataType) -> None:
        if self.size:
            self._write(self.size, -self.size % self.length)
        self.file.close()
        self.sink.close()
        names = ("id", "start", "n_tokens")
        table = pa.table(dict(zip(names, [pa.array(x, t) for x, t in
                                          zip(zip(*self.docs), (key_type, pa.int64(), pa.int64()))])))
        with self.store.open_output_stream(f"{self.path}.docs") as sink, pa.ipc.new_file(sink, table.schema) as file:
            file.write_table(table)


def write_token_files(docs: DataFrame, tokenizer_path: str, out_dir: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", length: int = SEQUENCE) -> str:
    """Write every whole text's ids, each followed by ``end_id``, in ascending
    id order; returns the path of the manifest, a Parquet table of shards.

    ``out_dir`` must be a folder all executors reach.  A null text counts as
    empty; a null id sorts first; an empty table gives an empty manifest.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = bpe_encoder(tokenizer_path), None
        for batch in batches:
            if not batch.num_rows:
                continue
            if shard is None:
                open_store(out_dir)[0].create_dir(open_store(out_dir)[1], recursive=True)
                shard = _ShardWriter(out_dir, length, max(highest_id(tokenizer_path), end_id) > 0xFFFF)
            for key, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                shard.add(key, np.append(ids, np.uint32(end_id)))
            key_type = batch.column(0).type
        if shard is not None:
            shard.close(key_type)
            yield pa.RecordBatch.from_pydict({
                "path": [shard.path], "part": pa.array([part()], pa.int32()), "n_docs": [len(shard.docs)],
                "n_tokens": [shard.total]})

    def part() -> int:
        from pyspark import TaskContext
        return TaskContext.get().partitionId()

    ordered = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    manifest = f"{out_dir}/manifest"
    ordered.mapInArrow(run, "path string, part int, n_docs long, n_tokens long").write.parquet(manifest)
    return manifest


def read_token_files(spark: SparkSession, manifest: str, id_type: str = "long") -> DataFrame:
    """Documents as the files hold them: id, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids``, as little-endian 32-bit integers."""
    scheme = urlparse(manifest).scheme
    root = manifest[: manifest.rindex("/")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(root)
        for row in (r for b in batches for r in b.to_pylist()):
            path = f"{folder}/{row['path'].rsplit('/', 1)[1]}"
            with store.open_input_file(f"{path}.docs") as f:
                table = pa.ipc.open_file(f).read_all()
            opened = pa.memory_map(f"{path}.arrow") if scheme in ("", "file") else store.open_input_file(f"{path}.arrow")
            with opened as f:
                file = pa.ipc.open_file(f)
                yield from _documents(file, table, row["before"])

    shards = spark.read.parquet(manifest)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    spread = placed.repartition(max(1, spark.sparkContext.defaultParallelism), "path")
    return spread.mapInArrow(run, f"id {id_type}, start long, n_tokens long, ids binary")


def _documents(file: pa.ipc.RecordBatchFileReader, docs: pa.Table, before: int) -> Iterator[pa.RecordBatch]:
    """Slices of the flat id buffers, a thousand documents at a time."""
    number, first, last, flat = -1, 0, 0, np.zeros(0, np.uint32)
    for part in docs.to_batches(max_chunksize=1000):
        out = []
        for start, n in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
            found = []
            while n:
                while start >= last:
                    number += 1
                    flat = file.get_batch(number).column(0).flatten().to_numpy()
                    first, last = last, last + len(flat)
                piece = flat[start - first:start - first + n]
                found.append(piece.astype("<u4").tobytes())
                start, n = start + len(piece), n - len(piece)
            out.append(b"".join(found))
        starts = pa.array(np.asarray(part.column(1)) + before)
        yield pa.RecordBatch.from_arrays([part.column(0), starts, part.column(2), pa.array(out, pa.binary())],
                                         ["id", "start", "n_tokens", "ids"])
