"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a table that is written
and read back as the next stage's ``docs``.  All but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm.encoders import default_tokenizer
from deskmetrics.llm.exact_dedup import drop_exact_duplicates
from deskmetrics.llm.mixing import repeat_to_mix
from deskmetrics.llm.ngram_join import drop_near_duplicates
from deskmetrics.llm.packing import cut_documents, pack_pieces
from deskmetrics.llm.quality import score_quality, train
from deskmetrics.llm.row_keys import free_name, with_row_keys
from deskmetrics.session import job_dir
from deskmetrics.sources.tables import read_table

END_ID = 2
SEQUENCE_TOKENS = 1024


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    A null text is scored as an empty one.  Without labels or documents there is
    nothing to learn from, and every document stays.
    """
    model = train(docs, read_table(spark, data_dir, "labels"))
    keyed, row = with_row_keys(docs, "doc_id")
    rejected = score_quality(keyed, model, id_col=row).where("predicted = 0").select(row)
    return keyed.join(rejected, row, "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with identical text; null counts as empty."""
    return drop_exact_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Texts without words are like no other and stay.
    """
    return drop_near_duplicates(docs, n=5, threshold=80)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources at their target weights; a document can appear twice.

    Documents without words add nothing to a mix, and those of an empty source go.
    """
    return repeat_to_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and place in sequences of 1024 tokens.

    Repeats of a document are packed as documents of their own.  A null or empty
    text is one end token; no documents give no pieces.
    """
    copy = free_name(docs, "copy")
    numbered = docs.withColumn(copy, F.monotonically_increasing_id())
    pieces = cut_documents(numbered, default_tokenizer("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS,
                           id_col=copy, keep=("doc_id",)).withColumnRenamed(copy, "copy")
    return pack_pieces(pieces, SEQUENCE_TOKENS, id_col="copy")


STAGES = [
    ("quality classifier", keep_good),
    ("exact duplicates", drop_copies),
    ("similar documents", drop_similar),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, written in a fresh folder of this run."""
    docs, out = read_table(spark, data_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
