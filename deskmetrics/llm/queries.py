"""Corpus queries over a folder of Parquet tables: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm.encoders import default_tokenizer
from deskmetrics.llm.exact_dedup import exact_duplicates
from deskmetrics.llm.mixing import mix_sources
from deskmetrics.llm.ngram_join import ngram_groups
from deskmetrics.llm.packing import cut_documents, pack_pieces
from deskmetrics.llm.quality import score_quality, train
from deskmetrics.llm.repeated_spans import remove_repeats
from deskmetrics.llm.secrets import BASE_PATTERNS, find_secrets
from deskmetrics.llm.source_terms import source_divergence
from deskmetrics.llm.token_counts import count_tokens
from deskmetrics.llm.token_files import read_token_files, write_token_files
from deskmetrics.llm.vector_search import top_inner_products
from deskmetrics.session import job_dir
from deskmetrics.sources.tables import read_table

END_ID = 2
SEQUENCE_TOKENS = 1024


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return ngram_groups(read_table(spark, data_dir, "documents"), n=4, threshold=85)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical text, and which one stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    manifest = write_token_files(read_table(spark, data_dir, "documents"), default_tokenizer("word_bpe_49k.json"),
                                 job_dir(spark, "token-files"), END_ID)
    return read_token_files(spark, manifest).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 4096 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer("piece_bpe_32k.model"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of one and a half corpora takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document from a model fitted on the labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train(docs, read_table(spark, data_dir, "labels")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best neighbours of every twentieth vector among all others."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    pieces = cut_documents(read_table(spark, data_dir, "documents"), default_tokenizer("byte_bpe_50k.json"), END_ID,
                           SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts per pattern, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [k[0] for k in BASE_PATTERNS]
    base = F.filter("spans", lambda s: s["kind_no"] < len(kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: lambda span: span["kind"] == kind
    return found.select(
        "doc_id", *[count(of_kind(k)).alias(f"n_{k}") for k in kinds],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that stand earlier in the corpus."""
    return remove_repeats(read_table(spark, data_dir, "documents"), 100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_divergence(read_table(spark, data_dir, "documents"))
