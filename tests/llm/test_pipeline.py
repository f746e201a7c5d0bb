"""Stages from documents to packed sequences, on odd rows and columns with clashing names."""

import corpus_pipeline
from conftest import data_dir
from pyspark.sql import functions as F

NAMES = ("row_key", "times", "copy", "_row")


def test_stages_take_odd_rows_and_names(spark):
    path = data_dir("sf0.001")
    docs = spark.read.parquet(f"{path}/documents.parquet").where("doc_id < 120")
    none = docs.limit(3).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit(None).cast("string")})
    docs = docs.unionByName(none).withColumns({n: F.lit(i) for i, n in enumerate(NAMES)})
    labels = spark.read.parquet(f"{path}/labels.parquet").where("quality = 1").select("doc_id")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, path)
        assert docs.columns == before.columns, name
        assert docs.select(*NAMES).distinct().collect() == [tuple(range(len(NAMES)))]
        if name == "quality classifier":
            good = before.join(labels, "doc_id", "left_semi").count()
            assert docs.join(labels, "doc_id", "left_semi").count() >= 0.9 * good and docs.count() < before.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()


def test_stages_take_an_empty_table(spark):
    path = data_dir("sf0.001")
    docs = spark.read.parquet(f"{path}/documents.parquet").limit(0)
    assert [stage(spark, docs, path).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
