"""Token counts without token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.encoders import piece_counter
from deskmetrics.llm.text_batches import map_texts


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every whole text under a sentencepiece BPE model.

    Adjacent symbols merge by rank from a heap over a linked list; the count
    is symbols less merges.  No begin or end tokens.  A null text counts as
    empty, with 0 bytes and 0 tokens.  ``over_limit`` marks texts of more than
    ``limit`` tokens.  One row per input row.
    """
    def make():
        count = piece_counter(model_path)
        return lambda texts: ((len(t.encode()), n) for t, n in zip(texts, count(texts)))

    counted = map_texts(docs, {id_col: F.col(id_col)}, F.col(text_col), make, "n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
