"""Token counts of whole texts, for budgeting a training corpus and finding documents beyond a context length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.bpe import encoder, vocabulary_on_workers
from furrow.llm.words import text_bytes


def count_tokens(spark: SparkSession, docs: DataFrame, vocabulary: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: its id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    Pre-tokens that are proven to be whole tokens are counted directly; only the others are merged.  A null text
    counts as empty: no bytes, no tokens.  Other columns are left out, repeated rows are each counted, a null id
    stays null.  A special token's string inside a text is read as that token, as the tokenizer does by default.
    """
    name = vocabulary_on_workers(spark, vocabulary)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(text_bytes(batch.column(1))[1])
            tokens = [n for _, n in encoder(name).chunks(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(np.concatenate(tokens) if tokens else [], pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return (rows.mapInArrow(counts, "id long, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
