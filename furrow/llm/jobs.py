"""Named jobs over a folder of ``<table>.parquet`` inputs; each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import (alignment, html_text, language, mixing, neighbours, packing, quality, repeats, search, secrets, text_links,
                        token_counts, vector_links)
from furrow.session import stored
from furrow.sources.tables import Tables


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, by default the byte-level BPE one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """All sources in equal parts, in as many rows as the documents have."""
    return mixing.mix_sources(Tables(spark, root).documents)


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens: where each piece lies."""
    return packing.pack(spark, stored(packing.pieces_of(spark, Tables(spark, root).documents, vocabulary_path())))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts, checksums and places."""
    return secrets.secret_report(Tables(spark, root).documents)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document."""
    return token_counts.count_tokens(spark, Tables(spark, root).documents, vocabulary_path())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = Tables(spark, root).embeddings
    return neighbours.nearest(rows, rows.where("vec_id % 100 = 0"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return vector_links.link_vectors(Tables(spark, root).embeddings)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the other third is held out."""
    docs = Tables(spark, root).documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language.train(docs.where(~F.col("held_out")))
    return language.predict(docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "text"), model).drop("text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(Tables(spark, root).pages)


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all documents, on five-word shingles."""
    return text_links.link_texts(Tables(spark, root).documents)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages of 13 and more words that an earlier document holds, as checksums."""
    return repeats.cut_repeats(Tables(spark, root).documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under two tokenizers, aligned, with how usual its token pairs are in the corpus."""
    aligned = alignment.align(spark, Tables(spark, root).documents, vocabulary_path(), vocabulary_path("piece_bpe_32k.model"))
    return alignment.alignment_report(aligned)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones; the other third is held out."""
    tables = Tables(spark, root)
    docs = tables.documents.select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"), "text")
    return quality.score(docs, quality.train(docs.where(~F.col("held_out")), tables.labels)).drop("text")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents closest to each benchmark item, to see what the corpus gives away of it."""
    tables = Tables(spark, root)
    return search.search(tables.documents, tables.benchmark)
