"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, and returns documents with the same columns; the last
returns where each piece of a document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import language, mixing, packing, secrets, text_links
from furrow.llm.jobs import vocabulary_path
from furrow.session import removed, stored
from furrow.sources.tables import Tables


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or of no known language; fill in missing language labels."""
    # The other columns stay apart from those that a prediction adds; the text, by far the largest, is passed on only once.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    kept = {c: F.col(c if c == "text" else f"row.{c}") for c in docs.columns} | {"lang": F.coalesce("row.lang", "lang_pred")}
    return language.predict(rows, language.train(docs)).where("known").select(*[c.alias(name) for name, c in kept.items()])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return text_links.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and linked credentials in the texts."""
    return secrets.mask_secrets(docs)


def equal_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that all sources have the same share, in random order."""
    return mixing.mix_sources(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 2048 tokens."""
    return packing.pack(spark, stored(packing.pieces_of(spark, docs, vocabulary_path())))


STAGES = [
    ("known language", known_language),
    ("one of each", one_of_each),
    ("without secrets", without_secrets),
    ("equal sources", equal_sources),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing the documents after each but the last."""
    docs = Tables(spark, sf_dir).documents
    for i, (_, stage) in enumerate(STAGES[:-1]):
        kept = stored(stage(spark, docs, sf_dir))
        if i:
            removed(docs)  # no later stage reads it
        docs = kept
    return STAGES[-1][1](spark, docs, sf_dir)
