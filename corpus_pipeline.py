"""Prepare a corpus for training: from raw documents to encoded ones in the wanted mix of sources.

Each stage takes (spark, docs, base_dir) and returns what it keeps of ``docs``; all but the last
return the columns of the documents table. A stage's result is written before the next one starts,
so a failed run can go on from the last folder, and no stage repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwise.llm.bpe import encode_documents
from cellwise.llm.common import DOCUMENT_COLUMNS, read_documents, stage_table
from cellwise.llm.exact_dedup import drop_copies
from cellwise.llm.language_id import known_language_documents
from cellwise.llm.mixing import mixed_documents
from cellwise.llm.near_dedup import drop_near_copies


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the corpus's languages, or has no letters."""
    return known_language_documents(docs.select(*DOCUMENT_COLUMNS))


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs.select(*DOCUMENT_COLUMNS))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_copies(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source gives its share of the words."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text back."""
    encoded = encode_documents(docs.select(*DOCUMENT_COLUMNS), keep_text=True)
    return encoded.selectExpr("doc_id", "lang", "source", "n_tokens", "ids",
                              "decoded = coalesce(text, '') as round_trip")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``base_dir``."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, base_dir), name)
    return docs
