"""From raw documents to token ids: clean, drop near-duplicates and benchmark text, hide personal data, encode.

``run(spark, folder)`` reads ``folder/documents.parquet`` and applies the
stages in order. Each stage gets all documents that its predecessor kept, from
the Parquet files that it wrote to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.llm import byte_bpe, decontaminate, personal_data, quality_rules, simhash
from brickyard.llm.texts import read_table, tokenizer_file
from brickyard.runtime import ship_package
from brickyard.sources.storage import written


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove noisy lines, and documents that consist of them, that are tiny or that repeat themselves."""
    ship_package(spark)
    return quality_rules.keep_clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    ship_package(spark)
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole short item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exchange personal data and secrets for surrogates of the same form."""
    return personal_data.hide_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the bytes they decode to."""
    ship_package(spark)
    return byte_bpe.encode_texts(docs, ["doc_id"], tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", hide_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
