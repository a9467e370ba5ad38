"""Prepare a training corpus: from the stored documents to token ids on disk.

Toxic documents go first, then all but one of each group of near copies, then documents
that contain benchmark items. What is left is mixed to target weights and written as ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.llm.decontamination import drop_leaks
from dealscope.llm.id_store import TOKENIZER_FILE, store_and_read_back
from dealscope.llm.mixing import mix_sources
from dealscope.llm.near_duplicates import drop_near_duplicates
from dealscope.llm.tables import DOCUMENT_COLUMNS, read_table, tokenizer_path
from dealscope.llm.toxicity import drop_toxic
from dealscope.session import new_run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs).select(*DOCUMENT_COLUMNS)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return store_and_read_back(docs, tokenizer_path(TOKENIZER_FILE))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored and read
    back, so a lost executor never costs more than the stage it was working on."""
    path = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
