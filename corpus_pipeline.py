"""From raw documents to token files: each stage keeps, drops or rewrites what the one before kept.

``run(spark, folder)`` applies the stages to the table ``documents`` in ``folder``. Each result is
written as Parquet in the session's checkpoint folder and read again as the next stage's input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitalstats.llm import decontamination, language_id, mixing, near_duplicates, token_files
from vitalstats.llm.jobs import SOURCE_WEIGHTS
from vitalstats.session import checkpoint_root
from vitalstats.sources.tables import read_table

#: A document is dropped if less than this share of its letters is in its main language.
MIN_LANGUAGE_SHARE = 0.5


def in_one_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: no letters, an unknown script, or none that prevails."""
    found = language_id.identify(docs, language_id.train(docs))
    rejected = found.where((found.lang_pred == language_id.UNKNOWN) | (found.score < MIN_LANGUAGE_SHARE))
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    return decontamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blocks of text from all sources, in the proportions of their weights."""
    return mixing.mixed_blocks(docs, SOURCE_WEIGHTS)


def as_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files, and list the blocks of text in them."""
    return token_files.token_table(docs)


STAGES = [
    ("language", in_one_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mixing", mixed),
    ("token files", as_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns what the last one does."""
    docs = read_table(spark, folder, "documents")
    work = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
