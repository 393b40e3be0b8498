"""From raw documents to packed training sequences, one operator after another.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with the
columns of ``documents``; the last returns the packed pieces. Between stages the documents
are written as Parquet, so a stage that fails can start again from the one before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from twinlake.functions.runtime import shared_dir
from twinlake.llm import importance, packing, simhash, substring_dedup, toxicity
from twinlake.sources.catalog import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that importance resampling doesn't select."""
    return importance.good_documents(docs, folder)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.clean_documents(docs, folder)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that also occur elsewhere."""
    return substring_dedup.without_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("substring dedup", remove_repeats),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a catalog folder."""
    made = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{made}/{number}")
        docs = spark.read.parquet(f"{made}/{number}")
    return docs
