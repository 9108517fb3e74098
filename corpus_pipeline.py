"""Preparing documents for training: language, near copies, benchmark passages, mix and shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerscope.llm import decontaminate, language, mixing, sharding, shingle_join
from tickerscope.llm.tables import read, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language, labelled with it."""
    return language.in_known_language(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.one_of_each_group(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontaminate.without_benchmark(docs, read(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return mixing.repeat_to_targets(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return sharding.curve_sharded(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", distinct_texts),
    ("decontamination", no_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written before the next reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name}")
    return docs
