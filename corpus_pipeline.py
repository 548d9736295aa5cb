"""Preparation of a training corpus: judge, de-duplicate, decontaminate, mix and shard documents.

Each stage's result is written to the shared folder before the next one reads it, so an
interrupted run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provender.llm.benchmark_leaks import drop_leaking
from provender.llm.mixing import mix_documents
from provender.llm.near_duplicates import drop_near_duplicates
from provender.llm.sharding import shard_documents
from provender.llm.text_quality import judge_quality
from provender.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too surprising."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return judge_quality(docs, labels).filter("accepted").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_leaking(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Use each source as often as its weight asks for."""
    return mix_documents(docs, weights=(5, 2, 1), share=1.5, most=2)


def deal_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` of eight shards with nearly equal bytes."""
    return shard_documents(docs, shards=8)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_by_weight),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents below ``root`` through all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
