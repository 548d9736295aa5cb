"""Jobs over the corpus tables below a root folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.llm.benchmark_leaks import benchmark_leaks
from provender.llm.lexical_search import search_texts
from provender.llm.license_notices import license_notices
from provender.llm.mixing import plan_mix
from provender.llm.near_duplicates import near_duplicates
from provender.llm.nearest_vectors import nearest_vectors
from provender.llm.repeated_lines import remove_repeated_lines
from provender.llm.repeated_passages import remove_repeated_passages
from provender.llm.sharding import shard_documents
from provender.llm.text_quality import judge_quality
from provender.llm.token_counts import add_token_counts
from provender.llm.toxicity import add_toxicity, held_out, learn_toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three documents in four."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    net = learn_toxicity(docs, labels.filter(~held_out()))
    return add_toxicity(docs.select("doc_id", "text"), net, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the text labelled good, and whether it passes."""
    docs = _table(spark, root, "documents").select("doc_id", "lang", "text")
    return judge_quality(docs, _table(spark, root, "labels"), keep=["doc_id", "lang"])


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words cut from each document as part of passages of 50 words that an earlier one holds."""
    return remove_repeated_passages(_table(spark, root, "documents"), width=50, digest=True) \
        .withColumnRenamed("kept", "kept_sha256")


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return shard_documents(docs, shards=8).select(
        "doc_id", "size", F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def find_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(_table(spark, root, "documents"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document, with sources weighted 5, 2, 1 in turn."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    return plan_mix(docs, weights=(5, 2, 1), share=1.5, most=2).selectExpr(
        "row.doc_id", "size", "source_size", "target", "size * size(shards) as taken", "shards")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents repeat, up to a tenth of edits."""
    return benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % alike."""
    return near_duplicates(_table(spark, root, "documents"), width=3, percent=85)


def cut_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without runs of three or more lines that occurred before."""
    return remove_repeated_lines(_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Ten best partners of every hundredth embedding by inner product."""
    return nearest_vectors(_table(spark, root, "embeddings"), F.expr("vec_id % 100 = 0"))


def count_text_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return add_token_counts(docs).selectExpr(
        "doc_id", "cast(coalesce(octet_length(text), 0) as long) as n_bytes", "n_tokens", "n_tokens > 512 as over_limit")


def search_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that best answer each benchmark item."""
    return search_texts(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=50)
