"""Laws of sharding and mixing on made-up rows."""

from pyspark.sql import functions as F

from provender.llm.mixing import mix_documents, plan_mix
from provender.llm.sharding import shard_documents


def test_shards_are_even_whole_and_gapless(spark):
    docs = spark.range(6000).selectExpr(
        "if(id = 7, null, id) as doc_id", "case when id % 3 = 0 then repeat('copy ', 20) when id = 8 then null "
        "else repeat(string(id), int(id % 90)) end as text", "id as shard", "'x' as place")
    got = shard_documents(docs, 8).select("doc_id", "size", "shard", "slot", "place").toPandas()
    assert len(got) == 6000 and got["doc_id"].nunique() == 5999
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 500
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in got.groupby("shard"))


def test_few_or_no_documents(spark):
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert shard_documents(one, 4).count() == 1
    assert shard_documents(one.limit(0), 4).count() == 0
    assert mix_documents(one.limit(0).withColumn("source", F.lit("a"))).count() == 0


def test_mix_meets_targets_without_overuse(spark):
    docs = spark.range(4000).selectExpr(
        "id as doc_id", "case when id % 3 = 0 then 'a' when id % 50 = 1 then null when id % 5 = 0 then 'c' else 'b' end as source",
        "if(id % 100 = 3, null, repeat('w ', int(id % 40))) as text", "id as number", "'x' as shards")
    plan = plan_mix(docs, shards=5).selectExpr("row.*", "size as words", "source_size", "target", "shards as dealt").toPandas()
    assert len(plan) == 4000
    plan["taken"] = plan["words"] * plan["dealt"].map(len)
    assert plan["dealt"].map(len).max() <= 2
    by = plan.assign(source=plan["source"].fillna("~")).groupby("source").agg(
        size=("words", "sum"), told=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by["told"]).all() and ((by["taken"] - by["target"]).abs() <= 40).all()
    assert abs(by["target"].sum() - 1.5 * by["size"].sum()) < 1e-6 and (by["target"] <= 2 * by["size"] + 1e-9).all()
    again = mix_documents(docs, shards=5)
    assert again.columns == docs.columns and again.count() == plan["dealt"].map(len).sum()


def test_mix_targets_by_hand(spark):
    # 100 words each: of 450 words to give, 5:2:1 asks 281 of the first source, which stops at 200; the rest splits 2:1.
    docs = spark.createDataFrame([(i, s, "w " * 10) for s in "abc" for i in range(10)], "doc_id long, source string, text string")
    got = {r.source: r.target for r in plan_mix(docs).select("row.source", "target").distinct().collect()}
    assert {k: round(v, 6) for k, v in got.items()} == {"a": 200, "b": 166.666667, "c": 83.333333}
