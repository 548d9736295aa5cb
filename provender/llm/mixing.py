"""Mixing of sources to target weights with a multivariate-hypergeometric splitting tree.

Every source is cut into blocks of randomly chosen documents.  The blocks a source has to
give are its exact quota; a binary tree over the output shards halves all quotas again and
again, drawing each half without replacement, so every shard receives a fair random share
of every source.  A source's blocks are then handed out in random order, each draw to one
shard, and rows are ordered at random within their shard.

All draws are hashes of a seed and stable keys: runs agree, also after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.session import materialize

WORD = r"[^\\x20\\x09-\\x0D]+"
BLOCK_WORDS = 1 << 17  # at least; larger corpora use larger blocks, so their number stays near a million
MOST_BLOCKS = 1 << 20
SHARD_WORDS = 1 << 22
GROUP = 256  # sources whose quotas are split together


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words each source should give: shares by weight, held to ``most`` times its size.

    Sources take the weights in turn, by code point with NULL last.  What a full source
    can't take goes to the others by weight.  One row per source: ``source, number,
    source_size, target``.
    """
    ranked = sized.groupBy("source").agg(F.sum("size").alias("source_size")).selectExpr(
        "source", "source_size", "row_number() over (order by source is null, source) - 1 as number",
        "sum(source_size) over () as total")
    weighted = ranked.selectExpr(
        "*", f"double(array({', '.join(map(str, weights))})[number % {len(weights)}]) as weight")
    # In order of fullness at equal weight, a source is full if an even deal of the rest would exceed it.
    levels = weighted.selectExpr("*", f"""({share} * total - {most} * coalesce(sum(source_size) over (
        order by source_size / weight, number rows between unbounded preceding and 1 preceding), 0))
        / sum(weight) over (order by source_size / weight, number rows between current row and unbounded following)
        as level""")
    return levels.selectExpr("source", "int(number) as number", "source_size", f"""least({most} * source_size, weight *
        min(if(level * weight <= {most} * source_size, struct(source_size / weight, number, level), null))
        over ().level) as target""")


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's quota of blocks to the shards; ``number, quota`` in, ``shard`` added.

    A tree node holds the quotas of a group of sources.  Its left half takes its exact
    number of blocks by draws without replacement, source after source.
    """
    nodes = quotas.groupBy(F.expr(f"int(number / {GROUP})").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("number", "quota"))).alias("quotas")) \
        .withColumns({"shard": F.lit(0), "width": F.lit(shards)})
    for _ in range((shards - 1).bit_length()):
        total = "aggregate(quotas, 0L, (n, q) -> n + q.quota)"
        drawn = f"""aggregate(quotas, named_struct('need', {total} * int(width / 2) div width, 'pool', {total},
              'taken', cast(array() as array<bigint>)),
            (s, q) -> aggregate(if(q.quota = 0, cast(array() as array<bigint>), sequence(1L, q.quota)),
                named_struct('need', s.need, 'pool', s.pool),
                (d, i) -> named_struct('need', d.need - if(
                    pmod(xxhash64({seed}, part, shard, width, q.number, i), 1000000007) * d.pool
                    < d.need * 1000000007.0D, 1L, 0L) , 'pool', d.pool - 1L),
                d -> named_struct('need', d.need, 'pool', d.pool, 'taken', array_append(s.taken, s.need - d.need))),
            s -> s.taken)"""
        nodes = nodes.withColumn("taken", F.expr(drawn)).selectExpr("part", """inline(array(
            named_struct('shard', shard, 'width', int(width / 2), 'quotas', transform(quotas, (q, i) ->
                named_struct('number', q.number, 'quota', taken[i]))),
            named_struct('shard', shard + int(width / 2), 'width', width - int(width / 2), 'quotas', transform(quotas,
                (q, i) -> named_struct('number', q.number, 'quota', q.quota - taken[i])))))""").filter("width > 0")
    return nodes.selectExpr("shard", "inline(quotas)").filter("quota > 0")


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
             shards: int | None = None, seed: int = 17) -> DataFrame:
    """Decide how often each document is used and in which shards.

    The mix holds ``share`` times all words; ``weights`` go to the sources in turn (by code
    point, NULL last), and no document is used more than ``most`` times.  Returns each input
    row as struct ``row`` with ``size`` (words; NULL text: 0), ``source_size``, ``target``
    (words wanted of its source) and ``shards``, one entry per use.  A source's words miss
    its target by about one document at most.  Rows with equal doc_id and text share a place.
    """
    place = f"xxhash64({seed}, doc_id, text)"
    sized = materialize(docs.selectExpr(
        "source", f"coalesce(regexp_count(text, '{WORD}'), 0L) as size", f"{place} as place"), "mix_sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    shards = shards or total // SHARD_WORDS + 1
    block_words = max(BLOCK_WORDS, total // MOST_BLOCKS)
    sources = materialize(source_targets(sized, weights, share, most).selectExpr(
        "*", f"source_size div {block_words} + 1 as blocks",
        f"if(source_size = 0, 0, least({most}, int(target / source_size))) as full"), "mix_sources")
    same = F.expr("d.source <=> s.source")

    # Order each source's blocks at random; a last, partial use takes them until its words are reached.
    blocks = sized.alias("d").join(sources.alias("s"), same).groupBy("number", F.expr("pmod(place, blocks)").alias("block")) \
        .agg(F.sum("size").alias("words"), *(F.any_value(c).alias(c) for c in ("full", "target", "source_size")))
    order = f"over (partition by number order by xxhash64({seed}, number, block), block)"
    blocks = blocks.selectExpr("number", "block", "full", "target - full * source_size as rest",
                               f"sum(words) {order} - words as before").selectExpr(
        "number", "block", "rest - before as rest", "full + if(before < rest, 1, 0) as uses")
    draws = materialize(blocks.filter("uses > 0").selectExpr("*", "explode(sequence(1, uses)) as use").selectExpr(
        "*", f"row_number() over (partition by number order by xxhash64({seed}, use, block), use, block) as draw"), "draws")
    dealt = split_quotas(draws.groupBy("number").agg(F.count("*").alias("quota")), shards, seed)
    dealt = dealt.selectExpr("number", "shard", "sum(quota) over (partition by number order by shard) as last", "quota") \
        .selectExpr("number", "shard", "explode(sequence(last - quota + 1, last)) as draw")
    given = draws.join(dealt, ["number", "draw"]).groupBy("number", "block").agg(
        F.any_value("rest").alias("rest"), F.sort_array(F.collect_list(F.struct("use", "shard"))).alias("uses"))

    rows = docs.select(F.struct("*").alias("row"), "source", F.expr(place).alias("place"),
                       F.expr(f"coalesce(regexp_count(text, '{WORD}'), 0L)").alias("size"))
    return rows.alias("d").join(sources.alias("s"), same).select(
        "row", "place", "size", "source_size", "target", "number", "full", F.expr("pmod(place, blocks)").alias("block")) \
        .join(given, ["number", "block"], "left") \
        .withColumn("before", F.expr("sum(size) over (partition by number, block order by place, size "
                                     "rows between unbounded preceding and current row) - size")) \
        .selectExpr("row", "place", "size", "source_size", "target", """transform(filter(coalesce(uses, array()),
            u -> u.use <= full or before + size / 2 <= rest), u -> u.shard) as shards""")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows with the columns of ``docs``, shard by shard in random order.

    A document appears once per use and not at all if its source gives less than it has.
    Takes the options of :func:`plan_mix`.
    """
    used = plan_mix(docs, **options).selectExpr("row", "place", "posexplode(shards) as (use, shard)")
    return used.repartition("shard").sortWithinPartitions("shard", F.xxhash64("place", "use")).select("row.*")
