"""Mix the sources of a corpus to target weights.

Every source gets a target number of words.  Its documents are dealt by hash
into blocks, and the mix draws blocks: all of them for each whole pass over the
source, then blocks in a random order until the target is met, the last one in
part.  A binary tree hands the draws to output shards: at each node the exact
quotas of all sources are split between the halves by a multivariate
hypergeometric draw, so each shard is a fair sample of the mix while the totals
stay exact.  A shard takes its quota as the next blocks of the source's random
order, so shards are disjoint, and shuffles its documents locally.

All draws are hashes of the seed, so a rerun gives the same mix.  Documents meet
only a table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.common import read_corpus, saved, word_count

WEIGHTS = (5, 2, 1)
#: No document is used more often than this.
MOST_REPEATS = 3
#: Words in one output shard, and draws that a shard is made of, on average.
SHARD_WORDS, SHARD_DRAWS = 1 << 24, 32
SEED = 20


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source of ``sizes`` (source, size): source_size, weight and target words.

    Sources in code-point order, null last, weigh 5, 2, 1, repeating.  Targets share the
    size of all sources by weight but stop at three times the source's own size; what is
    over is shared again.  This equals min(3 * size, weight * level) for one common level.
    The windows cover one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    limit = F.col("source_size") * MOST_REPEATS
    every = Window.partitionBy(F.lit(1))
    rising = every.orderBy("full_at", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
    return (totals.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            # The first source that the level does not fill sets it for all.
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                              F.struct("full_at", "level"))).over(every)["level"])
            .select("source", "source_size", "weight",
                    F.least(F.col("limit").cast("double"),
                            F.coalesce(F.col("weight") * F.col("level"), F.col("limit").cast("double"))
                            ).alias("target")))


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), blocks)


def _place(*keys: str) -> Column:
    """A random but repeatable order."""
    return F.xxhash64(F.lit(SEED + 1), *keys)


def _drawn_left(total: Column, left: Column, quota: Column, node: Column) -> Column:
    """How many of ``quota`` units are among ``left`` units drawn from ``total``.

    Goes through the units; each is drawn with the chance that is left for it, which makes
    the count hypergeometric.
    """
    def step(state: Column, _: Column) -> Column:
        hit = F.pmod(F.xxhash64(F.lit(SEED + 2), node, state["total"]), state["total"]) < state["left"]
        one = hit.cast("long")
        return F.struct((state["total"] - 1).alias("total"), (state["left"] - one).alias("left"),
                        (state["count"] + one).alias("count"))

    units = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(
        F.array().cast("array<long>"))
    start = F.struct(total.alias("total"), left.alias("left"), F.lit(0).cast("long").alias("count"))
    return F.aggregate(units, start, step, lambda state: state["count"])


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Deal exact quotas (array of long, one entry per source) to 2 ** ``levels`` shards.

    Takes one row with ``quotas`` and gives one row per shard: shard, quotas.
    """
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), "quotas")
    for level in range(levels):
        def split(state: Column, quota: Column) -> Column:
            count = _drawn_left(state["total"], state["left"], quota,
                                F.concat_ws("/", F.lit(level), F.col("shard")))
            return F.struct((state["total"] - quota).alias("total"),
                            (state["left"] - count).alias("left"),
                            F.concat(state["taken"], F.array(count)).alias("taken"))

        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, x: s + x)
        start = F.struct(total.alias("total"), F.floor(total / 2).alias("left"),
                         F.array().cast("array<long>").alias("taken"))
        nodes = (nodes.withColumn("half", F.aggregate("quotas", start, split, lambda s: s["taken"]))
                 .select(F.explode(F.array(
                     F.struct((F.col("shard") * 2).alias("shard"), F.col("half").alias("quotas")),
                     F.struct((F.col("shard") * 2 + 1).alias("shard"), F.zip_with(
                         "quotas", "half", lambda q, h: q - h).alias("quotas")))).alias("node"))
                 .select("node.*"))
        if level % 4 == 3:
            nodes = saved(nodes)
    return nodes


def plan_mix(sizes: DataFrame) -> DataFrame:
    """One row per block of ``sizes`` (doc_id, source, size) with the draws that use it.

    Columns: source, source_size, target, blocks, block and draws, an array of (shard,
    cut, room): documents placed before ``cut`` are used whole, the one at ``cut`` gives
    its first ``room`` words, and a null cut uses all.
    """
    targets = saved(source_targets(sizes))
    words = targets.agg(F.sum("source_size")).first()[0] or 0
    levels = max(0, (words // SHARD_WORDS).bit_length())
    block_words = max(1, words // (SHARD_DRAWS << levels))
    targets = targets.withColumn("blocks", F.greatest(F.lit(1), F.ceil(
        F.col("source_size") / block_words)).cast("long"))
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    dealt = (sizes.alias("s").join(targets.alias("t"), same_source)
             .select("t.*", "s.doc_id", "s.size").withColumn("block", _block(F.col("blocks"))))
    blocks = saved(dealt.groupBy("source", "source_size", "target", "blocks", "block").agg(
        F.sum("size").alias("words")))

    # Whole passes, then a part of one: blocks in random order up to the missing words.
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("long")
    missing = F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    own = Window.partitionBy("source").orderBy(_place("block"), "block")
    draws = (blocks.withColumn("passes", passes).withColumn("missing", missing)
             .withColumn("place", F.row_number().over(own) - 1)
             .withColumn("count", F.count(F.lit(1)).over(Window.partitionBy("source")))
             .withColumn("room", F.col("missing") - (F.sum("words").over(own) - F.col("words")))
             .withColumn("pass", F.explode(F.expr(
                 "sequence(0L, if(room > 0, passes, greatest(passes - 1, 0L)))")))
             .where("pass < passes or room > 0")
             .withColumn("draw", F.col("pass") * F.col("count") + F.col("place"))
             .withColumn("room", F.when((F.col("pass") == F.col("passes"))
                                        & (F.col("room") < F.col("words")), F.col("room"))))
    draws = saved(draws.select("source", "block", "blocks", "draw", "room"))

    quotas = draws.groupBy("source").count()
    listed = F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", "count")))
    row = saved(quotas.agg(listed.alias("s")))
    shards = split_quotas(row.select(F.col("s.count").alias("quotas")), levels)
    taken = (shards.select("shard", F.posexplode("quotas").alias("at", "quota"))
             .withColumn("first", F.sum("quota").over(Window.partitionBy("at").orderBy("shard"))
                         - F.col("quota")).where("quota > 0")
             .select("at", "shard", F.explode(F.expr("sequence(first, first + quota - 1)")).alias("draw")))
    names = row.select(F.posexplode("s").alias("at", "s")).select("at", "s.source")
    taken = taken.join(names, "at").select("source", "shard", "draw")
    placed = draws.alias("d").join(
        taken.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))
        & (F.col("d.draw") == F.col("t.draw"))).select("d.*", "t.shard")

    # Where the block drawn in part ends: one document per source.
    part = placed.where("room is not null").alias("p")
    place = Window.partitionBy("p.source").orderBy("at")
    cuts = (dealt.alias("d").join(part, F.col("d.source").eqNullSafe(F.col("p.source"))
                                  & (F.col("d.block") == F.col("p.block")))
            .groupBy("p.source", "p.room", _place("d.doc_id").alias("at")).agg(F.sum("size").alias("size"))
            .withColumn("before", F.sum("size").over(place) - F.col("size"))
            .where("before < room").groupBy("source").agg(
                F.max(F.struct("at", (F.col("room") - F.col("before")).alias("room"))).alias("cut")))
    placed = (placed.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source"))
                                     & F.col("p.room").isNotNull(), "left")
              .groupBy("p.source", "p.block").agg(F.collect_list(F.struct(
                  "p.shard", F.col("c.cut.at").alias("cut"), F.col("c.cut.room").alias("room"))).alias("draws")))
    return saved(blocks.alias("b").join(
        placed.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source"))
        & (F.col("b.block") == F.col("p.block")), "left").select(
            "b.source", "source_size", "target", "blocks", "b.block", "draws"))


def _words_taken(draw: Column, size: Column) -> Column:
    at = _place("doc_id")
    return (F.when(draw["cut"].isNull() | (at < draw["cut"]), size)
            .when(at == draw["cut"], F.least(size, draw["room"])).otherwise(F.lit(0).cast("long")))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with doc_id and source) with their block's columns under the name ``_mix``."""
    blocks = plan.groupBy("source").agg(F.first("blocks").alias("n"))
    rows = rows.alias("r").join(blocks.alias("n"), F.col("r.source").eqNullSafe(F.col("n.source"))).select(
        "r.*", _block(F.col("n.n")).alias("_mix_block"))
    packed = plan.select(F.struct("*").alias("_mix"))
    return rows.join(packed, F.col("source").eqNullSafe(F.col("_mix.source"))
                     & (F.col("_mix_block") == F.col("_mix.block"))).drop("_mix_block")


def words_taken(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, source, text) with what the mix takes of it.

    Columns: doc_id, size, source_size, target, taken.  Null and empty texts have size 0.
    Rows that repeat a doc_id share one decision.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = F.aggregate(F.coalesce("_mix.draws", F.array()), F.lit(0).cast("long"),
                        lambda total, x: total + _words_taken(x, F.col("size")))
    return _with_plan(sizes, plan_mix(sizes)).select(
        "doc_id", "size", F.col("_mix.source_size").alias("source_size"),
        F.col("_mix.target").alias("target"), taken.alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, all columns, as often as they are drawn.

    Rows come partitioned by output shard in random order.  The text of the one document
    per source that is drawn in part is cut after its last word taken; an ``n_chars``
    column follows.  Documents without words are not drawn.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    rows = (_with_plan(docs, plan_mix(sizes)).withColumn("_mix_draw", F.explode("_mix.draws"))
            .withColumn("_mix_size", word_count(F.col("text")))
            .withColumn("_mix_taken", _words_taken(F.col("_mix_draw"), F.col("_mix_size")))
            .where("_mix_taken > 0"))
    pieces = F.regexp_extract_all("text", F.lit(r"[ \t-\r]*[^ \t-\r]+"), F.lit(0))
    cut = F.col("_mix_taken") < F.col("_mix_size")
    rows = rows.withColumn("text", F.when(cut, F.array_join(
        F.slice(pieces, F.lit(1), F.col("_mix_taken").cast("int")), "")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(cut, F.char_length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    shard = F.col("_mix_draw.shard")
    return (rows.repartition(shard).sortWithinPartitions(shard, F.xxhash64(F.lit(SEED + 3), shard, "doc_id"))
            .select(*docs.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document of ``documents``."""
    return words_taken(read_corpus(spark, data_dir, "documents"))
