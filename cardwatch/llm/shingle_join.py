"""Exact Jaccard self-join of documents on word shingles, as linked groups.

Documents link when their sets of word shingles have a Jaccard similarity of at
least ``percent`` / 100.  Candidates come from adaptive multi-match prefixes:

* All sets share one order of shingles, rare before frequent.  If two linked
  sets each contribute their first ``n - overlap + l`` shingles, where
  ``overlap`` is the least number they must share, at least ``l`` of those agree.
* Every document picks its own ``l`` by an estimate of what its prefix costs:
  frequent shingles make it lengthen the prefix and ask for more agreement.
* A pair must share at least the smaller ``l`` of its two documents, have close
  enough sizes, and pass a parity bitmap that bounds the symmetric difference
  from below.  Only then are the full sets compared.

Equal sets are one node from the start.  Large groups of near copies would
still give a square number of pairs, so documents are first compared with one
leader of similar size for each shared shingle.  All pairs are then tried only where a shingle
still joins different components, and only against documents outside its most
common component.  A pair within one component adds nothing to the result, so
no link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.common import ids_side, read_corpus, saved
from cardwatch.llm.components import connected_components
from cardwatch.llm.word_hashes import mix, shingle_sets

#: Shingles whose frequency orders prefixes (16 bytes each on every executor).  Others
#: count as rare; this affects only how many candidates are tried.
FREQUENT = 1 << 18
#: Most agreeing prefix shingles that a document may ask for.
MOST_MATCHES = 8
#: Cost of checking one candidate, and usual partners of a rare shingle, against one posting.
CHECK_COST, RARE_PARTNERS = 1.0, 0.05
#: Least bits of a set's parity bitmap; doubled until there is one for every two shingles.
PARITY_BITS = 1024


def _node(tokens: np.ndarray) -> int:
    """A 64-bit name of a set."""
    total = np.add.reduce(mix(tokens)) + np.uint64(len(tokens))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _frequent_in_batches(size: int):
    """Shingles that occur in two or more documents of one Arrow batch, with that number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), size))
            found = np.sort(np.concatenate(sets)) if sets else np.empty(0, np.uint64)
            starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
            counts = np.diff(np.append(starts, len(found)))
            many = counts > 1
            yield pa.record_batch({"token": found[starts[many]].view(np.int64),
                                   "n": counts[many].astype(np.int64)})
    return run


def frequent_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles (sorted) and their estimated numbers of documents."""
    counts = saved(texts.mapInArrow(_frequent_in_batches(size), "token long, n long")
                   .groupBy("token").agg(F.sum("n").alias("n")))
    # The lowest count from which on there are few enough, from a histogram of a few hundred rows.
    level = F.floor(8 * F.log2("n"))
    histogram = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, None
    for step in histogram:
        total += step["count"]
        if total > FREQUENT:
            break
        least = step["level"]
    rows = counts.where(level >= least if least is not None else F.lit(False)).toPandas()
    tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], rows["n"].to_numpy(np.float64)[order]


def choose_prefix(tokens: np.ndarray, partners: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """The matches to ask for and the prefix of a set, from each shingle's estimated partners.

    ``tokens`` are sorted; ties in frequency keep that order, so it is the same for all sets.
    """
    overlap = (len(tokens) * percent + 99) // 100
    if partners.any():
        order = np.argsort(partners, kind="stable")
        tokens, partners = tokens[order], partners[order]
    matches = np.arange(1, min(MOST_MATCHES, overlap) + 1)
    lengths = len(tokens) - overlap + matches
    found = np.cumsum(partners[:lengths[-1]] + RARE_PARTNERS)[lengths - 1]
    best = int(np.argmin(lengths + found + CHECK_COST * found / matches))
    return int(matches[best]), tokens[:lengths[best]]


def parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls on each bit, as 64-bit words.

    Two sets differ in at least as many tokens as their bitmaps differ in bits.  Joining the
    halves of a bitmap by exclusive or gives the bitmap of half the size.
    """
    bits = PARITY_BITS
    while 2 * bits < len(tokens):
        bits *= 2
    odd = np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(size: int, percent: int, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for batch in batches:
            nodes, sizes, wanted, rare, prefixes, parity = [], [], [], [], [], []
            for tokens in shingle_sets(batch.column(1), size):
                sizes.append(len(tokens))
                if not len(tokens):
                    for column in (nodes, wanted, rare, prefixes, parity):
                        column.append(None)
                    continue
                partners = np.zeros(len(tokens))
                if len(known):
                    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                    partners = np.where(known[at] == tokens, counts[at], 0.0)
                matches, prefix = choose_prefix(tokens, partners, percent)
                nodes.append(_node(tokens))
                wanted.append(matches)
                rare.append(int(np.count_nonzero(partners == 0)))
                prefixes.append(prefix.view(np.int64))
                parity.append(parity_bitmap(tokens))
            longs = pa.list_(pa.int64())
            yield pa.record_batch({
                "doc_id": batch.column(0), "key": batch.column(2), "node": pa.array(nodes, pa.int64()),
                "n": pa.array(sizes, pa.int64()), "matches": pa.array(wanted, pa.int64()),
                "rare": pa.array(rare, pa.int64()),
                "prefix": pa.array(prefixes, longs), "parity": pa.array(parity, longs)})
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x for x in shingle_sets(batch.column(0), size) if len(x)]
            yield pa.record_batch({
                "node": pa.array([_node(x) for x in sets], pa.int64()),
                "tokens": pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))})
    return run


def _close_enough(percent: int) -> Column:
    """Whether the parity bitmaps allow the similarity (never false for a link)."""
    def as_long_as(other: str, bitmap: str) -> Column:
        half = F.size(other)
        return F.when(F.size(bitmap) == 2 * half, F.zip_with(
            F.slice(bitmap, 1, half), F.slice(bitmap, half + 1, half),
            lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(bitmap))

    apart = F.aggregate(F.zip_with(as_long_as("b_parity", "a_parity"), as_long_as("a_parity", "b_parity"),
                                   lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                        F.lit(0), lambda total, x: total + x)
    allowed = (100 + percent) * apart <= (100 - percent) * (F.col("a_n") + F.col("b_n"))
    # Null where lengths differ more than twofold, which only a low ``percent`` lets through.
    return F.coalesce(allowed, F.lit(True))


def _compared(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int,
              percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the similarity."""
    def side(name: str, column: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col(column).alias(f"{name}_{column}"))

    # Sizes alone exclude most pairs, so the wider bitmaps meet few of them.
    pairs = (pairs.join(side("a", "n"), "a").join(side("b", "n"), "b")
             .where(100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")))
    pairs = saved(pairs.join(side("a", "parity"), "a").join(side("b", "parity"), "b")
                  .where(_close_enough(percent)).select("a", "b"))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    firsts = saved(nodes.join(ends, "node", "left_semi").select("key").distinct())
    sets = (docs.join(ids_side(firsts), "key", "left_semi").select("text")
            .mapInArrow(_full_sets(size), "node long, tokens array<long>"))
    sets = saved(sets.join(ends, "node", "left_semi"))
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def linked_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included.  A-Z are lower-cased and words are runs outside blanks.  A text of fewer
    than ``size`` words is one shingle.  Null or empty texts have no shingle, link with
    nothing and form their own component.  Repeated rows are linked copies.  A null
    doc_id takes part but never names a component with other ids.
    """
    return _linked(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def _linked(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``linked_groups`` with ``key``, a hash of id and text, and ``component``, null without text."""
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    frequent = docs.sparkSession.sparkContext.broadcast(
        frequent_shingles(docs.select("text"), size))
    profiles = saved(docs.mapInArrow(
        _profiles(size, percent, frequent),
        "doc_id long, key long, node long, n long, matches long, rare long, prefix array<long>, parity array<long>"))
    nodes = saved(profiles.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("key").alias("key"), F.first("n").alias("n"),
        F.first("matches").alias("matches"), F.first("rare").alias("rare"), F.first("parity").alias("parity")))
    # Names that sort by size: up to 2^23 shingles, then 40 bits of the node.
    sized = (F.shiftleft(F.least("n", F.lit((1 << 23) - 1)), 40)
             .bitwiseOR(F.col("node").bitwiseAND(F.lit((1 << 40) - 1))))
    postings = profiles.where("node is not null").select(
        "node", sized.alias("sized"), F.posexplode("prefix").alias("at", "token"))
    # Chance repeats of a shingle in two documents grow faster than the corpus; sizes exclude most.
    several = (postings.groupBy("token").agg(
        F.min("sized").alias("least"), F.max("sized").alias("most"), F.count(F.lit(1)).alias("count"))
        .where("least <> most").where((F.col("count") > 2) | (
            100 * F.shiftright("least", 40) >= percent * F.shiftright("most", 40)))
        .select("token", (F.col("count") == 2).alias("pair")))
    # Linked sets lie in the same band of sizes or in neighbouring ones.  The two documents of a
    # shingle without others share band -1: one leads the other, which settles that shingle.
    band = F.when(F.col("pair"), F.lit(-1)).otherwise(
        F.floor(F.log("n") / (1.000001 * math.log(100 / percent))))
    shared = saved(postings.join(several, "token").select("token", "node", "at", "pair").distinct()
                   .join(nodes.select("node", "n", "matches", "rare"), "node")
                   .withColumn("band", band).drop("pair"))

    # The leader has the fewest shingles of its own, like the text that near copies come from.
    leaders = shared.groupBy("token", "band").agg(F.min_by("node", "rare").alias("leader"))
    near_leaders = (shared.join(leaders, ["token", "band"]).where("node <> leader")
                    .select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b"))
                    .distinct())
    links = saved(_compared(near_leaders, nodes, docs, size, percent))
    groups = connected_components(links)

    # Shingles that still join different components, with the most common one of each.
    placed = shared.where("band >= 0").join(groups, "node", "left").select(
        "token", "node", "at", "n", "matches", "band",
        F.coalesce("component", "node").alias("component"))
    main = (placed.groupBy("token", "component").count().groupBy("token").agg(
        F.max_by("component", "count").alias("main"), F.count(F.lit(1)).alias("parts")))
    placed = saved(placed.join(main.where("parts > 1"), "token").drop("parts"))
    outside = placed.where("component <> main").select(
        "token", *(F.col(x).alias(f"other_{x}") for x in ("node", "at", "n", "matches", "component")),
        F.explode(F.array(*(F.col("band") + step for step in (-1, 0, 1)))).alias("band"))
    # What follows the k-th shared shingle, with k itself, bounds the overlap from above.
    asked = F.least("matches", "other_matches")
    needed = F.ceil(percent * (F.col("n") + F.col("other_n")) / (100 + percent))
    after = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    rest = (placed.join(outside, ["token", "band"])
            # Two nodes outside the main component meet twice; one order is enough.
            .where("component <> other_component and (component = main or node > other_node)")
            .where(after + asked > needed)
            .groupBy(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b"),
                     asked.alias("asked"), needed.alias("needed"))
            .agg(F.count(F.lit(1)).alias("count"), F.max(after).alias("after"))
            .where("count >= asked and after >= needed").select("a", "b"))
    groups = connected_components(links.union(_compared(rest, nodes, docs, size, percent)))

    named = nodes.select("node", "doc_id").join(groups, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "component").select("node", "component", "component_id")
    return (profiles.select("doc_id", "key", "node", F.col("n").alias("n_shingles"))
            .join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    "key", "component"))


def first_of_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of linked documents of ``docs``, all columns.

    The one with the smallest doc_id stays; a null doc_id only if the group has no other.  Of
    different texts with that id one stays, and of repeated rows one.  Documents without text stay.
    """
    groups = saved(_linked(docs, size, percent).where("component is not null"))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    winners = groups.groupBy("component").agg(F.min_by("key", first).alias("winner"))
    rows = groups.groupBy("component", "key").agg(F.count(F.lit(1)).alias("copies")).join(winners, "component")
    decided = saved(rows.select(F.col("key").alias("_row"), "copies", (F.col("key") == F.col("winner")).alias("stays")))
    same = F.xxhash64("doc_id", "text") == F.col("_row")
    left = docs.join(ids_side(decided.where("not stays").select("_row")), same, "left_anti")
    repeated = decided.where("stays and copies > 1").select("_row")
    if not repeated.isEmpty():
        repeated = ids_side(repeated)
        left = left.join(repeated, same, "left_anti").union(
            left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
    return left.select(*docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` linked by 90% of their three-word shingles."""
    return linked_groups(read_corpus(spark, data_dir, "documents"), size=3, percent=90)
