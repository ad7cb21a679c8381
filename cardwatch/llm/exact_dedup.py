"""Exact deduplication against a minimal perfect hash over known text digests.

The index holds every distinct SHA-256 digest once.  Digests fall into small
buckets, and each bucket has a seed under which its n digests take the slots
0 to n-1 without a collision, so the buckets' slots together are a minimal
perfect hash.  A slot holds the full digest, the doc_id of the copy that stays
and the number of copies.  A lookup joins a document to its bucket, computes
one slot and compares all digest bytes.  Documents that are not in a given
index are grouped among themselves and indexed in turn.

Copies are counted with partial sums before any shuffle, and the lookup is a
plain join whose large partitions Spark can split, so a text that makes up a
third of the table is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.common import ids_side, read_corpus, saved

#: Multipliers of the xxHash64 algorithm.
_PRIMES = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text, as bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _hash_int(value: int, seeds: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64`` makes of a 4-byte integer that follows a column hashed to ``seeds``."""
    one, two, three, five = _PRIMES
    two, three = np.uint64(two), np.uint64(three)
    x = (seeds + np.uint64(five + 4)) ^ np.uint64(value * one % 2**64)
    x = ((x << np.uint64(23)) | (x >> np.uint64(41))) * two + three
    x = (x ^ (x >> np.uint64(33))) * two
    x = (x ^ (x >> np.uint64(29))) * three
    return x ^ (x >> np.uint64(32))


def find_seeds(keys: list[np.ndarray]) -> np.ndarray:
    """For each bucket of distinct keys, the first seed that gives every key its own slot."""
    seeds = np.zeros(len(keys), np.int32)
    waiting, seed = np.arange(len(keys)), 0
    while len(waiting):
        sizes = np.array([len(keys[i]) for i in waiting])
        flat = np.concatenate([keys[i] for i in waiting]).astype(np.int64).view(np.uint64)
        starts, each = np.cumsum(sizes) - sizes, np.repeat(sizes, sizes)
        for _ in range(16):
            slots = _hash_int(seed, flat).view(np.int64) % each
            taken = np.bitwise_or.reduceat(np.int64(1) << slots, starts)
            done = (taken == (np.int64(1) << sizes) - 1) & (seeds[waiting] == 0)
            seeds[waiting[done]] = seed + 1
            seed += 1
        waiting = waiting[seeds[waiting] == 0]
    return seeds - 1


@F.pandas_udf(T.IntegerType())
def _seed(keys: pd.Series) -> pd.Series:
    return pd.Series(find_seeds(list(keys)))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def _key(*more: Column) -> Column:
    """A second hash of the digest, independent of its bucket."""
    return F.xxhash64(F.lit(7), "digest", *more)


def build_index(winners: DataFrame, buckets: int) -> DataFrame:
    """The index over distinct digests ``winners`` (digest, keep_id, group_size).

    ``buckets`` should be about half the number of digests; look up with the same number.
    """
    slots = winners.groupBy(_bucket(buckets).alias("bucket")).agg(
        F.collect_list(F.struct(_key().alias("key"), "digest", "keep_id", "group_size")).alias("s"))
    seeded = slots.withColumn("seed", _seed(F.col("s.key")))
    # Put every entry in its slot.
    placed = F.array_sort(F.transform("s", lambda x: F.struct(
        F.pmod(F.xxhash64(F.lit(7), x["digest"], F.col("seed")), F.size("s")).alias("slot"),
        x["digest"].alias("digest"), x["keep_id"].alias("keep_id"),
        x["group_size"].alias("group_size"))))
    return seeded.select("bucket", "seed", placed.alias("slots"))


def look_up(digests: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """``digests`` with keep_id and group_size from the index; null where it lacks the digest."""
    slot = F.get("slots", F.pmod(_key(F.col("seed")), F.size("slots")).cast("int"))
    return (digests.withColumn("bucket", _bucket(buckets)).join(index, "bucket", "left")
            .withColumn("slot", slot)
            .withColumn("slot", F.when(F.col("slot.digest") == F.col("digest"), F.col("slot")))
            .select(*digests.columns, "slot.keep_id", "slot.group_size"))


def winners_of(digests: DataFrame) -> DataFrame:
    """Distinct digests with the largest doc_id among their rows and the number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                         F.sum("copies").alias("group_size"))


def _decide(docs: DataFrame, history: DataFrame | None) -> DataFrame:
    """One row per distinct (doc_id, digest) with its copies, keep_id, group_size and stays."""
    digests = saved(docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
                    .groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("copies")))
    known = None
    if history is not None:
        buckets = max(1, history.count() // 2)
        found = saved(look_up(digests, build_index(history, buckets), buckets))
        known = found.where("keep_id is not null").withColumn("stays", F.lit(False))
        digests = found.where("keep_id is null").select("doc_id", "digest", "copies")
    buckets = max(1, digests.count() // 2)
    result = (look_up(digests, build_index(winners_of(digests), buckets), buckets)
              .withColumn("stays", F.col("doc_id").eqNullSafe(F.col("keep_id"))))
    return result if known is None else result.unionByName(known)


def find_copies(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, digest.

    Texts are equal when every character is; null counts as empty.  Without
    ``history``, the row with the largest doc_id of each group stays; a null doc_id
    stays only if the group has no other.  Of rows that repeat both doc_id and text one
    stays.  ``history`` (digest, keep_id, group_size) lists texts of earlier runs: their
    repeats are never kept and point to the earlier document.  An empty table gives no
    rows.
    """
    each = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return (_decide(docs, history).withColumn("copy", each)
            .select("doc_id", "keep_id", "group_size",
                    (F.col("stays") & (F.col("copy") == 1)).alias("kept"), "digest"))


def without_copies(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs``, all columns, that ``find_copies`` keeps."""
    decided = saved(_decide(docs, history).select(
        F.col("doc_id").alias("_copy_id"), F.col("digest").alias("_copy_digest"), "copies", "stays"))
    marked = docs.withColumn("_digest", text_digest(F.col("text")))
    same = (F.col("_digest") == F.col("_copy_digest")) & F.col("doc_id").eqNullSafe(F.col("_copy_id"))
    left = marked.join(ids_side(decided.where(~F.col("stays"))), same, "left_anti")
    repeated = decided.where("stays and copies > 1")
    if not repeated.isEmpty():
        repeated = ids_side(repeated)
        left = left.join(repeated, same, "left_anti").union(
            left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_digest"]))
    return left.select(*docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text of ``documents``: one row per document."""
    return (find_copies(read_corpus(spark, data_dir, "documents"))
            .withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest"))
