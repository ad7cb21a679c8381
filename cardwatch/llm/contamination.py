"""Find benchmark passages in a corpus through a positional inverted index.

A passage is a window of ``WINDOW`` consecutive words of a benchmark item, or
the whole item if it is shorter.  Words are runs of ASCII letters, digits and
all non-ASCII characters, with A-Z in lower case.

The corpus counts how often each benchmark word occurs.  Every window is then
looked up by its rarest words alone, so the index stores postings (document,
position) only for those.  A posting minus the word's position in the item is
the offset at which the item would have to start; where the rarest words of a
window agree on that offset, the words of the document are compared with the
item's.  The same postings also give proximity matches: documents where most of
the rarest words of a stretch of an item lie within a short span in any order.

Documents are known by a hash of their id and text, so rows that repeat an id
with another text are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.common import ascii_lower, ids_side, read_corpus, saved

WINDOW = 13
#: Rarest words that must agree on an offset before texts are compared.
ANCHORS = 2
#: Proximity: so many rarest words are sought for each stretch of an item, and more than half
#: of them must lie within so many words of a document.  A stretch is no longer than that.
NEAR_WORDS, NEAR_SPAN = 4, 40

_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case; null for null."""
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(ascii_lower(text))
    return F.array_remove(F.split(lower, _GAPS), "")


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _terms(docs: DataFrame) -> DataFrame:
    """One row per word of ``docs``: key, at, term."""
    return (docs.select(_key().alias("key"), F.posexplode(words(F.col("text"))).alias("at", "word"))
            .select("key", "at", F.xxhash64("word").alias("term")))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct word sequences of ``benchmark`` (item_id, text) as items: item, words, item_ids."""
    return (benchmark.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
            .groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
            .select(F.xxhash64("words").alias("item"), "words", "item_ids"))


def rarest_words(items: DataFrame, docs: DataFrame) -> DataFrame:
    """Item words with their use: item, at, term, windows (starts they anchor), near and asked.

    ``near`` is the stretch of the item if the word is one of its rarest distinct words that
    ``docs`` hold, and ``asked`` how many of them a proximity match needs.  Numbers of uses come
    from all ``docs``.
    """
    places = saved(items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
                   .select("item", "n", "at", F.xxhash64("word").alias("term")))
    vocabulary = saved(places.select("term").distinct())
    uses = _terms(docs).join(ids_side(vocabulary), "term").groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    places = saved(places.join(uses, "term", "left").withColumn("uses", F.coalesce("uses", F.lit(0))))
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, WINDOW - 1)
    anchors = (places.withColumn("window", F.collect_list(F.struct("uses", "term", "at")).over(ahead))
               .where((F.col("at") == 0) | (F.col("at") + WINDOW <= F.col("n")))
               .select("item", F.col("at").alias("start"),
                       F.explode(F.slice(F.array_sort("window"), 1, ANCHORS)).alias("w"))
               .groupBy("item", F.col("w.at").alias("at")).agg(F.collect_list("start").alias("windows")))
    stretches = F.ceil(F.col("n") / NEAR_SPAN)
    places = places.withColumn("stretch", F.floor(F.col("at") * stretches / F.col("n")))
    stretch = Window.partitionBy("item", "stretch")
    near = (places.select("item", "stretch", "term", "uses").distinct()
            .withColumn("asked", F.floor(F.least(F.count(F.lit(1)).over(stretch), F.lit(NEAR_WORDS)) / 2) + 1)
            .where("uses > 0").withColumn("rank", F.row_number().over(stretch.orderBy("uses", "term")))
            .where(F.col("rank") <= NEAR_WORDS)
            .select("item", "stretch", "term", F.col("stretch").alias("near"), "asked"))
    return (places.join(anchors, ["item", "at"], "left").join(near, ["item", "stretch", "term"], "left")
            .where("windows is not null or near is not null")
            .select("item", "at", "term", "windows", "near", "asked"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, key, at) of the given ``terms`` in all ``docs``."""
    return _terms(docs).join(ids_side(terms), "term")


def _offsets(postings: DataFrame, rare: DataFrame) -> DataFrame:
    """Where an item may start in a document (key, item, offset): its anchors agree there."""
    anchored = rare.where("windows is not null").select("item", F.col("at").alias("place"), "term", "windows")
    return (postings.join(anchored, "term")
            .select("key", "item", (F.col("at") - F.col("place")).alias("offset"), "place",
                    F.explode("windows").alias("start"))
            .groupBy("key", "item", "offset", "start").agg(F.count_distinct("place").alias("found"))
            .join(anchored.select("item", "place", F.explode("windows").alias("start"))
                  .groupBy("item", "start").agg(F.count(F.lit(1)).alias("asked")), ["item", "start"])
            .where("found = asked").select("key", "item", "offset").distinct())


def near_matches(postings: DataFrame, rare: DataFrame) -> DataFrame:
    """Documents (key, item) with most of the rarest words of a stretch of an item within ``NEAR_SPAN`` words."""
    wanted = rare.where("near is not null").select("item", "near", "term", "asked").distinct()
    # A span starts in one stretch of the text and ends there or in the next.
    stretch = F.floor(F.col("at") / NEAR_SPAN)
    found = (postings.join(wanted, "term").select("key", "item", "near", "asked", "term", "at",
                                                  F.explode(F.array(stretch, stretch - 1)).alias("stretch")))
    several = (found.groupBy("key", "item", "near", "stretch", "asked")
               .agg(F.count_distinct("term").alias("found"))
               .where("found >= asked").select("key", "item", "near", "stretch"))
    ahead = (Window.partitionBy("key", "item", "near", "stretch").orderBy("at")
             .rangeBetween(0, NEAR_SPAN - 1))
    return (found.join(several, ["key", "item", "near", "stretch"])
            .withColumn("here", F.size(F.collect_set("term").over(ahead)))
            .where("here >= asked").select("key", "item").distinct())


def _compared(docs: DataFrame, offsets: DataFrame, items: DataFrame) -> DataFrame:
    """Per document with exact matches: key, n_hit and item_ids.

    A document's row holds each of its items once, with the places to try, so a repetitive text
    adds one number per place and not another copy of the item.
    """
    offsets = saved(offsets.groupBy("key", "item").agg(F.collect_list("offset").alias("offsets"))
                    .join(items, "item").groupBy("key").agg(
        F.collect_list(F.struct("offsets", "words", "item_ids")).alias("tried")))
    keys = saved(offsets.select("key"))
    chosen = (docs.withColumn("key", _key()).join(ids_side(keys), "key", "left_semi")
              .select("key", words(F.col("text")).alias("own")).join(offsets, "key"))

    def match(tried: Column) -> Column:
        size = F.size(tried["words"])
        length = F.least(size, F.lit(WINDOW))

        def begins(offset: Column) -> Column:
            """Where windows of the item begin in the document if the item starts at ``offset``."""
            return F.filter(F.sequence(offset, offset + size - length), lambda at: (
                (at >= 0) & (at + length <= F.size("own"))
                & (F.slice("own", F.greatest(at, F.lit(0)) + 1, length)
                   == F.slice(tried["words"], at - offset + 1, length))))

        found = F.array_distinct(F.flatten(F.transform(tried["offsets"], begins)))
        return F.struct(F.array_distinct(F.flatten(F.transform(
            found, lambda at: F.sequence(at, at + length - 1)))).alias("hit"), tried["item_ids"].alias("item_ids"))

    return (chosen.select("key", F.filter(F.transform("tried", match),
                                          lambda m: F.size(m["hit"]) > 0).alias("found"))
            .where("size(found) > 0").dropDuplicates(["key"])
            .select("key", F.size(F.array_distinct(F.flatten("found.hit"))).cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("found.item_ids"))).alias("item_ids")))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its overlap with ``benchmark``.

    Columns: doc_id, key, n_words, n_hit (words inside any occurrence of a window), n_items,
    item_ids (array of string, sorted), n_near (items with a proximity match) and contaminated:
    at least one hit, and hits are a twentieth of the words or more.  Null, empty and
    wordless texts have no words and no hit; so do all texts if the benchmark has no words.
    """
    docs = docs.select("doc_id", "text")
    items = saved(benchmark_items(benchmark))
    rare = saved(rarest_words(items, docs))
    postings = saved(build_index(docs, saved(rare.select("term").distinct())))
    exact = _compared(docs, _offsets(postings, rare), items)
    near = near_matches(postings, rare).groupBy("key").agg(F.count(F.lit(1)).alias("n_near"))
    none = F.array().cast("array<string>")
    return (docs.select("doc_id", _key().alias("key"),
                        F.coalesce(F.size(words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
            .join(exact, "key", "left").join(near, "key", "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)))
            .withColumn("item_ids", F.coalesce("item_ids", none))
            .select("doc_id", "key", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                    "item_ids", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that are not contaminated."""
    found = saved(benchmark_overlap(docs, benchmark).where("contaminated")
                  .select(F.col("key").alias("_found")).distinct())
    return docs.join(ids_side(found), _key() == F.col("_found"), "left_anti").select(*docs.columns)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document of ``documents`` with ``benchmark``, item ids as a digest."""
    found = benchmark_overlap(read_corpus(spark, data_dir, "documents"),
                              read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        "contaminated", "n_near")
