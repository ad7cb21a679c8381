"""Find and redact personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in whole
texts.  Each distinct value is a protected entity.  A word that goes with an entity can
reveal it even when the entity itself is removed.  How strongly it does is measured over
the corpus (after Sanchez and Batet, "C-sanitized", 2016): the pointwise mutual information
of word and entity as a share of the entity's information content.  At 1 the word occurs
only with the entity.  Words that reach ``DISCLOSURE`` are marked wherever they occur.

Word and entity go together if one document holds both, at any distance.  Few documents say
little, so the share of a word's documents that hold the entity is estimated with ``PRIOR``
more documents at the entity's base rate.  This also covers entities that occur only once.

Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.common import read_corpus, saved

#: Kinds in the order of their spans.  Possessive repeats and look-behinds keep the search
#: linear on long runs of digits or letters; they match what the plain patterns would.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Share of an entity's information that a word may give, and how many documents at the
#: entity's base rate are added to those with the word.
DISCLOSURE, PRIOR = 0.8, 1
#: Words in more than this share of all documents are common.
COMMON = 0.001

#: Text without these cannot hold the kind.
_HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_WORD = r"[\p{L}\p{N}]{3,}"


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All matches from the left without overlap: array of (start, end, value), in characters.

    With ``wanted`` only values for which it holds; long texts with few of them take linear time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        more = F.concat(state["out"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value"))))
        if wanted is not None:
            more = F.when(wanted(pair["value"]), more).otherwise(state["out"])
        return F.struct(end.alias("at"), more.alias("out"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))
    return F.aggregate(pairs, start, add, lambda state: state["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda x, i: F.when(
        i % 2 == 0, x.cast("int")).otherwise((x.cast("int") * 2) % 10 + F.floor(x.cast("int") / 5).cast("int")))
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    length = F.char_length(_digits(value))
    if kind == "card":
        return F.when(length.between(16, 19), _luhn(_digits(value))).otherwise(False)
    return length.between(8, 15)


def _spans(text: Column, kind: str) -> Column:
    found = F.filter(matches(text, KINDS[kind]), lambda m: _valid(kind, m["value"]))
    spans = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                  m["end"].alias("end"), m["value"].alias("value")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return F.when(F.contains(text, F.lit(_HINTS[kind])), spans).otherwise(none)


def personal_data(text: Column) -> Column:
    """Array of (kind, start, end, value) in the order of ``KINDS``, then start."""
    return F.concat(*(_spans(text, kind) for kind in KINDS))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _words(text: Column) -> Column:
    """Hashes of the distinct words of a text."""
    return F.transform(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))),
                       lambda word: F.xxhash64(word))


def word_uses(docs: DataFrame) -> DataFrame:
    """In how many documents of ``docs`` (text) each word occurs: term, term_n."""
    return docs.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("term_n"))


def revealing_terms(marked: DataFrame, uses: DataFrame) -> DataFrame:
    """Pairs (entity, term) whose disclosure reaches the threshold, with that disclosure.

    ``marked`` (text, found) are all documents; each counts once for every word and entity in it.
    ``uses`` are their ``word_uses``.
    """
    total = F.lit(float(max(2, marked.count())))
    holders = saved(marked.where("size(found) > 0").select(
        F.monotonically_increasing_id().alias("holder"), _words(F.col("text")).alias("terms"),
        F.array_distinct(F.transform("found", lambda x: F.xxhash64(x["kind"], x["value"]))).alias("entities")))
    entities = holders.select("holder", F.explode("entities").alias("entity"))
    known = saved(entities.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_n")).withColumn(
        "base", F.least(F.col("entity_n") / total, F.lit(0.9999))))
    # A word in more documents than this misses the threshold even if all of the entity's have it.
    known = known.withColumn("most", (F.col("entity_n") + PRIOR) / F.pow("base", F.lit(1 - DISCLOSURE)))
    entities = entities.join(known, "entity")
    limits = entities.groupBy("holder").agg(F.max("most").alias("limit"))
    terms = (holders.join(limits, "holder").select("holder", "limit", F.explode("terms").alias("term"))
             .join(uses, "term").where("term_n <= limit").select("holder", "term", "term_n"))
    pairs = (terms.join(entities, "holder").where("term_n <= most")
             .groupBy("entity", "term", "term_n", "base").agg(F.count(F.lit(1)).alias("both")))
    share = (F.col("both") + PRIOR * F.col("base")) / (F.col("term_n") + PRIOR)
    return pairs.withColumn("disclosure", 1 - F.log(share) / F.log("base")).where(
        F.col("disclosure") >= DISCLOSURE).select("entity", "term", "disclosure")


def find_private(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text, found and terms.

    ``found`` holds personal data as (kind, start, end, value) and ``terms`` the spans
    (start, end) of revealing words outside of it, in any document.  Null and empty texts have
    neither.  Rows that repeat doc_id and text have equal spans.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.xxhash64("doc_id", "text").alias("key"))
    marked = docs.withColumn("found", personal_data(F.col("text")))
    uses = saved(word_uses(docs))
    revealing = saved(revealing_terms(marked, uses).select("term").distinct())
    # Most words of a text are common ones that reveal nothing; only the others are dealt by word.
    # Words in this share of all documents are few: no more than a text's distinct words over it.
    common = uses.where(F.col("term_n") > COMMON * docs.count()).join(revealing, "term", "left_anti").select("term")
    holders = saved(docs.select("key", F.explode(_words(F.col("text"))).alias("term"))
                    .join(F.broadcast(common), "term", "left_anti").join(revealing, "term")
                    .groupBy("key").agg(F.collect_set("term").alias("own")))

    def outside(word: Column) -> Column:
        return ~F.exists("found", lambda x: (x["start"] < word["end"]) & (word["start"] < x["end"]))

    spans = F.transform(
        F.filter(matches(F.col("text"), _WORD, lambda value: F.array_contains(
            "own", F.xxhash64(F.lower(value)))), outside),
        lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return marked.join(holders, "key", "left").select(
        "doc_id", "text", "found", F.when(F.col("own").isNotNull(), spans).otherwise(none).alias("terms"))


def redacted(docs: DataFrame) -> DataFrame:
    """``find_private`` with ``clean``: the text with personal data and revealing words replaced.

    Personal data becomes its kind, as in ``[email]``.  A revealing word is generalised to
    ``[number]`` or ``[name]`` if it has a digit or a capital, and removed otherwise.
    """
    def word(span: Column) -> Column:
        value = F.substring("text", span["start"] + 1, span["end"] - span["start"])
        return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                        F.when(value.rlike("[0-9]"), "[number]").when(value.rlike(r"^\p{Lu}"), "[name]")
                        .otherwise("").alias("by"))

    spans = F.array_sort(F.concat(
        F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"),
                                                F.concat(F.lit("["), x["kind"], F.lit("]")).alias("by"))),
        F.transform("terms", word)))

    def add(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = span["start"] >= state["at"]  # of overlapping spans the first names the text
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(
            state["out"], kept, F.when(new, span["by"]).otherwise("")).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return find_private(docs).withColumn("clean", F.aggregate(spans, start, add, lambda s: F.concat(
        s["out"], F.substring("text", s["at"] + 1, F.lit(1 << 30)))))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing words in every document of ``documents``, as spans."""
    found = find_private(read_corpus(spark, data_dir, "documents"))
    base = F.transform("found", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    terms = F.transform("terms", lambda x: F.concat_ws(":", F.lit("term"), x["start"], x["end"]))
    return found.select("doc_id", *map(_count, KINDS), F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, terms), ",").alias("spans"))
