"""Scan texts for secrets and remove false findings with a random forest.

Long unbroken strings are candidates.  The forest judges each by its length, how often
its kinds of characters change, how much of it common words cover, whether it looks like
part of a path, and the words beside it.  It is trained on labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import saved
from cardwatch.llm.private_terms import matches

#: A candidate, and the characters kept from either side of it.
CANDIDATE, BESIDE = r"[A-Za-z0-9+/_\-.]{16,}", 40
#: Most labelled findings that the forest is trained on, and words in its dictionary.
TRAINING_ROWS, DICTIONARY = 20_000, 20_000
#: Buckets for the word before a finding and the one after it.
_BUCKETS = 16


def candidates(docs: DataFrame) -> DataFrame:
    """Long strings of ``docs`` (doc_id, text): doc_id, start, end, before, value, after.

    Null, empty and ordinary texts have none.  Positions are characters, end exclusive.
    """
    found = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", "text", F.explode(matches(F.col("text"), CANDIDATE)).alias("m"))
    begin = F.greatest(F.col("m.start") - BESIDE, F.lit(0))
    return found.select("doc_id", "m.start", "m.end",
                        F.substring("text", begin + 1, F.col("m.start") - begin).alias("before"),
                        "m.value", F.substring("text", F.col("m.end") + 1, F.lit(BESIDE)).alias("after"))


def common_words(docs: DataFrame) -> frozenset[str]:
    """The words of four letters or more that occur most, from all ``docs``; at most ``DICTIONARY``."""
    counts = saved(docs.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]{4,12}"), F.lit(0))).alias("w"))
                   .groupBy(F.lower("w").alias("w")).count())
    level = F.floor(8 * F.log2("count"))
    total, least = 0, None
    for step in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += step["count"]
        if total > DICTIONARY:
            break
        least = step["level"]
    return frozenset(row["w"] for row in counts.where(
        level >= least if least is not None else F.lit(False)).select("w").collect())


def _covered(value: str, words: frozenset[str]) -> float:
    """The share of characters that dictionary words cover, longest first from the left."""
    value, at, covered = value.lower(), 0, 0
    while at < len(value):
        size = next((k for k in range(12, 3, -1) if value[at:at + k] in words and at + k <= len(value)), 0)
        covered += size
        at += size or 1
    return covered / len(value)


def features(before: str, value: str, after: str, words: frozenset[str]) -> list[float]:
    """What the forest sees of one finding."""
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in value]
    size, beside = len(value), [0.0] * (2 * _BUCKETS)
    for place, word in enumerate((re.findall(r"\w+", before)[-1:], re.findall(r"\w+", after)[:1])):
        if word:  # a hash that is the same in every process
            beside[place * _BUCKETS + sum(ord(c) * 31 ** i for i, c in enumerate(word[0].lower())) % _BUCKETS] = 1.0
    return [size, sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
            *(kinds.count(k) / size for k in "aA0"), len(set(value)) / size, _covered(value, words),
            value.count("/") + value.count("."), float(before[-1:] in "=:\"'" and bool(before)), *beside]


def _featured(dictionary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(*(batch[name].to_pylist() for name in ("before", "value", "after")))
            rows = [features(*(x or "" for x in row), dictionary.value) for row in texts]
            yield batch.append_column("x", pa.array(rows, pa.list_(pa.float64())))
    return run


def _with_features(findings: DataFrame, dictionary) -> DataFrame:
    schema = ", ".join(f"`{name}` {kind}" for name, kind in findings.dtypes)
    return findings.mapInArrow(_featured(dictionary), f"{schema}, x array<double>").withColumn(
        "x", array_to_vector("x"))


def train(findings: DataFrame, dictionary, seed: int = 7) -> RandomForestClassificationModel:
    """Fit the forest to ``findings`` (before, value, after, is_secret 0 or 1)."""
    sample = (findings.where("value <> '' and is_secret is not null")
              .select("before", "value", "after", F.col("is_secret").cast("double").alias("is_secret"))
              .orderBy(F.xxhash64("value", "before", "after"), "value").limit(TRAINING_ROWS))
    forest = RandomForestClassifier(featuresCol="x", labelCol="is_secret", numTrees=40, maxDepth=8, seed=seed)
    return forest.fit(saved(_with_features(sample, dictionary)))


def find_secrets(docs: DataFrame, findings: DataFrame, threshold: float | Column = 0.5) -> DataFrame:
    """Candidates of ``docs`` (doc_id, text) with score and is_secret, judged by labelled ``findings``.

    Columns: doc_id, start, end, value, score, is_secret.  Without a labelled finding of
    each kind there is nothing to learn, and the call fails.  Documents without candidates
    give no row; rows that repeat give their findings again.
    """
    if saved(findings.select("is_secret").where("is_secret is not null").distinct()).count() < 2:
        raise ValueError("labelled findings must hold secrets and others")
    dictionary = docs.sparkSession.sparkContext.broadcast(common_words(docs))
    model = train(findings, dictionary)
    scored = model.transform(_with_features(candidates(docs), dictionary))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select("doc_id", "start", "end", "value", score.alias("score"),
                         (score >= threshold).alias("is_secret"))
