"""Language of whole documents from a recurrent network that labels every byte.

The network is fitted on the driver to a bounded sample of labelled documents.
Every task then reads whole texts, gives each byte class probabilities and
averages them over the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm import byte_network
from cardwatch.llm.common import BLANKS, ids_side, read_corpus, saved
from cardwatch.llm.word_hashes import text_blocks

UNKNOWN = "und"
#: The training sample: documents and words for each language.
SAMPLE_DOCUMENTS, SAMPLE_WORDS = 200, 4000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id modulo 4 is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame) -> tuple[list[str], dict[str, np.ndarray]] | None:
    """The languages and the network learned from ``docs`` (doc_id, text, lang).

    Reads only documents that have a language and are not held out.  None if there are none.
    """
    known = docs.where((F.col("lang") != UNKNOWN) & ~held_out(F.col("doc_id")))

    def first(rows: DataFrame, count: int, *keys: str) -> DataFrame:
        order = Window.partitionBy("lang").orderBy(F.xxhash64(*keys), *keys)
        return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= count).drop("_rank")

    chosen = saved(first(known.select("doc_id", "lang"), SAMPLE_DOCUMENTS, "doc_id").select("doc_id"))
    words = (known.join(ids_side(chosen), "doc_id", "left_semi")
             .select("lang", F.explode(F.split("text", BLANKS)).alias("word")).where("word rlike '\\\\p{L}'")
             .select("lang", F.encode(F.substring("word", 1, byte_network.PIECE), "UTF-8").alias("word"))
             .groupBy("lang", "word").count())
    sample = first(words.drop("count"), SAMPLE_WORDS, "word").orderBy("lang", "word").collect()
    if not sample:
        return None
    names = sorted({row["lang"] for row in sample})
    rows = np.zeros((len(sample), byte_network.PIECE), np.uint8)
    for row, found in zip(rows, sample):
        word = byte_network.FOLD[np.frombuffer(bytes(found["word"]), np.uint8)[:byte_network.PIECE]]
        row[:len(word)] = word
    labels = np.array([names.index(row["lang"]) for row in sample])
    return names, byte_network.train(rows, labels, len(names))


def _pooled(net: dict[str, np.ndarray]):
    """Class probabilities of each text, averaged over its bytes outside blanks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((batch.num_rows, net["out"].shape[1]))
            for data, first, offsets in text_blocks(batch.column(1)):
                starts, lengths = byte_network.cut_pieces(data, offsets)
                if not len(starts):
                    continue
                rows = byte_network.piece_bytes(data, starts, lengths)
                halves = rows.view(np.uint64)
                key = halves[:, 0] * np.uint64(0x9E3779B97F4A7C15) ^ (halves[:, 1] * np.uint64(
                    0xC2B2AE3D27D4EB4F) >> np.uint64(7))
                _, one, place = np.unique(key, return_index=True, return_inverse=True)
                found = byte_network.class_sums(net, rows[one])
                text = first + np.searchsorted(offsets, starts, "right") - 1
                for k in range(sums.shape[1]):
                    sums[:, k] += np.bincount(text, found[place, k], batch.num_rows)
            sums /= np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
            best = sums.argmax(axis=1)
            yield pa.record_batch({
                "doc_id": batch.column(0), "has_letter": batch.column(2),
                "best": pa.array(best, pa.int32()),
                "score": pa.array(np.minimum(sums.max(axis=1), 1.0), pa.float64())})
    return run


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def languages(docs: DataFrame, model: tuple[list[str], dict[str, np.ndarray]] | None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, lang_pred and score (0 to 1).

    Null, empty and letterless texts give ``und`` and score 0, as does every text without
    a model.
    """
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    names, net = model
    found = docs.select("doc_id", "text", _has_letter().alias("has_letter")).mapInArrow(
        _pooled(net), "doc_id long, has_letter boolean, best int, score double")
    name = F.get(F.array(*map(F.lit, names)), F.col("best"))
    return found.select("doc_id", F.when(F.col("has_letter"), name).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"))


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in some language.

    Without labels to learn from, every text with a letter counts as being in one.
    """
    model = fit(docs)
    if model is None:
        return docs.where(_has_letter())
    found = languages(docs, model)
    unknown = saved(found.where(F.col("lang_pred") == UNKNOWN).select("doc_id").distinct())
    # Only letterless texts are unknown, so a text with letters stays even if it shares its id with one.
    rejected = docs["doc_id"].eqNullSafe(unknown["doc_id"]) & ~F.coalesce(_has_letter(), F.lit(False))
    return docs.join(ids_side(unknown), rejected, "left_anti")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of ``documents``, and whether it was held out."""
    docs = read_corpus(spark, data_dir, "documents")
    return languages(docs, fit(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
