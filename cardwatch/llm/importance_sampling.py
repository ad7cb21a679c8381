"""Resample a corpus towards a target distribution by hashed word n-grams.

Features of a text are its runs of one to three consecutive words, joined by single
spaces and hashed into buckets by CRC-32.  A bucket's gain is the log ratio of its
smoothed shares in the target texts and in the corpus; a document's weight is the sum of
the gains of its features.  Adding Gumbel noise to the weights and keeping the highest
scores draws documents without replacement in proportion to their importance (Xie et al.,
2023).

No n-gram is ever built as text.  Documents are scanned with single spaces between their
words, and the running CRC is stored.  CRCs are linear over GF(2): the CRC of a substring is
the CRC of the prefix that ends with it, XOR the CRC of the prefix before it moved on by the
substring's length.  Moving on is a product of fixed steps of 1, 2, 4, ... bytes, each two
table lookups, done in numpy for all n-grams of a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.common import ids_side, read_corpus, saved
from cardwatch.operators.ranking import global_row_number

BUCKETS = 10_000
LONGEST = 3
#: Bytes of text that are hashed together, and how many of them make a row of the scan.
BLOCK, LANE = 1 << 20, 256

# Letters in lower case, digits and bytes from 0x80 on; all else separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                    for b in range(256))


def _step_tables() -> np.ndarray:
    """For k = 0, 1, ...: what each half of a CRC becomes when 2**k zero bytes follow."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    moved = _ONE_BYTE[bits & np.uint32(255)] ^ (bits >> np.uint32(8))
    steps = []
    for _ in range(31):
        tables = np.zeros((2, 1), np.uint32)
        for bit in range(16):  # each bit doubles the table
            tables = np.hstack([tables, tables ^ moved[[bit, bit + 16], None]])
        steps.append(tables)
        moved = _step(tables, moved)
    return np.stack(steps)


def _step(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & np.uint32(0xFFFF)] ^ tables[1][crc >> np.uint32(16)]


_ONE_BYTE = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
_STEPS = _step_tables()


def moved_on(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What the CRC of a prefix adds to the CRC of the text ``lengths`` bytes further on."""
    crc = crc.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        odd = np.flatnonzero((lengths >> k) & 1)
        crc[odd] = _step(_STEPS[k], crc[odd])
    return crc


def running_crcs(data: np.ndarray) -> np.ndarray:
    """CRC of every prefix of ``data`` from the first byte on, up to a constant that cancels out.

    Rows of ``LANE`` bytes are scanned side by side.  A first scan gives the CRC of each row
    alone; doubling steps add what precedes it, and a second scan starts from there.
    """
    rows = np.zeros((-(-len(data) // LANE), LANE), np.uint8)
    rows.ravel()[:len(data)] = data
    columns = np.ascontiguousarray(rows.T)

    def scan(crc: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        for at, column in enumerate(columns):
            crc = _ONE_BYTE[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
            if out is not None:
                out[at] = crc
        return crc

    ends = scan(np.zeros(len(rows), np.uint32))
    for k in range((len(rows) - 1).bit_length()):
        ends[1 << k:] ^= _step(_STEPS[LANE.bit_length() - 1 + k], ends[:-(1 << k)])
    found = np.empty(columns.shape, np.uint32)
    scan(np.concatenate([np.zeros(1, np.uint32), ends[:-1]]), found)
    return ~np.ascontiguousarray(found.T).ravel()[:len(data)]


def _pieces(text: bytes) -> Iterator[tuple[bytes, int]]:
    """A text in pieces of about ``BLOCK`` bytes, and how many words of the piece before each repeats."""
    if len(text) <= BLOCK:
        yield text, 0
        return
    begin, carried = 0, []
    while begin < len(text):
        end = text.find(b" ", begin + BLOCK)
        end = len(text) if end < 0 else end
        piece = b" ".join([*carried, text[begin:end]])
        yield piece, len(carried)
        begin, carried = end, piece.rsplit(None, LONGEST - 1)[-(LONGEST - 1):]


def _hashed(pieces: list[bytes], rows: np.ndarray, repeated: np.ndarray
            ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Buckets of the features of several pieces, with their rows, for runs of 1, 2, ... words."""
    data = np.frombuffer(b" " + b" ".join(pieces) + b" ", np.uint8)
    blank = data == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])  # the space before each word
    if not len(starts):
        return
    first_bytes = np.cumsum([0] + [len(piece) + 1 for piece in pieces[:-1]])
    piece = np.searchsorted(first_bytes, starts, "right") - 1
    place = np.arange(len(starts)) - np.searchsorted(piece, piece)
    single = data[np.append(True, ~(blank[1:] & blank[:-1]))]  # one space between words
    before = np.flatnonzero(single == 32)  # the spaces around words
    crcs = running_crcs(single)
    for size in range(1, LONGEST + 1):
        # Words repeated from the piece before only complete runs that end in this one.
        last = np.flatnonzero((place >= size - 1) & (place >= repeated[piece]))
        begin, end = before[last - size + 1], before[last + 1] - 1
        yield (crcs[end] ^ moved_on(crcs[begin], end - begin)) % BUCKETS, rows[piece[last]], size


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Buckets of all features of whole texts, with their rows and their number of words."""
    pieces, rows, repeated, size = [], [], [], 0
    for row, text in enumerate(texts.cast(pa.large_binary())):
        for piece, carried in _pieces((text.as_py() or b"").translate(_WORD_BYTES)):
            pieces.append(piece)
            rows.append(row)
            repeated.append(carried)
            size += len(piece)
            if size >= BLOCK:
                yield from _hashed(pieces, np.array(rows), np.array(repeated))
                pieces, rows, repeated, size = [], [], [], 0
    if pieces:
        yield from _hashed(pieces, np.array(rows), np.array(repeated))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for bucket, _, _ in features(batch.column(0)):
            total += np.bincount(bucket, minlength=BUCKETS)
    found = np.flatnonzero(total)
    yield pa.record_batch({"bucket": found, "n": total[found]})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    counts = texts.select("text").mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[counts["bucket"].to_numpy(np.int64)] = counts["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio, in whole thousandths, of each bucket's smoothed share in target and corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighed(gains):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            n_words, n_features, weight = (np.zeros(size, np.int64) for _ in range(3))
            for bucket, row, length in features(batch.column(2)):
                n_features += np.bincount(row, minlength=size)
                if length == 1:
                    n_words += np.bincount(row, minlength=size)
                # Sums of whole numbers below 2**53 are exact in doubles.
                weight += np.bincount(row, gains.value[bucket], size).astype(np.int64)
            yield pa.record_batch({"doc_id": batch.column(0), "key": batch.column(1), "n_words": n_words,
                                   "n_features": n_features, "weight": weight})
    return run


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                     seed: int = 42) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its place in the draw towards ``target`` (text).

    Columns: doc_id, key (a hash of id and text), n_words, n_features, weight, score and rank.
    Of the texts with at least ``min_words`` words, ``percent`` in a hundred (rounded down)
    with the highest scores are drawn and ranked from 1; ties go to the smaller doc_id.  All
    others have a null rank.  Null and empty texts have no features and weigh 0.  The noise
    depends only on ``seed`` and doc_id (null as an empty id), so reruns agree.  Rows that
    repeat an id each take part.  A ``target`` without words favours what is rare in ``docs``.
    """
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs), bucket_counts(target)))
    drawn_id = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn_id, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = saved(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(
        _weighed(gains), "doc_id long, key long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    able = F.col("n_words") >= min_words
    asked = percent * scored.where(able).count() // 100
    order = [able.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("key").asc()]
    return (global_row_number(scored, order, "rank")
            .withColumn("rank", F.when(F.col("rank") <= asked, F.col("rank"))))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
              seed: int = 42) -> DataFrame:
    """The rows of ``docs``, all columns, that the draw towards ``target`` picks.

    Rows equal in doc_id and text come together.
    """
    picked = saved(importance_ranks(docs, target, percent, min_words, seed).where("rank is not null")
                   .select(F.col("key").alias("_picked")).distinct())
    return docs.join(ids_side(picked), F.xxhash64("doc_id", "text") == F.col("_picked"), "left_semi")


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document of ``documents`` towards the texts of ``benchmark``."""
    ranks = importance_ranks(read_corpus(spark, data_dir, "documents"),
                             read_corpus(spark, data_dir, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
