"""Mine hard negatives for labelled vectors with threshold joins over a pruned inverted index.

Vectors are scaled to whole numbers, and a row's score is its inner product with the anchor.
Positives are the best rows with the anchor's label; the negatives of a positive are the best
rows with another label inside a window of scores below it.

Both are joins "all rows scoring at least t", answered as in L2AP (Anastasiu and Karypis,
2014).  A row enters the inverted lists only from the dimension on where the norm of what lies
before could still lift a score to t, so the omitted dimensions cannot decide alone.  Lists are
read from the last dimension back while partial scores add up, and a pair is dropped as soon as
its partial score plus the product of both remaining norms stays below t.  Survivors are
completed from the omitted dimensions.  Windows that are not full are tried again with a lower
t, down to their own lower end.

Rows and anchors meet in blocks of bounded size, each pair of blocks by itself; what leaves a
pair is bounded by the number of rows asked for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.common import saved

#: Rows in a block of the indexed table, and anchors in a block of queries.
ROWS, ANCHORS = 4096, 16_384
#: Anchors sought together, and dimensions added between two rounds of pruning.
TOGETHER, STRETCH = 64, 16
#: Pairs are followed one by one when no more than this share is left.
FEW = 1 / 16
#: Each threshold after the first is so much of the one before, and the last but one so much of the first.
LOWER, LAST = 0.7, 0.02


class VectorIndex:
    """Inverted lists over the stretches of dimensions of one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        size = vectors.shape[1]
        self.edges = np.append(np.arange(0, size, STRETCH), size)
        self.values, self.rough = vectors, vectors.astype(np.float32)
        self.norms = self._norms(vectors)

    def _norms(self, vectors: np.ndarray) -> np.ndarray:
        """Norm of what lies before each edge, by edge and vector."""
        squares = np.cumsum(np.square(vectors), axis=1)
        norms = np.sqrt(np.hstack([np.zeros((len(vectors), 1)), squares]))[:, self.edges].T
        return np.ascontiguousarray(norms, np.float32)

    def scoring(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs (query, row) that score at least ``least``, with their scores.

        Partial scores are in single precision, with room for rounding; final ones are exact.
        """
        norms, rough = self._norms(queries), queries.astype(np.float32)
        least_sum = np.float32(least - 1e-4 * norms[-1].max(initial=0) * self.norms[-1].max(initial=0))
        # Up to the first listed stretch of a row no query of this batch reaches ``least``.
        reach = self.norms * norms.max(axis=1, initial=0)[:, None]
        listed = np.maximum((reach < least_sum).sum(axis=0) - 1, 0)
        rows = np.argsort(listed, kind="stable")
        rows = rows[reach[-1, rows] >= least_sum]
        listed = listed[rows]
        partial = np.zeros((len(rows), len(queries)), np.float32)
        alive = np.ones(partial.shape, bool)
        at = stretches = len(self.edges) - 1
        while at and alive.sum() > FEW * alive.size:
            at -= 1
            part, end = slice(self.edges[at], self.edges[at + 1]), int(np.searchsorted(listed, at, "right"))
            partial[:end] += self.rough[rows[:end], part] @ rough[:, part].T
            rest = np.multiply.outer(self.norms[at, rows[:end]], norms[at])
            np.greater_equal(partial[:end] + rest, least_sum, out=alive[:end])
        place, query = np.nonzero(alive)
        score, row, rest = partial[place, query], rows[place], np.maximum(listed[place], at)
        for at in range(stretches - 1, -1, -1):  # ``rest`` counts the stretches that are still missing
            part, more = slice(self.edges[at], self.edges[at + 1]), np.flatnonzero(rest > at)
            score[more] += np.einsum("kd,kd->k", self.rough[row[more], part], rough[query[more], part])
            rest[more] = at
            alive = score + self.norms[rest, row] * norms[rest, query] >= least_sum
            row, query, score, rest = row[alive], query[alive], score[alive], rest[alive]
        score = np.einsum("kd,kd->k", self.values[row], queries[query])
        alive = score >= least
        return query[alive], row[alive], score[alive]


def best_in_windows(index: VectorIndex, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray,
                    query_ids: np.ndarray, query_labels: np.ndarray, same: bool, query: np.ndarray,
                    low: np.ndarray, high: np.ndarray, wanted: int
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``wanted`` rows of each window: window, row and score.

    Window i holds rows that score from ``low[i]`` to ``high[i]`` with query ``query[i]`` and
    have its label (``same``) or another one; a query's own row is in no window.  Windows are
    sorted by query.  Ties go to the smaller id.
    """
    found = []
    top = float(np.linalg.norm(queries, axis=1).max(initial=0) * index.norms[-1].max(initial=0))
    open_, least = np.ones(len(query), bool), top * LOWER
    while open_.any():
        if least < LAST * top or top == 0:
            least = -np.inf
        least = max(least, low[open_].min())
        tried = np.flatnonzero(open_ & (high >= least))
        first, count = np.unique(query[tried], return_index=True, return_counts=True)[1:]
        who, row, score = index.scoring(queries[query[tried[first]]], least)
        # Every pair belongs to all windows of its query.
        pair = np.repeat(np.arange(len(who)), count[who])
        window = tried[first[who[pair]] + np.arange(len(pair)) - np.searchsorted(pair, pair)]
        row, score = row[pair], score[pair]
        inside = ((score >= low[window]) & (score <= high[window]) & (ids[row] != query_ids[query[window]])
                  & ((labels[row] == query_labels[query[window]]) == same))
        window, row, score = window[inside], row[inside], score[inside]
        done = open_ & ((np.bincount(window, minlength=len(query)) >= wanted) | (low >= least))
        final = done[window]
        window, row, score = window[final], row[final], score[final]
        order = np.lexsort([ids[row], -score, window])
        window, row, score = window[order], row[order], score[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        found.append((window[place < wanted], row[place < wanted], score[place < wanted]))
        open_ &= ~done
        least *= LOWER
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _matrix(column: pa.ChunkedArray, size: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return np.floor(out * scale)


def _search(same: bool, wanted: int, scale: float):
    """The best rows of one block for each window of one block of anchors."""
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "positive_id": [], "positive_score": [], "found_id": [], "score": []}
        if rows.num_rows and anchors.num_rows:
            size = max(pc.max(pc.list_value_length(side["embedding"])).as_py()
                       for side in (rows, anchors))
            index = VectorIndex(_matrix(rows["embedding"], size, scale))
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for begin in range(0, anchors.num_rows, TOGETHER):
                some = anchors.slice(begin, TOGETHER)
                windows = some["windows"].combine_chunks()
                query = np.repeat(np.arange(some.num_rows), np.diff(windows.offsets.to_numpy()))
                positive_id, positive_score, low, high = (x.to_numpy() for x in windows.flatten().flatten())
                anchor_ids = some["vec_id"].to_numpy()
                window, row, score = best_in_windows(
                    index, ids, labels, _matrix(some["embedding"], size, scale), anchor_ids,
                    some["label"].to_numpy(), same, query, low, high, wanted)
                for name, values in zip(found, (anchor_ids[query[window]], positive_id[window],
                                                positive_score[window], ids[row], score.astype(np.int64))):
                    found[name].append(values)
        return pa.table({name: np.concatenate([np.empty(0, np.int64), *parts]) for name, parts in found.items()})
    return run


FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def _best(rows: DataFrame, blocks: int, anchors: DataFrame, parts: int, same: bool, wanted: int,
          scale: float) -> DataFrame:
    """For each window of ``anchors`` its best rows of the whole table, with their rank."""
    left = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
             .applyInArrow(_search(same, wanted, scale), FOUND))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def _block(rows: int, size: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-rows // size)))).cast("int")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), scale: float = 256) -> DataFrame:
    """Hard negatives of each anchor and positive among ``vectors`` (vec_id, embedding, label).

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Components are scaled by ``scale`` and rounded down; scores are exact while
    they stay below 2**53.  An anchor's positives are the first ``positives`` other rows with its
    label.  The negatives of a positive are the first ``negatives`` rows with another label that
    score within ``percent`` of the positive's score, both ends included; a positive without any
    has no row.  Higher scores come first, ties by smaller vec_id.  ``is_anchor`` is a condition
    on ``vectors``.

    Rows with a null id, label or vector, or with a component that is null or not finite, take
    no part.  Of rows that repeat an id the one with the smallest label, then vector, counts.
    Shorter vectors are filled up with zeros.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable)
                 .select(F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("anchor"),
                         F.struct(F.col("label").cast("long").alias("label"), "embedding").alias("row"))
                 .groupBy("vec_id").agg(F.min_by("anchor", "row").alias("anchor"), F.min("row").alias("row"))
                 .select("vec_id", "anchor", "row.*"))
    count, chosen = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks, parts = max(1, -(-count // ROWS)), max(1, -(-chosen // ANCHORS))
    anchors = rows.where("anchor").select("vec_id", "label", "embedding", _block(chosen, ANCHORS).alias("part"))
    rows = rows.select("vec_id", "label", "embedding", _block(count, ROWS).alias("block"))

    def window(positive: Column, score: Column, low: Column, high: Column) -> Column:
        return F.struct(positive.alias("positive_id"), score.alias("positive_score"),
                        low.cast("double").alias("low"), high.cast("double").alias("high"))

    none, every = F.lit(0).cast("long"), F.lit(float("inf"))
    found = saved(_best(rows, blocks, anchors.withColumn("windows", F.array(window(none, none, -every, every))),
                        parts, True, positives, scale))
    # Whole scores from ceil(low % of the positive's) to floor(high % of it).
    score = F.col("score")
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window(
        F.col("found_id"), score, F.ceil(score * percent[0] / 100), F.floor(score * percent[1] / 100)))
        .alias("windows"))
    return _best(rows, blocks, saved(anchors.join(windows, "vec_id")), parts, False, negatives, scale).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
