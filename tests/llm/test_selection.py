"""Resampling, hard negatives and near-duplicate vectors against brute force, on made-up rows."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import hard_negatives, importance_sampling, vector_graph, vector_groups

VECTORS = "vec_id long, embedding array<double>, label int, block int, node long, score string"


def word_runs(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(run):
    return zlib.crc32(run.encode()) % 10000


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choice("abcXYZé9") for _ in range(draw.randint(1, 9))) for _ in range(80)]
    rows = [(i, draw.choice([" ", "  ", ", ", "\n"]).join(draw.choice(words) for _ in range(draw.randint(1, 60))))
            for i in range(200)]
    return rows + [(200, None), (201, ""), (202, " ,.\n"), (203, "one"), (204, "x" * 3000 + " y"),
                   (205, "  lead and trail  "), (None, rows[3][1]), (7, rows[7][1])]


def test_importance_ranks_match_a_plain_version(spark, texts):
    target = [("the " + t,) for _, t in texts[:20]] + [(None,), ("",)]
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in texts], "doc_id long, text string, key string, rank int")
    found = importance_sampling.importance_ranks(docs, spark.createDataFrame(target, "text string"), percent=30)
    corpus = collections.Counter(bucket(r) for _, t in texts for r in word_runs(t)[1])
    wanted = collections.Counter(bucket(r) for t, in target for r in word_runs(t)[1])
    all_corpus, all_wanted = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000

    def row(doc_id, text):
        size, runs = word_runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[bucket(r)] + 1) * all_corpus
                                                / ((corpus[bucket(r)] + 1) * all_wanted))) for r in runs)
        drawn = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return doc_id, size, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + .5) / 2 ** 32)))

    expected = sorted((row(*r) for r in texts), key=str)
    got = found.collect()
    assert sorted((tuple(r[c] for c in ("doc_id", "n_words", "n_features", "weight", "score")) for r in got),
                  key=str) == expected
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = sorted((r["rank"], r.doc_id) for r in got if r["rank"] is not None)
    assert drawn == [(k, r[0]) for k, r in enumerate(able[:30 * len(able) // 100], 1)]


def test_long_texts_are_hashed_in_pieces_without_losing_runs(monkeypatch, texts):
    column = pa.array([t for _, t in texts])

    def counts():
        found = collections.Counter()
        for buckets, rows, _ in importance_sampling.features(column):
            found.update(zip(rows.tolist(), buckets.tolist()))
        return found

    whole = counts()
    monkeypatch.setattr(importance_sampling, "BLOCK", 40)
    assert counts() == whole
    assert whole == collections.Counter((i, bucket(r)) for i, (_, t) in enumerate(texts) for r in word_runs(t)[1])


def test_resampled_keeps_columns_and_empty_tables_work(spark, texts):
    docs = spark.createDataFrame([(i, t, "k") for i, t in texts], "doc_id long, text string, key string")
    target = spark.createDataFrame([("abc",)], "text string")
    kept = importance_sampling.resampled(docs, target, percent=10)
    able = sum(word_runs(t)[0] >= 20 for _, t in texts)
    assert kept.columns == docs.columns and kept.distinct().count() == able // 10
    assert importance_sampling.importance_ranks(docs.limit(0), target.limit(0)).count() == 0


def make_vectors(seed, size=6):
    """Loose clusters with close copies, exact copies, ties, and odd rows."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, size))
    vectors = centres[draw.integers(0, 12, 400)] + draw.normal(size=(400, size)) * draw.choice([0, .02, .2, .6], (400, 1))
    rows = [(i, v.tolist(), int(draw.integers(0, 4))) for i, v in enumerate(vectors)]
    odd = [(400, None, 1), (401, [], 1), (402, [0.0] * size, 1), (403, [None] * size, 2), (404, [float("nan")] * size, 2),
           (405, [float("inf")] + [1.0] * (size - 1), 2), (406, rows[0][1], None)]
    return [(*row, 0, 0, "x") for row in rows + odd]


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    rows = make_vectors(1)
    monkeypatch.setattr(hard_negatives, "ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    part = [r for r in rows if r[2] is not None and usable(r[1])]
    whole = np.array([np.floor(256 * np.array((r[1] + [0.0] * 6)[:6])) for r in part])
    expected = []
    for a, anchor in enumerate(part):
        if anchor[0] % 10:
            continue
        scores = (whole @ whole[a]).astype(int).tolist()
        ranked = sorted(range(len(part)), key=lambda i: (-scores[i], part[i][0]))
        for p in [i for i in ranked if part[i][2] == anchor[2] and i != a][:5]:
            inside = [i for i in ranked if part[i][2] != anchor[2]
                      and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            expected += [(anchor[0], part[p][0], k, part[i][0], scores[p], scores[i])
                         for k, i in enumerate(inside, 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected) and expected


def test_an_index_finds_all_pairs_above_any_threshold():
    draw = np.random.default_rng(2)
    vectors, queries = np.floor(draw.normal(size=(300, 37)) * 50), np.floor(draw.normal(size=(20, 37)) * 50)
    scores = queries @ vectors.T
    index = hard_negatives.VectorIndex(vectors)
    for least in (-np.inf, 0, 2000, 30000, scores.max(), scores.max() + 1):
        query, row, score = index.scoring(queries, least)
        assert sorted(zip(query, row)) == sorted(zip(*np.nonzero(scores >= least)))
        assert (score == scores[query, row]).all()


@pytest.mark.parametrize("cosine", [0.9, 0.99])
def test_vector_groups_match_all_pairs(spark, monkeypatch, cosine):
    rows = make_vectors(3)
    monkeypatch.setattr(vector_groups, "ROWS", 120)
    found = vector_groups.vector_groups(spark.createDataFrame(rows, VECTORS), cosine)
    part = [r for r in rows if usable(r[1]) and any(r[1])]
    units = np.array([r[1] for r in part])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    group = np.array([r[0] for r in part])
    while True:
        least = np.minimum(group, np.where(linked, group, 10 ** 9).min(axis=1))
        if (least == group).all():
            break
        group = least
    expected = {r[0]: (0, r[0]) for r in rows} | {
        r[0]: (int(n), int(g)) for r, n, g in zip(part, linked.sum(axis=1), group)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected
    assert found.where("kept <> (vec_id = component_id)").count() == 0


def test_a_graph_recalls_vectors_at_the_linking_angle():
    draw, angle = np.random.default_rng(4), np.arccos(0.9)
    units = vector_graph.unit(draw.normal(size=(5000, 48)))
    graph = vector_graph.VectorGraph(units, angle)
    width = vector_groups.audited_width(graph, angle)
    rows = draw.integers(0, 5000, 400)
    aside = draw.normal(size=(400, 48))
    aside -= (aside * units[rows]).sum(axis=1, keepdims=True) * units[rows]
    queries = (0.9 * units[rows] + np.sin(angle) * vector_graph.unit(aside)).astype(np.float32)
    found = graph.order[graph.search(queries, width)[0]]
    assert (found == rows[:, None]).any(axis=1).mean() >= 0.95


def test_vector_tables_may_be_empty_or_repeat_rows(spark):
    rows = make_vectors(5)
    table = spark.createDataFrame(rows, VECTORS)
    assert vector_groups.vector_groups(table.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    twice = vector_groups.vector_groups(spark.createDataFrame([rows[0], rows[0], (None, *rows[0][1:])], VECTORS))
    assert sorted(map(tuple, twice.collect()), key=str) == [(0, 2, 0, True), (0, 2, 0, True), (None, 2, 0, False)]
