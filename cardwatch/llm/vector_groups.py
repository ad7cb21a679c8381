"""Group near-duplicate vectors: small-world graphs per shard, every shard searched, links verified.

Equal vectors are one node with a weight.  Nodes are dealt into shards of bounded size, and one
task builds the graph of each.  The beam of its searches is widened until an audit passes: of
nodes turned away by the widest linking angle, nearly all must be found again.  Then every pair of
shards meets once, and the leaders of one are sought in the graph of the other.

What a search finds are only candidates.  Links are counted exactly from the vectors, without
writing out pairs: a leader's members are sorted by their angle to it, so the triangle inequality
settles most of them at once and only those near the limit are compared one by one.  A search whose
whole beam could be linked is repeated with a wider one, up to a comparison with all leaders.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.common import read_corpus, saved
from cardwatch.llm.components import connected_components
from cardwatch.llm.vector_graph import TOGETHER, VectorGraph, unit

#: Distinct vectors in a shard.
ROWS = 32_768
#: First width of the beam, nodes sought in an audit, and the share of them that must be found.
WIDTH, AUDITED, RECALL = 16, 512, 0.99
#: Vectors compared at a time, and what angles may be off by in double and in single precision.
BLOCK, SLACK, COARSE = 1 << 15, 1e-6, 2e-3


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines.astype(np.float64), -1, 1))


def audited_width(graph: VectorGraph, angle: float) -> int:
    """Width of the beam that finds enough of the nodes within ``angle`` of the queries."""
    draw, nodes = np.random.default_rng(1), graph.nodes()
    near = graph.vectors[draw.choice(nodes, AUDITED)].astype(np.float64)
    aside = draw.normal(size=near.shape)
    aside -= (aside * near).sum(axis=1, keepdims=True) * near
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    queries = (np.cos(angle) * near + np.sin(angle) * aside).astype(np.float32)
    least = np.cos(angle) - 1e-5
    wanted = (queries @ graph.vectors[nodes].T >= least).sum()
    width = WIDTH
    while width < len(nodes) and (graph.search(queries, width)[1] >= least).sum() < RECALL * wanted:
        width *= 2
    return width


class Shard:
    """A shard's nodes in the order of its graph, each leader's members together and sorted by angle."""

    def __init__(self, index: bytes, angle: float):
        self.angle = angle
        self.graph, self.width, ids, weights, raw = pickle.loads(index)
        self.vectors = unit(raw)
        self.graph.vectors = self.vectors.astype(np.float32)
        leader = self.graph.leader
        away = _angle(np.einsum("kd,kd->k", self.vectors, self.vectors[leader]))
        away[leader == np.arange(len(leader))] = 0
        self.members = np.lexsort([away, leader])
        self.keys = leader[self.members] * 4 + away[self.members]
        self.first = np.searchsorted(leader[self.members], np.arange(len(leader) + 1))
        self.before = np.append(0, np.cumsum(weights[self.members]))  # weights of the members before each
        self.reach = np.zeros(len(leader))
        np.maximum.at(self.reach, leader, away)
        self.ids, self.weights = ids, weights

    def near(self, queries: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, leader) whose members could be linked; ``reach`` is the queries' own."""
        pairs, widest, nodes = [], self.reach.max(), self.graph.nodes()
        for begin in range(0, len(queries), TOGETHER):
            asked, width = np.arange(begin, min(begin + TOGETHER, len(queries))), self.width
            while len(asked):
                if 4 * width < len(nodes):
                    ids, cosines = self.graph.search(queries[asked], width)
                else:
                    cosines = queries[asked] @ self.graph.vectors[nodes].T
                    ids = np.broadcast_to(nodes, cosines.shape)
                away = np.where(ids >= 0, _angle(cosines), np.inf)
                full = (away.max(axis=1) <= self.angle + reach[asked] + widest + COARSE) & (ids.shape[1] < len(nodes))
                row, slot = np.nonzero((away <= self.angle + reach[asked, None] + self.reach[ids] + COARSE)
                                       & ~full[:, None])
                pairs.append((asked[row], ids[row, slot]))
                asked, width = asked[full], 2 * width
        return tuple(np.concatenate(side) for side in zip(*pairs))

    def linked(self, vectors: np.ndarray, leader: np.ndarray) -> np.ndarray:
        """For each vector, the weight of the members of its ``leader`` that it is linked with."""
        away = _angle(np.einsum("kd,kd->k", vectors, self.vectors[leader]))

        def place(angle: np.ndarray) -> np.ndarray:
            return np.searchsorted(self.keys, leader * 4 + np.clip(angle, -1, 3), "right")

        first, sure = self.first[leader], place(self.angle - away - SLACK)
        total = self.before[sure] - self.before[first]
        # Members between are compared one by one.
        open_ = np.maximum(sure, place(away - self.angle - SLACK))
        count = np.maximum(place(away + self.angle + SLACK) - open_, 0)
        stops = np.append(0, np.cumsum(count))
        for begin in range(0, int(stops[-1]), BLOCK):
            at = np.arange(begin, min(begin + BLOCK, stops[-1]))
            row = np.searchsorted(stops, at, "right") - 1
            member = self.members[open_[row] + at - stops[row]]
            is_linked = np.einsum("kd,kd->k", vectors[row], self.vectors[member]) >= np.cos(self.angle)
            total += np.bincount(row[is_linked], self.weights[member[is_linked]], len(total)).astype(np.int64)
        return total


def _count(one: Shard, other: Shard, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of the members of leaders ``a`` with those of ``b``: by vector of ``one``, and by pair whether any."""
    links, any_ = np.zeros(len(one.ids), np.int64), np.zeros(len(a), bool)
    stops = np.append(0, np.cumsum(one.first[a + 1] - one.first[a]))
    for begin in range(0, int(stops[-1]), BLOCK):
        at = np.arange(begin, min(begin + BLOCK, stops[-1]))
        pair = np.searchsorted(stops, at, "right") - 1
        member = one.members[one.first[a[pair]] + at - stops[pair]]
        found = other.linked(one.vectors[member], b[pair])
        np.add.at(links, member, found)
        any_[pair[found > 0]] = True
    return links, any_


def _build(angle: float):
    """One row with the graph of a shard, its beam and its vectors."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        column = rows["embedding"].combine_chunks()
        raw = column.flatten().to_numpy().reshape(len(column), -1)
        graph = VectorGraph(unit(raw), angle)
        width, order = audited_width(graph, angle), graph.order
        del graph.vectors, graph.order
        index = pickle.dumps((graph, width, rows["node"].to_numpy()[order], rows["weight"].to_numpy()[order],
                              raw[order]))
        return pa.table({"shard": rows["shard"][:1], "index": pa.array([index], pa.binary())})
    return run


def _compare(angle: float):
    """Links between two shards, or within one: counts by node, and pairs of linked nodes."""
    def run(rows: pa.Table) -> pa.Table:
        shards = [Shard(index.as_py(), angle) for index in rows["index"]]
        one, other = shards[0], shards[-1]
        nodes = one.graph.nodes()
        a, b = other.near(one.graph.vectors[nodes], one.reach[nodes])
        a = nodes[a]
        if one is other:  # each pair once, and every leader with itself
            both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            a, b = both[:, both[0] < both[1]]
            own = _count(one, one, nodes, nodes)[0]
        links, any_ = _count(one, other, a, b)
        back = _count(other, one, b, a)[0]
        counts = [(one.ids, links + back + own)] if one is other else [(one.ids, links), (other.ids, back)]
        node = np.concatenate([ids[n > 0] for ids, n in counts])
        edges = [one.ids[a[any_]], other.ids[b[any_]]]
        if one is other:
            hangs = np.flatnonzero(one.graph.leader != np.arange(len(one.ids)))
            edges = [np.append(edges[0], one.ids[hangs]), np.append(edges[1], one.ids[one.graph.leader[hangs]])]
        return pa.table({
            "node": np.append(node, edges[0]),
            "other": pa.array(np.append(np.zeros(len(node), np.int64), edges[1]),
                              mask=np.arange(len(node) + len(edges[0])) < len(node)),
            "links": np.append(np.concatenate([n[n > 0] for _, n in counts]), np.zeros(len(edges[0]), np.int64))})
    return run


def vector_groups(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Vectors are linked from ``cosine`` (above 0) on.  ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest vec_id that links lead to, the row's own included,
    and ``kept`` marks the row that names its component.  Null, empty and zero vectors and those
    with a null or infinite component link with nothing.  Vectors of different lengths never link.
    Rows that repeat an id each take part.  A null vec_id never names a component with other ids.
    """
    value = F.col("embedding")
    usable = (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(value, lambda x: x != 0))
    rows = saved(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                                F.when(usable, F.xxhash64("embedding")).alias("node")))
    distinct = saved(rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("weight"), F.first("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding")))
    # Each length has shards of its own.
    shards = distinct.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / ROWS).cast("int").alias("shards"))
    dealt = distinct.join(F.broadcast(shards), "size").withColumn(
        "shard", F.struct("size", F.pmod(F.hash("node"), F.col("shards")).alias("number"), "shards"))
    angle = float(np.arccos(cosine))
    index = saved(dealt.groupBy("shard").applyInArrow(
        _build(angle), "shard struct<size int, number int, shards int>, index binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("shard.shards") - 1))
    pairs = index.select("shard", "index", other.alias("other")).groupBy(
        F.col("shard.size"), F.least("shard.number", "other").alias("a"), F.greatest("shard.number", "other").alias("b"))
    found = saved(pairs.applyInArrow(_compare(angle), "node long, other long, links long"))

    groups = connected_components(found.where("other is not null").select(
        F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    nodes = links.join(groups, "node", "left").select("node", "links", F.coalesce("component", "node").alias("component"))
    nodes = saved(rows.groupBy("node").agg(F.min("vec_id").alias("least")).join(nodes, "node"))
    names = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    nodes = nodes.join(names, "component").select("node", "links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(nodes, "node", "left").select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``embeddings`` linked by a cosine of 0.9 or more."""
    return vector_groups(read_corpus(spark, data_dir, "embeddings"))
