"""A hierarchical navigable small-world graph over the vectors of one shard, in numpy.

The graph (Malkov and Yashunin, 2018) has layers of which each holds a sixteenth of the one
below.  A search compares the query with the whole top layer, walks towards it layer by layer
and keeps the best nodes seen in a beam.  Many queries walk side by side, so each step is a few
array operations.

Vectors closer to a node than half the widest linking angle do not become nodes: they hang on
that node, their leader.  All vectors of a leader are linked with each other, so a group of any
size costs one node and the graph never fills up with copies.
"""

from __future__ import annotations

import numpy as np

#: Links that a node chooses, and as many more that others may add.
LINKS = 12
#: Each layer holds one of so many nodes of the layer below; the top layer at most ``TOP``.
THINNER, TOP = 16, 256
#: Vectors inserted or sought side by side, nodes of a beam left at once, and its width while building.
TOGETHER, STEPS, BUILD_WIDTH = 512, 4, 32


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length 1, in double precision, without overflow."""
    vectors = np.asarray(vectors, np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _best(ids: np.ndarray, sims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``sims`` the best of ``ids``, as many as a beam holds while building."""
    best = np.argpartition(-sims, min(BUILD_WIDTH, len(ids)) - 1, axis=1)[:, :BUILD_WIDTH]
    return ids[best], np.take_along_axis(sims, best, 1)


class VectorGraph:
    """Unit vectors of a shard, their leaders and the links between leaders."""

    def __init__(self, vectors: np.ndarray, angle: float, seed: int = 0):
        """``vectors`` have length 1; two are linked up to ``angle`` radians apart."""
        size = len(vectors)
        self.order = np.random.default_rng(seed).permutation(size)  # node number to row
        self.vectors = vectors[self.order].astype(np.float32)
        self.close = np.cos(angle / 2 - 1e-3)  # in single precision, so with a margin
        self.leader = np.full(size, -1)  # by node number
        self.sizes = [size]
        while self.sizes[-1] > TOP:
            self.sizes.append(-(-self.sizes[-1] // THINNER))
        self.links, self.near = [], []
        for layer in range(len(self.sizes)):
            self.links.append(np.full((self.sizes[layer], 2 * LINKS), -1, np.int32))
            self.near.append(np.full((self.sizes[layer], 2 * LINKS), -np.inf, np.float32))
        self._decide(np.arange(self.sizes[-1]))
        for layer in reversed(range(len(self.sizes) - 1)):
            self._build(layer)
        del self.near

    def _build(self, layer: int) -> None:
        """Link the nodes of the layer above with each other, then add the others."""
        above = self.nodes(self.sizes[layer + 1])
        for begin in range(0, len(above), TOGETHER):
            some = above[begin:begin + TOGETHER]
            sims = self.vectors[some] @ self.vectors[above].T
            sims[some[:, None] == above] = -np.inf
            self._link(layer, some, *_best(above, sims))
        for begin in range(self.sizes[layer + 1], self.sizes[layer], TOGETHER):
            new = np.arange(begin, min(begin + TOGETHER, self.sizes[layer]))
            ids, sims = self.search(self.vectors[new], BUILD_WIDTH, layer)
            leads = self._decide(new, ids, sims)
            new, ids, sims = new[leads], ids[leads], sims[leads]
            among = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(among, -np.inf)
            ids_among, sims_among = _best(new, among)
            self._link(layer, new, np.hstack([ids, ids_among]), np.hstack([sims, sims_among]))

    def nodes(self, size: int | None = None) -> np.ndarray:
        """The leaders among the first ``size`` vectors."""
        leader = self.leader[:size]
        return np.flatnonzero(leader == np.arange(len(leader)))

    def _decide(self, new: np.ndarray, ids: np.ndarray | None = None, sims: np.ndarray | None = None) -> np.ndarray:
        """Hang new vectors on a close leader, of those found or among themselves; which ones lead."""
        leads = np.ones(len(new), bool)
        if ids is not None:
            best = sims.argmax(axis=1)
            hangs = np.flatnonzero(sims[np.arange(len(new)), best] >= self.close)
            self.leader[new[hangs]] = ids[hangs, best[hangs]]
            leads[hangs] = False
        among = np.tril(self.vectors[new] @ self.vectors[new].T, -1)
        for row in np.flatnonzero((among >= self.close).any(axis=1) & leads):
            ahead = np.flatnonzero((among[row] >= self.close) & leads)
            if len(ahead):
                leads[row] = False
                self.leader[new[row]] = new[ahead[among[row, ahead].argmax()]]
        self.leader[new[leads]] = new[leads]
        return leads

    def _link(self, layer: int, new: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> None:
        """Link new nodes with spread-out neighbours, and those back with them."""
        order = np.argsort(-sims, axis=1, kind="stable")
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        found = self.vectors[ids]
        between = found @ found.transpose(0, 2, 1)
        # A candidate nearer to a chosen neighbour than to the node itself is passed over.
        open_, rows = sims > -np.inf, np.arange(len(new))
        links, near = self.links[layer], self.near[layer]
        for slot in range(LINKS):
            pick = open_.argmax(axis=1)
            has = open_[rows, pick]
            links[new[has], slot], near[new[has], slot] = ids[rows, pick][has], sims[rows, pick][has]
            open_ &= between[rows, pick] <= sims
            open_[rows, pick] = False
        source, slot = np.nonzero(links[new, :LINKS] >= 0)
        target, source = links[new[source], slot], new[source]
        sim = near[source, slot]
        known = (links[target, :LINKS] == source[:, None]).any(axis=1)
        target, source, sim = target[~known], source[~known], sim[~known]
        touched = np.unique(target)
        old_row, old_slot = np.nonzero(links[touched, LINKS:] >= 0)
        old = touched[old_row], old_slot + LINKS
        target = np.concatenate([target, old[0]])
        source, sim = np.concatenate([source, links[old]]), np.concatenate([sim, near[old]])
        order = np.lexsort([-sim, target])
        target, source, sim = target[order], source[order], sim[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        kept = place < LINKS
        links[target[kept], LINKS + place[kept]], near[target[kept], LINKS + place[kept]] = source[kept], sim[kept]

    def search(self, queries: np.ndarray, width: int, layer: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best nodes found for each query, with their cosines; -1 where fewer exist."""
        top = len(self.sizes) - 1
        nodes = self.nodes(self.sizes[top])
        sims = queries @ self.vectors[nodes].T
        some = min(width if layer == top else 4, len(nodes))
        best = np.argpartition(-sims, some - 1, axis=1)[:, :some]
        ids, sims = nodes[best], np.take_along_axis(sims, best, 1)
        for at in range(top - 1, layer - 1, -1):
            ids, sims = self._walk(at, queries, ids, sims, width if at == layer else 4)
        return ids, sims

    def _walk(self, layer: int, queries: np.ndarray, ids: np.ndarray, sims: np.ndarray, width: int):
        """From the given nodes, follow links of the best nodes not yet left, until all of the beam are."""
        links, rows = self.links[layer], np.arange(len(queries))
        seen = np.zeros((len(queries), self.sizes[layer] + 1), bool)  # the last column stands for -1
        seen[rows[:, None], ids] = True
        more = ((0, 0), (0, max(STEPS, width) - ids.shape[1]))
        ids = np.pad(ids, more, constant_values=-1)
        sims = np.pad(sims, more, constant_values=-np.inf)
        ahead = sims.copy()
        while True:
            best = np.argpartition(-ahead[rows], STEPS - 1, axis=1)[:, :STEPS]
            open_ = np.take_along_axis(ahead[rows], best, 1) > -np.inf
            going = open_.any(axis=1)
            rows, best, open_ = rows[going], best[going], open_[going]
            if not len(rows):
                return ids[:, :width], sims[:, :width]
            ahead[rows[:, None], best] = -np.inf
            next_ = np.where(open_[:, :, None], links[ids[rows[:, None], best]], -1)
            for step in range(STEPS):  # a node that several links lead to counts once
                nodes = next_[:, step]
                nodes[seen[rows[:, None], nodes]] = -1
                seen[rows[:, None], nodes] = True
            next_ = next_.reshape(len(rows), -1)
            row, slot = np.nonzero(next_ >= 0)
            found = np.full(next_.shape, -np.inf, np.float32)
            found[row, slot] = np.einsum("kd,kd->k", queries[rows[row]], self.vectors[next_[row, slot]])
            all_sims = np.hstack([sims[rows], found])
            best = np.argpartition(-all_sims, ids.shape[1] - 1, axis=1)[:, :ids.shape[1]]
            sims[rows] = np.take_along_axis(all_sims, best, 1)
            ids[rows] = np.take_along_axis(np.hstack([ids[rows], next_]), best, 1)
            ahead[rows] = np.take_along_axis(np.hstack([ahead[rows], found]), best, 1)
