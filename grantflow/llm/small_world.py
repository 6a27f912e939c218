"""Hierarchical navigable small-world graphs over unit vectors, built and searched for many
vectors at a time in numpy.

Vectors are inserted in a fixed random order. The graph as it was after the first 1/16,
1/256, ... of the insertions serves as the upper layers: a search walks down them to a
good entry and then keeps a beam of the best vectors in the full graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LINKS = 32  # neighbours of a vector
BUILD_BEAM = 48
LAYER = 16  # each layer has this many times the vectors of the one above
BATCH = 256
STEP = 4  # vectors of the beam whose neighbours are looked up at once


class SmallWorld:
    def __init__(self, vectors: np.ndarray):
        n = len(vectors)
        self.order = np.random.default_rng(5).permutation(n)
        self.x = np.ascontiguousarray(vectors[self.order], np.float32)
        self.graph = np.full((n, LINKS), -1, np.int32)
        sizes = [n]
        while sizes[-1] > LAYER * LINKS:
            sizes.append(sizes[-1] // LAYER)
        self.layers: list[np.ndarray] = []
        built = 0
        for size in reversed(sizes):
            while built < size:
                end = min(size, built + min(BATCH, max(built, LINKS)))
                self._insert(built, end)
                built = end
            if size < n:
                self.layers.append(self.graph[:size].copy())

    def _insert(self, start: int, end: int) -> None:
        """Link vectors to the best of those before them and of their own batch."""
        new = self.x[start:end]
        own = new @ new.T
        np.fill_diagonal(own, -2)
        ids = np.argsort(-own, axis=1)[:, :BUILD_BEAM] + start
        sims = np.take_along_axis(own, ids - start, 1)
        if start:
            near, close = self._beam(new, BUILD_BEAM, self.graph, start)
            ids, sims = np.hstack([near, ids]), np.hstack([close, sims])
        at = np.arange(start, end)
        self.graph[at] = self._diverse(at, ids, sims)
        # The way back: those that were chosen reconsider their neighbours.
        target = self.graph[at].ravel()
        source = np.repeat(at, LINKS)[target >= 0]
        target = target[target >= 0]
        close = np.einsum("ij,ij->i", self.x[source], self.x[target])
        order = np.lexsort((-close, target))
        source, target, close = source[order], target[order], close[order]
        who, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(first, append=len(target)))
        keep = place < LINKS
        ids = np.full((len(who), 2 * LINKS), -1, np.int64)
        ids[:, :LINKS] = self.graph[who]
        ids[np.searchsorted(who, target[keep]), LINKS + place[keep]] = source[keep]
        sims = np.einsum("ijk,ik->ij", self.x[ids], self.x[who])
        self.graph[who] = self._diverse(who, ids, np.where(ids >= 0, sims, -2))

    def _diverse(self, who: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Choose neighbours that are closer to the vector than to each other, then fill up
        with the closest of the rest."""
        order = np.argsort(-sims, axis=1)[:, : 2 * LINKS]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        valid = (sims > -2) & (ids != who[:, None])
        valid[:, 1:] &= ids[:, 1:] != ids[:, :-1]
        near = self.x[ids]
        among = near @ near.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            covered = (chosen & (among[:, k] > sims[:, k, None])).any(1)
            chosen[:, k] = valid[:, k] & ~covered & (chosen.sum(1) < LINKS // 2)
        rank = np.where(chosen, 2, np.where(valid, 1, 0)) * 4 + sims
        best = np.argsort(-rank, axis=1)[:, :LINKS]
        out = np.where(np.take_along_axis(valid, best, 1), np.take_along_axis(ids, best, 1), -1)
        return np.pad(out, ((0, 0), (0, LINKS - out.shape[1])), constant_values=-1)

    def _beam(self, queries, beam, graph, size, entry=None) -> tuple[np.ndarray, np.ndarray]:
        """Best vectors of a graph for each query: ids and similarities, best first."""
        if entry is None:
            entry = np.zeros((len(queries), 1), np.int64)
            for layer in self.layers:
                if len(layer) < size:
                    entry = self._beam(queries, STEP, layer, len(layer), entry)[0][:, :1]
        n, every = len(queries), np.arange(len(queries))
        ids = np.full((n, beam), -1, np.int64)
        sims = np.full((n, beam), -2, np.float32)
        ids[:, :1] = entry
        sims[:, 0] = np.einsum("ij,ij->i", queries, self.x[entry[:, 0]])
        done = np.zeros((n, beam), bool)
        seen = np.zeros((n, size + 1), bool)  # the last column stands for no neighbour
        seen[every, entry[:, 0]] = True
        seen[:, size] = True
        active = every
        while len(active):
            open_ = np.where(done[active] | (ids[active] < 0), -3, sims[active])
            pick = np.argsort(-open_, axis=1)[:, :STEP]
            usable = np.take_along_axis(open_, pick, 1) > -3
            active, pick, usable = active[usable[:, 0]], pick[usable[:, 0]], usable[usable[:, 0]]
            if not len(active):
                break
            found = graph[np.take_along_axis(ids[active], pick, 1)].astype(np.int64)
            found = np.where(usable[:, :, None] & (found >= 0) & (found < size), found, size)
            found = np.sort(found.reshape(len(active), -1), axis=1)
            fresh = ~seen[active[:, None], found]
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            seen[active[:, None], found] = True
            flags = done[active]
            np.put_along_axis(flags, pick, True, 1)
            row, column = np.nonzero(fresh)
            close = np.full(found.shape, -2, np.float32)
            close[row, column] = np.einsum("ij,ij->i", self.x[found[row, column]], queries[active[row]])
            all_sims = np.hstack([sims[active], close])
            order = np.argsort(-all_sims, axis=1)[:, :beam]
            sims[active] = np.take_along_axis(all_sims, order, 1)
            both = np.hstack([ids[active], np.where(fresh, found, -1)])
            ids[active] = np.take_along_axis(both, order, 1)
            done[active] = np.take_along_axis(np.hstack([flags, np.zeros(found.shape, bool)]), order, 1)
        return ids, sims

    def within(
        self, queries: np.ndarray, least: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, vector) with a similarity of at least ``least``, some queries at a
        time. A beam that ends full of such vectors is widened until it holds them all."""
        for start in range(0, len(queries), BATCH):
            todo = np.arange(start, min(start + BATCH, len(queries)))
            width = min(beam, len(self.x))
            while len(todo):
                if width == len(self.x):
                    q, v = np.nonzero(queries[todo] @ self.x.T >= least)
                    yield todo[q], self.order[v]
                    break
                ids, sims = self._beam(queries[todo], width, self.graph, len(self.x))
                full = sims[:, -1] >= least
                q, v = np.nonzero((sims >= least) & ~full[:, None])
                yield todo[q], self.order[ids[q, v]]
                todo, width = todo[full], min(4 * width, len(self.x))
