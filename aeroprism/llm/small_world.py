"""Hierarchical navigable small-world graph of unit vectors, in numpy.

Many searches advance together, one step at a time, so that each step is a few
array operations.
"""

from __future__ import annotations

import numpy as np

DEGREE = 12
BATCH = 512


def layer_sizes(size: int, layers: int) -> list[int]:
    """Rows of each layer, the full one first."""
    return [size // DEGREE ** k for k in range(layers)]


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` vectors met per query, with cosines, best first.

    Each query expands its best unexpanded vector until its beam has none left.
    Free places of the beam hold -1.
    """
    count, rows = len(queries), np.arange(len(queries))
    ids = np.full((count, beam), -1, np.int64)
    near = np.full((count, beam), -np.inf, np.float32)
    open_ = np.zeros((count, beam), bool)
    met = np.zeros((count, len(links)), bool)
    ids[:, 0], open_[:, 0], met[rows, entries] = entries, True, True
    near[:, 0] = np.einsum("ij,ij->i", queries, vectors[entries])
    live = rows
    while len(live):
        best = np.where(open_[live], near[live], -np.inf).argmax(1)
        more = open_[live, best]
        live, best = live[more], best[more]
        if not len(live):
            break
        open_[live, best] = False
        step = links[ids[live, best]]
        fresh = (step >= 0) & ~met[live[:, None], step]
        met[live[:, None], np.where(step >= 0, step, ids[live, best][:, None])] = True
        cosines = np.where(fresh, np.einsum("ij,ikj->ik", queries[live], vectors[step]), -np.inf)
        every = np.concatenate([near[live], cosines], 1)
        top = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        take = lambda old, new: np.take_along_axis(np.concatenate([old, new], 1), top, 1)
        ids[live], open_[live] = take(ids[live], np.where(fresh, step, -1)), take(open_[live], fresh)
        near[live] = np.take_along_axis(every, top, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def spread(vectors: np.ndarray, base: np.ndarray, ids: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` links per base vector, best first and in different directions.

    A candidate closer to a chosen link than to the base waits until the places
    left over are filled. Without this rule, groups of near copies would link
    among themselves only.
    """
    count, width = ids.shape
    mutual = np.einsum("ijk,ilk->ijl", vectors[ids], vectors[ids])
    chosen = np.zeros((count, width), bool)
    for c in range(width):
        covered = (chosen & (mutual[:, c] > near[:, c, None])).any(1)
        chosen[:, c] = (ids[:, c] >= 0) & ~covered & (chosen.sum(1) < keep)
    rank = np.where(chosen, 0, np.where(ids >= 0, 1, 2)) * width + np.arange(width)
    return np.take_along_axis(ids, np.argsort(rank, axis=1)[:, :keep], 1)


class SmallWorld:
    """The graph over ``vectors`` (unit rows, in random order)."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.layers = layers or []
        if not self.layers:
            # As rows come in random order, each layer is a prefix of the one below.
            size = len(vectors)
            while True:
                self.layers.append(self._build(size))
                if size <= BATCH:
                    break
                size //= DEGREE

    def _build(self, size: int) -> np.ndarray:
        own, degree = self.vectors[:size], 2 * DEGREE
        links = np.full((size, degree), -1, np.int64)
        for at in range(0, size, BATCH):
            new = np.arange(at, min(size, at + BATCH))
            mutual = own[new] @ own[new].T
            np.fill_diagonal(mutual, -np.inf)
            width = min(degree, len(new) - 1)
            close = np.argpartition(-mutual, max(width - 1, 0), axis=1)[:, :width]
            ids, near = new[close] if width else np.empty((len(new), 0), np.int64), np.take_along_axis(mutual, close, 1)
            if at:
                old, cosines = beam_search(own, links[:at], own[new], np.arange(len(new)) % at, 2 * degree)
                ids, near = np.concatenate([ids, old], 1), np.concatenate([near, cosines], 1)
            order = np.argsort(-near, axis=1, kind="stable")
            ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
            found = spread(own, own[new], ids, near, DEGREE)
            links[new, :found.shape[1]] = found
            self._link_back(own, links, new, found)
        return links

    @staticmethod
    def _link_back(own: np.ndarray, links: np.ndarray, new: np.ndarray, found: np.ndarray) -> None:
        source, target = np.repeat(new, found.shape[1]), found.ravel()
        source, target = source[target >= 0], target[target >= 0]
        known = (links[target] == source[:, None]).any(1)
        source, target = source[~known], target[~known]
        while len(target):  # one new link per vector at a time
            ends, first = np.unique(target, return_index=True)
            add = source[first]
            room = (links[ends] < 0).any(1)
            free = (links[ends[room]] < 0).argmax(1)
            links[ends[room], free] = add[room]
            full = ends[~room]
            if len(full):
                ids = np.concatenate([links[full], add[~room][:, None]], 1)
                near = np.einsum("ij,ikj->ik", own[full], own[ids])
                order = np.argsort(-near, axis=1, kind="stable")
                links[full] = spread(own, own[full], np.take_along_axis(ids, order, 1),
                                     np.take_along_axis(near, order, 1), links.shape[1])
            rest = np.ones(len(target), bool)
            rest[first] = False
            source, target = source[rest], target[rest]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of near vectors per query, best first."""
        found = []
        for at in range(0, len(queries), BATCH):
            part = np.ascontiguousarray(queries[at:at + BATCH], np.float32)
            entries = np.zeros(len(part), np.int64)
            for links in self.layers[:0:-1]:
                entries = beam_search(self.vectors, links, part, entries, 8)[0][:, 0]
            found.append(beam_search(self.vectors, self.layers[0], part, entries, beam))
        return tuple(np.concatenate(x) for x in zip(*found))
