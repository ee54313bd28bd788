"""Cover trees over unit vectors, and all close pairs by dual traversal."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = 16
MARGIN = 1e-7


@dataclass
class Node:
    """Points ``start`` to ``stop`` of the tree's order, none farther than
    ``radius`` from ``centre``."""

    centre: np.ndarray
    radius: float
    start: int
    stop: int
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Straight-line distances between unit vectors."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


class CoverTree:
    """Nested levels of centres whose radii at least halve from level to level."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        self._points = points
        self.root = self._build(0, len(points))
        self.points = points[self.order]

    def _build(self, start: int, stop: int) -> Node:
        """A node whose first point is its centre; that point leads its first child too."""
        members = self.order[start:stop]
        centre = self._points[members[0]]
        radius = float(_distances(self._points[members], centre[None])[:, 0].max())
        node = Node(centre, radius, start, stop)
        if stop - start <= LEAF or radius <= MARGIN:
            return node
        groups = []
        while len(members):
            near = _distances(self._points[members], self._points[members[:1]])[:, 0] <= radius / 2
            near[0] = True
            groups.append(members[near])
            members = members[~near]
        if 2 * len(groups) > stop - start:  # mostly single points: one matrix compares them faster than nodes
            return node
        self.order[start:stop] = np.concatenate(groups)
        ends = start + np.cumsum([0, *map(len, groups)])
        node.children = [self._build(int(a), int(b)) for a, b in zip(ends, ends[1:])]
        node.centres = np.stack([c.centre for c in node.children])
        node.radii = np.array([c.radius for c in node.children])
        return node


class Links:
    """Weighted degrees and component labels of points, updated block by block
    so that pairs are never listed."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        self.degrees = np.zeros(len(weights), np.int64)
        self.labels = np.arange(len(weights))

    def add(self, a: np.ndarray, b: np.ndarray, close: np.ndarray) -> None:
        """Links between points ``a`` and ``b`` where the matrix ``close`` is true."""
        self.degrees[a] += close @ self.weights[b]
        self.degrees[b] += close.T @ self.weights[a]
        self.join(a, b, close)

    def join(self, a: np.ndarray, b: np.ndarray, close: np.ndarray) -> None:
        apart = close & (self.labels[a][:, None] != self.labels[b][None, :])
        for i in np.flatnonzero(apart.any(axis=1)):
            met = np.append(self.labels[b[close[i]]], self.labels[a[i]])
            if (met != met[0]).any():
                self.labels[np.isin(self.labels, met)] = met.min()


def link_close(trees: list[CoverTree], offsets: list[int], links: Links, cosine: float) -> None:
    """Add all pairs with at least ``cosine`` similarity: within one tree, or between two.

    Two nodes are skipped when even their nearest points must be too far apart, by their
    covering radii, and linked as a whole when even their farthest must be close."""
    reach = float(np.sqrt(2.0 - 2.0 * cosine))
    one, two = trees[0], trees[-1]
    numbers = [offset + tree.order for offset, tree in zip(offsets, trees)]
    of_one, of_two = numbers[0], numbers[-1]
    stack = [(one.root, two.root)]
    while stack:
        a, b = stack.pop()
        if a is b:
            if a.children:
                gaps = _distances(a.centres, a.centres) - a.radii[:, None] - a.radii[None, :]
                near = np.argwhere(np.triu(gaps <= reach + MARGIN, 1))
                stack.extend((a.children[i], a.children[j]) for i, j in near)
                stack.extend((c, c) for c in a.children if c.stop - c.start > 1)
            else:
                points, ids = one.points[a.start : a.stop], of_one[a.start : a.stop]
                close = points @ points.T >= cosine
                np.fill_diagonal(close, False)
                links.degrees[ids] += close @ links.weights[ids]
                links.join(ids, ids, close)
            continue
        ids = of_one[a.start : a.stop], of_two[b.start : b.stop]
        apart = float(_distances(a.centre[None], b.centre[None])[0, 0])
        if apart + a.radius + b.radius <= reach - MARGIN:
            links.add(*ids, np.ones((len(ids[0]), len(ids[1])), bool))
        elif not a.children and not b.children:
            links.add(*ids, one.points[a.start : a.stop] @ two.points[b.start : b.stop].T >= cosine)
        else:
            lefts = (a.children, a.centres, a.radii) if a.children else ([a], a.centre[None], np.array([a.radius]))
            rights = (b.children, b.centres, b.radii) if b.children else ([b], b.centre[None], np.array([b.radius]))
            gaps = _distances(lefts[1], rights[1]) - lefts[2][:, None] - rights[2][None, :]
            stack.extend((lefts[0][i], rights[0][j]) for i, j in np.argwhere(gaps <= reach + MARGIN))
