"""An R-tree over count vectors that finds pairs of sets with a high Jaccard similarity.

Each set becomes a point: how many of its elements fall into each of 64 hash groups. The overlap of two
sets is at most the sum over the groups of the smaller count. For a node of the tree, the largest
counts below it give the same bound for all its sets at once, so whole branches are ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GROUPS = 64
_FANOUT = 16
# Numbers compared in one step of a search.
_STEP = 1 << 22


def count_vectors(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes of each set fall into each group."""
    shift = np.uint64(64 - (GROUPS - 1).bit_length())
    return np.array([np.bincount((s >> shift).astype(np.int64), minlength=GROUPS) for s in sets], np.int32).reshape(-1, GROUPS)


class CountTree:
    """A bulk-loaded tree: points in near order, then nodes of 16 children up to a single root."""

    def __init__(self, points: np.ndarray):
        self.points, self.sizes = points, points.sum(1)
        self.order = np.concatenate([*self._packed(np.arange(len(points))), np.zeros(0, np.int64)]).astype(np.int64)
        self.tops, self.least = [points[self.order]], [self.sizes[self.order]]
        while len(self.tops[-1]) > 1:
            cuts = np.arange(0, len(self.tops[-1]), _FANOUT)
            self.tops.append(np.maximum.reduceat(self.tops[-1], cuts))
            self.least.append(np.minimum.reduceat(self.least[-1], cuts))

    def _packed(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Halve the rows along their widest axis (size or a group) until a node holds them."""
        if len(rows) <= _FANOUT:
            yield rows
            return
        axes = np.column_stack([self.points[rows], self.sizes[rows]])
        axis = int(np.argmax(np.ptp(axes, axis=0)))
        # Whole nodes on the left, so that nodes of 16 in a row stay near to each other.
        middle = -(-(len(rows) // 2) // _FANOUT) * _FANOUT
        split = np.argsort(axes[:, axis], kind="stable")
        yield from self._packed(rows[split[:middle]])
        yield from self._packed(rows[split[middle:]])

    def search(self, queries: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, point) whose bound allows a similarity of ``percent`` / 100 or more."""
        sizes = queries.sum(1)
        if len(queries) and len(self.points):
            yield from self._descend(queries, sizes, np.arange(len(queries)), np.zeros(len(queries), np.int64), len(self.tops) - 1, percent)

    def _descend(self, queries, sizes, asked, nodes, level, percent):
        step = _STEP // GROUPS
        for k in range(0, len(asked), step):
            a, n = asked[k : k + step], nodes[k : k + step]
            bound = np.minimum(queries[a], self.tops[level][n]).sum(1)
            near = bound * (100 + percent) >= percent * (sizes[a] + self.least[level][n])
            a, n = a[near], n[near]
            if level == 0:
                yield a, self.order[n]
                continue
            children = (n[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            real = children < len(self.tops[level - 1])
            yield from self._descend(queries, sizes, np.repeat(a, _FANOUT)[real], children[real], level - 1, percent)


def _common(x: np.ndarray, others: np.ndarray, elements: np.ndarray, starts: np.ndarray, held: np.ndarray) -> np.ndarray:
    """How many elements of the set ``x`` each of ``others`` has; ``held`` is a spare row of False."""
    held[x] = True
    sizes = starts[others + 1] - starts[others]
    ends = np.cumsum(sizes)
    found = held[elements[np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes, sizes)]]
    held[x] = False
    return np.add.reduceat(found, ends - sizes, dtype=np.int64)


def similar_pairs(sets: list[np.ndarray], percent: int, split: int | None = None, seen: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """All pairs with 100 * intersection >= ``percent`` * union, as a position and later ones it pairs with.

    With ``split``, only sets before that position are compared with those from it on. Rows of ``seen``
    are bits; pairs of sets that have one in common are left out. Empty sets are in no pair.
    """
    vectors = count_vectors(sets)
    start = 0 if split is None else split
    tree = CountTree(vectors[start:])
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    names, elements = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
    held = np.zeros(len(names), bool)
    for asked, found in tree.search(vectors if split is None else vectors[:split], percent):
        found = found + start
        ahead = (asked < found) & (sizes[asked] > 0) & (sizes[found] > 0)
        asked, found = asked[ahead], found[ahead]
        order = np.argsort(asked, kind="stable")
        firsts, at = np.unique(asked[order], return_index=True)
        for x, others in zip(firsts.tolist(), np.split(found[order], at[1:]), strict=False):
            if seen is not None:
                others = others[~(seen[others] & seen[x]).any(1)]
            if len(others):
                common = _common(elements[starts[x] : starts[x + 1]], others, elements, starts, held)
                others = others[common * (100 + percent) >= percent * (sizes[x] + sizes[others])]
            if len(others):
                yield x, others


class Forest:
    """Keeps of all pairs those that connect positions for the first time."""

    def __init__(self, count: int):
        self.root = list(range(count))
        self.links: list[tuple[int, int]] = []

    def _find(self, x: int) -> int:
        while self.root[x] != x:
            self.root[x] = self.root[self.root[x]]
            x = self.root[x]
        return x

    def add(self, x: int, others: np.ndarray) -> None:
        for y in others.tolist():
            if (a := self._find(x)) != (b := self._find(y)):
                self.root[b] = a
                self.links.append((x, y))


def linking_pairs(sets: list[np.ndarray], percent: int, split: int | None = None) -> list[tuple[int, int]]:
    """Those of the ``similar_pairs`` that connect all sets without cycles."""
    forest = Forest(len(sets))
    for x, others in similar_pairs(sets, percent, split):
        forest.add(x, others)
    return forest.links
