"""Spanning forests of links found inside one block of rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class Forest:
    """Union-find over row numbers that keeps the links that joined two trees."""

    def __init__(self, size: int):
        self.roots = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def find(self, x: int) -> int:
        roots = self.roots
        while roots[x] != x:
            roots[x] = roots[roots[x]]
            x = roots[x]
        return x

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        for a, b in zip(left.tolist(), right.tolist()):
            x, y = self.find(a), self.find(b)
            if x != y:
                self.roots[max(x, y)] = min(x, y)
                self.links.append((a, b))
        while not np.array_equal(deeper := self.roots[self.roots], self.roots):
            self.roots = deeper


def link_neighbours(groups: np.ndarray, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar rows of each group, with no pair listed whose rows are connected already.

    ``groups`` holds ascending group numbers; ``similar`` tells of pairs of
    row numbers whether they are.  Rows are compared at distance one, two and
    so on, for all groups at once.
    """
    forest = Forest(len(groups))
    rows, distance = np.arange(len(groups)), 0
    while True:
        distance += 1
        rows = rows[: np.searchsorted(rows, len(groups) - distance)]
        rows = rows[groups[rows] == groups[rows + distance]]
        if not len(rows):
            return forest.links
        open_rows = rows[forest.roots[rows] != forest.roots[rows + distance]]
        if len(open_rows):
            found = open_rows[similar(open_rows, open_rows + distance)]
            if len(found):
                forest.join(found, found + distance)


def link_matrix(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the symmetric boolean matrix ``linked`` connects."""
    size = len(linked)
    unseen = np.ones(size, dtype=bool)
    links: list[tuple[int, int]] = []
    for start in range(size):
        if not unseen[start]:
            continue
        unseen[start] = False
        queue = [start]
        while queue:
            node = queue.pop()
            new = np.flatnonzero(linked[node] & unseen)
            unseen[new] = False
            links += [(node, other) for other in new.tolist()]
            queue += new.tolist()
    return links
