"""A ball tree over sparse vectors of whole numbers, for exact inner products.

Every node knows the centroid of its rows and how far the farthest lies from it.
No product of a query with a row of the node exceeds the product with the
centroid plus that radius times the query's length. Bounds are computed in
doubles and rounded up, products at the leaves in 64-bit integers.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

#: Relative allowance for rounding in distances and bounds, far above the errors of doubles.
ROUNDING = 1e-7


@dataclass
class Rows:
    """Sparse rows end to end: row ``i`` has the entries from ``starts[i]`` on."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        ends = np.append(self.starts[1:], len(self.terms))
        sizes = (ends - self.starts)[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - starts, sizes)
        return Rows(starts, self.terms[at], self.values[at])

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * vector[self.terms], self.starts)


@dataclass
class Node:
    terms: np.ndarray
    centre: np.ndarray
    radius: float
    places: np.ndarray
    rows: Rows | None = None
    halves: tuple[Node, Node] | None = None


def grow(rows: Rows, width: int, places: np.ndarray, leaf: int) -> Node:
    """The tree over ``rows``, each of which has an entry; terms lie below
    ``width`` and ``places`` are the numbers that searches return."""
    mean = np.bincount(rows.terms, rows.values, width) / len(places)
    squares = np.add.reduceat(rows.values.astype(float) ** 2, rows.starts)
    away = squares - 2 * rows.times(mean) + mean @ mean
    radius = float(np.sqrt(max(away.max(), 0.0)) + ROUNDING * np.sqrt(squares.max()))
    terms = np.flatnonzero(mean)
    node = Node(terms, mean[terms], radius, places)
    if len(places) <= leaf:
        node.rows = rows
        return node

    def dense(at: int) -> np.ndarray:
        one = rows.take(np.array([at]))
        return np.bincount(one.terms, one.values, width)

    # Two rows far from each other pull the others to their sides.
    first = dense(int(away.argmax()))
    second = dense(int((squares - 2 * rows.times(first)).argmax()))
    order = np.argsort(rows.times(first - second), kind="stable")
    sides = np.sort(order[: len(order) // 2]), np.sort(order[len(order) // 2 :])
    node.halves = tuple(grow(rows.take(side), width, places[side], leaf) for side in sides)
    return node


def best(tree: Node, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and products of the ``k`` rows with the largest product with
    ``query``, those of at least ``floor`` only; ties go to the lower place.

    The subtree with the highest bound is searched first, so the search ends
    with the first bound that is below the ``k``-th product found."""
    length = float(np.sqrt(np.sum(query.astype(float) ** 2)))

    def bound(node: Node) -> float:
        return (float(query[node.terms] @ node.centre) + length * node.radius) * (1 + ROUNDING)

    places, products = np.zeros(0, np.int64), np.zeros(0, np.int64)
    heap, number = [(-bound(tree), 0, tree)], 0
    while heap and -heap[0][0] >= floor:
        node = heapq.heappop(heap)[2]
        for half in node.halves or ():
            number += 1
            heapq.heappush(heap, (-bound(half), number, half))
        if node.rows is not None:
            found = node.rows.times(query)
            near = found >= floor
            places, products = np.append(places, node.places[near]), np.append(products, found[near])
            if len(places) > k:
                order = np.lexsort([places, -products])[:k]
                places, products = places[order], products[order]
            if len(places) == k:
                floor = max(floor, int(products.min()))
    order = np.lexsort([places, -products])
    return places[order], products[order]
