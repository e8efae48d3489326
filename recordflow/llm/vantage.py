"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

A node holds a fingerprint, its vantage point, and a radius that halves the
rest: those within it and those beyond. Two fingerprints at most ``near`` bits
apart differ by no more than that in their distance to the vantage point. So
the far side of a branch needs a look only if the radius is that close.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    point: int
    radius: int
    inner: Node | int
    outer: Node | int


def distances(prints: np.ndarray, point: int) -> np.ndarray:
    return np.bitwise_count(prints ^ np.uint64(point)).astype(np.int64)


def halve(sample: np.ndarray) -> tuple[int, int] | None:
    """A vantage point and radius that split the sample best, if any does."""
    best = None
    for point in sample[:: max(1, len(sample) // 8)][:8]:
        far = distances(sample, int(point))
        radius = int(np.partition(far, (len(far) - 1) // 2)[(len(far) - 1) // 2])
        share = np.count_nonzero(far <= radius) / len(far)
        border = np.count_nonzero(np.abs(far - radius) <= 2) / len(far)
        if share < 0.95 and (best is None or border < best[0]):
            best = border, int(point), radius
    return best and best[1:]


def build(sample: np.ndarray, depth: int, first: int = 0) -> tuple[Node | int, int]:
    """A tree with up to ``2**depth`` leaves, numbered from ``first``, and the next number."""
    split = halve(sample) if depth and len(sample) > 8 else None
    if split is None:
        return first, first + 1
    within = distances(sample, split[0]) <= split[1]
    inner, after = build(sample[within], depth - 1, first)
    outer, after = build(sample[~within], depth - 1, after)
    return Node(*split, inner, outer), after


def route(tree: Node | int, prints: np.ndarray, near: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(leaf, those at home there, visitors)``. Each fingerprint has one home
    and visits others, so that any two within ``near`` bits meet in a leaf
    where at least one of them is at home."""
    waiting = [(tree, prints, prints[:0])]
    while waiting:
        node, home, guests = waiting.pop()
        if not isinstance(node, Node):
            if len(home) or len(guests):
                yield node, home, guests
            continue
        inside, outside, guests_in, guests_out = branch(node.point, node.radius, home, guests, near)
        waiting += [(node.inner, inside, guests_in), (node.outer, outside, guests_out)]


def branch(point: int, radius: int, home: np.ndarray, guests: np.ndarray, near: int) -> tuple[np.ndarray, ...]:
    """Homes and guests within the radius and beyond it. Of two neighbours on
    either side, the inner one visits the outer one."""
    far, guests_far = distances(home, point), distances(guests, point)
    leaving = home[(far <= radius) & (far > radius - near)]
    return (
        home[far <= radius],
        home[far > radius],
        guests[guests_far <= radius + near],
        np.concatenate([guests[guests_far > radius - near], leaving]),
    )


def roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while np.any(parent[at] != at):
        at = parent[at]
    return at


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the pairs ``a, b`` under common roots, always the smallest member."""
    while True:
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def link(home: np.ndarray, guests: np.ndarray, near: int, leaf_size: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """``(fingerprint, smallest one it is linked to here)`` for all linked ones:
    a tree of links, not all pairs of a dense group."""
    everyone = np.unique(np.concatenate([home, guests]))
    parent = np.arange(len(everyone))
    waiting = [(home, guests)]
    while waiting:
        home, guests = waiting.pop()
        split = halve(home) if len(home) > leaf_size else None
        if split is not None:
            inside, outside, guests_in, guests_out = branch(*split, home, guests, near)
            waiting += [(inside, guests_in), (outside, guests_out)]
            continue
        others = np.concatenate([home, guests])
        places = np.searchsorted(everyone, others)
        for start in range(0, len(home), 64):
            block = home[start : start + 64]
            a, b = np.nonzero(np.bitwise_count(block[:, None] ^ others[None, :]) <= near)
            unite(parent, places[start + a], places[b])
    top = roots(parent, np.arange(len(everyone)))
    moved = top != np.arange(len(everyone))
    return everyone[moved], everyone[top[moved]]
