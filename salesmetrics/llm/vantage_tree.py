"""Pairs of 64-bit fingerprints within a few bits of each other, by vantage-point trees.

Yianilos, "Data structures and algorithms for nearest neighbor search in general metric
spaces" (1993). A node splits its points by their Hamming distance to a vantage point.
By the triangle inequality, two points within ``radius`` of each other differ by at most
``radius`` in that distance, so only points near the boundary matter to both sides.

Each point has one home leaf. A point inside a boundary also visits the outer side if it
lies within ``radius`` of it; points outside don't visit inwards. So every close pair
meets in exactly one leaf, where at least one of the two is at home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# (vantage point, largest distance inside, inner subtree, outer subtree), or a leaf's number.
Tree = tuple | int
BLOCK = 1024


def build(points: np.ndarray, leaves: int, radius: int) -> Tree:
    """A tree over ``points`` with up to ``leaves`` leaves."""
    numbers = iter(range(leaves))

    def grow(points: np.ndarray, leaves: int) -> Tree:
        boundary = _boundary(points, radius) if leaves > 1 else None
        if boundary is None:
            return next(numbers)
        vantage, most, distance = boundary
        inside = distance <= most
        share = min(max(round(leaves * inside.mean()), 1), leaves - 1)
        return vantage, most, grow(points[inside], share), grow(points[~inside], leaves - share)

    return grow(points, leaves)


def places(tree: Tree, points: np.ndarray, home: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every leaf that some points belong to or visit: its number, the points, which are at home."""
    if not isinstance(tree, tuple):
        if len(points):
            yield tree, points, home
        return
    vantage, most, inner, outer = tree
    for side, part in zip((inner, outer), _sides(vantage, most, points, home, radius)):
        yield from places(side, *part, radius)


def close_pairs(points: np.ndarray, home: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of ``points`` within ``radius`` bits of which one at least is at home, each once."""
    boundary = _boundary(points[home], radius) if len(points) > 2 * BLOCK else None
    if boundary is not None:
        for part in _sides(*boundary[:2], points, home, radius):
            yield from close_pairs(*part, radius)
        return
    own, guests = points[home], points[~home]
    for start in range(0, len(own), BLOCK):
        block, rest = own[start : start + BLOCK], np.concatenate([own[start:], guests])
        a, b = np.nonzero(np.bitwise_count(block[:, None] ^ rest[None, :]) <= radius)
        later = b > a
        yield block[a[later]], rest[b[later]]


def _sides(vantage, most, points, home, radius):
    distance = np.bitwise_count(points ^ vantage).astype(np.int64)
    inside = distance <= most
    inner = np.where(home, inside, distance - radius <= most)
    outer = distance + radius > most
    return (points[inner], home[inner]), (points[outer], (home & ~inside)[outer])


def _boundary(points: np.ndarray, radius: int):
    """A vantage point and distance that split ``points`` with few of them near the boundary."""
    best = None
    for vantage in points[:: max(1, len(points) // 8)]:
        distance = np.bitwise_count(points ^ vantage).astype(np.int64)
        within = np.cumsum(np.bincount(distance, minlength=65))
        for most in np.flatnonzero((within >= len(points) / 4) & (within <= len(points) * 3 / 4)):
            crossing = within[most] - (within[most - radius] if most >= radius else 0)
            smaller = min(within[most], len(points) - within[most])
            if best is None or crossing / smaller < best[0]:
                best = crossing / smaller, vantage, int(most), distance
    return best and best[1:]
