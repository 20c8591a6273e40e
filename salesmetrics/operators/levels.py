"""Levels of a series of daily sums, split where cumulative deviations from the mean are too large."""

from __future__ import annotations

from fractions import Fraction


def level_starts(values: list[int], threshold: str = "1.63") -> list[int]:
    """Where each level of ``values`` begins, the first at 0.

    In a stretch of n values with standard deviation s, the sum of the first k less k times the
    mean stays below about 1.63 s sqrt(n) in 99 of 100 cases if the level is steady. Where it does
    not, the stretch is split at its peak, the first one on ties, and both parts are looked at in
    the same way. All sums are whole numbers, so the result does not depend on rounding.
    """
    starts, open_parts = [], [(0, len(values))]
    while open_parts:
        first, end = open_parts.pop()
        part, n = values[first:end], end - first
        total, squares = sum(part), sum(x * x for x in part)
        peak, split, reached = 0, 0, 0
        for k, value in enumerate(part[:-1], 1):
            reached += value
            if (size := abs(n * reached - k * total)) > peak:
                peak, split = size, k
        if peak and peak * peak >= Fraction(threshold) ** 2 * n * (n * squares - total * total):
            open_parts += [(first + split, end), (first, first + split)]
        else:
            starts.append(first)
    return starts
