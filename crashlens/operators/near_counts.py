"""Counting the points near other points of one block of the map, strip by strip."""

from __future__ import annotations

import numpy as np
import pandas as pd

#: Points whose surroundings are looked up at once.
_CHUNK = 1 << 14


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and for each the range that it is from."""
    sizes = np.maximum(ends - starts, 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes), owner


def count_near(asked: np.ndarray, others: np.ndarray, n: np.ndarray, ids: pd.Series, chord: float) -> np.ndarray:
    """For each asked point, the sum of ``n`` of all other points at most ``chord`` away; those with an id count once an id.

    The block is cut into strips, sorted along each.  In a strip the points near an asked one form a range.  Two look-ups bound
    its sure part, which running totals count, and only points close to the circle's edge are compared one by one.
    """
    found = np.zeros(len(asked), np.int64)
    if not len(asked) or not len(others):
        return found
    up = others.mean(axis=0)
    side = np.cross(up, np.eye(3)[np.abs(up).argmin()])
    axes = np.stack([side, np.cross(up, side), up])
    axes /= np.linalg.norm(axes, axis=1)[:, None]
    flat_asked, flat = asked @ axes.T, others @ axes.T
    depth = max(flat_asked[:, 2].max(), flat[:, 2].max()) - min(flat_asked[:, 2].min(), flat[:, 2].min())
    wide, sure = chord * (1 + 1e-9), max(chord * chord * (1 - 1e-9) - depth * depth, 0.0)
    strips = int(np.clip(np.sqrt(len(others)) / 20, 2, 32))  # in a radius
    height, low = chord / strips, np.minimum(flat_asked.min(axis=0), flat.min(axis=0))
    span = 4 * chord + max(np.ptp(flat[:, 0]), np.ptp(flat_asked[:, 0])) + abs(flat[:, 0].min() - flat_asked[:, 0].min())

    several = ids.notna().to_numpy()
    numbers = pd.factorize(ids[several])[0]
    sides = []
    for chosen in (~several, several):
        place = np.floor((flat[chosen, 1] - low[1]) / height) * span + flat[chosen, 0] - low[0]
        order = np.argsort(place, kind="stable")
        sides.append((place[order], others[chosen][order], order))
    (single_at, singles, order), (several_at, repeated, repeated_order) = sides
    totals, numbers = np.r_[0, np.cumsum(n[~several][order])], numbers[repeated_order]
    weights = np.diff(totals)

    def near(points: np.ndarray, known: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, owner = _ranges(starts, ends)
        away = points[owner] - known[at]
        kept = (away[:, 0] * away[:, 0] + away[:, 1] * away[:, 1] + away[:, 2] * away[:, 2]) <= chord * chord
        return at[kept], owner[kept]

    by_place = np.lexsort((flat_asked[:, 0], np.floor((flat_asked[:, 1] - low[1]) / height)))
    for start in range(0, len(asked), _CHUNK):
        rows = by_place[start : start + _CHUNK]
        points, along, across = asked[rows], flat_asked[rows, 0] - low[0], flat_asked[rows, 1] - low[1]
        strip, sums, pairs = np.floor(across / height), np.zeros(len(rows), np.int64), []
        for step in range(-strips - 1, strips + 2):
            bottom = (strip + step) * height - across  # of the strip, seen from the point
            closest, farthest = np.maximum(np.maximum(bottom, -bottom - height), 0), np.maximum(-bottom, bottom + height)
            outer = np.sqrt(np.maximum(wide * wide - closest * closest, 0)) + chord * 1e-9
            inner = np.sqrt(np.maximum(sure - farthest * farthest, 0)) - chord * 1e-9
            middle = (strip + step) * span + along
            first, last = np.searchsorted(single_at, middle - outer), np.searchsorted(single_at, middle + outer, "right")
            inside = np.searchsorted(single_at, middle - inner), np.searchsorted(single_at, middle + inner, "right")
            from_, to = (np.where(inner > 0, i, last) for i in inside)
            sums += totals[to] - totals[from_]
            for edge in ((first, from_), (to, last)):
                at, owner = near(points, singles, *edge)
                sums += np.bincount(owner, weights[at], len(rows)).astype(np.int64)
            if len(repeated):
                at, owner = near(points, repeated, np.searchsorted(several_at, middle - outer), np.searchsorted(several_at, middle + outer, "right"))
                pairs.append(np.unique(owner * (numbers.max() + 1) + numbers[at]))
        if pairs:
            sums += np.bincount(np.unique(np.concatenate(pairs)) // (numbers.max() + 1), minlength=len(rows))
        found[rows] = sums
    return found
