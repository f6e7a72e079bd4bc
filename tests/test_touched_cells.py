"""Cells that points are copied to before they are compared."""

from __future__ import annotations

import random

from crashlens.operators.near_repeats import chord_length, with_touched_cells


def test_points_are_copied_to_few_cells(spark):
    """Cells that the surface of the sphere does not cross, or that lie out of reach, hold no crash near the point."""
    rng, points = random.Random(1), []
    for _ in range(2_000):
        p = [rng.gauss(0, 1) for _ in range(3)]
        points.append([c / sum(q * q for q in p) ** 0.5 for c in p])
    chord = chord_length(200)
    copies = with_touched_cells(spark.createDataFrame(points, "x double, y double, z double"), 2 * chord, chord, "cell")
    assert 2_000 <= copies.count() < 2_000 * 6  # eight each without regard to the surface
    assert copies.select("x", "y", "z").distinct().count() == 2_000
