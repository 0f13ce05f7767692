"""Detect linear separation of two classes, which rules out a finite logistic regression fit."""

from fractions import Fraction
from itertools import permutations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

# A class label (1 or -1) and two coordinates.
Point = tuple[int, Fraction, Fraction]


def are_separable(points: DataFrame) -> bool:
    """Return whether the finite ``x``, ``y`` points are linearly separable by ``side``.

    Points may lie on the line. Candidate lines are found in exact arithmetic on a small working
    set of extreme points. Each candidate is then checked against the full table, and the points
    with the smallest margin are added to the working set.
    """
    working_set = _find_extreme_points(points, list(product((-1, 0, 1), repeat=2)))
    while normal := _find_separating_normal(working_set):
        extreme_points = _find_extreme_points(points, [normal])
        if extreme_points <= working_set:
            return True
        working_set |= extreme_points
    return False


def _find_extreme_points(points: DataFrame, normals: list[tuple]) -> set[Point]:
    """Return the point with the smallest signed margin for each class and normal vector."""
    coords = struct("x", "y")
    margins = (
        col("side") * (float(a) * col("x") + float(b) * col("y")) for a, b in normals
    )
    extremes = points.groupBy("side").agg(
        *(min_by(coords, struct(m, coords)) for m in margins)
    )
    # Readings are decimals, so convert via repr to keep collinear points exactly collinear.
    return {
        (label, Fraction(repr(x)), Fraction(repr(y)))
        for label, *extreme_coords in extremes.collect()
        for x, y in extreme_coords
    }


def _find_separating_normal(points: set[Point]) -> tuple | None:
    """Return the normal vector of a separating line, or None if there is none.

    If a separating line exists, one passes through two of the points, so only pairs are checked.
    """
    distinct_coords = sorted({(x, y) for _, x, y in points})
    if len(distinct_coords) < 2:
        return 1, 0
    for (x0, y0), (x1, y1) in permutations(distinct_coords, 2):
        a, b = y1 - y0, x0 - x1
        if all(label * (a * (x - x0) + b * (y - y0)) >= 0 for label, x, y in points):
            l1_norm = abs(a) + abs(b)
            return a / l1_norm, b / l1_norm
    return None
