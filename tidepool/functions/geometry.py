"""Region tests for map selections, as plain Column arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a number that is not null, NaN or infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c != float("inf")) & (c != float("-inf"))


def in_box(x: Column | str, y: Column | str, x_range: tuple[float, float], y_range: tuple[float, float]) -> Column:
    """True when the point lies in the rectangle, edges included; false for null or NaN coordinates."""
    x, y = _col(x), _col(y)
    (x_lo, x_hi), (y_lo, y_hi) = x_range, y_range
    inside = (
        ~F.isnan(x) & ~F.isnan(y)
        & (x >= F.lit(float(x_lo))) & (x <= F.lit(float(x_hi)))
        & (y >= F.lit(float(y_lo))) & (y <= F.lit(float(y_hi)))
    )
    return F.coalesce(inside, F.lit(False))


def in_polygon(x: Column | str, y: Column | str, vertices: Sequence[tuple[float, float]]) -> Column:
    """Even-odd test of a point against a closed polygon of ``(x, y)`` vertices.

    An edge ``(a, b)`` is crossed when exactly one end lies above the point's
    ``y`` and the edge meets that ``y`` right of the point's ``x``. The point is
    inside when the number of crossed edges is odd. A bounding-box test runs
    first, so most points outside skip the edge arithmetic. Null or NaN
    coordinates are outside.
    """
    if len(vertices) < 3:
        raise ValueError("a polygon needs at least three vertices")
    x, y = _col(x), _col(y)
    pts = [(float(a), float(b)) for a, b in vertices]
    crossings = F.lit(0)
    for i, (ax, ay) in enumerate(pts):
        bx, by = pts[(i + 1) % len(pts)]
        if ay == by:
            continue  # a horizontal edge never has exactly one end above the point
        straddles = (F.lit(ay) > y) != (F.lit(by) > y)
        meets_right = x < F.lit(ax) + (y - F.lit(ay)) * F.lit(bx - ax) / F.lit(by - ay)
        crossings = crossings + F.when(straddles & meets_right, 1).otherwise(0)
    xs = [p[0] for p in pts]
    ys = [p[1] for p in pts]
    in_bounds = (
        ~F.isnan(x) & ~F.isnan(y)
        & (x >= min(xs)) & (x <= max(xs)) & (y >= min(ys)) & (y <= max(ys))
    )
    return F.coalesce(F.when(in_bounds, crossings % 2 == 1).otherwise(F.lit(False)), F.lit(False))
