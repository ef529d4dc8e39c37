"""Line simplification of one activity's points, run inside Python workers.

Shipped to executors by value, so executors need no installed copy of the
package. Kept free of other package imports for that reason.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle

EARTH_RADIUS_M = 6371008.8


def kept_points(lat: np.ndarray, lon: np.ndarray, tolerance_m: float) -> np.ndarray:
    """Which points keep a line's shape: both ends and, between two kept
    points, the one farthest from the segment joining them, if it is farther
    than the tolerance (the Douglas-Peucker method)."""
    x = EARTH_RADIUS_M * np.cos(np.radians(lat[0])) * np.radians(lon)
    y = EARTH_RADIUS_M * np.radians(lat)
    keep = np.zeros(len(lat), dtype=bool)
    keep[[0, -1]] = True
    spans = [(0, len(lat) - 1)]
    while spans:
        a, b = spans.pop()
        if b - a < 2:
            continue
        dx, dy = x[b] - x[a], y[b] - y[a]
        px, py = x[a + 1:b] - x[a], y[a + 1:b] - y[a]
        length2 = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length2, 0, 1) if length2 > 0 else 0.0
        off = np.hypot(px - along * dx, py - along * dy)
        far = int(off.argmax())
        if off[far] > tolerance_m:
            middle = a + 1 + far
            keep[middle] = True
            spans += [(a, middle), (middle, b)]
    return keep


def simplify_group(tolerance_m: float):
    """The grouped-map function for one activity's points."""

    def run(points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("seq")
        return points[kept_points(points["lat"].to_numpy(), points["lon"].to_numpy(), tolerance_m)]

    return run


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
