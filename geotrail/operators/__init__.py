"""Reusable DataFrame operators: point pairs, user attachment, components."""

from geotrail.operators.components import connected_components
from geotrail.operators.pairs import point_pairs, segments
from geotrail.operators.points import (
    points_with_user,
    selected_activity_ids,
)

__all__ = [
    "connected_components",
    "point_pairs",
    "points_with_user",
    "segments",
    "selected_activity_ids",
]
