"""Column expressions shared by the jobs; all are built-in Spark functions."""

from geotrail.functions.geo import cell_index, haversine_km, in_cell, cell_box
from geotrail.functions.text import (
    file_name,
    file_stem,
    label_stem,
    parse_datetime,
    split_lines,
    tokenize,
)
from geotrail.functions.time import hour_start, seconds_between

__all__ = [
    "cell_index",
    "cell_box",
    "file_name",
    "file_stem",
    "haversine_km",
    "hour_start",
    "in_cell",
    "label_stem",
    "parse_datetime",
    "seconds_between",
    "split_lines",
    "tokenize",
]
