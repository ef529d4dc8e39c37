"""Nearest places against all distances, near by and far away, over the date line and the poles."""

from __future__ import annotations

import os
import random

import pytest

from geotrail.plans.nearest import activity_starts, nearest_places, stay_places


def found(starts, places, k):
    return {(r.activity_id, r.place_rank): ((r.cell_lat, r.cell_lon), r.distance_km) for r in nearest_places(starts, places, k).collect()}


def test_starts_in_one_street_look_around_once(spark, capsys):
    # made-up starts within a few metres; cubes are ranked for all of them together, not for each
    starts = [(i, 39.93 + 1e-7 * i, 116.35) for i in range(500)]
    places = [(39930 + a, 116350 + b) for a in range(-20, 20) for b in range(-20, 20)]
    near = nearest_places(spark.createDataFrame(starts, "activity_id long, lat double, lon double"), spark.createDataFrame(places, "cell_lat long, cell_lon long"))
    near.explain()
    windows = [line for line in capsys.readouterr().out.splitlines() if "Window [" in line]
    assert windows and not any("activity_id" in line for line in windows)
    assert {(r.cell_lat, r.cell_lon) for r in near.where("place_rank = 1").collect()} == {(39930, 116350)}
