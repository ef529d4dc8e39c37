"""Clusters of stays against one machine that looks at all pairs."""

from __future__ import annotations

import math
import os
import random

import pytest
from geotrail.plans.stay_clusters import cluster_stays

STAYS = "activity_id long, start_seq int, lat double, lon double"


def clusters(df, *args):
    return {(r.activity_id, r.start_seq): (r.role, (r.cluster_activity_id, r.cluster_start_seq)) for r in cluster_stays(df, *args).collect()}


def test_no_stays(spark):
    assert clusters(spark.createDataFrame([], STAYS)) == {}
