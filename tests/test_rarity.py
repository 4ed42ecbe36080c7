"""Rarity of approaches: against SQL that compares all pairs, cut into one strip and into many."""

import os
import random

import numpy as np
import pytest

from closepass.operators import dominance
from closepass.plans import rarity
from conftest import assert_same_rows


@pytest.mark.parametrize(("scale", "strip_rows"), [("sf0.01", 600), ("sf0.01", 10**6), ("odd", 20)])
def test_matches_sql(spark, scale, strip_rows):
    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    assert_same_rows(rarity.approach_rarity(spark, tables, strip_rows=strip_rows), rarity.APPROACH_RARITY_SQL, tables)


@pytest.mark.parametrize("kind", ["ties", "ever rarer", "one value"])
def test_equal_and_ordered_values(spark, tmp_path, kind):
    """Made-up points: few values with many ties, points that only the first one matches, and a third of one value."""
    rng = random.Random(7)
    if kind == "ties":
        rows = [(rng.randrange(9), float(rng.randrange(5)), float(rng.randrange(5))) for _ in range(300)]
    elif kind == "ever rarer":
        rows = [(0, 0.0, 1e9)] + [(i, float(i), float(i)) for i in range(1, 300)]
    else:
        rows = [(i, 1.0, 1.0) if i % 3 == 0 else (i // 2, rng.random() * 2, rng.random() * 2) for i in range(300)]
    points = spark.createDataFrame(rows, "time long, distance double, size double")
    counts = {tuple(r)[:2]: r.matches for r in dominance.count_matches(points, 8, f"{tmp_path}/a").collect()}
    last = {tuple(r)[:3]: r.last for r in dominance.latest_matches(points, 8, f"{tmp_path}/b", 40).collect()}
    assert set(last) == set(rows)
    for t, d, s in rows:
        found = [u for u, e, z in rows if e <= d and z >= s]
        assert counts[d, s] == len(found)
        assert last[t, d, s] == max((u for u in found if u < t), default=None)


def test_no_points_give_no_rows(spark, tmp_path):
    points = spark.createDataFrame([], "time long, distance double, size double")
    assert dominance.count_matches(points, 1, f"{tmp_path}/a").count() == 0
    assert dominance.latest_matches(points, 1, f"{tmp_path}/b").count() == 0


def test_weight_before():
    values, weights = np.array([3, 1, 2, 2, 5]), np.array([1, 10, 100, 1000, 10000])
    assert dominance.weight_before(values, weights).tolist() == [0, 0, 10, 10, 1111]
