"""Estimated hazard of objects: held-out flags, missing measures and what the estimates may depend on."""

import os

import pytest
from pyspark.sql import functions as F

from closepass.plans import hazard_model

OBJECTS = "id int, known_flag boolean, held_out boolean, size_bin int, reach_bin int"


def test_held_out_flags_are_told_apart(spark):
    rows = hazard_model.hazard_estimates(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1").toPandas()
    known = rows.known_flag.notna()
    assert rows.id.is_unique and rows.probability.between(0, 1).all() and not rows.held_out[~known].any()
    assert 0.15 < rows.held_out[known].mean() < 0.25
    tested = rows[rows.held_out]
    hazardous = tested.known_flag.astype(bool)
    ranks = tested.probability.rank()
    pairs = hazardous.sum() * (~hazardous).sum()
    assert (ranks[hazardous].sum() - hazardous.sum() * (hazardous.sum() + 1) / 2) / pairs > 0.88
    assert tested.probability.mean() == pytest.approx(hazardous.mean(), rel=0.15)


def test_every_object_gets_an_estimate(spark, odd):
    ids = spark.read.parquet(f"{odd}/neo_records.parquet").filter("id <> ''").select("id").distinct()
    rows = hazard_model.hazard_estimates(spark, odd)
    assert rows.count() == ids.count() == rows.filter("probability between 0 and 1").join(ids, "id").count()


def test_held_out_flags_change_no_estimate(spark):
    """Made-up objects: all in one group are held out, so it leans on the others of its size."""
    rows = [(i, i % 3 == 0, i % 5 == 0, i % 2, 0) for i in range(200)] + [(i, True, True, 1, 7) for i in range(200, 210)]
    objects = spark.createDataFrame(rows, OBJECTS)
    other = objects.withColumn("known_flag", F.expr("if(held_out, not known_flag, known_flag)"))
    got, again = ({r.id: r.probability for r in hazard_model.estimated(x).collect()} for x in (objects, other))
    assert got == again and len(got) == 210 and abs(got[200] - got[1]) < 0.02


def test_without_known_flags_the_estimate_is_even(spark):
    objects = spark.createDataFrame([(1, None, False, 10, -1)], OBJECTS)
    assert hazard_model.estimated(objects).first().probability == 0.5
    assert hazard_model.estimated(objects.limit(0)).count() == 0


def test_measures_fall_into_bounded_groups(spark):
    """Made-up measures: none, impossible ones, and a magnitude that follows from the diameter."""
    rows = [(None, None, None), (float("nan"), -1.0, 0.0), (-500.0, 1.0, 1e300), (18.87, None, 8.0), (None, 1.0, 9.0)]
    objects = spark.createDataFrame(rows, "absolute_magnitude_h double, estimated_diameter_km_max double, closest_km double")
    got = [(r.size_bin, r.reach_bin) for r in hazard_model.measured(objects).collect()]
    assert got[0] == (10, -1) and got[2] == (11, 30) and got[3] == got[4] == (37, 3)
    assert all(10 <= size <= 69 and -1 <= reach <= 30 for size, reach in got)
