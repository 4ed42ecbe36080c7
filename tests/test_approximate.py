"""Sketch-based reports checked against exact brute-force answers."""

import math
import os

import pytest

from closepass.plans import record_jobs as rj
from conftest import duck


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def tables(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def test_approx_unique_objects_within_two_percent(spark, tables):
    exact = duck(tables).execute("SELECT count(DISTINCT id) FROM neo_records").fetchall()[0][0]
    est = rj.approx_unique_objects(spark, tables).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_speed_quantiles_rank_error(spark, tables):
    values = sorted(
        v for (v,) in duck(tables).execute(
            f"SELECT {rj.number_text(rj.FIRST_APPROACH + '.relative_velocity.kilometers_per_second')} FROM neo_records"
        ).fetchall() if v is not None
    )
    n = len(values)
    for row in rj.approx_speed_quantiles(spark, tables).collect():
        target = math.ceil(row.quantile * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert ranks, "the estimate must be one of the input values"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_frequent_objects_thresholds(spark, tables):
    counts = dict(duck(tables).execute(
        "SELECT id, count(*) FROM neo_records WHERE id IS NOT NULL GROUP BY id").fetchall())
    n = sum(counts.values())
    got = {r.id: r.rows for r in rj.frequent_objects(spark, tables).collect()}
    for i, c in counts.items():
        if c >= 0.01 * n:
            assert i in got
        if c < 0.005 * n:
            assert i not in got
    for i, c in got.items():
        assert abs(c - counts[i]) <= 0.001 * n
