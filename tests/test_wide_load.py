"""The notebook job against a brute-force decoding of the chosen response."""

import json
import math
import os

import pytest

from closepass.plans import wide
from conftest import duck, rows_of


def _num(text):
    import re

    if text is None or not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text):
        return None
    return float(text.strip())


def _zero(v):
    return 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def _text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wide_load_matches_brute_force(spark, scale):
    import datetime as dt

    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    pages = duck(tables).execute(
        "SELECT page_id, request_start, request_end, http_status, fetched_at, body FROM feed_pages"
    ).fetchall()
    full = [p for p in pages if p[3] == 200 and
            dt.date.fromisoformat(p[2]) - dt.timedelta(days=7) == dt.date.fromisoformat(p[1])]
    end = max(p[2] for p in full)
    start = (dt.date.fromisoformat(end) - dt.timedelta(days=7)).isoformat()
    chosen = max((p for p in full if p[1] == start and p[2] == end), key=lambda p: (p[4], p[0]))
    doc = json.loads(chosen[5])
    want = []
    for date, recs in doc["near_earth_objects"].items():
        for r in recs:
            km = ((r.get("estimated_diameter") or {}).get("kilometers") or {})
            ca = r.get("close_approach_data") or []
            a = ca[0] if ca else {}
            rv, md = a.get("relative_velocity") or {}, a.get("miss_distance") or {}
            want.append((
                _text(r.get("id")), _text(r.get("neo_reference_id")), r.get("name"),
                _zero(r.get("absolute_magnitude_h")),
                bool(r.get("is_potentially_hazardous_asteroid") or False),
                _zero(km.get("estimated_diameter_max")), _zero(km.get("estimated_diameter_min")),
                a.get("close_approach_date_full"), a.get("close_approach_date"),
                _zero(_num(rv.get("kilometers_per_second"))), _zero(_num(rv.get("kilometers_per_hour"))),
                _zero(_num(md.get("kilometers"))), _zero(_num(md.get("astronomical"))),
                a.get("orbiting_body") if a.get("orbiting_body") is not None else "Unknown",
                dt.date.fromisoformat(date), bool(r.get("is_sentry_object") or False),
            ))
    got = rows_of(wide.wide_load(spark, tables))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_reversed_range_is_an_error(spark, sf001):
    with pytest.raises(ValueError, match="after end date"):
        wide.wide_load(spark, sf001, end_date="2024-01-08", start_date="2024-01-09")


def test_missing_page_is_an_error(spark, sf001):
    with pytest.raises(ValueError, match="no successful response"):
        wide.wide_load(spark, sf001, end_date="1999-01-08")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wide_load_matches_sql(spark, scale):
    from conftest import assert_same_rows

    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    assert_same_rows(wide.wide_load(spark, tables), wide.WIDE_LOAD_SQL, tables)


def test_measures_that_do_not_fit_fail_the_load(spark):
    """Made-up rows: a speed above the declared nine digits before the point."""
    raw = spark.createDataFrame([("1", 5e12), ("2", 3.5)], "id string, velocity_kps double")
    rest = [c for c in wide.table_measures(wide.WIDE_TABLE) if c != "velocity_kps"]
    rows = raw.selectExpr("*", *[f"0D AS {c}" for c in rest])
    with pytest.raises(ValueError, match="velocity_kps in 1 rows"):
        wide.require_fitting(rows)
    assert wide.require_fitting(rows.filter("id = '2'")).count() == 1
