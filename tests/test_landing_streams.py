"""Streams over real files, and alerts across restarts."""

import json
import os

import pytest
from closepass.streaming import alerts
from conftest import duck, rows_of

HEADER = (
    "id,neo_reference_id,name,absolute_magnitude_h,is_potentially_hazardous_asteroid,estimated_diameter_km_max,"
    "estimated_diameter_km_min,close_approach_date_full,velocity_kps,miss_distance_km,orbiting_body,date,is_sentry_object"
)


def record(i, date="2024-01-08", flag=True, km="1000", body="Earth"):
    """A made-up raw record."""
    near = {"orbiting_body": body, "miss_distance": {"kilometers": km}, "relative_velocity": {"kilometers_per_second": "5"}}
    return {"id": i, "name": i, "is_potentially_hazardous_asteroid": flag, "close_approach_data": [near], "date": date}


def land(folder, name, *records):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(list(records), indent=2))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_alert_for_each_object_and_date(spark, scale):
    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    got, able = rows_of(alerts.hazard_alerts(spark, tables)), duck(tables).execute(alerts.CLOSE_HAZARDS_SQL).fetchall()
    assert len(got) == len({r[:2] for r in able}) > 0 and {r[:2] for r in got} == {r[:2] for r in able}
    assert set(got) <= set(able)
