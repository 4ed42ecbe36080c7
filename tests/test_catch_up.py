"""Catching up on several staged batches: the result, the counts per run, and a broken batch."""

import os

import pytest
from pyspark.sql import functions as F

from closepass import runtime
from closepass.plans import batch, catch_up
from closepass.schemas import BATCH_TABLE
from closepass.sources.loads import LoadTable
from conftest import assert_same_rows, rows_of

TIME = runtime.DEFAULT_LOAD_TIME
FIELDS = [
    "id", "neo_reference_id", "name", "absolute_magnitude_h", "is_potentially_hazardous_asteroid",
    "estimated_diameter_km_max", "estimated_diameter_km_min", "close_approach_date_full", "velocity_kps",
    "miss_distance_km", "orbiting_body", "date", "is_sentry_object",
]


def staged(spark, *rows):
    """Made-up staged rows of (run date, id, name); an id of over 20 characters breaks a rule."""
    text = [(r, i, i, n, "20", "False", "2", "1", "", "5", "9", "Earth", r, "False") for r, i, n in rows]
    return spark.createDataFrame(text, ["batch_date", *FIELDS])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    assert_same_rows(catch_up.catch_up_load(spark, tables), catch_up.CATCH_UP_LOAD_SQL, tables)


def test_one_pass_equals_merging_run_by_run(spark, sf001, tmp_path):
    one, many = (batch.loaded_table(spark, sf001, f"{tmp_path}/{n}") for n in ("one", "many"))
    rows = catch_up.waiting_rows(spark.read.parquet(f"{sf001}/staged_rows.parquet"), one)
    runs = sorted(r.batch_date for r in rows.select("batch_date").distinct().collect())[:3]
    rows = rows.filter(F.col("batch_date") <= runs[-1])
    catch_up.load_waiting(spark, rows, one, TIME, f"{tmp_path}/at-once")
    batch.merge_by_key(spark, sf001, runs[0], work_dir=f"{tmp_path}/merged")
    many.root = f"{tmp_path}/merged/table"
    for run in runs[1:]:
        catch_up.load_waiting(spark, rows.filter(F.col("batch_date") == run), many, TIME, f"{tmp_path}/{run}")
    want = sorted(rows_of(one.read()), key=str)
    assert sorted(rows_of(many.read()), key=str) == want
    catch_up.load_waiting(spark, rows, one, "2025-06-01 00:00:00", f"{tmp_path}/again")
    assert sorted(rows_of(one.read()), key=str) == want


def test_counts_of_each_run(spark, tmp_path):
    table = LoadTable(spark, f"{tmp_path}/table", BATCH_TABLE)
    catch_up.load_waiting(spark, staged(spark, ("2024-01-01", "a", "one")), table, TIME, f"{tmp_path}/1")
    rows = staged(
        spark, ("2024-01-01", "a", "old"), ("2024-01-08", "a", "two"), ("2024-01-08", "b", "two"),
        ("2024-01-15", "b", "three"), ("2024-01-15", "c", "three"), ("2024-01-15", "x" * 21, "three"),
    )
    catch_up.load_waiting(spark, rows, table, TIME, f"{tmp_path}/2")
    runs = spark.read.parquet(f"{tmp_path}/2/runs").orderBy("batch_date").collect()
    assert [tuple(r) for r in runs] == [("2024-01-08", 1, 1, 0), ("2024-01-15", 1, 1, 1)]
    assert {r.id: r.name for r in table.read().collect()} == {"a": "two", "b": "three", "c": "three"}
    assert [r.rule for r in spark.read.parquet(f"{tmp_path}/2/rejected").filter("column_name = 'id'").collect()] == ["max_length"]
    assert not [p for p in os.listdir(tmp_path / "2/staged") if p.startswith("batch_date=")]


def test_a_broken_batch_stops_there(spark, tmp_path, monkeypatch):
    table = LoadTable(spark, f"{tmp_path}/table", BATCH_TABLE)
    load = catch_up.load_runs

    def breaking(rows, *args):  # made to fail whenever the second run is among the rows
        if rows.filter("batch_date = '2024-01-08'").count():
            raise OSError("made to fail")
        load(rows, *args)

    monkeypatch.setattr(catch_up, "load_runs", breaking)
    rows = staged(spark, ("2024-01-01", "a", "1"), ("2024-01-08", "b", "2"), ("2024-01-15", "c", "3"))
    with pytest.raises(OSError, match="made to fail"):
        catch_up.load_waiting(spark, rows, table, TIME, f"{tmp_path}/w")
    assert [r.id for r in table.read().collect()] == ["a"]
    left = sorted(p for p in os.listdir(tmp_path / "w/staged") if p.startswith("batch_date="))
    assert left == ["batch_date=2024-01-08", "batch_date=2024-01-15"]
