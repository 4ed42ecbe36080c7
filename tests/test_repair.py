"""Other views of the landed runs, and withdrawing or rebuilding them: against SQL, and on small made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from closepass.plans import repair
from closepass.schemas import BATCH_TABLE, LANDED_RECORD_WITH_TIME
from conftest import assert_same_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (repair.history_load, repair.HISTORY_LOAD_SQL),
        (repair.withdraw_load, repair.WITHDRAW_LOAD_SQL),
        (repair.object_master, repair.OBJECT_MASTER_SQL),
        (repair.rebuild_landing, repair.REBUILD_LANDING_SQL),
    ],
    ids=["history", "withdraw", "master", "rebuild"],
)
def test_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), sql, tables)


def test_a_run_replaces_only_the_dates_it_brings(spark):
    """Made-up rows: the second run brings date 2 without object 'a', which stays on date 1."""
    rows = [("a", "1", "r1"), ("b", "1", "r1"), ("a", "2", "r1"), ("b", "2", "r2"), ("b", "3", "r2")]
    loaded = spark.createDataFrame(rows, "id string, date string, batch_date string")
    assert sorted(map(tuple, repair.rows_by_date(loaded).collect())) == [rows[0], rows[1], rows[3], rows[4]]


def test_loading_the_history_again_changes_nothing(spark, sf001, tmp_path):
    first, again = (sorted(rows_of(repair.history_load(spark, sf001, work_dir=str(tmp_path))), key=str) for _ in range(2))
    assert first == again


def test_withdrawing_twice_equals_once(spark, sf001, tmp_path):
    run = "2024-09-16"
    once = repair.withdraw_load(spark, sf001, run)
    once.write.parquet(f"{tmp_path}/neo_loaded.parquet")
    os.symlink(f"{sf001}/neo_records.parquet", tmp_path / "neo_records.parquet")
    stored = spark.read.parquet(f"{sf001}/neo_loaded.parquet")
    assert stored.filter(F.col("batch_date") == run).count() > 0 == once.filter(F.col("batch_date") == run).count()
    twice = repair.withdraw_load(spark, str(tmp_path), run)
    assert once.schema.fieldNames() == BATCH_TABLE.fieldNames() and sorted(rows_of(twice), key=str) == sorted(rows_of(once), key=str)


def test_missing_values_never_hide_known_ones(spark, tmp_path):
    """Made-up records of one object: what the later ones lack comes from earlier ones."""

    def landed(run, name, magnitude, flag, high, low):
        size = {"kilometers": {"estimated_diameter_max": high, "estimated_diameter_min": low}}
        return {"id": "a", "name": name, "absolute_magnitude_h": magnitude, "is_potentially_hazardous_asteroid": flag,
                "estimated_diameter": size, "batch_date": run, "date": run}

    nan = float("nan")
    rows = [landed("1", "one", 20.0, True, 2.0, 1.0), landed("2", "two", nan, None, 9.0, None), landed("3", "", None, None, nan, 5.0)]
    spark.createDataFrame(rows, LANDED_RECORD_WITH_TIME).write.parquet(f"{tmp_path}/neo_records.parquet")
    assert [tuple(r) for r in repair.object_master(spark, str(tmp_path)).collect()] == [("a", "two", 20.0, True, None, 2.0, 1.0, "3")]
