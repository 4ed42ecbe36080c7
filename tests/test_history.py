"""Object versions, the catalogue of approaches and changed ids: against SQL, and on small made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from closepass.plans import history
from conftest import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (history.object_versions, history.OBJECT_VERSIONS_SQL),
        (history.close_approach_catalog, history.CLOSE_APPROACH_CATALOG_SQL),
        (history.renumbered_objects, history.RENUMBERED_OBJECTS_SQL),
    ],
    ids=["versions", "catalog", "renumbered"],
)
def test_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), sql, tables)


def test_a_value_that_returns_makes_a_new_version(spark):
    """Made-up runs of one object: its name changes, returns, goes missing and stays missing; 'b' never changes."""
    names = ["old", "old", "new", "old", None, None]
    rows = [("a", f"2024-01-0{i + 1}", n, i) for i, n in enumerate(names)] + [("b", "2024-01-02", "x", 0)]
    runs = spark.createDataFrame(rows, "id string, batch_date string, name string, other int")
    got = history.versions(runs, ("name",)).orderBy("id", "valid_from").collect()
    assert [tuple(r) for r in got] == [
        ("a", "2024-01-01", "2024-01-03", "old"),
        ("a", "2024-01-03", "2024-01-04", "new"),
        ("a", "2024-01-04", "2024-01-05", "old"),
        ("a", "2024-01-05", None, None),
        ("b", "2024-01-02", None, "x"),
    ]


def test_versions_up_to_a_run_equal_the_table_of_that_run(spark, sf001):
    """What held at a run is what loading all runs up to it leaves in the table."""
    from closepass.operators import keyed
    from closepass.plans.batch import prepare_records

    run = "2024-01-08"
    records = spark.read.parquet(f"{sf001}/neo_records.parquet")
    typed, _ = prepare_records(records.filter(F.col("batch_date") <= run))
    table = keyed.pick_per_key(typed.drop("created_at"), "id", keyed.LATEST_ROW_PREFERENCE)
    held = history.object_versions(spark, sf001).filter(
        (F.col("valid_from") <= run) & (F.col("valid_to").isNull() | (F.col("valid_to") > run))
    )
    columns = ["id", *history.VERSIONED]
    want, got = table.select(columns), held.select(columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_rejected_approaches_keep_their_reason(spark, sf001, tmp_path):
    history.close_approach_catalog(spark, sf001, work_dir=str(tmp_path))
    listed = spark.read.parquet(f"{sf001}/neo_records.parquet").select("id", F.explode("close_approach_data").alias("a"))
    bad = listed.filter("id is null or id = '' or a.epoch_date_close_approach is null").count()
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    assert rejected.count() == bad > 0 and rejected.filter("reason is null").count() == 0


def test_designations(spark):
    """Made-up names with several, broken or empty brackets."""
    names = {
        "(2015 QX12)": "2015 QX12",
        "4711 Kavel (2015 QX12)": "2015 QX12",
        "a (one) b ( two ) c": "two",
        "a (one (two) three)": "two",
        "(one) two (three": None,
        "( )": None,
        "none": None,
        None: None,
    }
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r.name: r.d for r in rows.select("name", history.designation("name").alias("d")).collect()} == names
