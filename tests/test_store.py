"""The table kept as loads: overlapping and repeated loads, failed ones, absent tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.sources import files
from closepass.sources.loads import LoadTable, load_name

SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
DAY = [dt.datetime(2024, 1, d) for d in range(1, 6)]


@pytest.fixture
def root(tmp_path):
    return f"{tmp_path}/table"


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def held(table):
    return sorted(map(tuple, table.read().collect()))


def test_latest_load_holds_and_the_first_load_time_stays(spark, root):
    base = f"{root}-before"
    rows(spark, ("a", 1, DAY[3]), ("b", 1, DAY[3])).write.parquet(base)
    table = LoadTable(spark, root, SCHEMA, base=base)
    table.write(rows(spark, ("a", 2, DAY[1]), ("c", 2, DAY[1])), load_name(DAY[1], "r2"))
    table.write(rows(spark, ("c", 3, DAY[2])), load_name(DAY[2], "r1"))
    assert held(table) == [("a", 2, DAY[3]), ("b", 1, DAY[3]), ("c", 3, DAY[1])]


def test_overlapping_loads_lose_nothing(spark, root):
    one, two = LoadTable(spark, root, SCHEMA), LoadTable(spark, root, SCHEMA)
    one.create_if_absent()
    seen_by_two = two.read()  # read before the first load is written, as an overlapping run would
    one.write(rows(spark, ("a", 1, DAY[0])), "1")
    two.write(rows(spark, ("b", 2, DAY[0])).join(seen_by_two.select("id"), "id", "left_anti"), "2")
    assert held(one) == held(two) == [("a", 1, DAY[0]), ("b", 2, DAY[0])]


def test_a_repeated_load_replaces_only_itself(spark, root, tmp_path):
    table = LoadTable(spark, root, SCHEMA)
    table.write(rows(spark, ("a", 1, DAY[0])), "1")
    older = {p: p.stat().st_mtime_ns for p in (tmp_path / "table/load=1").iterdir()}
    for _ in range(2):
        table.write(rows(spark, ("a", 2, DAY[1]), ("b", 2, DAY[1])), "2")
    assert table.loads().count() == 3 and held(table) == [("a", 2, DAY[0]), ("b", 2, DAY[1])]
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "table/load=1").iterdir()} == older


def test_a_failed_repeat_leaves_the_table_as_it_was(spark, root):
    table = LoadTable(spark, root, SCHEMA)
    table.write(rows(spark, ("a", 1, DAY[0]), ("b", 1, DAY[0])), "1")
    broken = rows(spark, ("a", 2, DAY[1]), ("b", 2, DAY[1])).withColumn(
        "n", F.when(F.col("id") == "b", F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("n"))
    )
    with pytest.raises(Exception, match="made to fail"):
        table.write(broken, "1")
    assert held(table) == [("a", 1, DAY[0]), ("b", 1, DAY[0])]


def test_a_new_table_is_empty_and_an_existing_one_stays(spark, root):
    table = LoadTable(spark, root, SCHEMA, base=f"{root}-absent")
    assert table.create_if_absent() and table.read().count() == 0 and table.stored_schema() == SCHEMA
    table.write(rows(spark, ("a", 1, DAY[0])), "1")
    assert not table.create_if_absent() and table.read().count() == 1


def test_landed_json_keeps_microseconds(spark, tmp_path):
    when = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    path = files.land_raw(spark.createDataFrame([(when,)], "landed_at timestamp"), str(tmp_path), "2024-05-06")
    assert spark.read.schema("landed_at timestamp").json(path).first().landed_at == when
