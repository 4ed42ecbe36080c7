"""JDBC round trips against an in-process, in-memory Derby database (no server)."""

import uuid

from pyspark.sql import functions as F

from closepass.sources import jdbc
from conftest import rows_of

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
# Required text gets a declared length; nullable text keeps the default type,
# which accepts nulls on insert.
TYPES = ("id VARCHAR(20), neo_reference_id VARCHAR(20), batch_date VARCHAR(20), "
         "absolute_magnitude_h DECIMAL(10,6), estimated_diameter_km_max DECIMAL(15,6), "
         "estimated_diameter_km_min DECIMAL(15,6), velocity_kps DECIMAL(15,6), miss_distance_km DECIMAL(15,6)")


def _url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def _loaded(spark, sf001):
    return spark.read.parquet(f"{sf001}/neo_loaded.parquet").filter(F.col("id").rlike("^[0-9]+$"))


def test_append_then_read_in_parallel_ranges(spark, sf001):
    url = _url()
    rows = _loaded(spark, sf001)
    jdbc.write_table(rows, url, "NEO_LOADED", "append", DRIVER, TYPES, batch_size=1000, num_partitions=4)
    back = jdbc.read_table(
        spark, url, "NEO_LOADED", DRIVER, partition_column="velocity_kps", lower_bound=0, upper_bound=60,
        num_partitions=4,
    )
    assert back.rdd.getNumPartitions() == 4
    assert sorted(rows_of(back), key=str) == sorted(rows_of(rows), key=str)
    assert dict(back.dtypes)["miss_distance_km"] == "decimal(15,6)"


def test_replace_truncates_and_keeps_types(spark, sf001):
    url = _url()
    rows = _loaded(spark, sf001)
    jdbc.write_table(rows, url, "NEO_LOADED", "append", DRIVER, TYPES)
    one_batch = rows.filter(F.col("batch_date") == "2024-09-23")
    jdbc.write_table(one_batch, url, "NEO_LOADED", "overwrite", DRIVER)
    back = jdbc.read_table(spark, url, "NEO_LOADED", DRIVER, predicates=['"batch_date" < \'2024\'', '"batch_date" >= \'2024\''])
    assert sorted(rows_of(back), key=str) == sorted(rows_of(one_batch), key=str)
    assert dict(back.dtypes)["absolute_magnitude_h"] == "decimal(10,6)"


def test_column_types_ddl():
    from closepass.schemas import BATCH_TABLE, BATCH_TEXT_LIMITS

    ddl = jdbc.column_types_ddl(BATCH_TABLE, {"id": 20, "batch_date": 20})
    assert "id VARCHAR(20)" in ddl and "absolute_magnitude_h DECIMAL(10,6)" in ddl
    assert "name" not in ddl and BATCH_TEXT_LIMITS["name"] == 255
