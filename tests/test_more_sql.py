"""Further jobs against their SQL statements."""

import os

import pytest

from closepass.plans import record_jobs
from conftest import rows_of


def test_json_roundtrip_keeps_nested_groups(spark, sf001):
    got = rows_of(record_jobs.json_roundtrip_nested(spark, sf001))
    src = spark.read.parquet(f"{sf001}/neo_records.parquet").select("estimated_diameter", "close_approach_data")
    assert sorted(got, key=str) == sorted(rows_of(src), key=str)


def test_rebalance_spreads_the_hot_object(spark, sf001):
    from pyspark.sql import functions as F

    df = record_jobs.rebalance_rows(spark, sf001, 8)
    assert df.rdd.getNumPartitions() == 8
    hot = df.groupBy("id").count().orderBy(F.desc("count")).first().id
    parts = df.filter(F.col("id") == hot).select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts == 8
