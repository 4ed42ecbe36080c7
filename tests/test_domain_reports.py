"""Size-class, speed-histogram and body-spelling reports against SQL."""

import os

import pytest

from closepass.plans import domain_reports as dr
from conftest import assert_same_rows

CASES = [
    (dr.hazard_by_size_class, dr.HAZARD_BY_SIZE_CLASS_SQL),
    (dr.approach_speed_histogram, dr.APPROACH_SPEED_HISTOGRAM_SQL),
    (dr.orbiting_body_variants, dr.ORBITING_BODY_VARIANTS_SQL),
    (dr.size_estimate_drift, dr.SIZE_ESTIMATE_DRIFT_SQL),
    (dr.run_volume_anomalies, dr.RUN_VOLUME_ANOMALIES_SQL),
    (dr.approach_unit_mismatches, dr.APPROACH_UNIT_MISMATCHES_SQL),
    (dr.object_revisit_intervals, dr.OBJECT_REVISIT_INTERVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    assert_same_rows(job(spark, tables), sql, tables)


def _altered_records(spark, sf001, change):
    """Copy of the landed records with a deliberate change, made up for the test."""
    from closepass import runtime

    folder = runtime.new_run_dir(spark, "altered")
    change(spark.read.parquet(f"{sf001}/neo_records.parquet")).write.parquet(f"{folder}/neo_records.parquet")
    spark.read.parquet(f"{sf001}/feed_runs.parquet").write.parquet(f"{folder}/feed_runs.parquet")
    return folder


def test_size_estimate_drift_finds_a_changed_estimate(spark, sf001):
    from pyspark.sql import functions as F

    def change(df):
        hot = df.groupBy("id").count().orderBy(F.desc("count")).first().id
        late = (F.col("id") == hot) & (F.col("batch_date") >= "2024-07-01")
        bigger = F.struct(
            F.struct(F.lit(0.5).alias("estimated_diameter_min"), F.lit(9.0).alias("estimated_diameter_max"))
            .alias("kilometers"),
            F.col("estimated_diameter.meters").alias("meters"),
        )
        return df.withColumn("estimated_diameter", F.when(late, bigger).otherwise(F.col("estimated_diameter")))

    tables = _altered_records(spark, sf001, change)
    rows = dr.size_estimate_drift(spark, tables).collect()
    assert len(rows) == 1 and rows[0].km_max_values == 2 and rows[0].last_km_max == 9.0
    assert rows[0].first_km_max != 9.0


def test_run_volume_anomalies_flags_a_run_without_records(spark, sf001):
    from pyspark.sql import functions as F

    tables = _altered_records(spark, sf001, lambda df: df.filter(F.col("batch_date") != "2024-06-03"))
    rows = dr.run_volume_anomalies(spark, tables).collect()
    assert [(r.batch_date, r.records, r.objects) for r in rows] == [("2024-06-03", 0, 0)]


def test_run_volume_anomalies_flags_a_thin_run(spark, sf001):
    from pyspark.sql import functions as F

    def change(df):
        thin = (F.col("batch_date") == "2024-06-03") & (F.col("landed_at") > F.lit("2000-01-01").cast("timestamp"))
        keep = ~thin | (F.hash("id", "date", "landed_at") % 10 == 0)
        return df.filter(keep)

    tables = _altered_records(spark, sf001, change)
    rows = dr.run_volume_anomalies(spark, tables).collect()
    assert [r.batch_date for r in rows] == ["2024-06-03"] and rows[0].low_records
