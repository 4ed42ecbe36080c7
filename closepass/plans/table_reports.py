"""Reports over the loaded table.

Each job reads the table and runs one aggregate.  The SQL constants beside
them state the same results in plain SQL over tables registered under
their names; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass import runtime
from closepass.operators import reports


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime.read_table(spark, tables_dir, "neo_loaded")


def batch_quality(spark: SparkSession, tables_dir: str, batch_date: str = runtime.DEFAULT_RUN_DATE) -> DataFrame:
    """Quality summary of one loaded batch (the weekly run's closing check)."""
    return reports.batch_quality(_loaded(spark, tables_dir), batch_date)


BATCH_QUALITY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(DISTINCT date) AS BIGINT) AS unique_dates,
       CAST(sum(CASE WHEN is_potentially_hazardous_asteroid THEN 1 ELSE 0 END) AS BIGINT) AS hazardous_count,
       CAST(sum(estimated_diameter_km_max) AS DOUBLE) / count(estimated_diameter_km_max) AS avg_diameter,
       max(created_at) AS last_update
FROM neo_loaded WHERE batch_date = '{runtime.DEFAULT_RUN_DATE}'
"""


def table_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality summary of the whole loaded table."""
    return reports.table_quality(_loaded(spark, tables_dir))


TABLE_QUALITY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(DISTINCT date) AS BIGINT) AS unique_dates,
       CAST(sum(CASE WHEN is_potentially_hazardous_asteroid THEN 1 ELSE 0 END) AS BIGINT) AS hazardous_count
FROM neo_loaded
"""


def batch_quality_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly summary for every scheduled run date, empty runs included.

    The table is aggregated once by batch (partial aggregation first), then
    joined to the distinct scheduled run dates: one small join, not one
    query per run.
    """
    runs = (
        runtime.read_table(spark, tables_dir, "feed_runs")
        .filter(F.col("trigger") == "scheduled")
        .select("run_date")
        .distinct()
    )
    per_batch = _loaded(spark, tables_dir).groupBy("batch_date").agg(*reports.quality_columns())
    joined = runs.join(per_batch, runs.run_date == per_batch.batch_date, "left")
    return joined.select(
        "run_date",
        F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce("unique_dates", F.lit(0)).cast("bigint").alias("unique_dates"),
        "hazardous_count",
        "avg_diameter",
        "last_update",
    )


BATCH_QUALITY_ALL_RUNS_SQL = """
WITH runs AS (SELECT DISTINCT run_date FROM feed_runs WHERE trigger = 'scheduled'),
b AS (
  SELECT batch_date, count(*) AS total_records, count(DISTINCT date) AS unique_dates,
         sum(CASE WHEN is_potentially_hazardous_asteroid THEN 1 ELSE 0 END) AS hazardous_count,
         CAST(sum(estimated_diameter_km_max) AS DOUBLE) / count(estimated_diameter_km_max) AS avg_diameter,
         max(created_at) AS last_update
  FROM neo_loaded GROUP BY batch_date)
SELECT r.run_date, CAST(coalesce(b.total_records, 0) AS BIGINT) AS total_records,
       CAST(coalesce(b.unique_dates, 0) AS BIGINT) AS unique_dates,
       CAST(b.hazardous_count AS BIGINT) AS hazardous_count, b.avg_diameter, b.last_update
FROM runs r LEFT JOIN b ON r.run_date = b.batch_date
"""


def total_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_records(_loaded(spark, tables_dir))


TOTAL_RECORDS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_records FROM neo_loaded"


def hazardous_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hazardous_count(_loaded(spark, tables_dir))


HAZARDOUS_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS BIGINT) AS hazardous_count FROM neo_loaded
"""


def objects_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.objects_per_date(_loaded(spark, tables_dir))


OBJECTS_PER_DATE_SQL = "SELECT date, CAST(count(*) AS BIGINT) AS count FROM neo_loaded GROUP BY date ORDER BY date"


def average_diameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_diameter(_loaded(spark, tables_dir))


AVERAGE_DIAMETER_SQL = """
SELECT CAST(sum(estimated_diameter_km_max) AS DOUBLE) / count(estimated_diameter_km_max) AS avg_diameter FROM neo_loaded
"""


def speed_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.speed_statistics(_loaded(spark, tables_dir))


SPEED_STATISTICS_SQL = """
SELECT CAST(min(velocity_kps) AS DOUBLE) AS min_speed, CAST(max(velocity_kps) AS DOUBLE) AS max_speed,
       CAST(sum(velocity_kps) AS DOUBLE) / count(velocity_kps) AS avg_speed
FROM neo_loaded
"""


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.missing_values(_loaded(spark, tables_dir))


MISSING_VALUES_SQL = """
SELECT CAST(sum(CASE WHEN velocity_kps = 0 THEN 1 ELSE 0 END) AS BIGINT) AS missing_velocity,
       CAST(sum(CASE WHEN miss_distance_km = 0 THEN 1 ELSE 0 END) AS BIGINT) AS missing_distance
FROM neo_loaded
"""

MEASURES = [
    "absolute_magnitude_h",
    "estimated_diameter_km_max",
    "estimated_diameter_km_min",
    "velocity_kps",
    "miss_distance_km",
]


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.summary_statistics(_loaded(spark, tables_dir), MEASURES)


SUMMARY_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max
FROM neo_loaded"""
    for c in MEASURES
)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quality_report(_loaded(spark, tables_dir))


QUALITY_REPORT_SQL = """
WITH s AS (
  SELECT CAST(count(*) AS DOUBLE) AS total_records,
         CAST(count(DISTINCT id) AS DOUBLE) AS unique_objects,
         CAST(count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS DOUBLE) AS hazardous_count,
         CAST(sum(estimated_diameter_km_max) AS DOUBLE) / count(estimated_diameter_km_max) AS avg_diameter,
         CAST(min(velocity_kps) AS DOUBLE) AS min_speed, CAST(max(velocity_kps) AS DOUBLE) AS max_speed,
         CAST(sum(velocity_kps) AS DOUBLE) / count(velocity_kps) AS avg_speed,
         CAST(sum(CASE WHEN velocity_kps = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS missing_velocity,
         CAST(sum(CASE WHEN miss_distance_km = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS missing_distance
  FROM neo_loaded)
SELECT 'total_records' AS "check", 'total_records' AS metric, total_records AS value FROM s
UNION ALL SELECT 'unique_objects', 'unique_objects', unique_objects FROM s
UNION ALL SELECT 'hazardous_objects', 'hazardous_count', hazardous_count FROM s
UNION ALL SELECT 'average_diameter', 'avg_diameter', avg_diameter FROM s
UNION ALL SELECT 'speed_statistics', 'min_speed', min_speed FROM s
UNION ALL SELECT 'speed_statistics', 'max_speed', max_speed FROM s
UNION ALL SELECT 'speed_statistics', 'avg_speed', avg_speed FROM s
UNION ALL SELECT 'missing_values', 'missing_velocity', missing_velocity FROM s
UNION ALL SELECT 'missing_values', 'missing_distance', missing_distance FROM s
UNION ALL SELECT 'objects_per_date', date, CAST(count(*) AS DOUBLE) FROM neo_loaded GROUP BY date
"""


def hazardous_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows flagged hazardous; the flag filter reaches the scan."""
    return _loaded(spark, tables_dir).filter(F.col(reports.HAZARD)).select(
        "id", "name", "date", "estimated_diameter_km_max", "velocity_kps", "miss_distance_km"
    )


HAZARDOUS_OBJECTS_SQL = """
SELECT id, name, date, estimated_diameter_km_max, velocity_kps, miss_distance_km
FROM neo_loaded WHERE is_potentially_hazardous_asteroid
"""


def batch_rows(spark: SparkSession, tables_dir: str, batch_date: str = runtime.DEFAULT_RUN_DATE) -> DataFrame:
    """Rows one run loaded (a pushed-down equality filter on the run date)."""
    return _loaded(spark, tables_dir).filter(F.col("batch_date") == batch_date)


BATCH_ROWS_SQL = f"SELECT * FROM neo_loaded WHERE batch_date = '{runtime.DEFAULT_RUN_DATE}'"


def recent_records(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.recent_records(_loaded(spark, tables_dir), k)


RECENT_RECORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS rank, id, name, date, created_at, batch_date
FROM neo_loaded ORDER BY created_at DESC, id LIMIT 10
"""


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5, columns: list[str] | None = None) -> DataFrame:
    if n not in (5, 10, 15):
        raise ValueError("preview shows 5, 10 or 15 rows")
    return reports.preview(_loaded(spark, tables_dir), n, columns)


def monthly_approach_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rollup of the loaded table by the feed date's month."""
    t = _loaded(spark, tables_dir)
    return t.groupBy(F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("objects"),
        F.count_if(F.col(reports.HAZARD)).cast("bigint").alias("hazardous"),
        F.min(F.when(F.col("miss_distance_km") > 0, F.col("miss_distance_km"))).alias("closest_km"),
        reports.mean_of("velocity_kps").alias("avg_speed"),
    )


MONTHLY_APPROACH_SUMMARY_SQL = """
SELECT substr(date, 1, 7) AS month, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS objects,
       CAST(count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS BIGINT) AS hazardous,
       min(miss_distance_km) FILTER (WHERE miss_distance_km > 0) AS closest_km,
       CAST(sum(velocity_kps) AS DOUBLE) / count(velocity_kps) AS avg_speed
FROM neo_loaded GROUP BY 1
"""
