"""Jobs over staged batch text rows and the older key=value approach text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass import runtime
from closepass.functions import columns as fn
from closepass.operators import clean
from closepass.plans.sql_parts import number_text
from closepass.sources import staged


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime.read_table(spark, tables_dir, "staged_rows")


def staged_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows typed exactly as written, with no cleaning."""
    return staged.type_staged(_staged(spark, tables_dir))


def cast_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir).select(
        "source_file", "line_no", F.col("velocity_kps").alias("text"),
        fn.cast_double(F.col("velocity_kps")).alias("value"),
    )


CAST_DOUBLE_SQL = f"""
SELECT source_file, line_no, velocity_kps AS text, {number_text('velocity_kps')} AS value
FROM staged_rows
"""


def cast_boolean(spark: SparkSession, tables_dir: str, null_as: bool = True) -> DataFrame:
    """Flag text to non-null booleans: ``True``/``False``, anything else ``null_as``."""
    rows = _staged(spark, tables_dir)
    return rows.select(
        "source_file", "line_no",
        F.coalesce(fn.parse_flag_text(F.col("is_potentially_hazardous_asteroid")), F.lit(null_as)).alias("hazardous"),
        F.coalesce(fn.parse_flag_text(F.col("is_sentry_object")), F.lit(null_as)).alias("sentry"),
    )


CAST_BOOLEAN_SQL = """
SELECT source_file, line_no,
       CASE is_potentially_hazardous_asteroid WHEN 'True' THEN true WHEN 'False' THEN false ELSE true END AS hazardous,
       CASE is_sentry_object WHEN 'True' THEN true WHEN 'False' THEN false ELSE true END AS sentry
FROM staged_rows
"""


def stamp_batch(
    spark: SparkSession,
    tables_dir: str,
    batch_date: str = runtime.DEFAULT_RUN_DATE,
    load_time: dt.datetime | str = runtime.DEFAULT_LOAD_TIME,
) -> DataFrame:
    rows = _staged(spark, tables_dir).filter(F.col("batch_date") == batch_date).select("source_file", "line_no", "id")
    return clean.stamp_batch(rows, batch_date, load_time)


STAMP_BATCH_SQL = f"""
SELECT source_file, line_no, id, TIMESTAMP '{runtime.as_timestamp_literal(runtime.DEFAULT_LOAD_TIME)}' AS created_at,
       batch_date
FROM staged_rows WHERE batch_date = '{runtime.DEFAULT_RUN_DATE}'
"""

KEYS = {
    "kilometers_per_second": "relative_velocity",
    "kilometers_per_hour": "relative_velocity",
    "kilometers": "miss_distance",
    "astronomical": "miss_distance",
}


def extract_keyed_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = runtime.read_table(spark, tables_dir, "approach_text")
    return rows.select(
        "id", "date", "approach_index",
        *[fn.extract_keyed_number(F.col(src), k).alias(k) for k, src in KEYS.items()],
    )


def _keyed_sql(text: str, key: str) -> str:
    rest = f"substr({text}, strpos({text}, '{key}=') + {len(key) + 1})"
    run = f"regexp_extract({rest}, '^([0-9.]+)', 1)"
    return f"CASE WHEN strpos({text}, '{key}=') > 0 AND {run} <> '' THEN TRY_CAST({run} AS DOUBLE) END"


EXTRACT_KEYED_NUMBER_SQL = (
    "SELECT id, date, approach_index, "
    + ", ".join(f"{_keyed_sql(src, k)} AS {k}" for k, src in KEYS.items())
    + " FROM approach_text"
)


def legacy_approach_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed and distance of the first approach, recovered from key=value text."""
    rows = runtime.read_table(spark, tables_dir, "approach_text").filter(F.col("approach_index") == 0)
    return rows.select(
        "id", "date", "close_approach_date_full", "orbiting_body",
        fn.extract_keyed_number(F.col("relative_velocity"), "kilometers_per_second").alias("velocity_kps"),
        fn.extract_keyed_number(F.col("miss_distance"), "kilometers").alias("miss_distance_km"),
    )


LEGACY_APPROACH_MEASURES_SQL = f"""
SELECT id, date, close_approach_date_full, orbiting_body,
       {_keyed_sql('relative_velocity', 'kilometers_per_second')} AS velocity_kps,
       {_keyed_sql('miss_distance', 'kilometers')} AS miss_distance_km
FROM approach_text WHERE approach_index = 0
"""


def _flag_text(c: str) -> str:
    return f"CASE {c} WHEN 'True' THEN true WHEN 'False' THEN false END"


STAGED_CSV_SCAN_SQL = f"""
SELECT batch_date, source_file, line_no, NULLIF(id, '') AS id, NULLIF(neo_reference_id, '') AS neo_reference_id,
       NULLIF(name, '') AS name, {number_text('absolute_magnitude_h')} AS absolute_magnitude_h,
       {_flag_text('is_potentially_hazardous_asteroid')} AS is_potentially_hazardous_asteroid,
       {number_text('estimated_diameter_km_max')} AS estimated_diameter_km_max,
       {number_text('estimated_diameter_km_min')} AS estimated_diameter_km_min,
       NULLIF(close_approach_date_full, '') AS close_approach_date_full,
       {number_text('velocity_kps')} AS velocity_kps, {number_text('miss_distance_km')} AS miss_distance_km,
       NULLIF(orbiting_body, '') AS orbiting_body, NULLIF(date, '') AS date,
       {_flag_text('is_sentry_object')} AS is_sentry_object
FROM staged_rows
"""
