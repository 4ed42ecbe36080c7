"""Alerts on hazardous objects that pass Earth closely, each raised once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass import runtime
from closepass.operators import extract
from closepass.operators.clean import has_key
from closepass.plans.sql_parts import FIRST_APPROACH, number_text
from closepass.streaming.jobs import run_to_end, stream_table

# About 0.05 astronomical units, the distance below which an object can count as potentially hazardous.
ALERT_DISTANCE_KM = 7_500_000.0


def is_earth(body: Column) -> Column:
    return F.lower(F.regexp_replace(body, r"(?U)^\s+|\s+\z", "")) == "earth"


def close_hazards(records: DataFrame, distance_km: float = ALERT_DISTANCE_KM) -> DataFrame:
    """First approaches to Earth, nearer than ``distance_km``, of objects flagged as hazardous.

    A missing flag, id, body or distance qualifies for nothing.
    """
    flagged = records.filter(F.col("is_potentially_hazardous_asteroid") & has_key("id"))
    passes = extract.first_approach(flagged, keep=["id", "date", "name"])
    near = (F.col("miss_distance_km") >= 0) & (F.col("miss_distance_km") < distance_km)
    return passes.filter(is_earth(F.col("orbiting_body")) & near).select(
        "id", "date", "name", "miss_distance_km", "velocity_kps"
    )


def start_hazard_alerts(
    records: DataFrame, work_dir: str, distance_km: float = ALERT_DISTANCE_KM, processing_time: str | None = None
):
    """Start the alert stream over streamed ``records``; returns the running query.

    Which ids and feed dates have had their alert is streaming state, one small
    row for each, kept in the checkpoint without an end: a record can land
    however late and must not alert again.  Alerts go to ``alerts`` through
    Spark's file sink, which notes the files of every finished micro-batch.  So
    after a stop anywhere, a repeated micro-batch neither loses nor repeats one.
    For many millions of alerts, set the RocksDB state store on the session.
    """
    alerts = close_hazards(records, distance_km).dropDuplicates(["id", "date"])
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", f"{work_dir}/alerts")
    writer = writer.option("checkpointLocation", f"{work_dir}/checkpoint")
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def hazard_alerts(
    spark: SparkSession,
    tables_dir: str,
    distance_km: float = ALERT_DISTANCE_KM,
    work_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Alerts on everything landed so far: one per object and feed date, however often its record landed."""
    work_dir = work_dir or runtime.new_run_dir(spark, "alerts")
    run_to_end(start_hazard_alerts(stream_table(spark, tables_dir, "neo_records", max_files), work_dir, distance_km))
    return spark.read.parquet(f"{work_dir}/alerts")


# Every record that may give an alert its figures; an alert is one of these rows for each id and date.
CLOSE_HAZARDS_SQL = f"""
SELECT * FROM (
  SELECT id, date, name, {number_text(FIRST_APPROACH + '.miss_distance.kilometers')} AS miss_distance_km,
         {number_text(FIRST_APPROACH + '.relative_velocity.kilometers_per_second')} AS velocity_kps
  FROM neo_records
  WHERE is_potentially_hazardous_asteroid AND id <> '' AND lower(trim({FIRST_APPROACH}.orbiting_body)) = 'earth')
WHERE miss_distance_km >= 0 AND miss_distance_km < {ALERT_DISTANCE_KM}
"""
