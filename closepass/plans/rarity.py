"""How unusual each approach to Earth was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass import runtime
from closepass.operators import dominance
from closepass.plans.history import CLOSE_APPROACH_CATALOG_SQL, catalog, listed_approaches
from closepass.plans.repair import OBJECT_MASTER_SQL, object_master


def approach_rarity(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, strip_rows: int = dominance.STRIP_ROWS
) -> DataFrame:
    """How many approaches on record were as close by an object as large, and when that last happened before.

    ``matches`` counts the approach itself and has no regard to time;
    ``last_match`` is null for the first of its kind.  Approaches to other
    bodies, without a distance, or of objects of unknown size are left out.
    """
    work_dir = work_dir or runtime.new_run_dir(spark, "rarity")
    listed = listed_approaches(runtime.read_table(spark, tables_dir, "neo_records")).filter(F.col("reason").isNull())
    to_earth = F.lower(F.regexp_replace("orbiting_body", r"(?U)^\s+|\s+\z", "")) == "earth"
    sizes = object_master(spark, tables_dir).select("id", F.col("estimated_diameter_km_max").alias("size"))
    approaches = catalog(listed).filter(to_earth & (F.col("miss_distance_km") >= 0)).join(sizes.filter("size is not null"), "id")
    approaches.select(
        "id", F.unix_micros("approach_time").alias("time"), F.col("miss_distance_km").alias("distance"), "size"
    ).write.mode("overwrite").parquet(f"{work_dir}/approaches")
    points = spark.read.parquet(f"{work_dir}/approaches")

    strips = dominance.strips_for(points.count(), strip_rows)
    matches = dominance.count_matches(points, strips, f"{work_dir}/pairs")
    last = dominance.latest_matches(points, strips, f"{work_dir}/times", strip_rows)
    return points.join(last, ["time", "distance", "size"]).join(matches, ["distance", "size"]).select(
        "id",
        F.timestamp_micros("time").alias("approach_time"),
        F.col("distance").alias("miss_distance_km"),
        F.col("size").alias("estimated_diameter_km_max"),
        "matches",
        F.timestamp_micros("last").alias("last_match"),
    )


APPROACH_RARITY_SQL = f"""
WITH a AS (
  SELECT c.id, approach_time, miss_distance_km AS km, estimated_diameter_km_max AS size
  FROM ({CLOSE_APPROACH_CATALOG_SQL}) c JOIN ({OBJECT_MASTER_SQL}) m ON c.id = m.id
  WHERE lower(trim(orbiting_body)) = 'earth' AND miss_distance_km >= 0 AND estimated_diameter_km_max IS NOT NULL)
SELECT a.id, a.approach_time, a.km AS miss_distance_km, a.size AS estimated_diameter_km_max, count(*) AS matches,
       max(b.approach_time) FILTER (WHERE b.approach_time < a.approach_time) AS last_match
FROM a JOIN a b ON b.km <= a.km AND b.size >= a.size
GROUP BY ALL
"""
