"""How likely an object is to be hazardous, learned from the objects whose flag is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass import runtime
from closepass.functions.columns import cast_double
from closepass.operators.clean import has_key
from closepass.plans.repair import object_master

# One in so many objects is held out from learning, to measure the estimates.
HOLD_OUT = 5
# A group of objects counts as much as the wider group around it once it has so many with a known flag.
PRIOR_OBJECTS = 20
# Magnitude of an object of 1 km in diameter that reflects 5 % of the light, as the larger diameter estimate assumes.
MAGNITUDE_AT_1_KM = 18.87


def closest_approaches(records: DataFrame) -> DataFrame:
    """``id`` and ``closest_km``, the smallest distance among all approaches listed for it."""
    distances = F.transform("close_approach_data", lambda a: cast_double(a.miss_distance.kilometers))
    closest = F.array_min(F.filter(distances, lambda km: km >= 0))
    return records.filter(has_key("id")).groupBy("id").agg(F.min(closest).alias("closest_km"))


def _bin(value: Column, low: int, high: int) -> Column:
    """The whole number below ``value``, between two bounds; one below the lower bound if it is missing."""
    within = F.least(F.greatest(F.floor(value), F.lit(low)), F.lit(high))
    return F.when(value.isNull() | F.isnan(value), low - 1).otherwise(within).cast("int")


def measured(objects: DataFrame) -> DataFrame:
    """Add ``size_bin``, half magnitudes, and ``reach_bin``, powers of two of the closest approach.

    A missing magnitude is derived from the diameter.  The bins are bounded, so
    there are at most 60 x 32 groups whatever the number of objects.
    """
    diameter = F.when(F.col("estimated_diameter_km_max") > 0, F.col("estimated_diameter_km_max"))
    magnitude = F.coalesce("absolute_magnitude_h", F.lit(MAGNITUDE_AT_1_KM) - 5 * F.log10(diameter))
    return objects.withColumns(
        {"size_bin": _bin(2 * magnitude, 11, 69), "reach_bin": _bin(F.log2(F.col("closest_km") + 1), 0, 30)}
    )


def estimated(objects: DataFrame) -> DataFrame:
    """Add ``probability`` to objects with ``known_flag``, ``held_out`` and both bins.

    It is the hazardous share among known objects of about the same size and
    closest approach.  Groups of few known objects lean on all objects of that
    size, and those on all objects.  Held-out objects are never counted.
    """
    learned = F.col("known_flag").isNotNull() & ~F.col("held_out")
    groups = objects.groupBy("size_bin", "reach_bin").agg(
        F.count_if(learned).alias("known"), F.count_if(learned & F.col("known_flag")).alias("hazardous")
    )

    def share(window: Window | None, wider: Column, weight: int) -> Column:
        hazardous, known = (F.sum(c).over(window) if window else F.col(c) for c in ("hazardous", "known"))
        return (hazardous + weight * wider) / (known + weight)

    overall = share(Window.partitionBy(), F.lit(0.5), 1)
    by_size = share(Window.partitionBy("size_bin"), F.col("overall"), PRIOR_OBJECTS)
    rates = groups.withColumn("overall", overall).withColumn("by_size", by_size)
    rates = rates.select("size_bin", "reach_bin", share(None, F.col("by_size"), PRIOR_OBJECTS).alias("probability"))
    return objects.join(F.broadcast(rates), ["size_bin", "reach_bin"])


def hazard_estimates(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The probability that each object is hazardous, also for those that no record gives a flag.

    The weekly load has to assume a flag where none is stated; this says how
    much to trust it.  A fifth of the flagged objects, chosen by a hash of the
    id, is held out so that the estimates can be checked against their flags.
    """
    closest = closest_approaches(runtime.read_table(spark, tables_dir, "neo_records"))
    flag = F.col("is_potentially_hazardous_asteroid")
    objects = measured(object_master(spark, tables_dir).join(closest, "id")).select(
        "id",
        flag.alias("known_flag"),
        (flag.isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(HOLD_OUT)) == 0)).alias("held_out"),
        "size_bin",
        "reach_bin",
    )
    # Objects are counted and then scored; stored, their records are read once.
    path = f"{work_dir or runtime.new_run_dir(spark, 'hazard')}/objects"
    objects.write.mode("overwrite").parquet(path)
    return estimated(spark.read.schema(objects.schema).parquet(path)).select("id", "known_flag", "held_out", "probability")
