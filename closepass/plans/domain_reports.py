"""Further checks on the feed's data: size classes, speed distribution, body spellings,
estimate drift and run volumes.

Each is one grouped aggregation with map-side combine, reading only the
columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass import runtime
from closepass.functions.columns import parse_date
from closepass.operators import extract
from closepass.plans.sql_parts import number_text

HAZARD = "is_potentially_hazardous_asteroid"


# Diameter classes in kilometres, as lower bounds; zero marks a missing size.
SIZE_CLASSES = [(0.0, "missing"), (1e-9, "under 10 m"), (0.01, "10-100 m"), (0.1, "100 m-1 km"), (1.0, "1 km and over")]


def _size_class(c):
    expr = F.when(c.isNull(), F.lit("missing"))
    for lower, label in reversed(SIZE_CLASSES):
        expr = expr.when(c >= lower, F.lit(label))
    return expr.otherwise(F.lit("missing"))


def hazard_by_size_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows and hazardous share per diameter class of the maximum estimate."""
    t = runtime.read_table(spark, tables_dir, "neo_loaded")
    return t.groupBy(_size_class(F.col("estimated_diameter_km_max")).alias("size_class")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(HAZARD)).cast("bigint").alias("hazardous"),
        (F.count_if(F.col(HAZARD)) / F.count(F.lit(1))).alias("hazardous_share"),
    )


HAZARD_BY_SIZE_CLASS_SQL = """
SELECT CASE WHEN estimated_diameter_km_max >= 1.0 THEN '1 km and over'
            WHEN estimated_diameter_km_max >= 0.1 THEN '100 m-1 km'
            WHEN estimated_diameter_km_max >= 0.01 THEN '10-100 m'
            WHEN estimated_diameter_km_max >= 0.000000001 THEN 'under 10 m'
            ELSE 'missing' END AS size_class,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS BIGINT) AS hazardous,
       count(*) FILTER (WHERE is_potentially_hazardous_asteroid) / count(*) AS hazardous_share
FROM neo_loaded GROUP BY 1
"""

SPEED_BIN_KPS = 5.0


def approach_speed_histogram(spark: SparkSession, tables_dir: str, bin_kps: float = SPEED_BIN_KPS) -> DataFrame:
    """First-approach speeds per run in fixed-width bins; unreadable speeds form a null bin.

    A shift between runs points at a unit or parsing change in the feed.
    """
    recs = runtime.read_table(spark, tables_dir, "neo_records")
    v = extract.approach_columns(0)["velocity_kps"]
    low = (F.floor(v / F.lit(bin_kps)) * F.lit(bin_kps)).cast("double")
    return recs.groupBy("batch_date", low.alias("bin_start")).agg(F.count(F.lit(1)).alias("rows"))


def orbiting_body_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each orbiting body (trimmed, case-folded) with how often each occurs.

    Flags texts such as ``earth`` or `` Earth`` that would split a per-body
    report.
    """
    recs = runtime.read_table(spark, tables_dir, "neo_records")
    body = extract.approach_columns(0)["orbiting_body"]
    return (
        recs.select(body.alias("orbiting_body"))
        .filter(F.col("orbiting_body").isNotNull())
        .groupBy(F.lower(F.trim("orbiting_body")).alias("body"), "orbiting_body")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


ORBITING_BODY_VARIANTS_SQL = """
SELECT lower(trim(close_approach_data[1].orbiting_body, ' ')) AS body, close_approach_data[1].orbiting_body AS orbiting_body,
       CAST(count(*) AS BIGINT) AS rows
FROM neo_records WHERE close_approach_data[1].orbiting_body IS NOT NULL GROUP BY 1, 2
"""

_KPS = "close_approach_data[1].relative_velocity.kilometers_per_second"
APPROACH_SPEED_HISTOGRAM_SQL = f"""
SELECT batch_date, CAST(floor(({number_text(_KPS)}) / 5.0) * 5.0 AS DOUBLE) AS bin_start, CAST(count(*) AS BIGINT) AS rows
FROM neo_records GROUP BY 1, 2
"""


def size_estimate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose maximum diameter estimate or hazard flag changes across the landed records.

    Per id: how many runs listed it, how many distinct non-null estimates and
    flags it carried, and the first and last of each in run, feed-date and
    landing order.  One grouped aggregation; first and last are ``min`` and
    ``max`` of an ordering struct, so a hot id is combined inside each task.
    """
    recs = runtime.read_table(spark, tables_dir, "neo_records").filter(
        F.col("id").isNotNull() & (F.col("id") != "")
    )
    km = extract.diameter("kilometers", "max")
    order = F.struct("batch_date", "date", "landed_at", km.alias("km"), F.col(HAZARD).alias("hz"))
    per_id = recs.groupBy("id").agg(
        F.count_distinct("batch_date").alias("runs"),
        F.count_distinct(km).alias("km_max_values"),
        F.count_distinct(F.col(HAZARD)).alias("hazard_values"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    return per_id.filter((F.col("km_max_values") > 1) | (F.col("hazard_values") > 1)).select(
        "id", "runs", "km_max_values", "hazard_values",
        F.col("_first.km").alias("first_km_max"), F.col("_last.km").alias("last_km_max"),
        F.col("_first.hz").alias("first_hazard"), F.col("_last.hz").alias("last_hazard"),
    )


SIZE_ESTIMATE_DRIFT_SQL = """
WITH r AS (
  SELECT id, batch_date, date, landed_at, estimated_diameter.kilometers.estimated_diameter_max AS km,
         is_potentially_hazardous_asteroid AS hz
  FROM neo_records WHERE id IS NOT NULL AND id <> ''),
o AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_date, date, landed_at, km NULLS FIRST, hz NULLS FIRST) AS up,
            row_number() OVER (PARTITION BY id ORDER BY batch_date DESC, date DESC, landed_at DESC,
                                                      km DESC NULLS LAST, hz DESC NULLS LAST) AS down
  FROM r),
g AS (SELECT id, count(DISTINCT batch_date) AS runs, count(DISTINCT km) AS km_max_values,
             count(DISTINCT hz) AS hazard_values FROM r GROUP BY id)
SELECT g.id, CAST(runs AS BIGINT) AS runs, CAST(km_max_values AS BIGINT) AS km_max_values,
       CAST(hazard_values AS BIGINT) AS hazard_values,
       f.km AS first_km_max, l.km AS last_km_max, f.hz AS first_hazard, l.hz AS last_hazard
FROM g JOIN o f ON f.id = g.id AND f.up = 1 JOIN o l ON l.id = g.id AND l.down = 1
WHERE km_max_values > 1 OR hazard_values > 1
"""


# How many earlier runs the volume of a run is compared with, and the share of
# their median below which it is reported.
TRAILING_RUNS = 8
LOW_SHARE = 0.5


def _median_of(values):
    """Median of a short array of numbers (the mean of the middle two when even); null when empty."""
    xs = F.array_sort(values)
    n = F.size(xs)
    lo = F.element_at(xs, ((n + 1) / 2).cast("int"))
    hi = F.element_at(xs, (n / 2 + 1).cast("int"))
    return F.when(n == 0, F.lit(None)).when(n % 2 == 1, lo.cast("double")).otherwise((lo + hi) / 2.0)


def run_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose landed records or distinct objects fall below half the median of the eight runs before.

    The records are first reduced to one row per run; the trailing median is
    a window over those few rows.  A scheduled run that landed nothing counts
    as a run of 0 records.
    """
    recs = runtime.read_table(spark, tables_dir, "neo_records")
    landed = recs.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("objects")
    )
    runs = runtime.read_table(spark, tables_dir, "feed_runs").filter("trigger = 'scheduled' AND run_date IS NOT NULL")
    scheduled = runs.select(F.col("run_date").alias("batch_date")).distinct()
    per_run = scheduled.join(landed, "batch_date", "full").fillna(0, ["records", "objects"])
    prior = Window.orderBy("batch_date").rowsBetween(-TRAILING_RUNS, -1)
    scored = per_run.select(
        "batch_date", "records", "objects",
        _median_of(F.collect_list("records").over(prior)).alias("median_records_before"),
        _median_of(F.collect_list("objects").over(prior)).alias("median_objects_before"),
    )
    low_records = F.col("records") < F.lit(LOW_SHARE) * F.col("median_records_before")
    low_objects = F.col("objects") < F.lit(LOW_SHARE) * F.col("median_objects_before")
    return scored.withColumns(
        {"low_records": F.coalesce(low_records, F.lit(False)), "low_objects": F.coalesce(low_objects, F.lit(False))}
    ).filter(F.col("low_records") | F.col("low_objects"))


RUN_VOLUME_ANOMALIES_SQL = """
WITH l AS (SELECT batch_date, count(*) AS records, count(DISTINCT id) AS objects FROM neo_records GROUP BY batch_date),
d AS (SELECT DISTINCT run_date AS batch_date FROM feed_runs WHERE trigger = 'scheduled' AND run_date IS NOT NULL),
p AS (SELECT coalesce(d.batch_date, l.batch_date) AS batch_date, coalesce(records, 0) AS records, coalesce(objects, 0) AS objects
      FROM d FULL JOIN l ON d.batch_date = l.batch_date),
s AS (SELECT batch_date, records, objects,
             median(records) OVER (ORDER BY batch_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS mr,
             median(objects) OVER (ORDER BY batch_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS mo
      FROM p)
SELECT batch_date, CAST(records AS BIGINT), CAST(objects AS BIGINT), CAST(mr AS DOUBLE), CAST(mo AS DOUBLE),
       coalesce(records < 0.5 * mr, false) AS low_records, coalesce(objects < 0.5 * mo, false) AS low_objects
FROM s WHERE coalesce(records < 0.5 * mr, false) OR coalesce(objects < 0.5 * mo, false)
"""


# Kilometres in one astronomical unit (IAU 2012 definition) and seconds in an hour.
KM_PER_AU = 149_597_870.7
SECONDS_PER_HOUR = 3600.0
# Relative disagreement above which two readings of one measure are reported.
UNIT_TOLERANCE = 0.001


def approach_unit_mismatches(spark: SparkSession, tables_dir: str, tolerance: float = UNIT_TOLERANCE) -> DataFrame:
    """First approaches whose two readings of the same measure disagree.

    Speed is given in km/s and km/h, distance in km and astronomical units;
    a relative difference above ``tolerance`` points at a unit mix-up or a
    parsing problem.  Rows with either reading missing are not judged.
    """
    recs = runtime.read_table(spark, tables_dir, "neo_records")
    a = extract.approach_columns(0)
    kps, kmh, km, au = a["velocity_kps"], a["velocity_kmh"], a["miss_distance_km"], a["miss_distance_au"]

    def rel_diff(x, y):
        return F.try_divide(F.abs(x - y), F.greatest(F.abs(x), F.abs(y)))

    speed_gap = rel_diff(kps * F.lit(SECONDS_PER_HOUR), kmh)
    distance_gap = rel_diff(au * F.lit(KM_PER_AU), km)
    rows = recs.select(
        "id", "date", "batch_date",
        speed_gap.alias("speed_gap"), distance_gap.alias("distance_gap"),
    )
    return rows.filter((F.col("speed_gap") > tolerance) | (F.col("distance_gap") > tolerance))


def _gap_sql(x: str, y: str) -> str:
    return f"abs(({x}) - ({y})) / greatest(abs({x}), abs({y}))"


_A = "close_approach_data[1]"
APPROACH_UNIT_MISMATCHES_SQL = f"""
WITH r AS (
  SELECT id, date, batch_date,
         {number_text(_A + '.relative_velocity.kilometers_per_second')} AS kps,
         {number_text(_A + '.relative_velocity.kilometers_per_hour')} AS kmh,
         {number_text(_A + '.miss_distance.kilometers')} AS km,
         {number_text(_A + '.miss_distance.astronomical')} AS au
  FROM neo_records),
g AS (SELECT id, date, batch_date, {_gap_sql('kps * 3600.0', 'kmh')} AS speed_gap,
             {_gap_sql('au * 149597870.7', 'km')} AS distance_gap FROM r)
SELECT * FROM g WHERE speed_gap > 0.001 OR distance_gap > 0.001
"""


def object_revisit_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object listed on two or more feed dates: the gaps in days between successive dates.

    Records are first reduced to distinct (id, date) pairs with a map-side
    combine, so the window that orders each object's dates holds at most one
    row per calendar day, however many records a hot object has.
    """
    recs = runtime.read_table(spark, tables_dir, "neo_records").filter(
        F.col("id").isNotNull() & (F.col("id") != "")
    )
    days = recs.select("id", parse_date(F.col("date")).alias("day")).filter(F.col("day").isNotNull()).distinct()
    w = Window.partitionBy("id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return (
        gaps.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("dates"),
            F.min("gap").alias("min_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.avg("gap").alias("mean_gap_days"),
        )
        .filter(F.col("dates") >= 2)
    )


OBJECT_REVISIT_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT id, TRY_CAST(date AS DATE) AS day FROM neo_records
           WHERE id IS NOT NULL AND id <> '' AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND TRY_CAST(date AS DATE) IS NOT NULL),
g AS (SELECT id, day - lag(day) OVER (PARTITION BY id ORDER BY day) AS gap FROM d)
SELECT id, CAST(count(*) AS BIGINT) AS dates, CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days, avg(gap) AS mean_gap_days
FROM g GROUP BY id HAVING count(*) >= 2
"""
