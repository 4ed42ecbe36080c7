"""Jobs over the landed raw records: extraction, cleaning profiles and profiling.

Per-record jobs are narrow projections of ``neo_records`` (no shuffle).
Per-object and per-date jobs aggregate with map-side partial aggregation, so
the hot object that holds a large share of the rows is combined inside each
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass import runtime
from closepass.functions import columns as fn
from closepass.operators import clean, constraints, extract, keyed, reports
from closepass.plans.sql_parts import FIRST_APPROACH, FLAT_RECORD_SQL, number_text
from closepass.plans.batch import (
    _REST,
    CLEAN_ROWS_WITH_BATCH_SQL,
    PROCESSED_ROWS_SQL,
    _valid_typed_sql,
    process_records,
    records_for_run,
)

HAZARD = "is_potentially_hazardous_asteroid"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime.read_table(spark, tables_dir, "neo_records")


# -- extraction ---------------------------------------------------------------


def extract_diameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_diameters(_records(spark, tables_dir))


EXTRACT_DIAMETERS_SQL = """
SELECT id, date, batch_date,
       estimated_diameter.kilometers.estimated_diameter_min AS km_min,
       estimated_diameter.kilometers.estimated_diameter_max AS km_max,
       estimated_diameter.meters.estimated_diameter_min AS m_min,
       estimated_diameter.meters.estimated_diameter_max AS m_max
FROM neo_records
"""


def first_approach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.first_approach(_records(spark, tables_dir))


FIRST_APPROACH_SQL = f"""
SELECT id, date, batch_date,
       {FIRST_APPROACH}.close_approach_date AS close_approach_date,
       {FIRST_APPROACH}.close_approach_date_full AS close_approach_date_full,
       {FIRST_APPROACH}.orbiting_body AS orbiting_body,
       {number_text(FIRST_APPROACH + '.relative_velocity.kilometers_per_second')} AS velocity_kps,
       {number_text(FIRST_APPROACH + '.relative_velocity.kilometers_per_hour')} AS velocity_kmh,
       {number_text(FIRST_APPROACH + '.miss_distance.kilometers')} AS miss_distance_km,
       {number_text(FIRST_APPROACH + '.miss_distance.astronomical')} AS miss_distance_au
FROM neo_records
"""


def array_element(spark: SparkSession, tables_dir: str, i: int = 1) -> DataFrame:
    a = fn.array_element("close_approach_data", i)
    return _records(spark, tables_dir).select(
        "id", "date", "batch_date",
        a["close_approach_date"].alias("element_date"),
        a["orbiting_body"].alias("element_body"),
    )


ARRAY_ELEMENT_SQL = """
SELECT id, date, batch_date, close_approach_data[2].close_approach_date AS element_date,
       close_approach_data[2].orbiting_body AS element_body
FROM neo_records
"""


def case_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir).select(
        "id", "date", "batch_date", fn.case_indicator(F.col(HAZARD)).alias("hazardous_indicator")
    )


CASE_INDICATOR_SQL = """
SELECT id, date, batch_date, CAST(CASE WHEN is_potentially_hazardous_asteroid THEN 1 ELSE 0 END AS INTEGER) AS hazardous_indicator
FROM neo_records
"""


def parse_feed_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feed-date texts and their calendar dates (invalid text gives null)."""
    dates = _records(spark, tables_dir).select("date").distinct()
    return dates.select("date", fn.parse_date(F.col("date")).alias("observation_date"))


PARSE_FEED_DATE_SQL = """
SELECT date, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS observation_date
FROM (SELECT DISTINCT date FROM neo_records)
"""


def cast_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed and distance as DECIMAL(15,6), rounded half-up; ``fits`` flags overflow."""
    processed = extract.to_processed(_records(spark, tables_dir), extra=["batch_date"])
    v, d = F.col("velocity_kps"), F.col("miss_distance_km")
    return processed.select(
        "id", "date", "batch_date",
        fn.cast_decimal(v, 15, 6).alias("velocity_kps_dec"),
        fn.cast_decimal(d, 15, 6).alias("miss_distance_km_dec"),
        (fn.fits_decimal_or_missing(v, 15, 6) & fn.fits_decimal_or_missing(d, 15, 6)).alias("fits"),
    )


CAST_DECIMAL_SQL = f"""
WITH p AS (
  SELECT id, date, batch_date,
         {number_text(FIRST_APPROACH + '.relative_velocity.kilometers_per_second')} AS v,
         {number_text(FIRST_APPROACH + '.miss_distance.kilometers')} AS d
  FROM neo_records)
SELECT id, date, batch_date,
       CASE WHEN NOT isnan(v) THEN TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(15,6)) END AS velocity_kps_dec,
       CASE WHEN NOT isnan(d) THEN TRY_CAST(CAST(d AS VARCHAR) AS DECIMAL(15,6)) END AS miss_distance_km_dec,
       (v IS NULL OR isnan(v) OR TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(15,6)) IS NOT NULL)
       AND (d IS NULL OR isnan(d) OR TRY_CAST(CAST(d AS VARCHAR) AS DECIMAL(15,6)) IS NOT NULL) AS fits
FROM p
"""


def json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each record as JSON text and decode it with the declared schema."""
    from closepass.schemas import LANDED_RECORD

    recs = _records(spark, tables_dir)
    fields = LANDED_RECORD.fieldNames()
    decoded = recs.select(F.from_json(F.to_json(F.struct(*fields)), LANDED_RECORD).alias("r")).select("r.*")
    return decoded.select(
        "id", "neo_reference_id", "name", "absolute_magnitude_h", HAZARD,
        "is_sentry_object", "sentry_data", "date", "batch_date",
    )


def json_roundtrip_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested diameter and approach groups after the same round trip, for checking."""
    from closepass.schemas import LANDED_RECORD

    recs = _records(spark, tables_dir)
    fields = LANDED_RECORD.fieldNames()
    decoded = recs.select(F.from_json(F.to_json(F.struct(*fields)), LANDED_RECORD).alias("r")).select("r.*")
    return decoded.select("estimated_diameter", "close_approach_data")


JSON_ROUNDTRIP_SQL = f"""
SELECT id, neo_reference_id, name, absolute_magnitude_h,
       {HAZARD}, is_sentry_object, sentry_data, date, batch_date
FROM neo_records
"""

REBALANCE_ROWS_SQL = f"""
SELECT id, neo_reference_id, name, absolute_magnitude_h, {HAZARD}, is_sentry_object, sentry_data, date, batch_date,
       landed_at
FROM neo_records
"""

DEDUPE_LANDED_RECORDS_SQL = f"""
SELECT {FLAT_RECORD_SQL}, date, batch_date, landed_at, copies
FROM (SELECT *, CAST(count(*) AS BIGINT) AS copies FROM neo_records GROUP BY ALL)
"""

FEED_COVERAGE_SQL = """
WITH runs AS (SELECT DISTINCT run_date FROM feed_runs WHERE trigger = 'scheduled'),
w AS (SELECT run_date, strftime(CAST(run_date AS DATE) - INTERVAL (k) DAY, '%Y-%m-%d') AS d
      FROM runs, range(0, 8) t(k)),
p AS (SELECT DISTINCT batch_date, date FROM neo_records),
present AS (SELECT w.run_date, w.d FROM w JOIN p ON p.batch_date = w.run_date AND p.date = w.d),
outside AS (SELECT r.run_date, count(n.date) AS n FROM runs r
            LEFT JOIN neo_records n ON n.batch_date = r.run_date
             AND n.date NOT IN (SELECT d FROM w WHERE w.run_date = r.run_date)
            GROUP BY r.run_date)
SELECT r.run_date,
       CAST((SELECT count(*) FROM present x WHERE x.run_date = r.run_date) AS INTEGER) AS dates_present,
       coalesce((SELECT list(w.d ORDER BY w.d) FROM w WHERE w.run_date = r.run_date
                 AND w.d NOT IN (SELECT x.d FROM present x WHERE x.run_date = r.run_date)), []) AS missing_dates,
       CAST(o.n AS BIGINT) AS outside_window
FROM runs r JOIN outside o ON o.run_date = r.run_date
"""


# -- cleaning profiles ---------------------------------------------------------


def clean_wide_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.fill_wide_defaults(extract.to_wide(_records(spark, tables_dir)))


def _zero(x: str) -> str:
    return f"CASE WHEN ({x}) IS NULL OR isnan({x}) THEN 0.0 ELSE ({x}) END"


CLEAN_WIDE_ROWS_SQL = f"""
SELECT id, neo_reference_id, name, {_zero('absolute_magnitude_h')} AS absolute_magnitude_h,
       coalesce(is_potentially_hazardous_asteroid, false) AS is_potentially_hazardous_asteroid,
       {_zero('estimated_diameter.kilometers.estimated_diameter_max')} AS estimated_diameter_km_max,
       {_zero('estimated_diameter.kilometers.estimated_diameter_min')} AS estimated_diameter_km_min,
       {FIRST_APPROACH}.close_approach_date_full AS close_approach_date_full,
       {FIRST_APPROACH}.close_approach_date AS close_approach_date,
       {_zero(number_text(FIRST_APPROACH + '.relative_velocity.kilometers_per_second'))} AS velocity_kps,
       {_zero(number_text(FIRST_APPROACH + '.relative_velocity.kilometers_per_hour'))} AS velocity_kmh,
       {_zero(number_text(FIRST_APPROACH + '.miss_distance.kilometers'))} AS miss_distance_km,
       {_zero(number_text(FIRST_APPROACH + '.miss_distance.astronomical'))} AS miss_distance_au,
       coalesce({FIRST_APPROACH}.orbiting_body, 'Unknown') AS orbiting_body,
       CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS observation_date,
       coalesce(is_sentry_object, false) AS is_sentry_object
FROM neo_records
"""


# -- profiling -----------------------------------------------------------------

NULL_PROFILE_COLUMNS = ["id", "neo_reference_id", "name", "estimated_diameter", "close_approach_data"]


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.null_profile(_records(spark, tables_dir), NULL_PROFILE_COLUMNS)


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM neo_records"
    for c in NULL_PROFILE_COLUMNS
)


def rows_with_null(spark: SparkSession, tables_dir: str, column: str = "id") -> DataFrame:
    if column not in NULL_PROFILE_COLUMNS:
        raise ValueError(f"column must be one of {NULL_PROFILE_COLUMNS}")
    return _records(spark, tables_dir).filter(F.col(column).isNull()).select(
        "id", "neo_reference_id", "name", "date", "batch_date", "landed_at"
    )


ROWS_WITH_NULL_SQL = "SELECT id, neo_reference_id, name, date, batch_date, landed_at FROM neo_records WHERE id IS NULL"


def unique_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unique_objects(_records(spark, tables_dir))


UNIQUE_OBJECTS_SQL = "SELECT CAST(count(DISTINCT id) AS BIGINT) AS unique_objects FROM neo_records"


def dataset_overview(spark: SparkSession, tables_dir: str, run_date: str = runtime.DEFAULT_RUN_DATE) -> DataFrame:
    recs = _records(spark, tables_dir)
    start, end = fn.lookback_range(run_date)
    return recs.filter(F.col("batch_date") == run_date).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.lit(len(recs.columns)).cast("int").alias("column_count"),
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
    )


DATASET_OVERVIEW_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS record_count, CAST(12 AS INTEGER) AS column_count,
       strftime(DATE '{runtime.DEFAULT_RUN_DATE}' - INTERVAL 7 DAY, '%Y-%m-%d') AS start_date,
       '{runtime.DEFAULT_RUN_DATE}' AS end_date
FROM neo_records WHERE batch_date = '{runtime.DEFAULT_RUN_DATE}'
"""


def distinct_records(records: DataFrame) -> DataFrame:
    """Each distinct record once, nested columns and all, with how often it occurred as ``copies``.

    A grouped count over every column: partial aggregation collapses copies
    inside each task before the shuffle.  Spark groups NaN with NaN and null
    with null, and tells a null group from a group of nulls.
    """
    return records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw record once with its number of copies, nested groups shown flat."""
    found = distinct_records(_records(spark, tables_dir))
    return extract.flatten_record(found, extra=["date", "batch_date", "landed_at", "copies"])


def rebalance_rows(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Round-robin repartition into exactly ``n`` partitions, contents unchanged.

    Round-robin ignores the key, so the hot object's rows spread over all
    partitions instead of hashing into one.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return _records(spark, tables_dir).repartition(n).select(
        "id", "neo_reference_id", "name", "absolute_magnitude_h", HAZARD, "is_sentry_object",
        "sentry_data", "date", "batch_date", "landed_at",
    )


def approaches_by_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _records(spark, tables_dir)
    body = fn.array_element("close_approach_data", 0)["orbiting_body"]
    return recs.groupBy(body.alias("orbiting_body")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(HAZARD)).cast("bigint").alias("hazardous")
    )


APPROACHES_BY_BODY_SQL = f"""
SELECT {FIRST_APPROACH}.orbiting_body AS orbiting_body, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS BIGINT) AS hazardous
FROM neo_records GROUP BY 1
"""


def _with_id(recs: DataFrame) -> DataFrame:
    return recs.filter(F.col("id").isNotNull() & (F.col("id") != ""))


def daily_hazard_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct objects and hazardous objects per feed date, with seven-day running totals.

    Two grouped aggregations (by date and id, then by date) shrink the data
    to one row per date; the running window then runs over those few rows
    with a seven-day range frame on the calendar day number.
    """
    recs = _with_id(_records(spark, tables_dir))
    per_obj = recs.groupBy("date", "id").agg(F.max(F.coalesce(F.col(HAZARD), F.lit(False))).alias("h"))
    per_day = per_obj.groupBy("date").agg(
        F.count(F.lit(1)).alias("objects"), F.count_if("h").cast("bigint").alias("hazardous")
    )
    day = F.datediff(fn.parse_date(F.col("date")), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(F.col("_day")).rangeBetween(-6, 0)
    return per_day.withColumn("_day", day).select(
        "date", "objects", "hazardous",
        F.sum("objects").over(w).cast("bigint").alias("objects_7d"),
        F.sum("hazardous").over(w).cast("bigint").alias("hazardous_7d"),
    )


DAILY_HAZARD_TREND_SQL = """
WITH o AS (
  SELECT date, id, bool_or(coalesce(is_potentially_hazardous_asteroid, false)) AS h
  FROM neo_records WHERE id IS NOT NULL AND id <> '' GROUP BY date, id),
d AS (SELECT date, count(*) AS objects, count(*) FILTER (WHERE h) AS hazardous,
             CAST(date AS DATE) - DATE '1970-01-01' AS day FROM o GROUP BY date)
SELECT date, CAST(objects AS BIGINT) AS objects, CAST(hazardous AS BIGINT) AS hazardous,
       CAST(sum(objects) OVER (ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS objects_7d,
       CAST(sum(hazardous) OVER (ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS hazardous_7d
FROM d
"""


def object_approach_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object: distinct feed dates and runs, span, closest first approach, any hazard flag.

    Exact copies do not change any of these measures, so no separate
    de-duplication pass is needed.
    """
    recs = _with_id(_records(spark, tables_dir))
    miss = extract.approach_columns(0)["miss_distance_km"]
    return recs.groupBy("id").agg(
        F.count_distinct("date").alias("appearances"),
        F.count_distinct("batch_date").alias("batches"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(miss).alias("min_miss_distance_km"),
        F.max(F.coalesce(F.col(HAZARD), F.lit(False))).alias("ever_hazardous"),
    )


OBJECT_APPROACH_HISTORY_SQL = f"""
SELECT id, CAST(count(DISTINCT date) AS BIGINT) AS appearances, CAST(count(DISTINCT batch_date) AS BIGINT) AS batches,
       min(date) AS first_date, max(date) AS last_date,
       min({number_text(FIRST_APPROACH + '.miss_distance.kilometers')}) AS min_miss_distance_km,
       bool_or(coalesce(is_potentially_hazardous_asteroid, false)) AS ever_hazardous
FROM neo_records WHERE id IS NOT NULL AND id <> '' GROUP BY id
"""


def closest_approaches(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    recs = _records(spark, tables_dir)
    p = extract.processed_columns()
    rows = recs.select(
        F.col("id"), F.col("name"), F.col("date"),
        p["miss_distance_km"].alias("miss_distance_km"),
        p["velocity_kps"].alias("velocity_kps"),
        p["estimated_diameter_km_max"].alias("estimated_diameter_km_max"),
        F.col(HAZARD),
    ).filter(F.col("miss_distance_km").isNotNull())
    order = [
        F.col("miss_distance_km").asc(),
        F.col("id").asc_nulls_last(),
        F.col("date").asc(),
        F.col("velocity_kps").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("estimated_diameter_km_max").asc_nulls_last(),
        F.col(HAZARD).asc_nulls_last(),
    ]
    # The k-th smallest distinct distance bounds the k closest distinct rows, however often a row is copied.
    cut = rows.select("miss_distance_km").distinct().orderBy("miss_distance_km").limit(k).agg(F.max("miss_distance_km"))
    top = rows.filter(F.col("miss_distance_km") <= cut.scalar()).distinct().orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "id", "name", "date", "miss_distance_km", "velocity_kps", "estimated_diameter_km_max", HAZARD
    )


CLOSEST_APPROACHES_SQL = f"""
WITH r AS (
  SELECT DISTINCT id, name, date,
         {number_text(FIRST_APPROACH + '.miss_distance.kilometers')} AS miss_distance_km,
         {number_text(FIRST_APPROACH + '.relative_velocity.kilometers_per_second')} AS velocity_kps,
         estimated_diameter.kilometers.estimated_diameter_max AS estimated_diameter_km_max,
         is_potentially_hazardous_asteroid
  FROM neo_records)
SELECT CAST(row_number() OVER (ORDER BY miss_distance_km, id NULLS LAST, date, velocity_kps NULLS LAST,
            name NULLS LAST, estimated_diameter_km_max NULLS LAST, is_potentially_hazardous_asteroid NULLS LAST) AS INTEGER) AS rank,
       id, name, date, miss_distance_km, velocity_kps, estimated_diameter_km_max, is_potentially_hazardous_asteroid
FROM r WHERE miss_distance_km IS NOT NULL
ORDER BY rank LIMIT 20
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows landing more than 24 hours after the run date's UTC midnight."""
    recs = _records(spark, tables_dir)
    midnight_us = F.datediff(fn.parse_date(F.col("batch_date")), F.lit("1970-01-01").cast("date")).cast(
        "bigint"
    ) * F.lit(86_400_000_000)
    delay_h = (F.unix_micros("landed_at") - midnight_us) / F.lit(3_600_000_000.0)
    return recs.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(delay_h > 24).cast("bigint").alias("late_rows"),
        F.max(delay_h).alias("max_delay_hours"),
    )


LATE_ARRIVALS_SQL = """
WITH r AS (SELECT batch_date,
  (epoch_us(landed_at) - (CAST(batch_date AS DATE) - DATE '1970-01-01') * 86400000000) / 3600000000.0 AS h
  FROM neo_records)
SELECT batch_date, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE h > 24) AS BIGINT) AS late_rows,
       max(h) AS max_delay_hours
FROM r GROUP BY batch_date
"""


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of each scheduled run's eight requested dates have landed records."""
    runs = (
        runtime.read_table(spark, tables_dir, "feed_runs")
        .filter(F.col("trigger") == "scheduled")
        .select("run_date")
        .distinct()
    )
    per_day = _records(spark, tables_dir).groupBy("batch_date", "date").agg(F.count(F.lit(1)).alias("n"))
    end = fn.parse_date(F.col("run_date"))
    window = F.transform(
        F.sequence(F.date_sub(end, runtime.LOOKBACK_DAYS), end), lambda d: F.date_format(d, "yyyy-MM-dd")
    )
    joined = runs.withColumn("_window", window).join(
        per_day, F.col("run_date") == F.col("batch_date"), "left"
    )
    in_window = F.array_contains(F.col("_window"), F.col("date"))
    agg = joined.groupBy("run_date", "_window").agg(
        F.collect_set(F.when(in_window, F.col("date"))).alias("_present"),
        F.sum(F.when(F.col("date").isNotNull() & ~in_window, F.col("n")).otherwise(F.lit(0))).alias("outside"),
    )
    return agg.select(
        "run_date",
        F.size("_present").cast("int").alias("dates_present"),
        F.array_sort(F.array_except("_window", "_present")).alias("missing_dates"),
        F.coalesce("outside", F.lit(0)).cast("bigint").alias("outside_window"),
    )


def reconcile_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: landed ids loaded by this batch, held from another batch, or missing."""
    recs = _records(spark, tables_dir)
    ids = (
        recs.filter(F.col("id").isNotNull() & (F.col("id") != "") & (F.char_length("id") <= 20))
        .select("batch_date", "id")
        .distinct()
    )
    loaded = runtime.read_table(spark, tables_dir, "neo_loaded").select(
        "id", F.col("batch_date").alias("loaded_batch")
    )
    j = ids.join(loaded, "id", "left")
    return j.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("landed_ids"),
        F.count_if(F.col("loaded_batch") == F.col("batch_date")).cast("bigint").alias("in_this_batch"),
        F.count_if(F.col("loaded_batch").isNotNull() & (F.col("loaded_batch") != F.col("batch_date")))
        .cast("bigint")
        .alias("in_other_batch"),
        F.count_if(F.col("loaded_batch").isNull()).cast("bigint").alias("missing"),
    )


RECONCILE_BATCHES_SQL = """
WITH i AS (SELECT DISTINCT batch_date, id FROM neo_records WHERE id IS NOT NULL AND id <> '' AND length(id) <= 20),
j AS (SELECT i.batch_date, l.batch_date AS lb FROM i LEFT JOIN neo_loaded l ON i.id = l.id)
SELECT batch_date, CAST(count(*) AS BIGINT) AS landed_ids,
       CAST(count(*) FILTER (WHERE lb = batch_date) AS BIGINT) AS in_this_batch,
       CAST(count(*) FILTER (WHERE lb IS NOT NULL AND lb <> batch_date) AS BIGINT) AS in_other_batch,
       CAST(count(*) FILTER (WHERE lb IS NULL) AS BIGINT) AS missing
FROM j GROUP BY batch_date
"""


# -- approximate profiling -------------------------------------------------------


def approx_unique_objects(spark: SparkSession, tables_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Distinct ids estimated with an HLL sketch: one fixed-size sketch per task, merged once.

    With ``2**16`` buckets the relative standard error is about 0.4%, so the
    estimate stays well within 2% at any data size; the sketch never grows
    with the data.  Ids are prefixed so that empty text counts as a value.
    """
    ids = F.when(F.col("id").isNotNull(), F.concat(F.lit("#"), F.col("id")))
    return _records(spark, tables_dir).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(ids, lg_config_k)).cast("double").alias("approx_unique_objects")
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_speed_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Quantile sketch of first-approach speed; rank error at most n / accuracy."""
    v = extract.approach_columns(0)["velocity_kps"]
    est = _records(spark, tables_dir).agg(
        F.percentile_approx(v, list(QUANTILES), accuracy).alias("_v")
    )
    return est.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"), F.col("_v").alias("value"))
        )
    )


def frequent_objects(spark: SparkSession, tables_dir: str, share: float = 0.0075) -> DataFrame:
    """Objects holding at least ``share`` of the rows, with their row counts.

    Counts are exact (a grouped count with map-side combine); any share
    between 0.5% and 1% meets the reporting rule.
    """
    recs = _records(spark, tables_dir).filter(F.col("id").isNotNull())
    n = recs.count()
    counts = recs.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") >= F.lit(share * n))


FREQUENT_OBJECTS_SQL = """
WITH c AS (SELECT id, count(*) AS rows FROM neo_records WHERE id IS NOT NULL GROUP BY id)
SELECT id, CAST(rows AS BIGINT) AS rows FROM c WHERE rows >= 0.0075 * (SELECT sum(rows) FROM c)
"""


# -- keys and column rules -------------------------------------------------------


def clean_batch_for_run(spark: SparkSession, tables_dir: str, run_date: str) -> DataFrame:
    return clean.clean_batch_rows(process_records(records_for_run(spark, tables_dir, run_date)))


def key_violations(spark: SparkSession, tables_dir: str, run_date: str = runtime.DEFAULT_RUN_DATE) -> DataFrame:
    batch = clean_batch_for_run(spark, tables_dir, run_date)
    stored = runtime.read_table(spark, tables_dir, "neo_loaded")
    return constraints.key_violations(batch, stored)


KEY_VIOLATIONS_SQL = f"""
WITH b AS (SELECT id, count(*) AS n FROM neo_records
           WHERE batch_date = '{runtime.DEFAULT_RUN_DATE}' AND id IS NOT NULL AND id <> ''
             AND neo_reference_id IS NOT NULL AND neo_reference_id <> '' GROUP BY id)
SELECT id, 'repeated_in_batch' AS reason, CAST(n AS BIGINT) AS n_batch_rows FROM b WHERE n >= 2
UNION ALL
SELECT id, 'exists_in_table', CAST(n AS BIGINT) FROM b WHERE id IN (SELECT id FROM neo_loaded)
"""


def column_violations(spark: SparkSession, tables_dir: str, run_date: str = runtime.DEFAULT_RUN_DATE) -> DataFrame:
    return constraints.column_violations(process_records(records_for_run(spark, tables_dir, run_date)))


def _rules_sql(source: str) -> str:
    def dec_bad(c, p, sc):
        return f"({c} IS NOT NULL AND (isnan({c}) OR TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL({p},{sc})) IS NULL))"

    rules = [
        ("id", "not_null", "id IS NULL"),
        ("neo_reference_id", "not_null", "neo_reference_id IS NULL"),
        ("id", "max_length", "length(id) > 20"),
        ("neo_reference_id", "max_length", "length(neo_reference_id) > 20"),
        ("name", "max_length", "length(name) > 255"),
        ("close_approach_date_full", "max_length", "length(close_approach_date_full) > 50"),
        ("orbiting_body", "max_length", "length(orbiting_body) > 50"),
        ("absolute_magnitude_h", "range", dec_bad("absolute_magnitude_h", 10, 6)),
        ("estimated_diameter_km_max", "range", dec_bad("estimated_diameter_km_max", 15, 6)),
        ("estimated_diameter_km_min", "range", dec_bad("estimated_diameter_km_min", 15, 6)),
        ("velocity_kps", "range", dec_bad("velocity_kps", 15, 6)),
        ("miss_distance_km", "range", dec_bad("miss_distance_km", 15, 6)),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT id, '{c}' AS column_name, '{r}' AS rule FROM ({source}) WHERE {cond}" for c, r, cond in rules
    )


COLUMN_VIOLATIONS_SQL = _rules_sql(
    f"SELECT * FROM ({PROCESSED_ROWS_SQL}) WHERE batch_date = '{runtime.DEFAULT_RUN_DATE}'"
)


def changed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-by-field differences between each stored object and its latest landed row.

    Of the stored ids, the latest row is chosen by a map-side-combined ``max``
    over all batches, then joined once to the stored rows; each difference becomes
    one row by stacking the compared columns.
    """
    recs = _records(spark, tables_dir)
    cleaned = clean.clean_batch_rows(extract.to_processed(recs, extra=["batch_date"]))
    valid, _ = constraints.split_valid(cleaned)
    typed = keyed.to_table_types(valid)
    prefer = (("batch_date", "max"),) + keyed.BATCH_ROW_PREFERENCE
    stored = runtime.read_table(spark, tables_dir, "neo_loaded")
    latest = keyed.pick_per_key(typed.join(stored, "id", "left_semi"), "id", prefer)
    compared = [
        "name", "absolute_magnitude_h", HAZARD, "estimated_diameter_km_max",
        "estimated_diameter_km_min", "velocity_kps", "miss_distance_km", "orbiting_body", "date",
    ]
    s = stored.select("id", *[F.col(c).alias(f"s_{c}") for c in compared])
    n = latest.select("id", *[F.col(c).alias(f"n_{c}") for c in compared])
    j = s.join(n, "id")
    diffs = F.array(
        *[
            F.when(
                ~F.col(f"s_{c}").eqNullSafe(F.col(f"n_{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"s_{c}").cast("string").alias("stored_value"),
                    F.col(f"n_{c}").cast("string").alias("new_value"),
                ),
            )
            for c in compared
        ]
    )
    return j.select("id", F.inline(diffs)).filter(F.col("column_name").isNotNull())


# -- small date helpers as jobs ---------------------------------------------------


def lookback_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = runtime.read_table(spark, tables_dir, "feed_runs")
    start = fn.lookback_start(F.col("run_date"), runtime.LOOKBACK_DAYS)
    end = F.date_format(fn.parse_date(F.col("run_date")), "yyyy-MM-dd")
    return runs.select(
        "run_id", "run_date", start.alias("start_date"), end.alias("end_date"),
        (F.datediff(fn.parse_date(F.col("run_date")), fn.parse_date(start)) + 1).cast("int").alias("n_dates"),
    )


LOOKBACK_RANGE_SQL = """
SELECT run_id, run_date, strftime(CAST(run_date AS DATE) - INTERVAL 7 DAY, '%Y-%m-%d') AS start_date,
       strftime(CAST(run_date AS DATE), '%Y-%m-%d') AS end_date, CAST(8 AS INTEGER) AS n_dates
FROM feed_runs
"""


def format_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    zone = spark.conf.get("spark.sql.session.timeZone")
    files = runtime.read_table(spark, tables_dir, "landing_files")
    t = F.col("arrived_at")
    return files.select(
        "file_id",
        fn.format_datetime(t, fn.DAY_FORMAT, zone).alias("day"),
        fn.format_datetime(t, fn.STAMP_FORMAT, zone).alias("stamp"),
        fn.format_datetime(t, fn.FULL_FORMAT, zone).alias("full"),
    )


FORMAT_DATETIME_SQL = """
SELECT file_id, strftime(arrived_at, '%Y-%m-%d') AS day, strftime(arrived_at, '%Y%m%d_%H%M%S') AS stamp,
       strftime(arrived_at, '%Y-%m-%d %H:%M:%S') AS full
FROM landing_files
"""


def pending_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled run dates with no successful attempt, with their last attempt's state."""
    runs = runtime.read_table(spark, tables_dir, "feed_runs")
    agg = runs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("started_at", "attempt", "state")).alias("_last"),
        F.count_if(F.col("trigger") == "scheduled").alias("_scheduled"),
        F.count_if(F.col("state") == "success").alias("_ok"),
    )
    return agg.filter((F.col("_scheduled") > 0) & (F.col("_ok") == 0)).select(
        "run_date", "attempts", F.col("_last.state").alias("last_state"),
        fn.lookback_start(F.col("run_date"), runtime.LOOKBACK_DAYS).alias("start_date"),
    ).orderBy("run_date")


PENDING_RUNS_SQL = """
SELECT run_date, CAST(count(*) AS BIGINT) AS attempts, arg_max(state, (started_at, attempt)) AS last_state,
       strftime(CAST(run_date AS DATE) - INTERVAL 7 DAY, '%Y-%m-%d') AS start_date
FROM feed_runs GROUP BY run_date
HAVING count(*) FILTER (WHERE trigger = 'scheduled') > 0 AND count(*) FILTER (WHERE state = 'success') = 0
ORDER BY run_date
"""


def sum_check(spark: SparkSession, tables_dir: str, expected: int = 0) -> DataFrame:
    return reports.sum_check(runtime.read_table(spark, tables_dir, "landing_files"), "size_bytes", expected)


SUM_CHECK_SQL = """
SELECT CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total, coalesce(sum(size_bytes), 0) = 0 AS matches FROM landing_files
"""

_COMPARED = [
    "name", "absolute_magnitude_h", "is_potentially_hazardous_asteroid", "estimated_diameter_km_max",
    "estimated_diameter_km_min", "velocity_kps", "miss_distance_km", "orbiting_body", "date",
]

CHANGED_OBJECTS_SQL = f"""
WITH v AS ({_valid_typed_sql(CLEAN_ROWS_WITH_BATCH_SQL, nan_magnitude_to_null=False)}),
n AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_date DESC, date DESC, miss_distance_km DESC,
                                     velocity_kps DESC, name ASC NULLS LAST, {_REST}) AS rn FROM v) WHERE rn = 1)
""" + "\nUNION ALL\n".join(
    f"""SELECT s.id, '{c}' AS column_name, CAST(s.{c} AS VARCHAR) AS stored_value, CAST(n.{c} AS VARCHAR) AS new_value
FROM neo_loaded s JOIN n ON s.id = n.id WHERE s.{c} IS DISTINCT FROM n.{c}"""
    for c in _COMPARED
)
