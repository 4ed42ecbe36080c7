"""The notebook job: one fetched response to the 16-column wide table.

Decode the chosen response, flatten it, keep a timestamped snapshot of the
raw records, profile their nulls, fill the wide defaults and replace the
wide table (declared types and audit columns kept), then check the stored
count against the written count and report on the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closepass import runtime
from closepass.functions.columns import lookback_range, timestamp_literal
from closepass.operators import clean, constraints, extract, feed, keyed, reports
from closepass.plans.sql_parts import number_text
from closepass.schemas import WIDE_COLUMNS, WIDE_TABLE, table_measures
from closepass.sources import files

RAW_NULL_COLUMNS = ["id", "neo_reference_id", "name", "estimated_diameter", "close_approach_data"]


def newest_full_range_end(pages: DataFrame, days: int = runtime.LOOKBACK_DAYS) -> str:
    """End date of the newest successful response that covers a full default range."""
    full = pages.filter(
        (F.col("http_status") == 200)
        & (F.date_sub(F.col("request_end").cast("date"), days) == F.col("request_start").cast("date"))
    )
    end = full.agg(F.max("request_end")).first()[0]
    if end is None:
        raise ValueError("no successful response covers a full default range")
    return end


def chosen_page(pages: DataFrame, start: str, end: str) -> DataFrame:
    """The latest successful response for exactly [start, end]; fails if none or unusable."""
    candidates = pages.filter(
        (F.col("http_status") == 200) & (F.col("request_start") == start) & (F.col("request_end") == end)
    )
    best = candidates.agg(F.max(F.struct("fetched_at", "page_id")).alias("_b")).select("_b.page_id")
    picked = candidates.join(best, "page_id", "left_semi")
    status = picked.select(feed.envelope_status(F.col("body")).alias("s")).first()
    if status is None:
        raise ValueError(f"no successful response for {start}..{end}")
    if status.s != feed.OK:
        raise ValueError(f"response for {start}..{end} is {status.s}")
    return picked


def wide_rows(raw: DataFrame) -> DataFrame:
    """Flattened raw records to the filled 16 wide columns."""
    return clean.fill_wide_defaults(extract.to_wide(raw))


def require_fitting(rows: DataFrame) -> DataFrame:
    """The same rows; fails, naming the columns, if a measure does not fit its declared decimal."""
    broken = constraints.column_violations(rows, required=(), text_limits={}, measures=table_measures(WIDE_TABLE))
    counts = broken.groupBy("column_name").count().orderBy("column_name").collect()
    if counts:
        found = ", ".join(f"{r.column_name} in {r['count']} rows" for r in counts)
        raise ValueError(f"measures out of their declared range: {found}")
    return rows


def wide_load(
    spark: SparkSession,
    tables_dir: str,
    end_date: str | None = None,
    start_date: str | None = None,
    load_time: dt.datetime | str = runtime.DEFAULT_LOAD_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the notebook job and return the wide rows loaded into the table.

    A measure that does not fit its declared decimal fails the run before the table is touched.
    """
    pages = runtime.read_table(spark, tables_dir, "feed_pages")
    end_date = end_date or newest_full_range_end(pages)
    start, end = lookback_range(end_date, start_date)
    work_dir = work_dir or runtime.new_run_dir(spark, "wide")

    page = chosen_page(pages, start, end)
    raw = feed.flatten_feed(feed.decode_envelopes(page), keep=[]).drop("record_index")
    stamp = (load_time if isinstance(load_time, dt.datetime) else dt.datetime.fromisoformat(load_time))
    snapshot = files.snapshot_raw(raw, f"{work_dir}/snapshots", stamp.strftime("%Y%m%d_%H%M%S"))
    raw = files.read_raw_json(spark, snapshot, raw.schema)
    reports.null_profile(raw, RAW_NULL_COLUMNS).write.mode("overwrite").parquet(f"{work_dir}/null_profile")

    rows = require_fitting(wide_rows(raw))
    table = f"{work_dir}/table"
    stamped = rows.withColumns({"created_at": timestamp_literal(load_time), "updated_at": timestamp_literal(load_time)})
    obs = Observation("wide_written")
    typed = keyed.to_table_types(stamped, WIDE_TABLE).observe(obs, F.count(F.lit(1)).alias("n"))
    typed.write.mode("overwrite").parquet(table)
    written = obs.get["n"]
    loaded = spark.read.schema(WIDE_TABLE).parquet(table)
    stored = loaded.count()
    if stored != written:
        raise RuntimeError(f"wide table holds {stored} rows but {written} were written")
    reports.quality_report(loaded, "observation_date").write.mode("overwrite").parquet(f"{work_dir}/quality")
    return spark.read.schema(raw.schema).json(snapshot).transform(wide_rows).select(*WIDE_COLUMNS)


def _json_num(path: str) -> str:
    return f"TRY_CAST(json_extract(record, '{path}') AS DOUBLE)"


def _json_text(path: str) -> str:
    return f"json_extract_string(record, '{path}')"


def _zero_sql(x: str) -> str:
    return f"coalesce(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, 0.0)"


_CA = "$.close_approach_data[0]"


# The newest successful full-range response, decoded with DuckDB's JSON reader.
WIDE_LOAD_SQL = f"""
WITH full_range AS (
  SELECT * FROM feed_pages
  WHERE http_status = 200 AND CAST(request_end AS DATE) - INTERVAL 7 DAY = CAST(request_start AS DATE)),
chosen AS (
  SELECT * FROM full_range
  WHERE request_end = (SELECT max(request_end) FROM full_range)
  ORDER BY fetched_at DESC, page_id DESC LIMIT 1),
r AS (
  SELECT d.key AS date, x.value AS record
  FROM chosen c, json_each(c.body, '$.near_earth_objects') d, json_each(d.value) x)
SELECT {_json_text('$.id')} AS id, {_json_text('$.neo_reference_id')} AS neo_reference_id,
       {_json_text('$.name')} AS name,
       {_zero_sql(_json_num('$.absolute_magnitude_h'))} AS absolute_magnitude_h,
       coalesce(TRY_CAST(json_extract(record, '$.is_potentially_hazardous_asteroid') AS BOOLEAN), false)
         AS is_potentially_hazardous_asteroid,
       {_zero_sql(_json_num('$.estimated_diameter.kilometers.estimated_diameter_max'))} AS estimated_diameter_km_max,
       {_zero_sql(_json_num('$.estimated_diameter.kilometers.estimated_diameter_min'))} AS estimated_diameter_km_min,
       {_json_text(_CA + '.close_approach_date_full')} AS close_approach_date_full,
       {_json_text(_CA + '.close_approach_date')} AS close_approach_date,
       {_zero_sql(number_text(_json_text(_CA + '.relative_velocity.kilometers_per_second')))} AS velocity_kps,
       {_zero_sql(number_text(_json_text(_CA + '.relative_velocity.kilometers_per_hour')))} AS velocity_kmh,
       {_zero_sql(number_text(_json_text(_CA + '.miss_distance.kilometers')))} AS miss_distance_km,
       {_zero_sql(number_text(_json_text(_CA + '.miss_distance.astronomical')))} AS miss_distance_au,
       coalesce({_json_text(_CA + '.orbiting_body')}, 'Unknown') AS orbiting_body,
       TRY_CAST(date AS DATE) AS observation_date,
       coalesce(TRY_CAST(json_extract(record, '$.is_sentry_object') AS BOOLEAN), false) AS is_sentry_object
FROM r
"""
