"""Jobs that keep other views of the landed runs, or mend them: by feed date, by attribute, without a faulty run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass import runtime
from closepass.functions.columns import number_or_null, timestamp_literal
from closepass.operators import extract, feed, keyed
from closepass.operators.clean import has_key
from closepass.plans.batch import _COLS, _REST, _VALID_TYPED_SQL, loaded_table, prepare_records
from closepass.plans.feed_jobs import DAYS_SQL, DECODE_FEED_RECORDS_SQL
from closepass.schemas import BATCH_TABLE, BATCH_TABLE_COLUMNS

_BEST = "date DESC, miss_distance_km DESC, velocity_kps DESC, name ASC NULLS LAST, " + _REST
_T = runtime.as_timestamp_literal(runtime.DEFAULT_LOAD_TIME)

# -- history_load ----------------------------------------------------------------


def rows_by_date(loaded: DataFrame) -> DataFrame:
    """Of the rows of all runs, those that hold: each feed date has the rows of the latest run that brought it."""
    newest = loaded.groupBy("date").agg(F.max("batch_date").alias("batch_date"))  # one row a day
    return loaded.join(newest, ["date", "batch_date"], "left_semi").select(*loaded.columns)


def history_load(
    spark: SparkSession,
    tables_dir: str,
    load_time: dt.datetime | str = runtime.DEFAULT_LOAD_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Load all landed runs into a table of one row per object and feed date.

    Each run replaces what earlier ones brought for its dates.  The table keeps a
    partition for each run, with one row per object and date, and readers take a
    date from the latest run that has it.  So all runs load at once, a further
    run would only add its own partition, and no date is ever half replaced.
    """
    work_dir = work_dir or runtime.new_run_dir(spark, "history")
    typed, rejected = prepare_records(runtime.read_table(spark, tables_dir, "neo_records"))
    rejected.write.mode("overwrite").parquet(f"{work_dir}/rejected")
    best = keyed.pick_per_key(typed.drop("created_at"), ["id", "date", "batch_date"], keyed.BATCH_ROW_PREFERENCE)
    (
        best.withColumn("created_at", timestamp_literal(load_time))
        .hint("rebalance", F.col("batch_date"))  # files of a fair size, whatever the size of a run
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .parquet(f"{work_dir}/table")
    )
    return rows_by_date(spark.read.schema(BATCH_TABLE).parquet(f"{work_dir}/table").select(*BATCH_TABLE_COLUMNS))


HISTORY_LOAD_SQL = f"""
WITH v AS (
  SELECT * FROM ({_VALID_TYPED_SQL}) QUALIFY batch_date = max(batch_date) OVER (PARTITION BY date))
SELECT {_COLS}, TIMESTAMP '{_T}' AS created_at, batch_date FROM v
QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY {_BEST}) = 1
"""

# -- withdraw_load ----------------------------------------------------------------


def withdraw_load(
    spark: SparkSession, tables_dir: str, run_date: str = runtime.DEFAULT_RUN_DATE, work_dir: str | None = None
) -> DataFrame:
    """Take one run out of the loaded table; returns the table afterwards, written to a new folder.

    Each object that the run had loaded gets its row from the latest run before
    it that has a valid one, and keeps its ``created_at``; without such a run it
    leaves the table.  Only records of the withdrawn objects are compared.
    """
    work_dir = work_dir or runtime.new_run_dir(spark, "withdraw")
    stored = loaded_table(spark, tables_dir, f"{work_dir}/loads").read()
    of_run = F.col("batch_date") == run_date
    withdrawn = stored.filter(of_run).select("id", "created_at")
    records = runtime.read_table(spark, tables_dir, "neo_records").filter(F.col("batch_date") < run_date)
    typed, _ = prepare_records(records.join(withdrawn.select("id"), "id", "left_semi"))
    before = keyed.pick_per_key(typed.drop("created_at"), "id", keyed.LATEST_ROW_PREFERENCE).join(withdrawn, "id")
    stored.filter(~of_run).unionByName(before).write.mode("errorifexists").parquet(f"{work_dir}/table")
    return spark.read.schema(BATCH_TABLE).parquet(f"{work_dir}/table")


WITHDRAW_LOAD_SQL = f"""
WITH b AS (
  SELECT * FROM ({_VALID_TYPED_SQL}) WHERE batch_date < '{runtime.DEFAULT_RUN_DATE}'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date DESC, {_BEST}) = 1)
SELECT * FROM neo_loaded WHERE batch_date <> '{runtime.DEFAULT_RUN_DATE}'
UNION ALL
SELECT {', '.join('b.' + c for c in _COLS.split(', '))}, s.created_at, b.batch_date
FROM b JOIN neo_loaded s ON b.id = s.id WHERE s.batch_date = '{runtime.DEFAULT_RUN_DATE}'
"""

# -- object_master -------------------------------------------------------------------


def object_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per object, each attribute from the latest record that states it.

    Null, NaN and empty text state nothing, so a missing value never hides a
    known one.  Both diameters come from one record.  All attributes are found
    in one aggregation that combines an object's records in each task first.
    """
    records = runtime.read_table(spark, tables_dir, "neo_records").filter(has_key("id"))
    high, low = (number_or_null(extract.diameter("kilometers", bound)) for bound in ("max", "min"))
    known = {
        "name": F.when(F.col("name") != "", F.col("name")),
        "absolute_magnitude_h": number_or_null("absolute_magnitude_h"),
        "is_potentially_hazardous_asteroid": F.col("is_potentially_hazardous_asteroid"),
        "is_sentry_object": F.col("is_sentry_object"),
        "diameters": F.when(high.isNotNull() & low.isNotNull(), F.struct(high.alias("high"), low.alias("low"))),
    }
    rows = records.select("id", F.struct("batch_date", "date", "landed_at").alias("at"), *[c.alias(n) for n, c in known.items()])
    latest = [F.max(F.when(F.col(n).isNotNull(), F.struct("at", n)))[n].alias(n) for n in known]
    return rows.groupBy("id").agg(*latest, F.max("at.batch_date").alias("last_batch")).select(
        "id",
        *list(known)[:-1],
        F.col("diameters.high").alias("estimated_diameter_km_max"),
        F.col("diameters.low").alias("estimated_diameter_km_min"),
        "last_batch",
    )


def _latest_sql(value: str, present: str) -> str:
    return f"arg_max({value}, (batch_date, date, landed_at, {value})) FILTER (WHERE {present})"


_KM = "estimated_diameter.kilometers.estimated_diameter"
_BOTH = f"{_KM}_max IS NOT NULL AND {_KM}_min IS NOT NULL AND NOT isnan({_KM}_max) AND NOT isnan({_KM}_min)"

OBJECT_MASTER_SQL = f"""
SELECT id, {_latest_sql('name', "name <> ''")} AS name,
       {_latest_sql('absolute_magnitude_h', 'absolute_magnitude_h IS NOT NULL AND NOT isnan(absolute_magnitude_h)')}
         AS absolute_magnitude_h,
       {_latest_sql('is_potentially_hazardous_asteroid', 'is_potentially_hazardous_asteroid IS NOT NULL')}
         AS is_potentially_hazardous_asteroid,
       {_latest_sql('is_sentry_object', 'is_sentry_object IS NOT NULL')} AS is_sentry_object,
       arg_max({_KM}_max, (batch_date, date, landed_at, {_KM}_max, {_KM}_min)) FILTER (WHERE {_BOTH})
         AS estimated_diameter_km_max,
       arg_max({_KM}_min, (batch_date, date, landed_at, {_KM}_max, {_KM}_min)) FILTER (WHERE {_BOTH})
         AS estimated_diameter_km_min,
       max(batch_date) AS last_batch
FROM neo_records WHERE id <> '' GROUP BY id
"""

# -- rebuild_landing -------------------------------------------------------------------


def rebuild_landing(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every feed date's records from the newest usable response that covers the date.

    A response covers a date that it has a list for, even an empty one, so a date
    is never a mix of responses.  The records are landed with their nested
    columns, replacing those of an earlier run, and returned flat.
    """
    pages = runtime.read_table(spark, tables_dir, "feed_pages")
    envelopes = feed.decode_envelopes(pages, keep=["page_id", "fetched_at"])
    covered = envelopes.select("page_id", "fetched_at", F.explode(F.map_keys("near_earth_objects")).alias("date"))
    newest = covered.groupBy("date").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    records = feed.flatten_feed(envelopes, keep=["page_id"]).join(newest, ["date", "page_id"], "left_semi")
    landed = f"{work_dir or runtime.new_run_dir(spark, 'rebuilt')}/landed"
    records.write.mode("overwrite").parquet(landed)
    back = spark.read.schema(records.schema).parquet(landed)
    return extract.flatten_record(back, lead=["date", "record_index", "page_id"])


REBUILD_LANDING_SQL = f"""
WITH newest AS (
  SELECT d.date, arg_max(d.page_id, (p.fetched_at, p.page_id)) AS page_id
  FROM ({DAYS_SQL}) d JOIN feed_pages p ON p.page_id = d.page_id GROUP BY d.date)
SELECT r.date, r.record_index, r.page_id, r.* EXCLUDE (date, record_index, page_id)
FROM ({DECODE_FEED_RECORDS_SQL}) r JOIN newest n ON r.date = n.date AND r.page_id = n.page_id
"""
