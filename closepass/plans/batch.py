"""The weekly batch: process, clean, validate and upsert one run's records.

Each job takes a folder of tables (``tables_dir``) and writes under the
session's shared work folder.  Every DataFrame step is declarative; the
only actions are the writes (and, where a policy requires it, a check that
fails the run before anything is written).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closepass import runtime
from closepass.functions.columns import timestamp_literal
from closepass.operators import clean, constraints, extract, keyed, reports
from closepass.operators import feed as feed_ops
from closepass.schemas import BATCH_TABLE, BATCH_TABLE_COLUMNS, LANDED_RECORD_WITH_TIME, PROCESSED_COLUMNS
from closepass.plans.sql_parts import decimal_text, number_text
from closepass.sources import files, staged
from closepass.sources.loads import LoadTable, load_name


def records_for_run(spark: SparkSession, tables_dir: str, run_date: str) -> DataFrame:
    """Landed raw records of one run; the filter is pushed into the Parquet scan."""
    landed = spark.read.schema(LANDED_RECORD_WITH_TIME).parquet(runtime.table_path(tables_dir, "neo_records"))
    return landed.filter(F.col("batch_date") == run_date)


# -- process_batch -------------------------------------------------------------


def process_records(records: DataFrame) -> DataFrame:
    """Raw records to processed rows: one row per record, nothing dropped."""
    return extract.to_processed(records)


def process_batch(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = runtime.DEFAULT_RUN_DATE,
    out_root: str | None = None,
) -> DataFrame:
    """Process one run's landed records and publish them as that batch's CSV files.

    Returns the published batch read back with its declared types.
    """
    out_root = out_root or runtime.new_run_dir(spark, "processed")
    rows = process_records(records_for_run(spark, tables_dir, run_date))
    path = files.publish_csv(rows, out_root, run_date)
    return files.read_published_csv(spark, path)


# -- cleaning and validation ---------------------------------------------------


def clean_all_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cleaning applied to the processed rows of every batch."""
    records = runtime.read_table(spark, tables_dir, "neo_records")
    return clean.clean_batch_rows(process_records(records))


def prepare_batch(processed: DataFrame, run_date: str) -> tuple[DataFrame, DataFrame]:
    """Clean, validate and type one run's processed rows.

    Returns (valid rows in table types with ``batch_date``, rejected rows
    with the rule each broke).  A NaN magnitude becomes null before the
    range rule is checked.
    """
    cleaned = clean.clean_batch_rows(processed, nan_magnitude_to_null=True)
    valid, rejected = constraints.split_valid(cleaned)
    typed = keyed.to_table_types(valid.withColumn("batch_date", F.lit(run_date)))
    return typed, rejected


def best_per_id(typed: DataFrame) -> DataFrame:
    """One row per id: latest date, then farthest, fastest, smallest name."""
    return keyed.pick_per_key(typed, "id", keyed.BATCH_ROW_PREFERENCE)


def loaded_table(spark: SparkSession, tables_dir: str, root: str) -> LoadTable:
    """The loaded table with further loads under ``root``; what it holds so far is read in place."""
    return LoadTable(spark, root, BATCH_TABLE, base=runtime.table_path(tables_dir, "neo_loaded"))


def rows_to_load(
    typed: DataFrame, table: LoadTable, load_time: dt.datetime | str, on_conflict: str = "update"
) -> DataFrame:
    """What a batch adds to the table, one row per id, under a conflict policy.

    ``update``: all of its ids.  ``ignore``: only ids that the table lacks.
    ``error``: all, if no id repeats or is stored already; else the load fails.
    """
    if on_conflict not in ("update", "ignore", "error"):
        raise ValueError(f"unknown on_conflict policy {on_conflict!r}")
    if on_conflict == "error" and constraints.key_violations(typed, table.loads()).limit(1).count() > 0:
        raise ValueError("the batch breaks the primary key on id; table unchanged")
    batch = best_per_id(typed)
    if on_conflict == "ignore":
        batch = batch.join(table.loads().select("id").join(batch.select("id"), "id", "left_semi"), "id", "left_anti")
    return batch.withColumn("created_at", timestamp_literal(load_time))


# -- weekly_load ---------------------------------------------------------------


def weekly_run(
    spark: SparkSession,
    records: DataFrame,
    table: LoadTable,
    run_date: str,
    load_time: dt.datetime | str,
    work_dir: str,
    on_conflict: str = "update",
) -> DataFrame:
    """Land, process, publish, clean, validate and upsert one run; returns its quality row.

    The run's summary (quality row plus the landed row count and the number
    of broken column rules, both observed on the writes rather than counted
    in extra passes) is kept under ``quality/``.

    Reruns are idempotent: landing, publishing and loading overwrite the run's
    own folders, and loading the same batch again later changes nothing.
    """
    landed_path = files.land_raw(records.drop("landed_at"), f"{work_dir}/landing", run_date)
    landed = files.read_raw_json(spark, landed_path)
    landed_count = Observation("landed")
    published = files.publish_csv(
        process_records(landed).observe(landed_count, F.count(F.lit(1)).alias("rows")),
        f"{work_dir}/processed",
        run_date,
    )
    processed = files.read_published_csv(spark, published)

    typed, rejected = prepare_batch(processed, run_date)
    rejected_count = Observation("rejected")
    load = load_name(load_time, run_date)
    table.write_rejects(rejected.observe(rejected_count, F.count(F.lit(1)).alias("rows")), load)
    table.write(rows_to_load(typed, table, load_time, on_conflict), load)
    quality = reports.batch_quality(table.read(), run_date)
    quality.withColumns(
        {
            "landed_rows": F.lit(landed_count.get["rows"]).cast("bigint"),
            "rule_breaks": F.lit(rejected_count.get["rows"]).cast("bigint"),
        }
    ).write.mode("overwrite").parquet(f"{work_dir}/quality/batch_date={run_date}")
    return quality


def weekly_load(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = runtime.DEFAULT_RUN_DATE,
    load_time: dt.datetime | str = runtime.DEFAULT_LOAD_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """The weekly run over the loaded table; returns the table afterwards."""
    work_dir = work_dir or runtime.new_run_dir(spark, "weekly")
    table = loaded_table(spark, tables_dir, f"{work_dir}/table")
    table.create_if_absent()
    weekly_run(spark, records_for_run(spark, tables_dir, run_date), table, run_date, load_time, work_dir)
    return table.read()


def records_from_responses(pages: DataFrame, run_date: str, landed_at: dt.datetime | str) -> DataFrame:
    """Usable fetched responses as landed records of one run: each tagged with its date key.

    Responses that are not usable feed envelopes contribute nothing; the
    caller decides whether that is an error (see ``validate_envelope``).
    """
    decoded = feed_ops.decode_envelopes(pages, keep=[])
    flat = feed_ops.flatten_feed(decoded, keep=[]).drop("record_index")
    return flat.withColumns({"batch_date": F.lit(run_date), "landed_at": timestamp_literal(landed_at)})


def fetch_and_load(
    spark: SparkSession,
    table: LoadTable,
    run_date: str,
    load_time: dt.datetime | str,
    work_dir: str,
    fetch_options: dict[str, str],
    on_conflict: str = "update",
) -> DataFrame:
    """The whole weekly run from the remote feed: fetch the run's eight dates, then ``weekly_run``.

    The range is fetched in parallel slices through the feed data source and
    landed once as Parquet, so later steps (and a rerun) read the landed copy
    instead of fetching again.  A response that is not a usable envelope
    fails the run, naming its status.
    """
    from closepass.functions.columns import lookback_range
    from closepass.sources.feed_source import register

    start, end = lookback_range(run_date)
    register(spark)
    fetched_path = f"{work_dir}/fetched/batch_date={run_date}"
    (
        spark.read.format("closepass_feed")
        .options(**fetch_options)
        .option("start_date", start)
        .option("end_date", end)
        .load()
        .write.mode("overwrite")
        .parquet(fetched_path)
    )
    pages = spark.read.parquet(fetched_path).withColumn("page_id", F.monotonically_increasing_id())
    feed_ops.fail_on_invalid(feed_ops.validate_envelopes(pages)).write.format("noop").mode("overwrite").save()
    records = records_from_responses(pages, run_date, load_time)
    return weekly_run(spark, records, table, run_date, load_time, work_dir, on_conflict)


# -- load_staged_batch / merge_by_key -----------------------------------------


def staged_batch(spark: SparkSession, tables_dir: str, batch_date: str) -> DataFrame:
    rows = runtime.read_table(spark, tables_dir, "staged_rows").filter(F.col("batch_date") == batch_date)
    if rows.limit(1).count() == 0:
        raise FileNotFoundError(f"no staged file for batch {batch_date}")
    return rows


def clean_staged(rows: DataFrame, batch_date: str, load_time: dt.datetime | str) -> DataFrame:
    """Typed, cleaned and stamped staged rows: the 13 columns plus created_at and batch_date."""
    typed = staged.type_staged(rows, carry=[])
    cleaned = clean.fill_batch_defaults(clean.drop_missing_keys(typed))
    return clean.stamp_batch(cleaned, batch_date, load_time).select(*PROCESSED_COLUMNS, "created_at", "batch_date")


def load_staged_batch(
    spark: SparkSession,
    tables_dir: str,
    batch_date: str = runtime.DEFAULT_RUN_DATE,
    load_time: dt.datetime | str = runtime.DEFAULT_LOAD_TIME,
    table: LoadTable | None = None,
) -> DataFrame:
    """Rows of one staged batch ready to append; fails naming the batch when none are staged.

    With ``table`` they are appended to it, see :func:`append_staged`.
    """
    ready = clean_staged(staged_batch(spark, tables_dir, batch_date), batch_date, load_time)
    if table is not None:
        append_staged(spark, ready, table, load_name(load_time, batch_date))
    return ready


def append_staged(spark: SparkSession, ready: DataFrame, table: LoadTable, load: str) -> None:
    """Append a ready batch only when no id repeats in it or exists in the table.

    The batch is staged in a folder of this run, so it is computed once.  On a
    conflict the run fails, and the table and the staged folder stay; the
    folder is removed only after the load is in.
    """
    staged_dir = runtime.new_run_dir(spark, "staged")
    keyed.to_table_types(ready).write.parquet(staged_dir)
    typed = spark.read.schema(BATCH_TABLE).parquet(staged_dir)
    if constraints.key_violations(typed, table.loads()).limit(1).count() > 0:
        raise ValueError("batch repeats an id or collides with a stored id; table unchanged")
    table.write(typed, load)
    runtime.delete_own_path(spark, staged_dir)


def merge_by_key(
    spark: SparkSession,
    tables_dir: str,
    batch_date: str = runtime.DEFAULT_RUN_DATE,
    load_time: dt.datetime | str = runtime.DEFAULT_LOAD_TIME,
    on_conflict: str = "update",
    work_dir: str | None = None,
) -> DataFrame:
    """Merge a staged batch into the loaded table by id; returns the table afterwards."""
    work_dir = work_dir or runtime.new_run_dir(spark, "merge")
    table = loaded_table(spark, tables_dir, f"{work_dir}/table")
    ready = load_staged_batch(spark, tables_dir, batch_date, load_time)
    valid, _ = constraints.split_valid(ready.drop("created_at"))
    table.write(
        rows_to_load(keyed.to_table_types(valid), table, load_time, on_conflict), load_name(load_time, batch_date)
    )
    return table.read()


# -- full history --------------------------------------------------------------


def prepare_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean, validate and type landed records of any runs, each with its own run date.

    Returns (valid rows in table types, rejected rows with the rule each broke).
    """
    processed = extract.to_processed(records, extra=["batch_date"])
    valid, rejected = constraints.split_valid(clean.clean_batch_rows(processed, nan_magnitude_to_null=True))
    return keyed.to_table_types(valid), rejected


def full_history_backfill(
    spark: SparkSession,
    tables_dir: str,
    load_time: dt.datetime | str = runtime.DEFAULT_LOAD_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Rebuild the table as if every weekly run had succeeded in run-date order.

    Applying the update policy batch after batch keeps, per id, the row of
    its latest batch (chosen within it as the weekly run chooses).  That is
    one aggregation over all batches, so no batch waits for another.
    The table is written whole, to a new folder.
    """
    work_dir = work_dir or runtime.new_run_dir(spark, "backfill")
    typed, rejected = prepare_records(runtime.read_table(spark, tables_dir, "neo_records"))
    best = keyed.pick_per_key(typed.drop("created_at"), "id", keyed.LATEST_ROW_PREFERENCE).withColumn(
        "created_at", timestamp_literal(load_time)
    )
    rejected.write.parquet(f"{work_dir}/rejected")
    best.select(*BATCH_TABLE_COLUMNS).write.parquet(f"{work_dir}/table")
    return spark.read.schema(BATCH_TABLE).parquet(f"{work_dir}/table")


# -- the same results in SQL (DuckDB dialect) --------------------------------------------
# Numbers in approach text: whole text, optional sign and exponent, else null.

_A = "close_approach_data[1]"

PROCESSED_ROWS_SQL = f"""
SELECT id, neo_reference_id, name, absolute_magnitude_h, is_potentially_hazardous_asteroid,
       estimated_diameter.kilometers.estimated_diameter_max AS estimated_diameter_km_max,
       estimated_diameter.kilometers.estimated_diameter_min AS estimated_diameter_km_min,
       {_A}.close_approach_date_full AS close_approach_date_full,
       {number_text(_A + '.relative_velocity.kilometers_per_second')} AS velocity_kps,
       {number_text(_A + '.miss_distance.kilometers')} AS miss_distance_km,
       {_A}.orbiting_body AS orbiting_body, date, is_sentry_object, batch_date
FROM neo_records
"""

PROCESS_BATCH_SQL = f"""
SELECT * EXCLUDE (batch_date) FROM ({PROCESSED_ROWS_SQL}) WHERE batch_date = '{runtime.DEFAULT_RUN_DATE}'
"""

_ZERO = "CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"

CLEAN_BATCH_ROWS_SQL = f"""
SELECT id, neo_reference_id, name, absolute_magnitude_h,
       coalesce(is_potentially_hazardous_asteroid, true) AS is_potentially_hazardous_asteroid,
       {_ZERO.format(c='estimated_diameter_km_max')} AS estimated_diameter_km_max,
       {_ZERO.format(c='estimated_diameter_km_min')} AS estimated_diameter_km_min,
       close_approach_date_full,
       {_ZERO.format(c='velocity_kps')} AS velocity_kps,
       {_ZERO.format(c='miss_distance_km')} AS miss_distance_km,
       orbiting_body, date, coalesce(is_sentry_object, true) AS is_sentry_object
FROM ({PROCESSED_ROWS_SQL})
WHERE id IS NOT NULL AND id <> '' AND neo_reference_id IS NOT NULL AND neo_reference_id <> ''
"""


def _valid_typed_sql(source_sql: str, nan_magnitude_to_null: bool = True) -> str:
    """Cleaned rows with measures rounded to the table's decimals and rule breakers removed."""
    magnitude = (
        "CASE WHEN isnan(absolute_magnitude_h) THEN NULL ELSE absolute_magnitude_h END"
        if nan_magnitude_to_null
        else "absolute_magnitude_h"
    )
    return f"""
SELECT id, neo_reference_id, name,
       {decimal_text('absolute_magnitude_h', 10, 6)} AS absolute_magnitude_h,
       is_potentially_hazardous_asteroid,
       {decimal_text('estimated_diameter_km_max', 15, 6)} AS estimated_diameter_km_max,
       {decimal_text('estimated_diameter_km_min', 15, 6)} AS estimated_diameter_km_min,
       close_approach_date_full,
       {decimal_text('velocity_kps', 15, 6)} AS velocity_kps,
       {decimal_text('miss_distance_km', 15, 6)} AS miss_distance_km,
       orbiting_body, date, is_sentry_object, batch_date
FROM (SELECT * REPLACE ({magnitude} AS absolute_magnitude_h) FROM ({source_sql}))
WHERE length(id) <= 20 AND length(neo_reference_id) <= 20 AND coalesce(length(name), 0) <= 255
  AND coalesce(length(close_approach_date_full), 0) <= 50 AND coalesce(length(orbiting_body), 0) <= 50
  AND (absolute_magnitude_h IS NULL OR {decimal_text('absolute_magnitude_h', 10, 6)} IS NOT NULL)
  AND {decimal_text('estimated_diameter_km_max', 15, 6)} IS NOT NULL AND {decimal_text('estimated_diameter_km_min', 15, 6)} IS NOT NULL
  AND {decimal_text('velocity_kps', 15, 6)} IS NOT NULL AND {decimal_text('miss_distance_km', 15, 6)} IS NOT NULL
"""


CLEAN_ROWS_WITH_BATCH_SQL = CLEAN_BATCH_ROWS_SQL.replace(
    "orbiting_body, date, coalesce(is_sentry_object, true) AS is_sentry_object",
    "orbiting_body, date, coalesce(is_sentry_object, true) AS is_sentry_object, batch_date",
)
_VALID_TYPED_SQL = _valid_typed_sql(CLEAN_ROWS_WITH_BATCH_SQL)

_T = runtime.as_timestamp_literal(runtime.DEFAULT_LOAD_TIME)
# Rows still tied after the stated preference are ordered by every remaining
# column, largest first with nulls lowest, as the Spark job breaks them.
_REST = ", ".join(
    f"{c} DESC NULLS LAST" for c in BATCH_TABLE_COLUMNS if c not in ("id", "created_at", "batch_date")
)
_COLS = ", ".join(c for c in BATCH_TABLE_COLUMNS if c not in ("created_at", "batch_date"))

WEEKLY_LOAD_SQL = f"""
WITH v AS (SELECT * FROM ({_VALID_TYPED_SQL}) WHERE batch_date = '{runtime.DEFAULT_RUN_DATE}'),
b AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC, miss_distance_km DESC,
                                     velocity_kps DESC, name ASC NULLS LAST, {_REST}) AS rn FROM v) WHERE rn = 1)
SELECT s.* FROM neo_loaded s WHERE s.id NOT IN (SELECT id FROM b)
UNION ALL
SELECT {', '.join('b.' + c for c in _COLS.split(', '))},
       coalesce(s.created_at, TIMESTAMP '{_T}') AS created_at, '{runtime.DEFAULT_RUN_DATE}' AS batch_date
FROM b LEFT JOIN neo_loaded s ON b.id = s.id
"""

FULL_HISTORY_BACKFILL_SQL = f"""
SELECT {_COLS}, TIMESTAMP '{_T}' AS created_at, batch_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_date DESC, date DESC, miss_distance_km DESC,
                               velocity_kps DESC, name ASC NULLS LAST, {_REST}) AS rn
  FROM ({_VALID_TYPED_SQL})) WHERE rn = 1
"""


# Staged rows of the default batch as load_staged_batch returns them.
LOAD_STAGED_BATCH_SQL = f"""
WITH t AS (
  SELECT NULLIF(id, '') AS id, NULLIF(neo_reference_id, '') AS neo_reference_id, NULLIF(name, '') AS name,
         {{num_magnitude}} AS absolute_magnitude_h,
         CASE is_potentially_hazardous_asteroid WHEN 'True' THEN true WHEN 'False' THEN false END AS hz,
         {{num_kmmax}} AS kmmax, {{num_kmmin}} AS kmmin,
         NULLIF(close_approach_date_full, '') AS close_approach_date_full,
         {{num_kps}} AS kps, {{num_km}} AS km,
         NULLIF(orbiting_body, '') AS orbiting_body, NULLIF(date, '') AS date,
         CASE is_sentry_object WHEN 'True' THEN true WHEN 'False' THEN false END AS se
  FROM staged_rows WHERE batch_date = '{runtime.DEFAULT_RUN_DATE}')
SELECT id, neo_reference_id, name, absolute_magnitude_h, coalesce(hz, true) AS is_potentially_hazardous_asteroid,
       coalesce(kmmax, 0.0) AS estimated_diameter_km_max, coalesce(kmmin, 0.0) AS estimated_diameter_km_min,
       close_approach_date_full, coalesce(kps, 0.0) AS velocity_kps, coalesce(km, 0.0) AS miss_distance_km,
       orbiting_body, date, coalesce(se, true) AS is_sentry_object,
       TIMESTAMP '{runtime.as_timestamp_literal(runtime.DEFAULT_LOAD_TIME)}' AS created_at,
       '{runtime.DEFAULT_RUN_DATE}' AS batch_date
FROM t WHERE id IS NOT NULL AND neo_reference_id IS NOT NULL
"""

LOAD_STAGED_BATCH_SQL = LOAD_STAGED_BATCH_SQL.format(
    num_magnitude=number_text("absolute_magnitude_h"),
    num_kmmax=number_text("estimated_diameter_km_max"),
    num_kmmin=number_text("estimated_diameter_km_min"),
    num_kps=number_text("velocity_kps"),
    num_km=number_text("miss_distance_km"),
)

MERGE_BY_KEY_SQL = f"""
WITH v AS ({_valid_typed_sql(LOAD_STAGED_BATCH_SQL, nan_magnitude_to_null=False)}),
b AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC, miss_distance_km DESC,
                                     velocity_kps DESC, name ASC NULLS LAST, {_REST}) AS rn FROM v) WHERE rn = 1)
SELECT s.* FROM neo_loaded s WHERE s.id NOT IN (SELECT id FROM b)
UNION ALL
SELECT {', '.join('b.' + c for c in _COLS.split(', '))},
       coalesce(s.created_at, TIMESTAMP '{_T}') AS created_at, '{runtime.DEFAULT_RUN_DATE}' AS batch_date
FROM b LEFT JOIN neo_loaded s ON b.id = s.id
"""

MERGE_BY_KEY_IGNORE_SQL = f"""
WITH v AS ({_valid_typed_sql(LOAD_STAGED_BATCH_SQL, nan_magnitude_to_null=False)}),
b AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC, miss_distance_km DESC,
                                     velocity_kps DESC, name ASC NULLS LAST, {_REST}) AS rn FROM v) WHERE rn = 1)
SELECT * FROM neo_loaded
UNION ALL
SELECT {', '.join('b.' + c for c in _COLS.split(', '))},
       TIMESTAMP '{_T}' AS created_at, '{runtime.DEFAULT_RUN_DATE}' AS batch_date
FROM b WHERE b.id NOT IN (SELECT id FROM neo_loaded)
"""
