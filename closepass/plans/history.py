"""What the keyed table overwrites or leaves out: versions of objects, every approach, changed ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass import runtime
from closepass.functions.columns import cast_double
from closepass.operators import keyed
from closepass.operators.clean import has_key
from closepass.plans.batch import _REST, _VALID_TYPED_SQL, prepare_records
from closepass.plans.sql_parts import number_text

# -- object_versions -----------------------------------------------------------

# What makes a version of an object.
VERSIONED = (
    "name",
    "absolute_magnitude_h",
    "is_potentially_hazardous_asteroid",
    "estimated_diameter_km_max",
    "estimated_diameter_km_min",
    "is_sentry_object",
)


def versions(runs: DataFrame, columns: tuple[str, ...] = VERSIONED) -> DataFrame:
    """Versions of each id, from rows with one row per ``id`` and ``batch_date``.

    A version starts at the first run of an id and at every run whose
    ``columns`` differ from those of the id's run before; null equals null.  It
    holds from ``valid_from`` until ``valid_to``, the start of the next one, or
    null.  The windows see one row per run of an id, never its single records.
    """
    by_run = Window.partitionBy("id").orderBy("batch_date")
    now = F.struct(*columns)
    starts = runs.withColumn("_before", F.lag(now).over(by_run)).filter(~F.col("_before").eqNullSafe(now))
    return starts.select(
        "id", F.col("batch_date").alias("valid_from"), F.lead("batch_date").over(by_run).alias("valid_to"), *columns
    )


def object_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of an object's name, brightness, size and flags, with the runs between which it held.

    Each run counts with the one row per id that the weekly load would store.
    """
    typed, _ = prepare_records(runtime.read_table(spark, tables_dir, "neo_records"))
    runs = keyed.pick_per_key(typed.drop("created_at"), ["id", "batch_date"], keyed.BATCH_ROW_PREFERENCE)
    return versions(runs)


OBJECT_VERSIONS_SQL = f"""
WITH r AS (
  SELECT * FROM ({_VALID_TYPED_SQL})
  QUALIFY row_number() OVER (PARTITION BY id, batch_date ORDER BY date DESC, miss_distance_km DESC,
                             velocity_kps DESC, name ASC NULLS LAST, {_REST}) = 1),
s AS (
  SELECT * FROM r
  WINDOW w AS (PARTITION BY id ORDER BY batch_date)
  QUALIFY row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in VERSIONED)})
SELECT id, batch_date AS valid_from, lead(batch_date) OVER (PARTITION BY id ORDER BY batch_date) AS valid_to,
       {', '.join(VERSIONED)}
FROM s
"""

# -- close_approach_catalog ------------------------------------------------------

# Which of the records that list an approach has its latest figures.
APPROACH_PREFERENCE = (
    ("batch_date", "max"),
    ("landed_at", "max"),
    ("miss_distance_km", "max"),
    ("velocity_kps", "max"),
    ("orbiting_body", "min_nulls_last"),
)


def listed_approaches(records: DataFrame) -> DataFrame:
    """One row per element of every record's approach list, with ``reason`` set where it names no approach."""
    each = records.select("id", "batch_date", "landed_at", F.explode("close_approach_data").alias("a"))
    epoch = F.col("a.epoch_date_close_approach")
    return each.select(
        "id",
        epoch.alias("epoch"),
        "batch_date",
        "landed_at",
        F.col("a.orbiting_body").alias("orbiting_body"),
        cast_double(F.col("a.relative_velocity.kilometers_per_second")).alias("velocity_kps"),
        cast_double(F.col("a.miss_distance.kilometers")).alias("miss_distance_km"),
        F.when(~has_key("id"), "no id").when(epoch.isNull(), "no epoch").alias("reason"),
    )


def catalog(approaches: DataFrame) -> DataFrame:
    """One row per ``id`` and ``epoch`` with its latest figures and the number of runs that list it.

    Rows are combined per run first, so an approach that is listed very often
    is one row per task and run before it is shuffled, and the runs are counted
    without gathering them.
    """
    per_run = keyed.pick_per_key(approaches.drop("reason"), ["id", "epoch", "batch_date"], APPROACH_PREFERENCE[1:])
    figures = ["orbiting_body", "velocity_kps", "miss_distance_km"]
    latest = F.max(F.struct("batch_date", *figures)).alias("_l")
    return per_run.groupBy("id", "epoch").agg(latest, F.count(F.lit(1)).alias("batches")).select(
        "id", F.timestamp_millis("epoch").alias("approach_time"), *[F.col(f"_l.{c}") for c in figures], "batches"
    )


def close_approach_catalog(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every close approach on record, each once with its latest figures.

    Elements without an approach time, or of a record without an id, are kept
    with the reason under ``rejected``.
    """
    work_dir = work_dir or runtime.new_run_dir(spark, "approaches")
    listed = listed_approaches(runtime.read_table(spark, tables_dir, "neo_records"))
    listed.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{work_dir}/rejected")
    return catalog(listed.filter(F.col("reason").isNull()))


CLOSE_APPROACH_CATALOG_SQL = f"""
WITH a AS (
  SELECT id, batch_date, landed_at, unnest(close_approach_data) AS a FROM neo_records WHERE id <> ''),
f AS (
  SELECT id, a.epoch_date_close_approach AS epoch, batch_date, landed_at, a.orbiting_body AS orbiting_body,
         {number_text('a.relative_velocity.kilometers_per_second')} AS velocity_kps,
         {number_text('a.miss_distance.kilometers')} AS miss_distance_km
  FROM a WHERE a.epoch_date_close_approach IS NOT NULL)
SELECT id, make_timestamp(epoch * 1000) AS approach_time, orbiting_body, velocity_kps, miss_distance_km,
       (SELECT count(DISTINCT g.batch_date) FROM f g WHERE g.id = f.id AND g.epoch = f.epoch) AS batches
FROM f
QUALIFY row_number() OVER (PARTITION BY id, epoch ORDER BY batch_date DESC, landed_at DESC,
  miss_distance_km DESC NULLS LAST, velocity_kps DESC NULLS LAST, orbiting_body NULLS LAST) = 1
"""

# -- renumbered_objects -----------------------------------------------------------


def designation(name: Column | str) -> Column:
    """The text between the last ``(`` and the first ``)`` after it, trimmed; null if there is none."""
    inside = F.regexp_extract(name, r"\(([^()]*)\)[^(]*\z", 1)
    return F.nullif(F.regexp_replace(inside, r"(?U)^\s+|\s+\z", ""), F.lit(""))


def renumbered_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designations landed under two or more ids, as when a new object gets its permanent number.

    Records are combined per designation and id before ids are listed, so a
    list holds an object's few ids and not its records.
    """
    records = runtime.read_table(spark, tables_dir, "neo_records").filter(has_key("id"))
    named = records.select(designation("name").alias("designation"), "id", "date", "landed_at")
    per_id = named.filter(F.col("designation").isNotNull()).groupBy("designation", "id").agg(
        F.max(F.struct("date", "landed_at")).alias("latest"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    newest = keyed.preference(("latest", "max"), ("id", "min_nulls_last"))
    return (
        per_id.groupBy("designation")
        .agg(
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.max_by("id", F.struct(*newest)).alias("latest_id"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
        .filter(F.size("ids") > 1)
    )


RENUMBERED_OBJECTS_SQL = r"""
WITH d AS (
  SELECT trim(regexp_extract(name, '\(([^()]*)\)[^(]*$', 1)) AS designation, id, date, landed_at
  FROM neo_records WHERE id <> '')
SELECT designation, list_sort(list(DISTINCT id)) AS ids,
       first(id ORDER BY date DESC, landed_at DESC, id) AS latest_id, min(date) AS first_date, max(date) AS last_date
FROM d WHERE designation <> '' GROUP BY designation HAVING count(DISTINCT id) > 1
"""
