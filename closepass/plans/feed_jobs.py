"""Jobs over fetched feed responses (``feed_pages``).

Each response body is parsed on the executors; flattening explodes the date
map and each day's list, so records spread out as rows as soon as they are
decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass import runtime
from closepass.operators import extract, feed


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime.read_table(spark, tables_dir, "feed_pages")


def validate_envelope(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Status of every fetched response; strict mode fails on the first one not ok."""
    statuses = feed.validate_envelopes(_pages(spark, tables_dir))
    return feed.fail_on_invalid(statuses) if strict else statuses


def flatten_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = feed.flatten_feed(feed.decode_envelopes(_pages(spark, tables_dir)))
    return records.select("page_id", "date", "record_index", "id", "neo_reference_id", "name")


def decode_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable responses decoded to records with the declared schema, nested groups flat."""
    records = feed.flatten_feed(feed.decode_envelopes(_pages(spark, tables_dir)))
    return extract.flatten_record(records, lead=["page_id", "date", "record_index"])


def empty_feed_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.empty_feed_check(_pages(spark, tables_dir))


def latest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.latest_responses(_pages(spark, tables_dir))


DEFAULT_KEY_PATH = "estimated_diameter.miles.estimated_diameter_max"


def nested_lookup(spark: SparkSession, tables_dir: str, path: str = DEFAULT_KEY_PATH) -> DataFrame:
    """Follow a key path into each record's JSON; null where a level is missing or not a number.

    Records are kept as JSON text so undeclared groups (such as the miles
    diameters) stay reachable.  Each level is read as a map of semi-structured
    values, so keys compare exactly, a non-object level gives null, and a
    number in quotes stays text.
    """
    recs = feed.raw_records(_pages(spark, tables_dir))
    first, *rest = path.split(".")
    value = F.from_json("record_json", "map<string, variant>")[first]
    for key in rest:
        value = F.try_variant_get(value, "$", "map<string, variant>")[key]
    number = F.when(is_number(value), F.try_variant_get(value, "$", "double"))
    return recs.select("page_id", "date", F.col("record_index").cast("int").alias("record_index"), number.alias("value"))


def is_number(value: Column) -> Column:
    """Whether a semi-structured value is a JSON number."""
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def json_type_name(variant_schema: Column) -> Column:
    """A merged variant schema as the field's JSON value type.

    Integers are ``bigint``; numbers with a fraction or exponent ``double``;
    objects ``struct``; arrays ``array``; anything mixed or only nulls
    ``string``.
    """
    t = F.upper(variant_schema)
    return (
        F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("bigint"))
        .when(t.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.lit("bigint"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("OBJECT"), F.lit("struct"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("string"))
    )


def infer_record_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level record fields, their JSON value types and how many records carry them.

    Each record is read as a map of field name to semi-structured value, so
    no schema is declared; one grouped aggregation merges the value schemas
    of every field (``schema_of_variant_agg``) and counts its records, with
    a partial aggregation in every task.  A value schema takes 20.0 for an
    integer, so numbers are also looked at as text.
    """
    recs = feed.raw_records(_pages(spark, tables_dir)).select("record_json")
    values, texts = (F.from_json("record_json", f"map<string, {kind}>") for kind in ("variant", "string"))
    # Only a flag of the text goes on with each field, not the record's texts.
    both = F.map_zip_with(values, texts, lambda _, value, text: F.struct(value.alias("value"), text.rlike("[.eE]").alias("pointed")))
    fields = recs.select(F.explode(both).alias("column_name", "field")).select("column_name", "field.*")
    fractional = is_number(F.col("value")) & F.col("pointed")
    merged = fields.groupBy("column_name").agg(
        F.expr("schema_of_variant_agg(value)").alias("_schema"),
        F.bool_or(fractional).alias("_fractional"),
        F.count(F.lit(1)).alias("records_with_field"),
    )
    name = json_type_name(F.col("_schema"))
    name = F.when((name == "bigint") & F.col("_fractional"), F.lit("double")).otherwise(name)
    return merged.select("column_name", name.alias("data_type"), "records_with_field")


def feed_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the newest usable response for every feed date: one row per date with its records as JSON texts.

    Every fetched page counts, whatever range it was requested for.  A page
    that lists nothing for a date is taken only if no other has records for
    it; of equally new pages the one with the larger id is taken.  Requests to
    the service itself go through the data source in
    ``closepass.sources.feed_source``.
    """
    fetch = ["page_id", "request_start", "request_end", "http_status", "fetched_at"]
    days = feed.raw_day_lists(_pages(spark, tables_dir), fetch).filter(F.col("records").isNotNull())
    newest = days.groupBy("date").agg(F.max(F.struct(F.size("records") > 0, "fetched_at", *fetch[:-1], "records")).alias("newest"))
    landed = f"{runtime.new_run_dir(spark, 'fetch')}/landed"
    newest.select("date", *(f"newest.{name}" for name in [*fetch, "records"])).write.parquet(landed)
    return spark.read.parquet(landed)


# -- the same results in SQL (DuckDB dialect, its own JSON reader) -----------------------------------

_STATUS_SQL = (
    "CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json' "
    "WHEN json_type(body, '$.near_earth_objects') = 'OBJECT' THEN 'ok' ELSE 'missing_feed_key' END"
)

VALIDATE_ENVELOPE_SQL = f"SELECT page_id, http_status, {_STATUS_SQL} AS status FROM feed_pages"

LATEST_RESPONSES_SQL = f"""
WITH p AS (SELECT *, {_STATUS_SQL} = 'ok' AS ok FROM feed_pages)
SELECT request_start, request_end,
       arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE ok) AS page_id,
       max(fetched_at) FILTER (WHERE ok) AS fetched_at,
       CAST(count(*) AS BIGINT) AS n_fetches, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n_ok
FROM p GROUP BY request_start, request_end HAVING count(*) FILTER (WHERE ok) > 0
"""

DAYS_SQL = f"""
SELECT p.page_id, d.key AS date, d.value AS records
FROM feed_pages p, json_each(p.body, '$.near_earth_objects') d
WHERE {_STATUS_SQL.replace('body', 'p.body')} = 'ok'
"""

EMPTY_FEED_CHECK_SQL = f"""
WITH ok AS (SELECT page_id FROM feed_pages WHERE {_STATUS_SQL} = 'ok'),
d AS ({DAYS_SQL})
SELECT ok.page_id, CAST(count(d.date) AS INTEGER) AS n_dates,
       CAST(coalesce(sum(json_array_length(d.records)), 0) AS BIGINT) AS n_objects,
       coalesce(sum(json_array_length(d.records)), 0) = 0 AS is_empty
FROM ok LEFT JOIN d ON d.page_id = ok.page_id GROUP BY ok.page_id
"""

_RECORDS_SQL = f"""
SELECT d.page_id, d.date, CAST(r.key AS INTEGER) AS record_index, r.value AS record
FROM ({DAYS_SQL}) d, json_each(d.records) r
"""

FLATTEN_FEED_SQL = f"""
SELECT page_id, date, record_index,
       json_extract_string(record, '$.id') AS id,
       json_extract_string(record, '$.neo_reference_id') AS neo_reference_id,
       json_extract_string(record, '$.name') AS name
FROM ({_RECORDS_SQL})
"""

NESTED_LOOKUP_SQL = f"""
SELECT page_id, date, record_index,
       CASE WHEN json_type(record, '$.{DEFAULT_KEY_PATH}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(json_extract(record, '$.{DEFAULT_KEY_PATH}') AS DOUBLE) END AS value
FROM ({_RECORDS_SQL})
"""

INFER_RECORD_SCHEMA_SQL = f"""
WITH f AS (SELECT k.key AS column_name, k.type AS t
           FROM ({_RECORDS_SQL}) r, json_each(r.record) k WHERE json_type(r.record) = 'OBJECT'),
g AS (SELECT column_name, count(*) AS n, list(DISTINCT t) FILTER (WHERE t <> 'NULL') AS ts FROM f GROUP BY column_name)
SELECT column_name,
       CASE WHEN ts IS NULL OR len(ts) = 0 THEN 'string'
            WHEN list_sort(ts) = ['BIGINT'] OR list_sort(ts) = ['UBIGINT'] OR list_sort(ts) = ['BIGINT', 'UBIGINT'] THEN 'bigint'
            WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], ts) THEN 'double'
            WHEN ts = ['VARCHAR'] THEN 'string'
            WHEN ts = ['BOOLEAN'] THEN 'boolean'
            WHEN ts = ['OBJECT'] THEN 'struct'
            WHEN ts = ['ARRAY'] THEN 'array'
            ELSE 'string' END AS data_type,
       CAST(n AS BIGINT) AS records_with_field
FROM g
"""


def _ca_list(path: str, cast: str | None = None) -> str:
    item = f"json_extract_string(x, '{path}')" if cast is None else f"TRY_CAST(json_extract(x, '{path}') AS {cast})"
    return f"list_transform(CAST(json_extract(record, '$.close_approach_data') AS JSON[]), lambda x: {item})"


DECODE_FEED_RECORDS_SQL = f"""
SELECT page_id, date, record_index,
       json_extract_string(record, '$.id') AS id,
       json_extract_string(record, '$.neo_reference_id') AS neo_reference_id,
       json_extract_string(record, '$.name') AS name,
       TRY_CAST(json_extract(record, '$.absolute_magnitude_h') AS DOUBLE) AS absolute_magnitude_h,
       TRY_CAST(json_extract(record, '$.is_potentially_hazardous_asteroid') AS BOOLEAN)
         AS is_potentially_hazardous_asteroid,
       TRY_CAST(json_extract(record, '$.estimated_diameter.kilometers.estimated_diameter_min') AS DOUBLE) AS km_min,
       TRY_CAST(json_extract(record, '$.estimated_diameter.kilometers.estimated_diameter_max') AS DOUBLE) AS km_max,
       TRY_CAST(json_extract(record, '$.estimated_diameter.meters.estimated_diameter_min') AS DOUBLE) AS m_min,
       TRY_CAST(json_extract(record, '$.estimated_diameter.meters.estimated_diameter_max') AS DOUBLE) AS m_max,
       {_ca_list('$.close_approach_date')} AS ca_date,
       {_ca_list('$.close_approach_date_full')} AS ca_date_full,
       {_ca_list('$.epoch_date_close_approach', 'BIGINT')} AS ca_epoch,
       {_ca_list('$.relative_velocity.kilometers_per_second')} AS ca_kps,
       {_ca_list('$.relative_velocity.kilometers_per_hour')} AS ca_kph,
       {_ca_list('$.relative_velocity.miles_per_hour')} AS ca_mph,
       {_ca_list('$.miss_distance.astronomical')} AS ca_au,
       {_ca_list('$.miss_distance.lunar')} AS ca_lunar,
       {_ca_list('$.miss_distance.kilometers')} AS ca_km,
       {_ca_list('$.miss_distance.miles')} AS ca_miles,
       {_ca_list('$.orbiting_body')} AS ca_body,
       TRY_CAST(json_extract(record, '$.is_sentry_object') AS BOOLEAN) AS is_sentry_object,
       json_extract_string(record, '$.sentry_data') AS sentry_data
FROM ({_RECORDS_SQL})
"""


def fetch_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled runs with requested dates that no usable fetched response covers.

    The covered dates are the union of the ranges of usable responses (one
    row per calendar day after a distinct); each run's eight requested dates
    are checked against them with an anti join, so the work stays per day,
    not per response pair.
    """
    from closepass.functions.columns import parse_date

    pages = _pages(spark, tables_dir)
    covered = (
        feed.usable_pages(pages)
        .select(F.explode(F.sequence(parse_date(F.col("request_start")), parse_date(F.col("request_end")))).alias("day"))
        .distinct()
    )
    runs = (
        runtime.read_table(spark, tables_dir, "feed_runs")
        .filter(F.col("trigger") == "scheduled")
        .select("run_date")
        .distinct()
    )
    end = parse_date(F.col("run_date"))
    wanted = runs.select("run_date", F.explode(F.sequence(F.date_sub(end, runtime.LOOKBACK_DAYS), end)).alias("day"))
    missing = wanted.join(covered, "day", "left_anti")
    return missing.groupBy("run_date").agg(
        F.array_sort(F.collect_list(F.date_format("day", "yyyy-MM-dd"))).alias("missing_dates"),
        F.count(F.lit(1)).alias("n_missing"),
    )


FETCH_GAPS_SQL = f"""
WITH ok AS (SELECT request_start, request_end FROM feed_pages WHERE {_STATUS_SQL} = 'ok'),
covered AS (SELECT DISTINCT CAST(d AS DATE) AS day
            FROM ok, unnest(generate_series(CAST(request_start AS DATE), CAST(request_end AS DATE), INTERVAL 1 DAY)) t(d)),
runs AS (SELECT DISTINCT run_date FROM feed_runs WHERE trigger = 'scheduled'),
wanted AS (SELECT run_date, CAST(CAST(run_date AS DATE) - CAST(k AS INTEGER) AS DATE) AS day FROM runs, range(0, 8) r(k))
SELECT run_date, list_sort(list(strftime(day, '%Y-%m-%d'))) AS missing_dates, CAST(count(*) AS BIGINT) AS n_missing
FROM wanted WHERE day NOT IN (SELECT day FROM covered) GROUP BY run_date
"""
