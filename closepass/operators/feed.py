"""Validating, decoding and flattening fetched feed responses.

A response body is parsed on the executors with ``from_json`` against a
declared schema; each response is one row, so parsing spreads over the
cluster by response.  Flattening is ``explode`` of the date map followed by
``posexplode`` of each day's list (not the ``_outer`` forms, so empty days
and empty maps give no rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.schemas import ENVELOPE

FEED_KEY = "near_earth_objects"

OK = "ok"
MISSING_FEED_KEY = "missing_feed_key"
NOT_JSON = "not_json"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FEED = T.StructType([T.StructField(FEED_KEY, T.MapType(T.StringType(), T.StringType()))])


def is_one_json_value(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    Spark's parser stops after the first value, so text behind it goes
    unnoticed.  Inside a list and inside an object that text is an error in at
    least one of the two.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.StringType()), _STRICT)
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), T.MapType(T.StringType(), T.StringType()), _STRICT)
    return F.coalesce((F.size(listed) == 1) & (F.size(held) == 1), F.lit(False))


def envelope_status(body: Column) -> Column:
    """``ok``, ``missing_feed_key`` or ``not_json`` for a response body.

    The body must be one complete JSON value, and the feed key must hold an
    object.  Top-level arrays and scalars are valid JSON without the key.
    """
    has_feed = F.from_json(body, _FEED, _STRICT)[FEED_KEY].isNotNull()
    return F.when(~is_one_json_value(body), F.lit(NOT_JSON)).when(has_feed, F.lit(OK)).otherwise(F.lit(MISSING_FEED_KEY))


def validate_envelopes(pages: DataFrame) -> DataFrame:
    """(page_id, http_status, status) per page; ``http_status`` does not decide status."""
    return pages.select("page_id", "http_status", envelope_status(F.col("body")).alias("status"))


def fail_on_invalid(statuses: DataFrame) -> DataFrame:
    """Strict mode: a query that raises on the first page that is not ok, naming its status."""
    return statuses.withColumn(
        "status",
        F.when(F.col("status") == OK, F.col("status")).otherwise(
            F.raise_error(F.concat(F.lit("page "), F.col("page_id").cast("string"), F.lit(" is "), F.col("status")))
        ),
    )


def usable_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(envelope_status(F.col("body")) == OK)


def decode_envelopes(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Usable pages with the body decoded into ``near_earth_objects`` (date -> records)."""
    keep = keep if keep is not None else ["page_id"]
    return usable_pages(pages).select(
        *keep, F.from_json(F.col("body"), ENVELOPE)[FEED_KEY].alias(FEED_KEY)
    )


def flatten_feed(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (page, date key, position in that day's list), record fields as columns."""
    keep = keep if keep is not None else ["page_id"]
    days = envelopes.select(*keep, F.explode(FEED_KEY).alias("date", "_records"))
    return days.select(
        *keep, "date", F.posexplode("_records").alias("record_index", "_r")
    ).select(*keep, "date", F.col("record_index").cast("int").alias("record_index"), "_r.*")


def raw_day_lists(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Usable pages as (date key, list of record JSON texts), without a record schema."""
    keep = keep if keep is not None else ["page_id"]
    raw = T.StructType([T.StructField(FEED_KEY, T.MapType(T.StringType(), T.ArrayType(T.StringType())))])
    env = usable_pages(pages).select(*keep, F.from_json(F.col("body"), raw)[FEED_KEY].alias(FEED_KEY))
    return env.select(*keep, F.explode(FEED_KEY).alias("date", "records"))


def raw_records(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each record of every usable page as its JSON text, with date and position."""
    keep = keep if keep is not None else ["page_id"]
    return raw_day_lists(pages, keep).select(
        *keep, "date", F.posexplode("records").alias("record_index", "record_json")
    )


def empty_feed_check(pages: DataFrame) -> DataFrame:
    """Objects listed per usable page; zero is flagged as a warning, not an error.

    A narrow projection per page (no shuffle): the number of date keys and
    the summed lengths of their lists.  The body's own count is ignored.
    """
    raw = T.StructType([T.StructField(FEED_KEY, T.MapType(T.StringType(), T.ArrayType(T.StringType())))])
    m = F.from_json(F.col("body"), raw)[FEED_KEY]
    lists = F.map_values(m)
    n_objects = F.aggregate(lists, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(F.size(x), F.lit(0)))
    return usable_pages(pages).select(
        "page_id",
        F.coalesce(F.size(m), F.lit(0)).cast("int").alias("n_dates"),
        F.coalesce(n_objects, F.lit(0)).cast("bigint").alias("n_objects"),
    ).withColumn("is_empty", F.col("n_objects") == 0)


def latest_responses(pages: DataFrame) -> DataFrame:
    """Per requested range: the newest usable page, and how many fetches there were."""
    flagged = pages.select(
        "request_start", "request_end", "page_id", "fetched_at",
        (envelope_status(F.col("body")) == OK).alias("ok"),
    )
    best = F.max(F.when(F.col("ok"), F.struct("fetched_at", "page_id")))
    return (
        flagged.groupBy("request_start", "request_end")
        .agg(
            best.alias("_best"),
            F.count(F.lit(1)).alias("n_fetches"),
            F.count_if(F.col("ok")).cast("bigint").alias("n_ok"),
        )
        .filter(F.col("n_ok") > 0)
        .select(
            "request_start", "request_end",
            F.col("_best.page_id").alias("page_id"),
            F.col("_best.fetched_at").alias("fetched_at"),
            "n_fetches", "n_ok",
        )
    )
