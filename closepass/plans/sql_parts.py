"""Pieces shared by the SQL statements that restate jobs' results beside their code (DuckDB dialect).

The statements restate what a job returns in plain SQL over the same
tables, independently of the Spark code, and the test suite compares the two.
"""

from __future__ import annotations


# Whole-text decimal number: optional sign, digits with at most one point,
# optional exponent, surrounding white space allowed.
NUMBER_PATTERN = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


# The first listed approach of a record (lists are 1-based in this dialect).
FIRST_APPROACH = "close_approach_data[1]"


def number_text(x: str) -> str:
    """Number text read whole as a double, else null."""
    return (
        f"CASE WHEN regexp_full_match({x}, '{NUMBER_PATTERN}') "
        f"THEN CAST(trim({x}, ' \t\n\r') AS DOUBLE) END"
    )


def decimal_text(x: str, p: int, s: int) -> str:
    """A double as DECIMAL(p, s) from its shortest text, half-up; null if it does not fit."""
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL({p},{s}))"


def _each_approach(path: str) -> str:
    return f"list_transform(close_approach_data, lambda x: x.{path})"


# A raw record with its nested groups shown flat.
FLAT_RECORD_SQL = f"""
       id, neo_reference_id, name, absolute_magnitude_h, is_potentially_hazardous_asteroid,
       estimated_diameter.kilometers.estimated_diameter_min AS km_min,
       estimated_diameter.kilometers.estimated_diameter_max AS km_max,
       estimated_diameter.meters.estimated_diameter_min AS m_min,
       estimated_diameter.meters.estimated_diameter_max AS m_max,
       {_each_approach('close_approach_date')} AS ca_date,
       {_each_approach('close_approach_date_full')} AS ca_date_full,
       {_each_approach('epoch_date_close_approach')} AS ca_epoch,
       {_each_approach('relative_velocity.kilometers_per_second')} AS ca_kps,
       {_each_approach('relative_velocity.kilometers_per_hour')} AS ca_kph,
       {_each_approach('relative_velocity.miles_per_hour')} AS ca_mph,
       {_each_approach('miss_distance.astronomical')} AS ca_au, {_each_approach('miss_distance.lunar')} AS ca_lunar,
       {_each_approach('miss_distance.kilometers')} AS ca_km, {_each_approach('miss_distance.miles')} AS ca_miles,
       {_each_approach('orbiting_body')} AS ca_body, is_sentry_object, sentry_data"""
